"""Every corpus job over whole tables equals a plain reading of its rules."""

import os
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

import plain
from claimscope.llm import queries, spelling
from claimscope.sources.tables import read_table


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, small_tables, odd_tables):
    return small_tables if request.param == "small" else odd_tables


@pytest.fixture(scope="module")
def docs(spark, folder):
    return [tuple(r) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]


def by_key(df):
    rows = df.collect()
    found = {r[0]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_token_shards(spark, folder, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert by_key(queries.token_shards(spark, folder)) == plain.token_rows(docs, tokenizer, 0)


def test_repeated_passages(spark, folder, docs):
    assert by_key(queries.repeated_passages(spark, folder)) == plain.without_repeats(docs, 20)


def test_benchmark_passages(spark, folder, docs):
    items = [tuple(r) for r in read_table(spark, folder, "benchmark").select("item_id", "text").collect()]
    assert by_key(queries.benchmark_passages(spark, folder)) == plain.passages(docs, items, 10)


def test_near_vectors(spark, folder):
    rows = [tuple(r) for r in read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label").collect()]
    assert {k: v[:2] for k, v in by_key(queries.near_vectors_by_label(spark, folder)).items()} == plain.vector_links(rows)


def test_document_shards(spark, folder, docs):
    found = by_key(queries.document_shards(spark, folder))
    assert {k: v[0] for k, v in found.items()} == {k: len((t or "").encode()) for k, t in docs}


def test_page_verdicts(spark, folder):
    found = by_key(queries.page_verdicts(spark, folder))
    for key, url in read_table(spark, folder, "pages").select("page_id", "url").collect():
        *place, verdict = plain.url_verdict(url)
        assert found[key][:3] == tuple(place) and (verdict is None or found[key][3] == verdict)
        assert found[key][3] in ("allow", "block")


def test_private_spans(spark, folder, docs):
    found = by_key(queries.private_spans(spark, folder))
    for key, text in docs:
        *known, spans = plain.private(text)
        assert found[key][:-1] == tuple(known)
        assert set(filter(None, spans.split(","))) <= set(found[key][-1].split(","))


def test_packed_sequences(spark, folder, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole = plain.token_rows(docs, tokenizer, 2)
    rows = queries.packed_sequences(spark, folder).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.start, r.length, r.doc_tokens, r.ids_crc32))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert set(pieces) == set(whole)
    for key, parts in pieces.items():
        at = 0
        for start, length, count, crc in sorted(parts):
            assert start == at and count == whole[key][1]
            at += length
        assert at == whole[key][1] and (len(parts) > 1 or parts[0][3] == whole[key][2])
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 4096
    assert sum(n for _, n, _ in whole.values()) > 0.9 * 4096 * len(sequences)


def test_near_copies(spark, folder, docs):
    assert by_key(queries.near_copies(spark, folder)) == plain.near_copies(docs)


def test_quality_scores(spark, tables):
    """Held-out texts, which the classifier hasn't seen, are told apart."""
    scores = by_key(queries.quality_scores(spark, tables))
    labels = [tuple(r) for r in read_table(spark, tables, "labels").where("quality is not null").select("doc_id", "quality").collect()]
    known = [(scores[k][1:], y) for k, y in labels if k in scores and scores[k][0]]
    assert len(known) > 30 and sum(p == y for (_, p), y in known) >= 0.95 * len(known)
    assert all(0 <= s[1] <= 1 for s in scores.values())


def test_words_of_documents(spark, folder, docs):
    runs = Counter(w for _, text in docs for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    counts = {w: n for w, n in runs.items() if len(w) >= 6 and n >= 5}
    words = spelling.count_words(read_table(spark, folder, "documents"))
    assert by_key(words) == {w: (n,) for w, n in counts.items()}
    assert by_key(spelling.group_spellings(words)) == plain.spelling_groups(counts)


def test_benchmark_like_documents(spark, folder, docs):
    items = [r.text for r in read_table(spark, folder, "benchmark").select("text").collect()]
    assert by_key(queries.benchmark_like_documents(spark, folder)) == plain.resampled(docs, items)


def test_archived_pages(spark, folder):
    pages = [tuple(r) for r in read_table(spark, folder, "pages").select("page_id", "url", "html").collect()]
    found = by_key(queries.archived_pages(spark, folder))
    assert {k: v[:-1] for k, v in found.items()} == plain.archived(pages) and all(v[-1] for v in found.values())
