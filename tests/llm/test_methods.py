"""The parts that carry the corpus operators, against brute force on small built input."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

import plain
from claimscope.llm import decontamination, near_vectors, packing, pii, sharding, simhash, substrings, token_store, url_filter
from claimscope.llm.components import smallest_reachable


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 199), (None, 3)]
    found = {r.node: r.component for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    want = plain.components([*range(41), *range(100, 160), 199, 200], [x for x in links if None not in x])
    assert found == {k: v for k, v in want.items() if k != v}


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
@pytest.mark.parametrize("paired", [64, 3])
def test_fingerprint_links_connect_all_near_pairs(spark, monkeypatch, distance, paired):
    monkeypatch.setattr(simhash, "PAIRED_CELL_ROWS", paired)
    rng = random.Random(distance)
    prints = set()
    for _ in range(25):
        base = rng.getrandbits(64)
        prints.update(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(6))
    prints = [simhash._signed(p) for p in prints]
    links = [(r.a, r.b) for r in simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), distance).collect()]
    near = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance]
    assert {tuple(sorted(x)) for x in links} <= set(near)
    assert plain.components(prints, links) == plain.components(prints, near)


def test_split_buckets_give_the_same_repeats(spark, monkeypatch):
    monkeypatch.setattr(substrings, "BUCKET_ROWS", 2)
    rng = random.Random(1)
    shared = [[rng.choice("abcdefgh") for _ in range(30)] for _ in range(3)]
    docs = [(k, " ".join([*(rng.choice("abcdefgh") for _ in range(rng.randint(0, 9))), *rng.choice(shared), *["z"] * rng.randint(0, 25)])) for k in range(40)]
    found = substrings.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string"), window=9).collect()
    assert {r.id: (r.n_words, r.n_removed, plain.digest(r.kept)) for r in found} == plain.without_repeats(docs, 9)


def test_no_part_of_a_split_bucket_holds_a_common_passage():
    passage = b" ".join(b"w%d" % k for k in range(12))
    rows = [(7, part, key, 0, passage) for part in (1, 2, 3) for key in range(part, 3000, 3)]
    batch = pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary()))], names=["minimiser", "part", "id", "start", "words"])
    found = [r for b in substrings._repeats(9)([batch.slice(0, 1500), batch.slice(1500)]) for r in b.to_pylist()]
    across = [r for r in found if r["words"] is not None]
    assert len(across) == 3 * 4 and {r["id"] for r in across} == {1, 2, 3}
    assert {r["id"] for r in found if r["words"] is None} == {*range(4, 3000)}


@pytest.mark.parametrize("broadcast", ["10MB", "-1"])
def test_benchmark_windows_of_all_lengths(spark, broadcast):
    rng = random.Random(6)
    some = lambda most: " ".join(rng.choice(["a", "B", "c-d", "é"]) for _ in range(rng.randint(0, most)))
    docs = [(k, some(40)) for k in range(60)] + [(60, None), (61, "A b-c d e f g h i j k l"), (62, "x Short item y")]
    docs += [(63 + k, docs[k % 3][1]) for k in range(20)]
    items = [(k, some(14)) for k in range(12)] + [(20, "b c d e f g h i j k"), (21, "short ITEM"), (22, "c d e f g h i j k l"), (23, "..."), (24, None), (25, "y")]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        found = decontamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string")).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    want = {}
    for key, text in docs:
        words, hit, names = split(text), set(), set()
        for name, item in items:
            other = split(item)
            n = min(10, len(other))
            windows = {tuple(other[k : k + n]) for k in range(len(other) - n + 1)} if n else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    names.add(str(name))
        want[key] = (len(words), sorted(hit), sorted(names))
    assert {r.id: (r.n_words, r.hit_words, r["items"]) for r in found} == want and len(found) == len(docs)
    assert want[61][1:] == ([*range(1, 12)], ["20", "22"])


def test_best_fit_takes_the_tightest_window():
    rng = random.Random(2)
    lengths = [rng.randint(1, 64) for _ in range(400)]
    window, offset = packing.best_fit_decreasing(lengths, 64)
    used: list[int] = []
    for k in sorted(range(400), key=lambda k: -lengths[k]):
        rooms = [64 - u for u in used if 64 - u >= lengths[k]]
        assert offset[k] == (64 - min(rooms) if rooms else 0)
        if not rooms:
            used.append(0)
        assert used[window[k]] == offset[k]
        used[window[k]] += lengths[k]
    assert max(used) <= 64


def test_globs_match_like_regular_expressions():
    rng = random.Random(3)
    globs = ["".join(rng.choice(["a", "b", "/", "*", "**"]) for _ in range(rng.randint(1, 40))) for _ in range(60)]
    texts = ["".join(rng.choice("ab/") for _ in range(rng.randint(0, 12))) for _ in range(300)]
    offsets = np.cumsum([0, *map(len, texts)])
    found = url_filter.GlobSet(globs).matches(np.frombuffer("".join(texts).encode(), np.uint8), offsets)
    for k, glob in enumerate(globs):
        runs = re.sub(r"\*+", lambda m: ".*" if len(m[0]) > 1 else "[^/]*", glob)
        assert [bool(re.fullmatch(runs, t)) for t in texts] == found[:, k].tolist(), glob


def test_single_documents_of_a_shard(spark, tmp_path):
    docs = [(k, f"text number {k} " * (k % 7)) for k in range(0, 200, 3)]
    manifest = token_store.write_shards(spark.createDataFrame(docs, "doc_id long, text string"), str(tmp_path)).collect()
    dictionary = token_store.read_dictionary(str(tmp_path))
    readers = [token_store.ShardReader(r.path, dictionary) for r in manifest]
    found = [x for r in readers if (x := r.find(99)) is not None]
    assert len(found) == 1 and found[0][-1] == 0 and all(r.find(100) is None for r in readers)
    with pytest.raises(ValueError):
        token_store.ShardReader(manifest[0].path, b"another dictionary")


def test_shards_fit_and_cover(spark, tmp_path):
    rng = random.Random(4)
    docs = spark.createDataFrame([(k, "é" * rng.choice([1, 10, 400])) for k in range(500)] + [(900, "b" * 3000)] + [(901, "c" * 900)] * 3, "doc_id long, text string")
    rows = sharding.assign_shards(docs, 2000).collect()
    shards = {r.shard: r for r in rows}
    assert len(rows) == 504 and len(shards) > 50
    assert {s for s, r in shards.items() if r.oversized} == {r.shard for r in rows if r.id == 900}
    assert all(r.shard_bytes <= 2000 or r.oversized for r in rows)
    assert not any(a != b and b.startswith(a) for a in shards for b in shards)
    assert all(shards[s].shard_bytes == sum(r.n_bytes for r in rows if r.shard == s) for s in shards)
    sharding.write_sharded(docs, f"{tmp_path}/out", 2000)
    assert spark.read.parquet(f"{tmp_path}/out").count() == 504


def test_contexts_reveal_unknown_identifiers(spark):
    # Invented people and numbers.
    known = [(k, f"Please write to: someone{k}@mail.example for more") for k in range(30)]
    docs = spark.createDataFrame([*known, (50, "Please write to: user-48213 for more"), (51, "The room has number-48213 on it")], "doc_id long, text string")
    found = {r.id: [(s.kind, s.value) for s in r.spans] for r in pii.find_private(docs).collect()}
    assert found[50] == [("id", "user-48213")] and found[51] == []
    masked = {r.doc_id: r.text for r in pii.mask_private(docs).collect()}
    assert masked[3] == "Please write to: <email> for more" and masked[50] == "Please write to: <id> for more"


def test_discovered_identifiers_reveal_further_contexts(spark):
    # Invented people and numbers. Each context but the first is supported only by what the one before it reveals.
    contexts = ["Please write to:", "Signed in as", "The badge of", "Door opened by"]
    texts = [f"{contexts[0]} someone{k}@mail.example for more" for k in range(60)]
    for step in range(3):
        texts += [f"{context} user-{step}{k}213 for more" for context in contexts[step : step + 2] for k in range(4)]
    texts += [f"{contexts[3]} guest-77120 for more", "The room has number-48213 on it"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.id: [s.value for s in r.spans] for r in pii.find_private(docs).collect()}
    assert [found[k] for k, text in enumerate(texts)] == [[text.split()[3]] for text in texts[:-1]] + [[]]


def test_crowded_cells_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 20)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    rows = [(k, (centres[min(k % 24, 11)] + rng.normal(size=16) * 0.12).tolist(), k % 2) for k in range(300)]
    found = {r.id: (r.n_links, r.component) for r in near_vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    want = plain.vector_links(rows)
    assert sum(n for n, _ in found.values()) >= 0.99 * sum(n for n, _ in want.values()) and all(found[k][0] <= want[k][0] for k in want)


@pytest.mark.parametrize("length, directions", [(256, 24), (768, 30)])
def test_near_vectors_that_vary_in_few_directions_meet(length, directions):
    rng = np.random.default_rng(8)
    axes = rng.normal(size=(directions, length))
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    draw = lambda n: unit(rng.normal(size=(n, directions)) @ axes + 0.05 * rng.normal(size=(n, length)))
    index = near_vectors.MultiIndex.fit(draw(6000), 32, 0.93, 0.999)
    one, other = draw(2000), draw(2000)
    other = 0.93 * one + np.sqrt(1 - 0.93**2) * unit(other - (other * one).sum(1, keepdims=True) * one)

    def meets(a, b):
        (first, second), home = index.further(a), index.home(b)
        return first[np.arange(len(a)), home[0]] + second[np.arange(len(a)), home[1]] <= index.reach

    assert meets(one, other).mean() >= 0.99 and (meets(one, other) | meets(other, one)).mean() >= 0.995


def test_visits_go_from_near_to_far():
    index = near_vectors.MultiIndex((np.zeros((4, 1)), np.zeros((5, 1))), reach=1.2)
    a, b = np.random.default_rng(6).random((2, 5))
    a = a[:4]
    cells = list(index.visited(a, b))
    sums = sorted((a[i] + b[j], i * 5 + j) for i in range(4) for j in range(5) if a[i] + b[j] <= 1.2)
    assert cells == [c for _, c in sums]


def test_slices_cover_long_and_null_texts():
    from claimscope.llm.words import text_slices

    parts = list(text_slices(pa.array(["a" * 50, None, "", "b" * 3, "c" * 9]), max_bytes=10))
    assert [k for low, high, *_ in parts for k in range(low, high)] == [*range(5)]
    assert b"".join(d.tobytes() for *_, d, _ in parts) == b"a" * 50 + b"bbb" + b"c" * 9


def test_texts_with_very_many_matches(spark):
    # Invented numbers and addresses.
    rng = random.Random(7)
    parts = ["10.0.0.{}", "+49 170 {}55501", "a{}@mail.example", "4111 1111 1111 1111", "é", "ref-{}77", "no.{}", "1.2.3.4.5.6.7.8", "x@y.z@w.v", "\n"]
    overlapping = "call +49 170 1234567 55ann@mail.example today"
    docs = [(n, " ".join(rng.choice(parts).format(rng.randint(0, 300)) for _ in range(n))) for n in (0, 1, 511, 512, 513, 3000)] + [(-1, overlapping)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    masked = {r.doc_id: r.text for r in pii.mask_private(df).collect()}
    found = {r.id: r for r in pii.find_private(df).collect()}
    for key, text in docs:
        known = [(s.start, s.end, s.kind) for s in found[key].known]
        assert ",".join(f"{k}:{a}:{b}" for a, b, k in known) == plain.private(text)[-1]
        out, at = "", 0
        for s in found[key].spans:
            assert text[s.start : s.end] == s.value
            assert s.kind != "id" or not any(a < s.end and s.start < b for a, b, _ in known)
            if s.start >= at:
                out = f"{out}{text[at:s.start]}<{s.kind}>"
            at = max(at, s.end)
        assert masked[key] == out + text[at:]
    assert masked[-1] == "call <phone> today"


@pytest.mark.parametrize("length, count", [(3, 2), (64, 2), (3, 6), (64, 6), (3, 20), (64, 20), (64, 150)])
def test_few_near_but_unequal_vectors_link(spark, length, count):
    rng = np.random.default_rng(length * count)
    groups = rng.normal(size=(max(1, count // 10), length))
    rows = []
    for k in range(count):
        base = groups[k % len(groups)] / np.linalg.norm(groups[k % len(groups)])
        aside = rng.normal(size=length)
        aside -= aside @ base * base
        rows.append((k, (base + 0.13 * aside / np.linalg.norm(aside)).tolist(), 1))
    rows += [(1000 + k, v[:2], 1) for k, v, _ in rows[:5]] + [(2000, [2.0], 1), (2001, [5.0], 1), (2002, [-5.0], 1)]  # further lengths
    found = {r.id: (r.n_links, r.component) for r in near_vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    want = plain.vector_links(rows)
    assert found == want and any(n for n, _ in want.values())


def test_joined_words_have_the_ids_of_whole_texts():
    from claimscope.llm.tokens import TextEncoder

    rng = random.Random(9)
    parts = ["hello", "World", "it's", "Ünï", "İ", "4,5", "a.b", "--", "...", "\n", "\t", " ", "  ", "<|endoftext|>", "x\ty", "中文", "🙂", "\r", ".", ",", "end.,", "\x00", "ß."]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", "\n"]) for _ in range(rng.randint(0, 12))) for _ in range(4000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
        assert encoder.encode_all(texts) == encoder._encode(texts)


@pytest.mark.parametrize("count, words", [(0, 0), (1, 3), (5, 30), (3000, 12)])
def test_every_table_gets_a_dictionary(spark, tmp_path, count, words):
    docs = [(k, " ".join(f"w{(k * j) % 97}" for j in range(words))) for k in range(count)]
    manifest = token_store.write_shards(spark.createDataFrame(docs, "doc_id long, text string"), f"{tmp_path}/{count}")
    dictionary = token_store.read_dictionary(f"{tmp_path}/{count}")
    assert bool(dictionary) == bool(count) and manifest.agg({"documents": "sum"}).first()[0] == (count or None)
    assert token_store.read_shards(spark, f"{tmp_path}/{count}").count() == count


def test_long_texts_reach_python_in_small_batches(spark):
    from claimscope.session import ensure_utc

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    ensure_utc(spark)
    texts = spark.range(0, 400, 1, 1).selectExpr("repeat(cast(id % 10 as string), 50000) as text")
    found = [r.size for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 400 * 50_000 and max(found) < 5 << 20


def test_ids_are_the_same_however_few_words_are_remembered():
    from claimscope.llm.tokens import TextEncoder

    texts = [f"one {k} two, three{k % 7}." for k in range(900)]
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 50)
    assert encoder.encode_all(texts) == encoder._encode(texts)
    assert len(encoder._known) < 700  # what one batch has at most


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_new_words_of_letters_reach_the_tokenizer_as_one_text(name, monkeypatch):
    from claimscope.llm.tokens import TextEncoder

    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    words = ["zorblat", "ÀÉÎ", "straße", "s", "Xyzzyxy", "don", "ré", "ll", "µ", "7up", "İx"]
    want, plain, given = encoder._encode(["One " + " ".join(words)]), encoder._encode, []
    monkeypatch.setattr(encoder, "_encode", lambda texts: given.extend(texts) or plain(texts))
    assert encoder.encode_all(["One " + " ".join(words)]) == want
    assert any(sorted(text.split()) == sorted(words[:8]) for text in given)  # nothing but spaces between them


def test_texts_of_a_slice_look_up_their_words_together(monkeypatch):
    from claimscope.llm.tokens import TextEncoder

    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), batch=1000)
    texts = [f"One word{'abcdefghij'[k % 10]} two{k}, three." for k in range(1000)]
    want, learn, asked = encoder._encode(texts), encoder._learn, []
    monkeypatch.setattr(encoder, "_learn", lambda words: asked.append(len(words)) or learn(words))
    assert encoder.encode_all(texts) == want
    assert asked == [1011]
