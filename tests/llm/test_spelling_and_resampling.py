"""Spelling groups and target-like draws on small built rows, odd ones included."""

import random
from zlib import crc32

import numpy as np

import plain
from claimscope.llm import resampling, spelling


def test_words_one_letter_apart_share_a_signature():
    rng = random.Random(1)
    letters = "abcéÿ"
    for _ in range(3000):
        word = "".join(rng.choice(letters) for _ in range(rng.randint(1, 14)))
        at = rng.randrange(len(word))
        for other in (word[:at] + word[at + 1 :], word[:at] + rng.choice(letters) + word[at + 1 :]):
            assert set(spelling.signatures(word)) & set(spelling.signatures(other)), (word, other)


def test_dense_spellings(spark):
    rng = random.Random(2)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 9))): rng.choice([1, 2, 7, 40, 40, 900, 9000]) for _ in range(1500)}
    counts |= {"z" * 5000: 3, "z" * 5001: 30, "einzigartig": 5}
    rows = spelling.group_spellings(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.word: tuple(r)[1:] for r in rows} == plain.spelling_groups(counts)
    assert spelling.group_spellings(spark.createDataFrame([], "word string, n long")).count() == 0


def test_odd_texts_have_words(spark):
    docs = spark.createDataFrame([(None, 1), ("", 1), ("Straße STRASSE strasse, Äpfel äpfel", 1), ("ab" * 100_000, 1), ("strasse\x00straße", 1)], "text string, word int")
    found = {r.word: r.n for r in spelling.count_words(docs, 5, 1).collect()}
    assert found == {"straße": 2, "strasse": 3, "Äpfel": 1, "äpfel": 1, "ab" * 100_000: 1}


def test_checksums_of_word_runs():
    rng = random.Random(3)
    words = [bytes(rng.choices(range(97, 123), k=rng.choice([1, 3, 8, 63, 64, 200, 70_000]))) for _ in range(60)]
    for size, found in enumerate(resampling.run_checksums(words, 4), 1):
        assert found.tolist() == [crc32(b" ".join(words[k : k + size])) for k in range(len(words) - size + 1)]
    assert [len(x) for x in resampling.run_checksums([], 2)] == [0, 0]


def test_draws_with_odd_rows(spark):
    texts = [(k, "common words of every kind " * 5 if k % 3 else "rare target terms here " * 5) for k in range(300)]
    texts += [(500, None), (501, ""), (502, "short text"), (503, "x" * 300_000 + " y" * 30_000)]
    docs = spark.createDataFrame([(*t, "clash", 1) for t in texts], "doc_id long, text string, id string, rank int")
    target = ["rare target terms here " * 200, None, ""]
    found = {r.id: tuple(r)[1:] for r in resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()}
    assert found == plain.resampled(texts, target)
    drawn = [k for k, row in found.items() if row[3]]
    assert np.mean([k % 3 == 0 for k in drawn]) > 0.8
    repeated = spark.createDataFrame([(None, "a b " * 20)] * 3 + [(7, "a b " * 20)] * 5, "doc_id long, text string")
    assert sorted(r.rank for r in resampling.resample(repeated, docs.limit(0)).collect() if r.rank) == [1, 2]
    assert resampling.resample(docs.limit(0), docs).count() == 0
