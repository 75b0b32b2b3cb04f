"""Benchmark passages inside documents, found by winnowed word fingerprints.

From every window of a passage the smallest hash of its short word runs
(grams) is kept: the window's fingerprint. Equal windows keep equal
fingerprints, so only the windows of documents whose fingerprint a benchmark
window has too can match. The few that remain are extended to their whole
words and joined with the benchmark's windows by these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.stages import stored
from claimscope.llm.words import LETTERS_DIGITS, LOWER, Words, gram_hashes, mixed, sliding_minimum, split_words, text_slices, word_hashes

GRAM_WORDS = 5
#: Windows that are written out at once.
CHUNK_ROWS = 10_000


def _fingerprints(hashes: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of the window of ``length`` words from each word on. Windows of different lengths don't share any."""
    gram = min(GRAM_WORDS, length)
    return mixed(sliding_minimum(gram_hashes(hashes, gram), length - gram + 1) + np.uint64(length))


def _split(column: pa.Array) -> Iterator[tuple[int, int, Words]]:
    for low, high, data, offsets in text_slices(column):
        yield low, high, split_words(data, offsets, LETTERS_DIGITS, LOWER)


def _written(words: Words, places: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, pa.Array, list[bytes]]]:
    """The windows at ``places`` in chunks: (places, number of their document, words joined by one space)."""
    raw = words.data.tobytes()
    for k in range(0, len(places), CHUNK_ROWS):
        at = places[k : k + CHUNK_ROWS]
        texts = [b" ".join([raw[a:b] for a, b in zip(words.start[p : p + length].tolist(), words.end[p : p + length].tolist(), strict=True)]) for p in at.tolist()]
        yield at, np.searchsorted(words.first, at, "right") - 1, texts


def _item_windows(window: int):
    """All windows of the items; an item with fewer words is one window."""
    def find(batches):
        for batch in batches:
            for low, _, words in _split(batch.column(1)):
                hashes, left = word_hashes(words), words.left()
                lengths = np.repeat(np.minimum(words.counts, window), words.counts)
                for length in np.unique(lengths).tolist():
                    prints = _fingerprints(hashes, length)
                    for at, item, texts in _written(words, np.flatnonzero((lengths == length) & (left >= length)), length):
                        yield pa.RecordBatch.from_arrays([pa.array(prints[at].view(np.int64)), pa.array([length] * len(at), pa.int32()), pa.array(texts, pa.binary()),
                                                          batch.column(0).take(pa.array(low + item))], names=["print", "length", "words", "item"])
    return find


def _winnowed(lengths: list[int]):
    """The fingerprints of each text, one row for each window length; neighbours with the same one count once."""
    def find(batches):
        for batch in batches:
            for low, high, words in _split(batch.column(1)):
                hashes, left = word_hashes(words), words.left()
                for length in lengths:
                    prints = _fingerprints(hashes, length)
                    new = np.ones(len(prints), bool)
                    new[1:] = prints[1:] != prints[:-1]
                    begins = words.first[:-1]
                    new[begins[begins < len(new)]] = True
                    kept = np.flatnonzero(new & (left[: len(new)] >= length))
                    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(kept, words.first), pa.int32()), pa.array(prints[kept].view(np.int64)))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), lists], names=["digest", "prints"])
    return find


def _extended(lengths: list[int]):
    """The windows of each text that have one of the listed fingerprints."""
    def find(batches):
        for batch in batches:
            known = np.unique(batch.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.int64))
            for low, _, words in _split(batch.column(1)):
                hashes, left = word_hashes(words), words.left()
                for length in lengths:
                    prints = _fingerprints(hashes, length).view(np.int64)
                    for at, doc, texts in _written(words, np.flatnonzero(np.isin(prints, known) & (left[: len(prints)] >= length)), length):
                        begin = at - words.first[doc]
                        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(low + doc)), pa.array(begin, pa.int32()), pa.array(begin + length, pa.int32()),
                                                          pa.array(texts, pa.binary())], names=["digest", "begin", "end", "words"])
    return find


def _counted(batches):
    for batch in batches:
        counts = [words.counts for _, _, words in _split(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(np.concatenate(counts) if counts else [], pa.int64())], names=["id", "digest", "n_words"])


def _by_text(places: DataFrame) -> DataFrame:
    """(digest, hit_words, items) from the matching windows (digest, begin, end, items)."""
    before = Window.partitionBy("digest").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    parts = (places.select("digest", "end", F.greatest("begin", F.coalesce(F.max("end").over(before), F.lit(0))).alias("begin")).where("begin < end")
             .groupBy("digest").agg(F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("parts")))
    names = places.select("digest", "items").distinct().select("digest", F.explode("items").alias("item")).distinct()
    return (parts.select("digest", F.flatten(F.transform("parts", lambda x: F.sequence(x["begin"], x["end"] - 1))).alias("hit_words"))
            .join(names.groupBy("digest").agg(F.array_sort(F.collect_list("item")).alias("items")), "digest"))


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """For each row of ``docs``: (id, n_words, hit_words, items).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. ``hit_words`` are
    the positions of words inside any window of ``window`` words that an item also has; an
    item with fewer words is one window of its own length. ``items`` are the
    ids of the items with such windows, sorted as strings. Null texts have no
    words, null item ids count as empty, and items without words match
    nothing. Rows are told apart by a digest of their text, so copies are extended once, and ids may be null or repeated.
    Both sides may be of any size: Spark sends the benchmark's fingerprints to all tasks only if they are few.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text(text_col).alias("text")).withColumn("digest", F.unhex(F.md5("text")))
    windows = stored(benchmark.select(text(item_id_col).alias("item"), text(item_text_col).alias("text"))
                     .mapInArrow(_item_windows(window), "print long, length int, words binary, item string"), "benchmark-windows")
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())  # at most ``window`` numbers
    shared = stored(rows.select("digest", "text").mapInArrow(_winnowed(lengths), "digest binary, prints array<long>")
                    .select("digest", F.explode("prints").alias("print")).join(windows.select("print"), "print", "left_semi")
                    .groupBy("digest").agg(F.collect_set("print").alias("prints")), "shared-fingerprints")
    places = stored(rows.join(shared, "digest").dropDuplicates(["digest"]).select("digest", "text", "prints")
                    .mapInArrow(_extended(lengths), "digest binary, begin int, end int, words binary")
                    .join(windows.groupBy("words").agg(F.collect_set("item").alias("items")), "words").select("digest", "begin", "end", "items"), "matching-windows")
    counted = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("digest", T.BinaryType()), T.StructField("n_words", T.LongType())])
    return (rows.select("id", "text", "digest").mapInArrow(_counted, counted).join(_by_text(places), "digest", "left")
            .select("id", "n_words", F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"), F.coalesce("items", F.array().cast("array<string>")).alias("items")))
