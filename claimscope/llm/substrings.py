"""Removing long word sequences that an earlier place already has.

A window is a run of consecutive words. Its minimiser is the smallest hash
among its short word runs (grams), so equal windows have equal minimisers.
Consecutive windows that share one occurrence of a minimiser form a
super-k-mer. Only minimisers that occur again can belong to repeated windows:
their super-k-mers travel, each as one packed string, to the minimiser's
bucket, where sorting puts places in order and every window is compared in full.
Where a bucket is split, each part keeps the earliest place of each window, and only these are compared across parts.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.words import NON_SPACE, gram_hashes, sliding_minimum, split_words, text_slices, word_hashes

GRAM_WORDS = 5
#: Super-k-mers of one minimiser that one bucket takes. Beyond that they are dealt out to several, whose earliest places are compared afterwards.
BUCKET_ROWS = 10_000
_HIGH, _LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)
#: Minimisers travel as 48 bits. Two that fall together only make a bucket fuller.
_SHORT = np.uint64(16)
#: A place holds a super-k-mer's first word and, in so many low bits, its number of windows.
_WINDOW_BITS = 16


def _super_kmers(window: int):
    def find(batches):
        for batch in batches:
            for low, _, data, offsets in text_slices(batch.column(1)):
                words = split_words(data, offsets, NON_SPACE)
                grams = gram_hashes(word_hashes(words), GRAM_WORDS)
                places = np.arange(len(grams), dtype=np.uint64)
                smallest = sliding_minimum((grams & _HIGH) | places, window - GRAM_WORDS + 1)  # ties: the first place
                inside = words.left()[: len(smallest)] >= window
                at = (smallest & _LOW).astype(np.int64)
                same = np.zeros(len(at) + 1, bool)
                same[1:-1] = inside[1:] & inside[:-1] & (at[1:] == at[:-1])
                begin = np.flatnonzero(inside & ~same[:-1])
                end = np.flatnonzero(inside & ~same[1:]) + 1
                doc = np.searchsorted(words.first, begin, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array((grams[at[begin]] >> _SHORT).view(np.int64)), batch.column(0).take(pa.array(low + doc)),
                     pa.array((begin - words.first[doc] << _WINDOW_BITS) + end - begin)], names=["minimiser", "id", "place"])
    return find


def _packed(window: int):
    """The words of each listed super-k-mer. Those of a split bucket go to any of its parts."""
    def pack(batches):
        for batch in batches:
            for row in range(len(batch)):
                words = (batch.column(1)[row].as_py() or "").encode().split()
                key, out = batch.column(0)[row].as_py(), []
                for m in batch.column(2)[row].as_py():
                    begin, count = m["place"] >> _WINDOW_BITS, m["place"] & (1 << _WINDOW_BITS) - 1
                    part = 1 + zlib.crc32(b"%d:%d" % (key, begin)) % m["parts"] if m["parts"] > 1 else 0
                    out.append((m["minimiser"], part, begin, b" ".join(words[begin : begin + count + window - 1])))
                minimisers, parts, starts, texts = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(minimisers, pa.int64()), pa.array(parts, pa.int32()), pa.array([key] * len(out), pa.int64()),
                                                  pa.array(starts, pa.int32()), pa.array(texts, pa.binary())], names=["minimiser", "part", "id", "start", "words"])
    return pack


def _repeats(window: int):
    """Word ranges covered by windows that come later than an equal one; rows arrive sorted by bucket and place.

    Part 0 is a whole bucket. Another part also returns the earliest place of each of its windows, with the window's words: an equal one
    may come earlier in the bucket's other parts. Rows without words are ranges found before."""
    def find(batches):
        bucket, first = None, {}
        out: list[tuple[int, int, int, bytes | None]] = []

        def earliest():
            return [(key, start, start + window, words) for words, (key, start) in first.items()] if bucket and bucket[1] else []

        def batch_of(rows):
            keys, begins, ends, texts = zip(*rows, strict=True) if rows else ((), (), (), ())
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(begins, pa.int32()), pa.array(ends, pa.int32()), pa.array(texts, pa.binary())],
                                              names=["id", "begin", "end", "words"])

        for batch in batches:
            for minimiser, part, key, start, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if bucket != (minimiser, part):
                    if bucket and bucket[1]:
                        yield batch_of(earliest())
                    bucket, first = (minimiser, part), {}
                words = text.split(b" ")
                for k in range(len(words) - window + 1):
                    place = (key, start + k)
                    if first.setdefault(b" ".join(words[k : k + window]), place) < place:
                        if out and out[-1][0] == key and out[-1][1] <= start + k <= out[-1][2]:
                            out[-1] = (key, out[-1][1], max(out[-1][2], start + k + window), None)
                        else:
                            out.append((key, start + k, start + k + window, None))
            yield batch_of(out)
            out = []
        yield batch_of(earliest())
    return find


def _without(window: int):
    def cut(batches):
        for batch in batches:
            out = []
            for text, first, ranges in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3)), strict=True):
                words = (text or "").encode().split()
                keep = np.ones(len(words), bool)
                if not first and len(words) >= window:
                    keep[:] = False
                for r in ranges or ():
                    keep[r["begin"] : r["end"]] = False
                kept = words if keep.all() else [words[k] for k in np.flatnonzero(keep).tolist()]
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            for low in range(0, len(out), 1000):
                n, removed, kept = zip(*out[low : low + 1000], strict=True)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, 1000), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                                 names=["id", "n_words", "n_removed", "kept"])
    return cut


def remove_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row of ``docs``: (id, n_words, n_removed, kept), ``kept`` being the remaining words joined by one space.

    A word goes if any window of ``window`` words over it also starts earlier: in a
    document with a smaller id, or further up in the same one. Windows are judged on the input.
    Words are separated by white space (ASCII) and compared unchanged.
    Exact copies are settled by their text alone: only the first is searched. Null texts have no words.
    Rows without an id have no place in the order and keep all their words; rows that repeat an id count as one place.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    first = (rows.groupBy(F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest")).agg(F.min("id").alias("id"))
             .where("id is not null").select("id").distinct())
    texts = rows.repartition("id")  # dealt out once, read by all three steps
    found = texts.join(first, "id").select("id", "text").mapInArrow(_super_kmers(window), "minimiser long, id long, place long")
    again = found.groupBy("minimiser").agg(F.count("*").alias("rows")).where("rows > 1")
    wanted = (found.join(again, "minimiser").select("id", "minimiser", "place", F.ceil(F.col("rows") / BUCKET_ROWS).cast("int").alias("parts"))
              .repartition("id")  # flat rows take less room on the way than lists of a few
              .groupBy("id").agg(F.collect_list(F.struct("minimiser", "place", "parts")).alias("wanted")))

    def ranges(chosen: Callable[[Column], Column]) -> DataFrame:
        some = wanted.withColumn("wanted", F.filter("wanted", chosen)).where(F.size("wanted") > 0)
        packed = texts.join(some, "id").select("id", "text", "wanted").mapInArrow(_packed(window), "minimiser long, part int, id long, start int, words binary")
        return (packed.repartition("minimiser", "part").sortWithinPartitions("minimiser", "part", "id", "start")
                .mapInArrow(_repeats(window), "id long, begin int, end int, words binary"))

    split, place = ranges(lambda m: m["parts"] > 1), F.struct("id", "begin")
    equal = Window.partitionBy("words", F.when(F.col("words").isNull(), F.col("id")))
    split = split.withColumn("earliest", F.min(place).over(equal)).where(F.col("words").isNull() | (place > F.col("earliest")))
    repeats = (ranges(lambda m: m["parts"] == 1).drop("words").unionByName(split.drop("words", "earliest"))
               .groupBy("id").agg(F.collect_list(F.struct("begin", "end")).alias("ranges")))
    return (texts.join(first.withColumn("first", F.lit(True)), "id", "left").join(repeats, "id", "left")
            .select("id", "text", (F.coalesce("first", F.lit(False)) | F.col("id").isNull()).alias("first"), "ranges")
            .mapInArrow(_without(window), "id long, n_words long, n_removed long, kept string"))
