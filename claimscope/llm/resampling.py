"""Drawing documents so that their words are distributed like those of a target.

Features are runs of consecutive words, hashed to buckets by CRC-32. Each text
is scanned once, with its words joined by single spaces, and the running CRC before and after
every word is kept. A CRC is linear over GF(2): moving the CRC before a run
forward by the run's length and cancelling it from the CRC after it leaves that of the run
alone, so runs of any length cost no further scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.stages import stored
from claimscope.llm.words import LETTERS_DIGITS, LOWER, text_slices
from claimscope.operators.intake import dense_index

BUCKETS, LONGEST_RUN = 10_000, 2
_ONES = np.uint32(0xFFFFFFFF)
#: What one further byte does to a CRC register.
_BYTE = np.array([crc32(bytes([b]), 0xFFFFFFFF) for b in range(256)], np.uint32) ^ _ONES
_PLAIN = np.where(LETTERS_DIGITS, LOWER, ord(" ")).astype(np.uint8)


@lru_cache(maxsize=1)
def _shifts() -> list[np.ndarray]:
    """Per base-64 digit of a length, and for each value of the digit, what a CRC's four bytes become that many zero bytes later."""
    same = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    tables: list[np.ndarray] = []
    for _ in range(6):
        steps = [same]
        for _ in range(63):
            last = steps[-1]
            steps.append(_moved(_moved(last, tables[-1][63]), tables[-1][1]) if tables else _BYTE[last & 255] ^ (last >> 8))
        tables.append(np.stack(steps))
    return tables


def _moved(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def shifted(crc: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Each CRC after ``count`` further zero bytes, as far as it depends on the CRC."""
    out, at = crc.copy(), np.arange(len(crc))
    for table in _shifts():
        at = at[count[at] > 0]
        if not len(at):
            break
        digit, part = count[at] & 63, out[at]
        out[at] = table[digit, 0, part & 255] ^ table[digit, 1, part >> 8 & 255] ^ table[digit, 2, part >> 16 & 255] ^ table[digit, 3, part >> 24]
        count = count >> 6
    return out


def run_checksums(words: list[bytes], longest: int = LONGEST_RUN) -> Iterator[np.ndarray]:
    """For 1 to ``longest`` words: the CRC-32 of as many words from each word on, joined by spaces."""
    after = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0), np.uint32, len(words) + 1)
    register = after ^ _ONES
    before = (_BYTE[(register ^ np.uint32(ord(" "))) & 255] ^ (register >> 8)) ^ _ONES
    end = np.cumsum([0, *(len(word) + 1 for word in words)])
    for size in range(1, longest + 1):
        count = max(0, len(words) - size + 1)
        yield after[size:][:count] ^ shifted(before[:count], end[size:][:count] - end[:count] - 1)


def _slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """Of each slice of texts: its first row, the texts' word counts, and for each length of runs their buckets and documents."""
    for low, _, data, offsets in text_slices(column):
        plain, places = _PLAIN[data].tobytes(), offsets.tolist()
        texts = [plain[a:b].split() for a, b in zip(places[:-1], places[1:], strict=True)]
        counts = np.array([len(t) for t in texts], np.int64)
        doc, left = np.repeat(np.arange(len(texts)), counts), np.repeat(np.cumsum(counts), counts) - np.arange(counts.sum())
        runs = []
        for size, checksums in enumerate(run_checksums([word for text in texts for word in text]), 1):
            whole = left[: len(checksums)] >= size
            runs.append(((checksums[whole] % BUCKETS).astype(np.int64), doc[: len(checksums)][whole]))
        yield low, counts, runs


def count_features(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all ``texts`` fall in each bucket."""
    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, runs in _slices(batch.column(0)):
                for buckets, _ in runs:
                    total += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "features"])

    parts = texts.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "bucket long, features long")
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, features in parts.groupBy("bucket").agg(F.sum("features")).collect():  # one row per bucket
        counts[bucket] = features
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, with one feature added to every bucket."""
    whole_source, whole_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * whole_source / ((s + 1) * whole_target))) for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_features, weight) for each row: ``weight`` is the floored mean gain of its features, 0 without any."""
    def weigh(batches):
        for batch in batches:
            for low, counts, runs in _slices(batch.column(1)):
                features, total = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
                for buckets, doc in runs:
                    features += np.bincount(doc, minlength=len(counts))
                    total += np.bincount(doc, gains[buckets], len(counts)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, len(counts)), *map(pa.array, (counts, features, total // np.maximum(features, 1)))],
                                                 names=["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(weigh, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
             id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, without replacement and in proportion to how much likelier the target makes them.

    Returns (id, n_features, weight, score, rank) for each row of ``docs``. ``score`` is the weight plus Gumbel noise that depends on the seed and
    the id alone, so the highest scores are such a draw; ``rank`` numbers them from 1 and is null for the rest. Of equal
    scores the smaller id comes first, and a null id before all. Words are runs of letters, digits and non-ASCII characters
    with A-Z lower-cased. Null texts have none, and an empty target just favours rare buckets. Ranks come from
    a sort by range, so no task sees more than its part.
    """
    gains = bucket_gains(count_features(docs, text_col), count_features(target, target_text_col))
    hashed = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((hashed + 0.5) / 2.0**32))).cast("long")
    scored = stored(weigh_documents(docs, gains, id_col, text_col).withColumn("score", F.col("weight") + noise).withColumn("row", F.monotonically_increasing_id()), "scores")
    fit = scored.where(F.col("n_words") >= least_words)
    drawn, order = fit.count() * percent // 100, [F.desc("score"), F.asc("id"), F.asc("row")]
    ranked = dense_index(fit.repartitionByRange(*order).sortWithinPartitions(*order), "place").withColumn("rank", F.when(F.col("place") < drawn, F.col("place") + 1))
    columns = ["id", "n_features", "weight", "score"]
    return ranked.select(*columns, "rank").unionByName(scored.where(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("long").alias("rank")))
