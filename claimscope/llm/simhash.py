"""Near copies by SimHash fingerprints, found through bit counts per segment.

Sorting the bits inside each two-bit segment keeps only how many are set.
The Manhattan distance between two such count vectors never exceeds the
number of differing bits, so fingerprints within ``d`` bits of each other have count
vectors within ``d``. The vectors are cut into ``d + 2`` blocks: at most ``d``
of them can differ, so near vectors share a grid cell made of two blocks.
Pairs in a cell pass the Manhattan bound first and are then compared bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.components import smallest_reachable
from claimscope.llm.stages import stored
from claimscope.llm.words import LOWER, NON_SPACE, Words, split_words, text_slices

#: Fingerprints in a grid cell that are compared pair by pair; fuller cells go by ``_shared_neighbours``.
PAIRED_CELL_ROWS = 64
_LOW_BITS = 0x5555555555555555


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _shingle_hashes(words: Words, length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles in document order, and how many each document has."""
    from xxhash import xxh64_intdigest

    size = words.end - words.start + 1
    end = np.cumsum(size)
    number = np.repeat(np.arange(len(words)), size)
    inside = np.arange(len(number)) - np.repeat(end - size, size)
    source = np.minimum(words.start[number] + inside, len(words.data) - 1)
    joined = np.where(inside < (size - 1)[number], words.data[source], 32).astype(np.uint8).tobytes()
    counts = words.counts
    last = np.repeat(words.first[1:], counts) - 1
    begins = np.arange(len(words))
    whole = begins + length - 1 <= last
    whole[words.first[:-1][(counts > 0) & (counts < length)]] = True
    begins = begins[whole]
    stops = end[np.minimum(begins + length - 1, last[begins])] - 1
    hashes = [xxh64_intdigest(joined[a:b], seed) for a, b in zip((end - size)[begins].tolist(), stops.tolist(), strict=True)]
    return np.array(hashes, np.uint64), np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))


def _majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per document, the bits set in over half of its hashes; eight bits are counted at a time, one in each byte."""
    first = np.concatenate([[0], np.cumsum(counts)])
    result = np.zeros(len(counts), np.uint64)
    if not len(hashes):
        return result
    chunks = np.union1d(first[:-1][counts > 0], np.arange(0, len(hashes), 255))  # a byte counts to 255
    chunk_first = np.searchsorted(chunks, first[:-1][counts > 0])
    for shift in range(8):
        lanes = (hashes >> np.uint64(shift)) & np.uint64(0x0101010101010101)
        ones = np.add.reduceat(lanes, chunks).astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64)
        most = np.add.reduceat(ones, chunk_first, axis=0) * 2 > counts[counts > 0, None]
        result[counts > 0] |= (most.astype(np.uint64) << (np.arange(8, dtype=np.uint64) * np.uint64(8) + np.uint64(shift))).sum(1, dtype=np.uint64)
    return result


def fingerprints(docs: DataFrame, shingle_words: int = 3, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) for each row. Texts are lower-cased (A-Z) and split at white space; a text shorter than a
    shingle is one shingle, and a null text or one without words has fingerprint zero."""
    def compute(batches):
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column(1)):
                found = _majority(*_shingle_hashes(split_words(data, offsets, NON_SPACE, LOWER), shingle_words, seed))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), pa.array(found.view(np.int64))],
                                                 names=["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(compute, T.StructType([rows.schema["id"], T.StructField("fingerprint", T.LongType())]))


def _segment_counts(x: Column) -> Column:
    """Each two-bit segment with its set bits moved down, which says how many there are."""
    half, ones = F.shiftrightunsigned(x, 1), F.lit(_LOW_BITS)
    return x.bitwiseOR(half).bitwiseAND(ones).bitwiseOR(F.shiftleft(x.bitwiseAND(half).bitwiseAND(ones), 1))


def _shared_neighbours(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links that connect fingerprints just as all pairs within ``max_distance`` would.

    Two near fingerprints have a bit pattern halfway between them. Each one
    visits the patterns around it, and all visitors of a pattern link to the
    smallest near one: a few links per fingerprint, however many are alike.
    A pattern's visitors differ in few bits, so their number is bounded.
    """
    near, far = max_distance // 2, (max_distance + 1) // 2
    flips = [_signed(sum(1 << b for b in bits)) for n in range(far + 1) for bits in combinations(range(64), n)]
    visits = (prints.select("fingerprint", F.explode(F.array(*map(F.lit, flips))).alias("flip"))
              .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("pattern"))
              .agg(F.min(F.when(F.bit_count("flip") <= near, F.col("fingerprint"))).alias("a"), F.collect_set("fingerprint").alias("all")))
    return visits.where("a is not null and size(all) > 1").select("a", F.explode("all").alias("b")).where("a <> b").distinct()


def fingerprint_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (a, b) between distinct fingerprints that differ in at most ``max_distance`` bits.

    Every near pair is connected by the links, though in very full cells not each by a link of its own.
    """
    blocks = max_distance + 2
    cuts = [round(32 * k / blocks) * 2 for k in range(blocks + 1)]
    masks = [(1 << cuts[k + 1]) - (1 << cuts[k]) for k in range(blocks)]
    counts = prints.select("fingerprint", _segment_counts(F.col("fingerprint")).alias("counts"))
    cells = counts.select("fingerprint", "counts", F.posexplode(F.array(*[
        F.col("counts").bitwiseAND(F.lit(_signed(a | b))) for a, b in combinations(masks, 2)])).alias("part", "cell"))
    full = cells.groupBy("part", "cell").agg(F.count("*").alias("rows")).where("rows > 1")
    shared = stored(cells.join(full, ["part", "cell"]), "cells")
    a, b = (shared.where(F.col("rows") <= PAIRED_CELL_ROWS).select("part", "cell", F.col("fingerprint").alias(x), F.col("counts").alias(f"{x}_counts")) for x in "ab")
    pairs = (a.join(b, ["part", "cell"]).where("a < b")
             .where(F.bit_count(F.col("a_counts").bitwiseXOR(F.col("b_counts"))) <= max_distance)
             .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance).select("a", "b"))
    crowded = shared.where(F.col("rows") > PAIRED_CELL_ROWS).select("fingerprint").distinct()
    return pairs.unionByName(_shared_neighbours(crowded, max_distance)).distinct()


def near_copies(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, seed: int = 42,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component) for each row of ``docs``: documents linked by near fingerprints, directly or
    through others, share the smallest id among them. Rows without an id get a component but never name one;
    equal fingerprints are compared once, however many documents have them. An empty table gives no rows."""
    rows = stored(fingerprints(docs, shingle_words, seed, id_col, text_col), "fingerprints")
    groups = rows.groupBy("fingerprint").agg(F.min("id").alias("first"))
    reach = smallest_reachable(fingerprint_links(groups.select("fingerprint"), max_distance))
    rooted = groups.join(reach.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component")), "root").select("fingerprint", "component")
    return rows.join(named, "fingerprint").select("id", "fingerprint", "component")
