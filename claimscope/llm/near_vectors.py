"""Near-duplicate vectors through an inverted multi-index.

Each half of a vector has a codebook of its own, and the pairs of centres form
a grid of cells. A vector lies in the cell of its nearest centres and visits further
cells in order of distance (the multi-sequence walk), as far as vectors at just the wanted
similarity are found to lie. All members of the cells it visits are then compared exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.components import smallest_reachable
from claimscope.llm.stages import stored

#: The codebooks are fitted on at most so many vectors; every vector is indexed.
FITTED_VECTORS = 20_000
#: Vectors for one cell of the whole grid, the fewest for one centre, and rows on either side of one comparison.
CELL_VECTORS, CENTRE_VECTORS, BLOCK_ROWS = 2048, 32, 2000
#: Random neighbours by which the reach is measured, at least.
DRAWS = 5000


def _distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (vectors**2).sum(1)[:, None] - 2 * vectors @ centres.T + (centres**2).sum(1)


def _centres(vectors: np.ndarray, count: int, random: np.random.Generator) -> np.ndarray:
    """K-means from a random start."""
    centres = vectors[random.choice(len(vectors), min(count, len(vectors)), replace=False)].copy()
    for _ in range(10):
        nearest = _distances(vectors, centres).argmin(1)
        for k in np.unique(nearest):
            centres[k] = vectors[nearest == k].mean(0)
    return centres


@dataclass
class MultiIndex:
    """Two codebooks, and how much further than its own cell's centres a vector looks."""

    halves: tuple[np.ndarray, np.ndarray]
    reach: float = 0.0

    @classmethod
    def fit(cls, vectors: np.ndarray, codebook_size: int, similarity: float, recall: float) -> MultiIndex:
        """``reach`` is such that of vectors at exactly ``similarity`` to each other, a share of ``recall`` meet from one side alone,
        whether they differ equally in all directions or mostly in those in which the vectors vary."""
        random = np.random.default_rng(0)
        cut = vectors.shape[1] // 2
        index = cls((_centres(vectors[:, :cut], codebook_size, random), _centres(vectors[:, cut:], codebook_size, random)))
        centred = vectors - vectors.mean(0)
        spread, axes = np.linalg.eigh(centred.T @ centred / len(vectors))
        vectors = np.tile(vectors, (-(-DRAWS // len(vectors)), 1))
        further, every = index.further(vectors), np.arange(len(vectors))
        even = random.normal(size=vectors.shape)
        for aside in (even, even * np.sqrt(np.maximum(spread, 0)) @ axes.T):
            aside = aside - (aside * vectors).sum(1, keepdims=True) * vectors
            aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
            cell = index.home(similarity * vectors + np.sqrt(1 - similarity**2) * aside)
            index.reach = max(index.reach, float(np.quantile(further[0][every, cell[0]] + further[1][every, cell[1]], recall)) + 1e-9)
        return index

    def further(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per half, the squared distance to each centre beyond that to the nearest."""
        cut = self.halves[0].shape[1]
        both = _distances(vectors[:, :cut], self.halves[0]), _distances(vectors[:, cut:], self.halves[1])
        return both[0] - both[0].min(1, keepdims=True), both[1] - both[1].min(1, keepdims=True)

    def home(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b = self.further(vectors)
        return a.argmin(1), b.argmin(1)

    def visited(self, first: np.ndarray, second: np.ndarray) -> Iterator[int]:
        """Cells in order of distance, as far as the reach goes."""
        rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
        queue = [(first[rows[0]] + second[columns[0]], 0, 0)]
        while queue:
            distance, i, j = heapq.heappop(queue)
            if distance > self.reach:
                return
            yield int(rows[i]) * len(second) + int(columns[j])
            if j + 1 < len(columns):
                heapq.heappush(queue, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(queue, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))


def _unit(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _local_roots(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """The smallest row that each row reaches through the links within one block."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(index: MultiIndex, similarity: float):
    """Exact comparison of one part of a cell's visitors with one part of its members."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        visitor = table["visitor"].to_numpy().astype(bool)
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), np.float64).reshape(len(table), -1)
        own, other = np.flatnonzero(visitor), np.flatnonzero(~visitor)
        v, m = np.nonzero(vectors[own] @ vectors[other].T >= similarity)
        v, m = own[v], other[m]
        v, m = v[ids[v] != ids[m]], m[ids[v] != ids[m]]
        # A pair counts once for each side: the member's side here only if the member doesn't visit the other's cell itself.
        first, second = index.further(vectors)
        home = first.argmin(1), second.argmin(1)
        alone = first[m, home[0][v]] + second[m, home[1][v]] > index.reach
        links = np.zeros(len(table), np.int64)
        np.add.at(links, v, copies[m])
        np.add.at(links, m[alone], copies[v[alone]])
        order = np.argsort(ids, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        same = np.flatnonzero(ids[order][1:] == ids[order][:-1])  # a vector that visits its own cell is in both roles
        root = _local_roots(np.concatenate([rank[v], same]), np.concatenate([rank[m], same + 1]), len(table))
        linked = np.unique(np.concatenate([v, m]))
        return pa.table({"id": ids[linked], "links": links[linked], "root": ids[order][root[rank[linked]]]})
    return compare


def _links(distinct: DataFrame, count: int, similarity: float, recall: float) -> DataFrame:
    """(id, links, root) for linked vectors among ``distinct`` (label, vector, id, copies), all of the same length."""
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(FITTED_VECTORS).select("vector").toArrow()["vector"].combine_chunks()
    codebook_size = int(min(np.clip(np.sqrt(count / CELL_VECTORS), 4, 256), -(-count // CENTRE_VECTORS)))
    index = MultiIndex.fit(_unit(sample), codebook_size, similarity, recall)

    def place(batches):
        for batch in batches:
            unit = _unit(batch.column(1))
            first, second = index.further(unit)
            home = first.argmin(1) * second.shape[1] + second.argmin(1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), batch.column(3), pa.array([v.tobytes() for v in unit], pa.binary()), pa.array(home.astype(np.int32)),
                                              pa.array([list(index.visited(a, b)) for a, b in zip(first, second, strict=True)], pa.list_(pa.int32()))],
                                             names=["label", "id", "copies", "vector", "home", "visits"])

    label = distinct.schema["label"].dataType.simpleString()
    placed = stored(distinct.select("label", "vector", "id", "copies").mapInArrow(
        place, f"label {label}, id long, copies long, vector binary, home int, visits array<int>"), "places")
    members = placed.select("label", F.col("home").alias("cell"), "id", "copies", "vector")
    visitors = placed.select("label", F.explode("visits").alias("cell"), "id", "copies", "vector")
    parts = lambda df, name: df.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))
    cells = parts(members, "member_parts").join(parts(visitors, "visitor_parts"), ["label", "cell"])

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one part of its own side, with a copy for each part of the other."""
        return (df.join(cells, ["label", "cell"]).withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
                .select("label", "cell", "member_part", "visitor_part", "id", "copies", "vector", F.lit(own == "visitor_part").alias("visitor")))

    both = dealt(members, "member_part", "visitor_part").unionByName(dealt(visitors, "visitor_part", "member_part"))
    return stored(both.groupBy("label", "cell", "member_part", "visitor_part")
                   .applyInArrow(_compare(index, similarity), "id long, links long, root long"), "links")


def link_vectors(vectors: DataFrame, similarity: float = 0.93, recall: float = 0.999, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(id, n_links, component) for each row: how many other rows of the same label have at least the given cosine
    similarity (in double precision), and the smallest id reachable through such links.

    Equal vectors are compared once and counted by their number. Vectors of different lengths never link, so each length has an index of
    its own. Null or zero vectors, vectors with null or non-finite components, and null labels link with nothing; ids are whole numbers.
    Crowded cells are compared in blocks, and no pair leaves its block: only counts and a spanning forest do.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    usable = (F.col("label").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    distinct = stored(rows.where(usable & F.col("id").isNotNull()).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    lengths = distinct.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("rows")).orderBy("length").collect()
    if not lengths:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    found = reduce(DataFrame.unionByName, [_links(distinct.where(F.size("vector") == r["length"]), r["rows"], similarity, recall) for r in lengths])
    reach = smallest_reachable(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = (distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(reach, F.col("id") == F.col("node"), "left")
              .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")))
    known = rows.withColumn("key", F.when(usable & F.col("id").isNotNull(), F.struct("label", "vector")))
    return known.select("id", "key").join(linked.select(F.struct("label", "vector").alias("key"), "n_links", "component"), "key", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))
