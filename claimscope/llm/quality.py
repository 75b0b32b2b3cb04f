"""Text quality by the votes of the most similar labelled texts.

A text becomes a vector of hashed byte pairs, plus a term for repeated words.
The terms of a bounded labelled sample are reduced to a few latent dimensions. Every document is then compared
with all labelled vectors, in blocks, and its nearest neighbours vote by similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.words import NON_SPACE, split_words, text_slices, word_hashes

#: Labelled texts that the classifier learns from at most, and that go to the executors.
LABELLED_TEXTS = 4000
#: Texts that are compared with all labelled ones at a time.
COMPARED_ROWS = 1000
BYTE_TERMS, LATENT, NEIGHBOURS = 1023, 48, 15
_TERM = ((np.arange(1 << 16, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64) % BYTE_TERMS


def term_weights(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Square roots of term shares, a row per text: byte pairs, and words equal to the one before them."""
    size, counts = np.diff(offsets), np.zeros((len(offsets) - 1) * (BYTE_TERMS + 1))
    if len(data) > 1:
        doc = np.repeat(np.arange(len(size)), size)[:-1]
        inside = np.ones(len(data) - 1, bool)
        inside[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
        pair = _TERM[data[:-1].astype(np.int64) << 8 | data[1:]]
        counts += np.bincount((doc * (BYTE_TERMS + 1) + pair)[inside], minlength=len(counts))
    counts = counts.reshape(len(size), -1) / np.maximum(size - 1, 1)[:, None]
    words = split_words(data, offsets, NON_SPACE)
    if len(words) > 1:
        hashes, left = word_hashes(words), words.left()
        again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (left[:-1] > 1))
        counts[:, -1] = np.bincount(np.searchsorted(words.first, again, "right") - 1, minlength=len(size)) / np.maximum(words.counts, 1)
    return np.sqrt(counts)


@dataclass
class NeighbourVote:
    """Labelled latent vectors, and the way there from term weights."""

    mean: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, weights: np.ndarray, labels: np.ndarray) -> NeighbourVote:
        mean = weights.mean(0) if len(weights) else np.zeros(BYTE_TERMS + 1)
        _, axes = np.linalg.eigh((weights - mean).T @ (weights - mean))
        vote = cls(mean, axes[:, ::-1][:, :LATENT].copy(), np.zeros((0, LATENT)), labels.astype(float))
        vote.vectors = vote.latent(weights)
        return vote

    def latent(self, weights: np.ndarray) -> np.ndarray:
        found = (weights - self.mean) @ self.axes
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)

    def score(self, weights: np.ndarray) -> np.ndarray:
        """The neighbours' labels weighted by cosine similarity; 0.5 where nothing is similar."""
        if not len(self.labels):
            return np.full(len(weights), 0.5)
        cosine = self.latent(weights) @ self.vectors.T
        near = np.argpartition(-cosine, min(NEIGHBOURS, cosine.shape[1]) - 1, axis=1)[:, :NEIGHBOURS]
        weight = np.maximum(np.take_along_axis(cosine, near, 1), 0) ** 4
        total = weight.sum(1)
        return np.where(total > 0, (weight * self.labels[near]).sum(1) / np.maximum(total, 1e-300), 0.5)


def held_out(id_col: str = "doc_id"):
    """A fifth of all ids, never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> NeighbourVote:
    """Learn from at most ``LABELLED_TEXTS`` labelled rows that aren't held out, chosen by a hash of their ids."""
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
             .where(F.col("label").isNotNull() & F.col("id").isNotNull() & ~held_out("id")))
    chosen = known.orderBy(F.xxhash64("id"), "id", "label").limit(LABELLED_TEXTS)

    def weigh(batches):
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column(1), max_rows=COMPARED_ROWS):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), pa.array([w.tobytes() for w in term_weights(data, offsets).astype(np.float32)], pa.binary())],
                                                 names=["label", "weights"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").select("label", "text")
    found = texts.mapInArrow(weigh, "label double, weights binary").limit(LABELLED_TEXTS).toArrow()  # ids may be repeated
    weights = np.frombuffer(b"".join(found["weights"].to_pylist()), np.float32).reshape(-1, BYTE_TERMS + 1).astype(float)
    return NeighbourVote.fit(weights, found["label"].to_numpy())


def score_quality(docs: DataFrame, model: NeighbourVote, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for each row of ``docs``, from 0 to 1: the higher, the likelier label 1. Only the text counts; null is empty."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column(1), max_rows=COMPARED_ROWS):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), pa.array(shared.value.score(term_weights(data, offsets)))], names=["id", "score"])

    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double")
