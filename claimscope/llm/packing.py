"""Packing tokenized documents into fixed-size training sequences by best-fit decreasing."""

from __future__ import annotations

import os
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.tokens import encoder
from claimscope.llm.words import text_slices

#: Tokens that one task packs at a time; its memory depends on this, not on the size of a partition.
PACKED_TOKENS = 8 << 20
#: Words whose ids a task remembers beside the tokens that it packs.
PACKED_WORDS = 500_000


class OpenWindows:
    """Open windows by remaining capacity: a segment tree over capacities holds which ones occur."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self._leaves
        while node:
            self._tree[node] += change
            node >>= 1

    def put(self, window: int, room: int) -> None:
        if room:
            self._by_room[room].append(window)
            self._count(room, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return (window, room) with the least room that is at least ``need``."""
        node = need + self._leaves
        if not self._tree[node]:
            while node > 1 and (node & 1 or not self._tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._tree[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._count(room, -1)
        return self._by_room[room].pop(), room


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> tuple[list[int], list[int]]:
    """Window and offset of each piece; pieces are at most ``capacity`` long. Equal lengths keep their order."""
    lengths = list(lengths)
    window, offset, used, open_windows = [0] * len(lengths), [0] * len(lengths), 0, OpenWindows(capacity)
    for k in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        number, room = open_windows.take_tightest(lengths[k]) or (used, capacity)
        used += number == used
        window[k], offset[k] = number, capacity - room
        open_windows.put(number, room - lengths[k])
    return window, offset


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 2, capacity: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and pack them into sequences of at most ``capacity`` tokens.

    One row per piece: (id, start, length, ids, doc_tokens, sequence_id,
    offset), with ``ids`` as little-endian unsigned 32-bit integers. Documents over the capacity
    are first cut into full windows; the rest of each then goes to the open
    window that it fills best. Every partition packs its own documents, in portions of about
    ``PACKED_TOKENS``, so nothing is shuffled and a lost task is just run
    again. Null texts are empty and hold only the end id.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = np.array([end_id], "<u4").tobytes()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.spark_partition_id().alias("part"))
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches):
        pieces, held, sequences = [], 0, 0

        def packed():
            nonlocal sequences
            window, offset = best_fit_decreasing((len(p[3]) // 4 for p in pieces), capacity)
            for low in range(0, len(pieces), 4096):
                part = pieces[low : low + 4096]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p[0] for p in part], id_type), pa.array([p[2] for p in part], pa.int64()), pa.array([len(p[3]) // 4 for p in part], pa.int64()),
                     pa.array([p[3] for p in part], pa.binary()), pa.array([p[4] for p in part], pa.int64()),
                     pa.array([p[1] + sequences + w for p, w in zip(part, window[low : low + 4096], strict=True)], pa.int64()),
                     pa.array(offset[low : low + 4096], pa.int64())], names=names)
            sequences += max(window, default=-1) + 1

        for batch in batches:
            id_type = batch.schema.types[0]
            keys, base = batch.column(0).to_pylist(), batch.column(2)[0].as_py() << 40 if len(batch) else 0
            for low, high, _, _ in text_slices(batch.column(1)):
                for key, ids in zip(keys[low:high], encoder(path, PACKED_WORDS).encode_all(batch.column(1).slice(low, high - low).to_pylist()), strict=True):
                    ids += end
                    count = len(ids) // 4
                    pieces += [(key, base, at, ids[4 * at : 4 * (at + capacity)], count) for at in range(0, count, capacity)]
                    held += count
                if held >= PACKED_TOKENS:
                    yield from packed()
                    pieces, held = [], 0
        if pieces:
            yield from packed()

    types = [rows.schema["id"].dataType, *[T.LongType()] * 2, T.BinaryType(), *[T.LongType()] * 3]
    return rows.mapInArrow(pack, T.StructType([T.StructField(n, t) for n, t in zip(names, types, strict=True)]))
