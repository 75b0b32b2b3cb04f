"""Words of whole text columns as flat arrays, for Arrow batches inside Spark tasks.

A text column is one run of UTF-8 bytes with an offset per row, so splitting,
hashing and n-grams work on all documents of a slice at once. Null texts
count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE, _STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0xFF51AFD7ED558CCD)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def byte_class(excluded: str) -> np.ndarray:
    """Which byte values belong to words, given the separator characters (all ASCII)."""
    table = np.ones(256, bool)
    table[[ord(c) for c in excluded]] = False
    return table


SPACES = " " + "".join(map(chr, range(0x09, 0x0E)))
NON_SPACE = byte_class(SPACES)
LETTERS_DIGITS = byte_class("".join(chr(c) for c in range(128) if not chr(c).isalnum()))
SAME_CASE = np.arange(256, dtype=np.uint8)
LOWER = SAME_CASE.copy()
LOWER[65:91] += 32


@dataclass
class Words:
    """Words of a slice: byte ranges in ``data`` and, per document, its first word's number."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def left(self) -> np.ndarray:
        """For each word, how many words its document has from there on."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self))


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 1 << 30) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges of about ``max_bytes`` and at most ``max_rows`` as (first row, end row, bytes, offsets); a longer text comes alone."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + max_bytes, "right")) - 1)
        high = min(high, low + max_rows, len(column))
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def split_words(data: np.ndarray, offsets: np.ndarray, members: np.ndarray, case: np.ndarray = SAME_CASE) -> Words:
    """Maximal runs of member bytes inside each document."""
    inside = members[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets] = False
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    start = np.flatnonzero(inside & ~before[:-1])
    end = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(data if case is SAME_CASE else case[data], start, end, np.searchsorted(start, offsets))


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def word_hashes(words: Words) -> np.ndarray:
    """64-bit hashes that depend on a word's bytes alone."""
    size = len(words.data)
    if len(_powers["up"]) < size + 1:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(max(size, SLICE_BYTES) + 1, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    total = np.zeros(size + 1, np.uint64)
    np.cumsum((words.data.astype(np.uint64) + np.uint64(1)) * _powers["up"][:size], out=total[1:])
    return mixed((total[words.end] - total[words.start]) * _powers["down"][words.start])


def gram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each word on, running over document ends; short at the end of the slice."""
    n = max(0, len(hashes) - length + 1)
    total, weight = np.zeros(n, np.uint64), np.uint64(1)
    for k in range(length):
        total += hashes[k : k + n] * weight
        weight = np.uint64(int(weight) * int(_STEP) & 0xFFFFFFFFFFFFFFFF)
    return mixed(total)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values from each position on."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values
