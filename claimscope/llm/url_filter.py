"""Allow and block rules for URLs, all matched at once by a bit-parallel automaton.

Every rule becomes one or more globs over the canonical URL (host and path).
Each position of each glob is one bit. For every character of a URL, a few
word operations move all globs of all URLs of a batch one step on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.words import text_slices

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``name`` is a host with a path prefix, such as ``example.com/en/``; it also fits all subdomains."""

    verdict: str
    name: str

    @property
    def globs(self) -> tuple[str, ...]:
        return (f"{self.name}**", f"*.{self.name}**")


#: Globs that block a URL which no rule fits: ``*`` stands for any characters but a slash, ``**`` for any at all.
UNWANTED = ("**.exe", "**.zip", "*casino*/**", "*.onion/**", "**/wp-login.php**")


class GlobSet:
    """Multiword Shift-And masks of many globs."""

    def __init__(self, globs: list[str]):
        steps: list[tuple[int | None, str]] = []  # per bit: the byte that leads on, and what the bit may wait through
        starts, ends = [], []
        for glob in globs:
            starts.append(len(steps))
            rest, wait = glob.encode(), ""
            while rest:
                if rest.startswith(b"*"):
                    wait = "any" if rest.startswith(b"**") or wait == "any" else "part"
                    rest = rest[2 if rest.startswith(b"**") else 1 :]
                    continue
                steps.append((rest[0], wait))
                rest, wait = rest[1:], ""
            ends.append(len(steps))
            steps.append((None, wait))
        self.words = len(steps) // 64 + 1
        self.lead, self.wait = (np.zeros((256, self.words), np.uint64) for _ in range(2))
        for k, (byte, wait) in enumerate(steps):
            word, bit = k // 64, np.uint64(1 << k % 64)
            if byte is not None:
                self.lead[byte, word] |= bit
            if wait:
                self.wait[:, word] |= bit
            if wait == "part":
                self.wait[ord("/"), word] &= ~bit
        self.start = np.zeros(self.words, np.uint64)
        for k in starts:
            self.start[k // 64] |= np.uint64(1 << k % 64)
        self._ends = np.array(ends, np.int64)

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which of the globs each text matches as a whole: a row per text, a column per glob."""
        size = np.diff(offsets)
        order = np.argsort(-size, kind="stable")
        begin, left = offsets[:-1][order], size[order]
        state = np.repeat(self.start[None], len(size), 0)
        for at in range(int(size.max(initial=0))):
            live = int(np.searchsorted(-left, -at, "left"))  # the texts that are longer than ``at``
            byte, now = data[begin[:live] + at], state[:live]
            led = now & self.lead[byte]
            moved = led << np.uint64(1)
            moved[:, 1:] |= led[:, :-1] >> np.uint64(63)
            state[:live] = moved | (now & self.wait[byte])
        final = np.empty_like(state)
        final[order] = state
        return (final[:, self._ends // 64] >> (self._ends % 64).astype(np.uint64) & np.uint64(1)).astype(bool)


def judge_urls(pages: DataFrame, rules: list[Rule], unwanted: tuple[str, ...] = UNWANTED, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict) for each row of ``pages``.

    The host follows the first ``://`` and is lower-cased (A-Z); the path ends at a query or
    fragment. A null URL or one without ``://`` has neither. The longest
    fitting rule decides, the first of equally long ones. Without one, ``rule`` is null and the URL is blocked only if it matches an ``unwanted`` glob.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name))
    globs = [(k, g) for k, r in enumerate(ranked) for g in r.globs] + [(len(ranked), g) for g in unwanted]
    owner = np.array([k for k, _ in globs], np.int64)
    names = [r.name for r in ranked] + [None, None]
    verdicts = [r.verdict for r in ranked] + ["block", "allow"]

    def judge(batches):
        automaton = GlobSet([g for _, g in globs])
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column(3)):
                hit = automaton.matches(data, offsets)
                best = np.where(hit, owner, len(ranked) + 1).min(1, initial=len(ranked) + 1).tolist()
                yield pa.RecordBatch.from_arrays([*(batch.column(k).slice(low, high - low) for k in range(3)), pa.array([names[k] for k in best], pa.string()),
                                                  pa.array([verdicts[k] for k in best], pa.string())], names=["id", "host", "path", "rule", "verdict"])

    url = F.coalesce(F.col(url_col), F.lit(""))
    parts = pages.select(F.col(id_col).alias("id"), F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER).alias("host"),
                         F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1).alias("path"))
    kind = parts.schema["id"].dataType.simpleString()
    return parts.withColumn("canonical", F.concat("host", "path")).mapInArrow(judge, f"id {kind}, host string, path string, rule string, verdict string")
