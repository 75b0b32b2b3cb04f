"""Rare spellings of words, grouped under the frequent words that they are one letter away from.

One inserted, deleted or replaced letter changes the multiset of a word's letters in at most
two elements. The elements are dealt out to parts; whichever two parts the changes fall in,
the others stay equal. So near words share the signature of some choice of parts. The
letter lies in one half of the word only, so a signature also holds the other half as it is written. Words that meet in a
signature are then compared letter by letter.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from claimscope.llm.stages import stored

#: Runs of letters, once A-Z are lower-cased: a-z and the Latin letters from U+00C0 to U+00FF.
WORD = "[a-zÀ-ÿ]+"
#: Parts that the letters are dealt out to, of which one changed letter touches at most two.
PARTS, TOUCHED = 5, 2
_KEPT = np.array([[part not in gone for part in range(PARTS)] for gone in combinations(range(PARTS), TOUCHED)], np.uint64)


def count_words(docs: DataFrame, least_letters: int = 6, least_count: int = 5, text_col: str = "text") -> DataFrame:
    """(word, n) for each word of at least ``least_letters`` letters that occurs ``least_count`` times or more in all texts. Null texts have no words."""
    text = F.translate(F.col(text_col), ascii_uppercase, ascii_lowercase)
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word")).where(F.length("word") >= least_letters)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


@lru_cache(maxsize=1 << 16)
def _element(letter: str, number: int) -> tuple[int, int]:
    """The part and the hash of a word's ``number``-th occurrence of ``letter``."""
    hashed = xxh64_intdigest(f"{letter}{number}")
    return hashed % PARTS, hashed


def signatures(word: str) -> np.ndarray:
    """Signed 64-bit keys, of which words one letter apart have at least one in common."""
    parts, seen = [0] * PARTS, {}
    for letter in word:
        seen[letter] = number = seen.get(letter, 0) + 1
        part, hashed = _element(letter, number)
        parts[part] += hashed
    letters = (_KEPT * np.array([p & 0xFFFFFFFFFFFFFFFF for p in parts], np.uint64)).sum(1, dtype=np.uint64)
    size = len(word)
    halves = {half for n in (size // 2, (size - 1) // 2) for half in (f"{word[:n]}-", f"-{word[size - n :]}")}  # the other word may be a letter shorter
    return np.concatenate([letters ^ np.uint64(xxh64_intdigest(half)) for half in halves]).view(np.int64)


def near_words(words: DataFrame) -> DataFrame:
    """(a, a_n, b, b_n) once for each pair of ``words`` (word, n) that differ by one inserted, deleted or replaced letter."""
    def sign(batches):
        for batch in batches:
            for low in range(0, len(batch), 2000):
                part = batch.slice(low, 2000)
                keys = [signatures(word) for word in part.column(0).to_pylist()]
                if keys:
                    rows = part.take(pa.array(np.repeat(np.arange(len(keys)), [len(k) for k in keys])))
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), *rows.columns], names=["signature", "word", "n"])

    signed = stored(words.select("word", "n").mapInArrow(sign, "signature long, word string, n long"), "signatures")
    a, b = (signed.select("signature", F.col("word").alias(x), F.col("n").alias(f"{x}_n")) for x in "ab")
    return a.join(b, "signature").where("a < b").where(F.levenshtein("a", "b", 1) == 1).select("a", "a_n", "b", "b_n").distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``forms`` (word, form) from each word ends. Each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")


def group_spellings(words: DataFrame, ratio: int = 5) -> DataFrame:
    """For each of ``words`` (word, n; distinct words): (word, form, root, n, n_near, form_n).

    ``form`` is the most frequent word that is one letter away, the first in code-point order of equally frequent ones, if it
    occurs at least ``ratio`` times as often; else null. ``root`` is where following the forms
    ends, the word itself if it has none. ``n_near`` counts all words one letter away. An empty table gives no rows.
    """
    words = stored(words.select("word", F.col("n").cast("long").alias("n")), "words")
    pairs = stored(near_words(words), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.col("a_n").alias("n"), F.col("b").alias("near"), F.col("b_n").alias("near_n")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("b_n").alias("n"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    best = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near", "near_n")).alias("best"))
    frequent = F.col("best.near_n") >= ratio * F.col("n")
    near = stored(best.select("word", "n_near", F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, F.col("best.near_n")).alias("form_n")), "forms")
    return (words.join(near, "word", "left").join(_last_forms(near.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
