"""Token ids of whole texts from a tokenizer file, with the ids of repeated words remembered."""

from __future__ import annotations

import os
import re
from array import array
from contextlib import suppress
from functools import lru_cache

import numpy as np

#: Words whose ids one Python worker remembers (about 200 bytes each); then it starts over.
REMEMBERED_WORDS = 1_600_000
#: Texts whose words are looked up together. More of them share more words, and hold more memory.
_BATCH = 256
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens added.

    Tokenizers that first cut a text into letters, digits, signs and white space never
    merge ids across the cut before a single space or line break, nor between a
    letter and a full stop or comma. So each distinct word is encoded once. A
    text with other white space around its words, or with a special token in
    it, is encoded as a whole.
    """

    def __init__(self, tokenizer_file: str, remembered_words: int = REMEMBERED_WORDS, batch: int = _BATCH):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        special = self._tokenizer.get_added_tokens_decoder()
        self._special = tuple(t.content for t in special.values())
        self._divider, self._divider_id = next(((t.content, k) for k, t in special.items() if not (t.lstrip or t.rstrip or t.single_word)), (None, None))
        self._signs = dict(zip(".,", self._encode([".", ","]), strict=True))
        #: Which ids end a word, or begin one after a space. None where a special token could hide among letters and spaces.
        self._suffix, self._bounds = getattr(self._tokenizer.model, "end_of_word_suffix", None), None
        if not any(_LETTERS(s.replace(" ", "a")) for s in self._special):
            vocabulary = self._tokenizer.get_vocab()
            self._bounds = np.zeros(max(vocabulary.values()) + 1, bool)
            self._bounds[[k for t, k in vocabulary.items() if (t.endswith(self._suffix) if self._suffix else t[0] == "Ġ")]] = True
        self._most, self._batch = remembered_words, batch
        self._known: dict[str, bytes] = {}
        self._bound: set[str] = set()

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _encode_short(self, texts: list[str]) -> list[bytes]:
        """As ``_encode``, for many short texts without special tokens: one of these divides them, so that they are encoded in one go."""
        if self._divider is None or not texts:
            return self._encode(texts)
        ids = np.frombuffer(self._encode([self._divider.join(texts)])[0], np.uint32)
        cuts, data = (np.flatnonzero(ids == self._divider_id) * 4).tolist(), ids.tobytes()
        return [data[a:b] for a, b in zip([0, *(c + 4 for c in cuts)], [*cuts, len(data)], strict=True)]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """The ids of each word after a space. Words of letters alone are encoded as one text, which is cut where the ids themselves show a word's end or beginning."""
        if self._bounds is not None and words:
            data = self._encode([" " + " ".join(words)])[0]
            cuts = (np.flatnonzero(self._bounds[np.frombuffer(data, np.uint32)]) * 4).tolist()
            if len(cuts) == len(words):
                cuts = [0, *(c + 4 for c in cuts)] if self._suffix else [*cuts, len(data)]
                return [data[a:b] for a, b in zip(cuts, cuts[1:])]
        return self._encode_short([f" {w}" for w in words])

    def _learn(self, words: set[str]) -> None:
        """Adds each word to the known ones, or to the bound ones if its ids depend on its neighbours."""
        known, signs = self._known, self._signs
        signed = [w for w in words if w[-1:] in signs and w[-2:-1].lower()[-1:].isalpha()]
        stems = words.difference(signed)
        stems.update({w[:-1] for w in signed}.difference(known))
        letters = list(filter(_LETTERS, stems))
        known.update(zip(letters, self._encode_letters(letters), strict=True))
        plain = []
        for word in stems.difference(letters):
            body = word[1:] if word[:1] == "\n" else word
            if body and not body[0].isspace() and not body[-1].isspace() and not any(s in word for s in self._special):
                plain.append(word)
            else:
                self._bound.add(word)
        known.update(zip(plain, self._encode_short([w if w[0] == "\n" else f" {w}" for w in plain]), strict=True))
        for word in signed:
            if (stem := known.get(word[:-1])) is None:
                self._bound.add(word)
            else:
                known[word] = stem + signs[word[-1]]

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        out: list[bytes] = []
        for low in range(0, len(texts), self._batch):
            if len(self._known) + len(self._bound) > self._most:
                self._known.clear()
                self._bound.clear()
            batch = [t or "" for t in texts[low : low + self._batch]]
            rows = [t.replace("\n", " \n").split(" ") for t in batch]
            firsts = [row.pop(0) for row in rows]
            self._learn(set().union(*rows).difference(self._known).difference(self._bound))
            found: list[bytes | None] = []
            for text, first, row in zip(batch, firsts, rows, strict=True):
                ids = None
                if first and not first[-1].isspace() and not any(s in text for s in self._special):
                    with suppress(TypeError):  # a bound word has no ids of its own
                        ids = b"".join(map(self._known.get, row))
                found.append(ids)
            begins = self._encode_short(["" if ids is None else first for first, ids in zip(firsts, found, strict=True)])
            out += [self._encode([text])[0] if ids is None else begin + ids for text, begin, ids in zip(batch, begins, found, strict=True)]
        return out


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str, remembered_words: int = REMEMBERED_WORDS, batch: int = _BATCH) -> TextEncoder:
    """One encoder per file in each Python worker, kept between tasks."""
    return TextEncoder(tokenizer_file, remembered_words, batch)
