"""Token ids of whole texts, for BPE tokenizers that never join words across a space.

Such a tokenizer gives a text the ids of its words, one after the other. Words
repeat, so each is tokenized once and its ids are looked up from then on. The
letters of a word are cached apart from the mark behind them, since most new
words differ only there.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np

from tideline.llm.hashing import byte_letters

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: Latin letters whose lower case and normal form are single letters, then ASCII marks
#: other than apostrophes, which could start a contraction.
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@[-`{-~]*)")


def word_merges(path: str, suffix: str):
    """A faster encoder of single words for a byte-level BPE that marks word ends with ``suffix``.

    The mark becomes a zero byte. It joins the last letter before any other merge,
    since the vocabulary lists such pairs first. None for other vocabularies.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    letters, ranks = byte_letters(), {}
    for token, rank in vocabulary.items():
        end = bool(suffix) and token.endswith(suffix)
        text = token.removesuffix(suffix) if end else token
        if not letters.keys() >= set(text):
            return None
        ranks[bytes(map(letters.get, text)) + b"\0" * end] = rank
    if not suffix or len(ranks) != len(vocabulary):
        return None
    return tiktoken.Encoding("words", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})


class WordIds(dict):
    """Maps a word to its ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, words: int = 400_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = word_merges(path, self.tokenizer.model.end_of_word_suffix or "")
        self.words = words
        self.letters: dict[str, bytes] = {}
        self.marks = {"": b""}
        samples = ["token", "Straße", "naïve", "éÿøþ", "Unquestionably"]
        self.plain = bool(self.merges) and all(self._letters(w.lower()) == self._encode(w) for w in samples)

    def _encode(self, word: str) -> bytes:
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def _letters(self, word: str) -> bytes:
        return array("I", self.merges.encode_ordinary(f"{word}\0")).tobytes()

    def __missing__(self, word: str) -> bytes:
        found = PLAIN_WORD.fullmatch(word) if self.plain else None
        if not found:
            ids = self._encode(word)
        else:
            letters = found[1].lower()
            ids = self.letters.get(letters)
            if ids is None:
                ids = self.letters[letters] = self._letters(letters)
            if found[2] not in self.marks:
                self.marks[found[2]] = self._encode(found[2])
            ids += self.marks[found[2]]
        self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        if len(self) > self.words:
            self.clear()
        if len(self.letters) > self.words:
            self.letters.clear()
            self.marks = {"": b""}
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=4)
def word_ids(path: str, words: int = 400_000) -> WordIds:
    """One table of up to about ``words`` words per tokenizer file and Python worker."""
    return WordIds(path, words)
