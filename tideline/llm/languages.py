"""The languages of texts, span by span, learned from labelled documents.

The model counts letter n-grams per language over all labelled texts, in a
table of fixed size. A word's script leaves only the languages that use it;
among these its n-grams give each a score. A Viterbi pass over the words of a
text then finds the most likely labels when every change of language costs a
fixed penalty, so single odd words don't break a span, while a longer passage
in another language gets its own.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.hashing import mix, ranges

#: Characters of text whose words are found together.
CHUNK = 1 << 21
#: N-grams of these lengths are counted, with one space before and behind each word.
LENGTHS = (1, 2, 3, 4)
#: Rows of the n-gram table.
SLOTS = 1 << 17

#: First code points of script ranges: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic and
#: Syriac, Thaana and N'Ko, ten Indic scripts, Thai, Lao, Tibetan, Burmese, Georgian, Hangul,
#: Ethiopic, other, Latin, Greek, other, kana, other, Han, other, Hangul, other, Han.
SCRIPT_STARTS = [
    0x0000, 0x0370, 0x0400, 0x0530, 0x0590, 0x0600, 0x0780,
    0x0900, 0x0980, 0x0A00, 0x0A80, 0x0B00, 0x0B80, 0x0C00, 0x0C80, 0x0D00, 0x0D80,
    0x0E00, 0x0E80, 0x0F00, 0x1000, 0x10A0, 0x1100, 0x1200, 0x1380, 0x1E00, 0x1F00, 0x2000,
    0x3040, 0x3100, 0x3400, 0xA000, 0xAC00, 0xD7B0, 0x20000,
]
SCRIPTS = (
    "latin greek cyrillic armenian hebrew arabic thaana devanagari bengali gurmukhi gujarati oriya tamil telugu"
    " kannada malayalam sinhala thai lao tibetan burmese georgian hangul ethiopic other latin greek other kana"
    " other han other hangul other han"
).split()
SCRIPT_NAMES = sorted(set(SCRIPTS))
SCRIPT_OF_RANGE = np.array([SCRIPT_NAMES.index(s) for s in SCRIPTS])


def scripts(points: np.ndarray) -> np.ndarray:
    """The number of the script that each code point belongs to."""
    return SCRIPT_OF_RANGE[np.searchsorted(SCRIPT_STARTS, points, "right") - 1]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Per code point: 2 for a letter, 1 for a mark on a letter, else 0; no letter lies further on."""
    kinds = (unicodedata.category(chr(i))[0] for i in range(0x40000))
    return np.fromiter(({"L": 2, "M": 1}.get(k, 0) for k in kinds), "u1", 0x40000)


@dataclass
class Words:
    """The different words of some texts, and where they occur.

    A word is a run of letters and their marks, in lower case. ``points`` has the
    code points of the different words, each with a space before it and one at
    the end; ``of_text`` has the number of each text's words.
    """

    points: np.ndarray
    lengths: np.ndarray
    numbers: np.ndarray
    of_text: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Words:
        lower = [t.lower() for t in texts]
        points = np.frombuffer("\n".join([*lower, ""]).encode("utf-32-le"), "<u4")
        kind = _letters()[np.minimum(points, 0x3FFFF)]
        edges = np.flatnonzero(np.diff(kind > 0, prepend=False, append=False))
        starts, stops = edges[::2], edges[1::2]
        if len(starts):
            lettered = np.maximum.reduceat(kind, starts) == 2
            starts, stops = starts[lettered], stops[lettered]
        lengths = stops - starts
        ends = np.cumsum([len(t) + 1 for t in lower])
        of_text = np.diff(np.searchsorted(starts, ends), prepend=0)
        if not len(starts):
            return cls(np.array([0x20], "u8"), lengths, lengths, of_text)
        at = ranges(starts, lengths)
        place = (at - np.repeat(starts, lengths)).astype("u8")
        values = mix(points[at] + place * np.uint64(0x9E3779B97F4A7C15))
        codes = np.add.reduceat(values, np.cumsum(lengths) - lengths)
        _, first, numbers = np.unique(codes, return_index=True, return_inverse=True)
        own = lengths[first]
        spelled = np.full(own.sum() + len(own) + 1, 0x20, "u8")
        spelled[ranges(np.cumsum(own + 1) - own, own)] = points[ranges(starts[first], own)]
        return cls(spelled, own, numbers, of_text)

    def grams(self) -> tuple[np.ndarray, np.ndarray]:
        """The table row of every n-gram of the different words, and the word's number."""
        space = self.points == 0x20
        word = np.cumsum(space) - 1
        spaces = np.append(0, np.cumsum(space))
        slots, owners, code = [], [], np.zeros(len(self.points), "u8")
        for n in LENGTHS:
            last = len(self.points) - n + 1
            code = code[:last] * np.uint64(0x9E3779B97F4A7C15) + self.points[n - 1 :] + np.uint64(n)
            # Only the first and the last place may be spaces, and not the only ones.
            first = min(1, n - 1)
            inner = spaces[max(n - 1, 1) :][:last] - spaces[first:][:last]
            own = np.flatnonzero((inner == 0) & (word[:last] < len(self.lengths)))
            slots.append((mix(code[own]) >> np.uint64(65 - SLOTS.bit_length())).astype("i8"))
            owners.append(word[own])
        return np.concatenate(slots), np.concatenate(owners)

    def scripts(self) -> np.ndarray:
        """The script of each different word's first letter."""
        return scripts(self.points[np.cumsum(self.lengths + 1) - self.lengths])


def chunks(texts: list[str]) -> Iterator[list[str]]:
    """The texts in a row, about CHUNK characters at a time; a longer text comes alone."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > CHUNK:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, slot, n) per task; slots from SLOTS on count the letters of each script."""
    sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(SLOTS + len(SCRIPT_NAMES), "i8"))
    for batch in batches:
        texts: dict[str, list[str]] = defaultdict(list)
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
            texts[lang].append(text)
        for lang, own in texts.items():
            for words in map(Words.of, chunks(own)):
                times = np.bincount(words.numbers, minlength=len(words.lengths))
                slot, word = words.grams()
                sums[lang][:SLOTS] += np.bincount(slot, times[word], SLOTS).astype("i8")
                letters = np.bincount(words.scripts(), times * words.lengths, len(SCRIPT_NAMES))
                sums[lang][SLOTS:] += letters.astype("i8")
    for lang, counts in sums.items():
        slot = np.flatnonzero(counts)
        values = [pa.array([lang] * len(slot), pa.string()), pa.array(slot), pa.array(counts[slot])]
        yield pa.RecordBatch.from_arrays(values, names=["lang", "slot", "n"])


@dataclass
class LanguageModel:
    """Scores per n-gram and language, and which languages use which script."""

    langs: list[str]
    scores: np.ndarray
    uses: np.ndarray
    start: np.ndarray

    @classmethod
    def learn(cls, labelled: DataFrame, least_share: float = 0.001) -> LanguageModel:
        """Learn from all rows with a ``text`` and a ``lang``.

        A language uses a script if at least ``least_share`` of its letters are
        of it. The driver gets one number per language and table row.
        """
        rows = labelled.where("text is not null and lang is not null").select("text", "lang")
        counts = rows.mapInArrow(_counted, "lang string, slot long, n long")
        found = counts.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
        langs = sorted(found["lang"].unique().to_pylist())
        table = np.zeros((SLOTS + len(SCRIPT_NAMES), len(langs)))
        column = pc.index_in(found["lang"], pa.array(langs, pa.string())).to_numpy()
        table[found["slot"].to_numpy(), column] = found["n"].to_numpy()
        seen, letters = table[:SLOTS] + 0.5, table[SLOTS:]
        share = letters / np.maximum(letters.sum(0), 1)
        # Each letter is part of an n-gram of every length, so the scores are shared out among these.
        scores = np.log(seen / seen.sum(0)) / len(LENGTHS)
        start = np.log(np.maximum(letters.sum(0), 1) / max(letters.sum(), 1))
        return cls(langs, scores.astype("f4"), share >= least_share, start)

    def of_words(self, words: Words) -> np.ndarray:
        """Each different word's score per language; the best is 0."""
        slot, word = words.grams()
        order = np.argsort(word, kind="stable")
        first = np.searchsorted(word[order], np.arange(len(words.lengths)))
        score = np.add.reduceat(self.scores[slot[order]], first).astype("f8")
        uses = self.uses[words.scripts()]
        # A script that no language uses says nothing.
        score = np.where(uses, score, np.where(uses.any(1, keepdims=True), -1e3, 0.0))
        return score - score.max(1, keepdims=True)


def best_labels(scores: np.ndarray, words: np.ndarray, sizes: np.ndarray, start: np.ndarray, penalty: float) -> np.ndarray:
    """The most likely label of each word, for many texts at once.

    ``words`` numbers the rows of ``scores`` for all texts in a row, of which
    each has ``sizes`` words. Step by step, the texts that still have a word
    advance together.
    """
    order = np.argsort(-sizes, kind="stable")
    firsts = (np.cumsum(sizes) - sizes)[order]
    active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
    value = np.tile(start, (len(sizes), 1))
    stays = np.empty((len(words), len(start)), bool)
    best = np.empty(len(words), "i8")
    for step, n in enumerate(active.tolist()):
        at, now = firsts[:n] + step, value[:n]
        top = now.argmax(1)
        moved = now[np.arange(n), top][:, None] - penalty
        best[at] = top
        stays[at] = now >= moved
        value[:n] = np.maximum(now, moved) + scores[words[at]]
    labels = np.empty(len(words), "i8")
    label = value.argmax(1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = firsts[:n] + step
        labels[at] = label[:n]
        label[:n] = np.where(stays[at, label[:n]], label[:n], best[at])
    return labels


SPANS = pa.list_(pa.struct([("first", pa.int64()), ("words", pa.int64()), ("lang", pa.string())]))


def _labelled(model: LanguageModel, penalty: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_langs, names = len(model.langs), pa.array([*model.langs, "und"], pa.string())
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()] if n_langs else []
            found = list(map(Words.of, chunks(texts)))
            sizes = np.concatenate([w.of_text for w in found]) if found else np.zeros(len(batch), "i8")
            label, score = np.full(len(sizes), n_langs), np.zeros(len(sizes))
            cuts, labels, ends = np.empty(0, "i8"), np.empty(0, "i8"), np.cumsum(sizes)
            found = [w for w in found if len(w.lengths)]
            if found:
                before = np.cumsum([0] + [len(w.lengths) for w in found])
                words = np.concatenate([w.numbers + n for w, n in zip(found, before)])
                scores = np.concatenate([model.of_words(w) for w in found])
                length = np.concatenate([w.lengths for w in found])
                labels = best_labels(scores, words, sizes, model.start, penalty)
                text = np.repeat(np.arange(len(sizes)), sizes)
                letters = np.bincount(text * n_langs + labels, length[words], len(sizes) * n_langs)
                letters = letters.reshape(len(sizes), n_langs)
                label = np.where(sizes > 0, letters.argmax(1), n_langs)
                score = letters.max(1) / np.maximum(letters.sum(1), 1)
                cuts = np.flatnonzero((np.diff(labels, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
            begins = ends - sizes
            offsets = np.searchsorted(cuts, np.append(begins, len(labels))).astype("i4")
            owner = np.repeat(np.arange(len(sizes)), np.diff(offsets))
            spans = pa.StructArray.from_arrays(
                [
                    pa.array(cuts - begins[owner]),
                    pa.array(np.diff(np.append(cuts, len(labels)))),
                    names.take(pa.array(labels[cuts])),
                ],
                names=["first", "words", "lang"],
            )
            values = [names.take(pa.array(label)), pa.array(score), pa.ListArray.from_arrays(pa.array(offsets), spans)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *values], names=["doc_id", "lang_pred", "score", "spans"]
            )

    return run


def label_languages(docs: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """(doc_id, lang_pred, score, spans) for every row of ``docs``; only ``text`` is looked at.

    ``spans`` has each run of words in one language: the number of its first
    word, its words and the language. ``lang_pred`` is the language with most
    letters and ``score`` its share of them. A text that is null or has no
    letter is ``und`` with score 0 and no spans, and so is every text if the
    model saw no labelled one. ``penalty`` is what a change of language costs,
    as a logarithm. Repeated rows are labelled one by one; an empty table gives
    an empty result.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _labelled(model, penalty),
        "doc_id long, lang_pred string, score double,"
        " spans array<struct<first: long, words: long, lang: string>>",
    )
