"""Phrases of two or three words that occur together more often than their parts suggest.

Frequent phrases are mined after Toivonen ("Sampling Large Databases for
Association Rules", 1996). A sample of the documents proposes frequent words and
phrases, at a lowered threshold. A pass over all documents then counts these and
their negative border exactly: every phrase whose parts were all proposed. If a
word or phrase of the border turns out to be frequent, so may be longer phrases
with it, which were not counted; another pass counts just those. This ends when
no pass finds a new frequent part. The result is exact; the sample only decides
how much the first pass settles.

Words and phrases are counted as 64-bit codes. The set of known codes is a bit
table of fixed size. Where two codes share a bit, a phrase too many is counted,
which its count then rules out. Phrases are also scored by their codes; only
those that may be among the best are spelled.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.common import materialize
from tideline.llm.hashing import mix, ranges

#: Bytes of text handled at once, and counts held by a task before it passes them on.
CHUNK, HELD = 1 << 20, 1 << 20
#: The table of known codes has two to this power bits.
BITS = 26
#: Phrases are looked up in one of this many parts of the texts first, then in the others.
PARTS = 8
#: Parts of a language whose best phrases are found side by side.
SLICES = 64
#: Characters that end a piece, and those that only part words.
PIECE_ENDS, GAPS = b".,;:!?\n\v\f\r", b" \t"

#: A phrase's code, both sides of its first cut and of its second, if any, and its language.
CUTS = ["code", "left_1", "right_1", "left_2", "right_2", "lang_code"]

_KIND = np.zeros(256, "u1")
_KIND[list(GAPS)] = 1
_KIND[list(PIECE_ENDS)] = 2
_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Phrases:
    """The words of some texts of one language, in order, with the codes of all phrases.

    ``near[i]`` says whether word i + 1 stands in the same piece as word i.
    ``codes`` has the codes of words, of pairs and of triples by first word;
    those that cross a piece's end mean nothing.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    near: np.ndarray
    codes: tuple[np.ndarray, np.ndarray, np.ndarray]

    @classmethod
    def of(cls, texts: list[bytes], language: int) -> Phrases:
        data = np.frombuffer(b"\n".join([*texts, b""]), "u1")
        data = data + 32 * ((data >= 65) & (data <= 90)).astype("u1")
        kind = _KIND[data]
        edges = np.flatnonzero(np.diff(kind == 0, prepend=False, append=False))
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        if not len(starts):
            none = np.empty(0, "u8")
            return cls(data, starts, lengths, none.astype(bool), (none, none, none))
        piece = np.cumsum(kind == 2, dtype="i8")[starts]
        at = ranges(starts, lengths)
        place = (at - np.repeat(starts, lengths)).astype("u8")
        spelled = np.add.reduceat(mix(data[at] + place * _ODD), np.cumsum(lengths) - lengths)
        words = mix(spelled + np.uint64(language))
        pairs = mix(words[:-1] * _ODD + words[1:])
        triples = mix(pairs[:-1] * _ODD + words[2:] + np.uint64(1))
        return cls(data, starts, lengths, np.diff(piece) == 0, (words, pairs, triples))

    def text(self, first: int, size: int) -> str:
        spans = zip(self.starts[first : first + size], self.lengths[first : first + size])
        return b" ".join(self.data[i : i + n].tobytes() for i, n in spans).decode()


def language_code(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Phrases]]:
    """The phrases of all texts by language, about CHUNK bytes at a time."""
    waiting: dict[str, list[bytes]] = defaultdict(list)
    size: dict[str, int] = defaultdict(int)

    def take(lang: str) -> tuple[str, Phrases]:
        size.pop(lang)
        return lang, Phrases.of(waiting.pop(lang), language_code(lang))

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
            if size[lang] and size[lang] + len(text) > CHUNK:
                yield take(lang)
            waiting[lang].append(text)
            size[lang] += len(text)
    for lang in list(size):
        yield take(lang)


def known(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    bit = codes >> np.uint64(64 - BITS)
    return (table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def _wanted(found: Phrases, table: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs and triples have only known parts; without a table, all of them."""
    words, pairs, _ = found.codes
    near = found.near
    if table is None:
        return near, near[:-1] & near[1:]
    word, pair = known(table, words), known(table, pairs) & near
    return near & word[:-1] & word[1:], pair[:-1] & pair[1:]


def _counter(table: np.ndarray | None, before: np.ndarray | None, first: bool) -> Callable:
    """Counts phrases whose parts are all in ``table`` and were not all in ``before``.

    The first pass also counts every word (size 1) and each language's words (size 0).
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[tuple[np.ndarray, np.ndarray]]] = [[], [], [], []]

        def out() -> Iterator[pa.RecordBatch]:
            for size, parts in enumerate(held):
                if parts:
                    codes, at = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
                    times = np.concatenate([n for _, n in parts])
                    sums = np.bincount(at, times).astype("i8")
                    values = [codes.view("i8"), np.full(len(codes), size, "i4"), sums]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, values)), names=["code", "size", "n"])
                parts.clear()

        for lang, found in _phrases(batches):
            words, pairs, triples = found.codes
            pair, triple = _wanted(found, table)
            if before is not None:
                old_pair, old_triple = _wanted(found, before)
                pair, triple = pair & ~old_pair, triple & ~old_triple
            sets = [None, None, pairs[pair], triples[triple]]
            if first:
                total = np.array([language_code(lang)], "u8"), np.array([len(words)])
                held[0].append(total)
                sets[1] = words
            for parts, codes in zip(held, sets):
                if codes is not None and len(codes):
                    parts.append(np.unique(codes, return_counts=True))
            if sum(len(c) for parts in held for c, _ in parts) > HELD:
                yield from out()
        yield from out()

    return count


def _table(codes: DataFrame) -> np.ndarray:
    """The bit table of a column of codes. Tasks build it; the driver gets at most 8 MB."""
    bit = F.shiftrightunsigned("code", 64 - BITS)
    word = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(code, {64 - BITS}) & 63 as int))")
    rows = codes.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(word).alias("bits")).toArrow()
    table = np.zeros(1 << (BITS - 6), "i8")
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return table.view("u8")


def _places(found: Phrases, table: np.ndarray, sent: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(size, first words) of the phrases in ``table``, each once unless ``sent`` has lost it."""
    near = found.near
    for size, inside in ((2, near), (3, near[:-1] & near[1:])):
        codes = found.codes[size - 1]
        new, first = np.unique(codes[at := np.flatnonzero(inside & known(table, codes))], return_index=True)
        slot = (new & np.uint64(len(sent) - 1)).astype("i8")
        fresh = sent[slot] != new
        sent[slot[fresh]] = new[fresh]
        yield size, at[first[fresh]]


def _cutter(table: np.ndarray) -> Callable:
    """The codes of both sides of each cut of the phrases whose codes are in ``table``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = np.zeros(HELD, "u8")
        for lang, found in _phrases(batches):
            words, pairs, triples = (c.view("i8") for c in found.codes)
            own = np.array([language_code(lang)], "u8").view("i8")
            for size, i in _places(found, table, sent):
                if size == 2:
                    values = [pairs[i], words[i], words[i + 1], None, None]
                else:
                    values = [triples[i], words[i], pairs[i + 1], pairs[i], words[i + 2]]
                values = [pa.nulls(len(i), pa.int64()) if v is None else pa.array(v) for v in values]
                values.append(pa.array(np.repeat(own, len(i))))
                yield pa.RecordBatch.from_arrays(values, names=CUTS)

    return cut


def _speller(table: np.ndarray) -> Callable:
    """Text and language of the phrases whose codes are in ``table``, once or so per task."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = np.zeros(HELD, "u8")
        for lang, found in _phrases(batches):
            for size, at in _places(found, table, sent):
                texts = pa.array([found.text(i, size) for i in at.tolist()], pa.string())
                codes = pa.array(found.codes[size - 1][at].view("i8"))
                langs = pa.array([lang] * len(at), pa.string())
                yield pa.RecordBatch.from_arrays([codes, langs, texts], names=["code", "lang", "phrase"])

    return spell


def phrase_cuts(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """The language and the sides of each cut, as codes, of all ``phrases``.

    Most frequent phrases occur in a small part of the texts already. Only those
    that don't are looked up in the others, where many tasks would find the same.
    """

    def look(rows: DataFrame, wanted: DataFrame) -> DataFrame:
        found = rows.mapInArrow(_cutter(_table(wanted)), ", ".join(f"{c} long" for c in CUTS))
        return found.groupBy("code").agg(*[F.min(c).alias(c) for c in CUTS[1:]])

    early = F.pmod(F.xxhash64("lang", "text"), F.lit(PARTS)) == 0
    first = materialize(look(texts.where(early), phrases), "early-phrases")
    rest = phrases.join(first, "code", "left_anti")
    # A phrase of the first part may share a bit with one of the rest.
    return first.unionByName(look(texts.where(~early), rest).join(rest.select("code"), "code"))


def frequent_phrases(
    texts: DataFrame, least: int, sample: int, passes: list[int] | None = None
) -> DataFrame:
    """(code, size, n) of all words and phrases that occur ``least`` times and more, with exact counts.

    Size 0 stands for all words of a language, however few.

    ``texts`` has ``lang`` and ``text`` without nulls. ``passes``, if given, gets
    the number of new frequent parts that each pass over all texts found.
    """
    schema = "code long, size int, n long"

    def count(rows: DataFrame, *tables) -> DataFrame:
        return rows.mapInArrow(_counter(*tables), schema).groupBy("code", "size").agg(F.sum("n").alias("n"))

    share = min(1.0, sample / max(1, texts.count()))
    chosen = texts.where(F.pmod(F.xxhash64("lang", "text"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20))))
    lowered = max(2, int(least * share / 2))
    table = _table(count(chosen, None, None, True).where(F.col("n") >= lowered))
    before, counts = None, None
    while True:
        found = count(texts, table, before, before is None)
        new = materialize(found.where((F.col("n") >= least) | (F.col("size") == 0)), "phrase-counts")
        counts = new if counts is None else counts.unionByName(new)
        after = table | _table(new.where(F.col("size").isin(1, 2)))
        if passes is not None:
            passes.append(int(np.bitwise_count(after ^ table).sum()))
        if (after == table).all():
            return counts
        before, table = table, after


def mine_collocations(
    docs: DataFrame,
    least: int = 10,
    top: int = 2000,
    inside: int = 50,
    sample: int = 10_000,
    passes: list[int] | None = None,
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language in ``docs``.

    Texts are lower-cased (A to Z) and cut into pieces at ``.,;:!?`` and line
    ends, pieces into words at spaces and tabs. ``a`` counts a phrase within
    pieces, ``l`` and ``r`` its parts at its weakest cut, ``n`` all words of the
    language. The score is a million times a * a / (l * r), rounded down. Phrases
    with fewer than ``least`` occurrences are left out, and so are those of which
    ``inside`` percent and more lie in one longer phrase.

    ``docs`` has ``text`` and ``lang``. A null text is empty and a null language
    ``und``. Repeated rows count each time. An empty table gives an empty result.
    ``sample`` is the expected number of documents that propose phrases; it
    changes only the work, not the result.
    """
    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = frequent_phrases(texts, least, sample, passes)
    frequent = counts.where("size > 0").select("code", "size", "n")
    cuts = phrase_cuts(texts, frequent.where("size > 1"))
    phrases = materialize(frequent.join(cuts, "code").withColumnRenamed("n", "a"), "phrases")

    def of(side: str) -> DataFrame:
        return frequent.select(F.col("code").alias(side), F.col("n").alias(side[0]))

    sides = [F.struct(F.col(f"left_{k}").alias("left"), F.col(f"right_{k}").alias("right")) for k in (1, 2)]
    cut = (
        phrases.select("code", "a", F.posexplode(F.array(*sides)).alias("k", "cut"))
        .select("code", "a", "k", "cut.*")
        .where("left is not null")
    )
    score = F.expr(
        "1000000 * cast(a as decimal(16, 0)) * cast(a as decimal(16, 0))"
        " div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"
    )
    weakest = (
        cut.join(of("left"), "left")
        .join(of("right"), "right")
        .groupBy("code")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("weakest"))
    )
    longer = (
        phrases.where("size = 3")
        .select("a", F.explode(F.array("right_1", "left_2")).alias("code"))
        .groupBy("code")
        .agg(F.max("a").alias("longer"))
    )
    totals = counts.where("size = 0").select(F.col("code").alias("lang_code"), F.col("n"))
    kept = (
        phrases.join(longer, "code", "left")
        .where(F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("a")))
        .join(weakest, "code")
    )
    order = [F.col("score").desc(), F.col("a").desc()]
    best = kept.select("code", "lang_code", "a", "weakest.*")
    for part in ([F.pmod("code", F.lit(SLICES))], []):
        over = Window.partitionBy("lang_code", *part).orderBy(*order)
        best = best.withColumn("rank", F.rank().over(over)).where(F.col("rank") <= top).drop("rank")
    best = materialize(best, "best-phrases")
    spelled = texts.mapInArrow(_speller(_table(best)), "code long, lang string, phrase string")
    spelled = spelled.groupBy("code").agg(F.min("lang").alias("lang"), F.min("phrase").alias("phrase"))
    over = Window.partitionBy("lang", "lang_code").orderBy(*order, "phrase")
    return (
        best.join(spelled, "code")
        .withColumn("rank", F.row_number().over(over))
        .where(F.col("rank") <= top)
        .join(totals, "lang_code")
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
    )
