"""Removal of long passages that occur more than once in a corpus.

A byte is removed if it lies in a string of 400 bytes that also starts anywhere
else. A suffix array of all texts would put equal strings side by side. This
one holds only suffixes that matter:

1. Every string of 400 bytes is represented by one suffix, which starts at the
   48 bytes in it whose hash is smallest. Equal strings pick the same place, and
   neighbouring strings mostly share theirs: about one suffix in 180 is left.
   Strings that share a suffix form a run.
2. Runs that are equal as a whole are found by hash and need no sorting. So are
   runs whose leading 48 bytes occur nowhere else.
3. The rest, the ends of repeated passages, are range-partitioned by their
   leading bytes with sampled splitters, so that equal beginnings meet in one
   partition. There their strings are sorted by 64-bit keys and compared with
   their neighbours. Beginnings shared by very many different runs are spread
   string by string instead.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.common import materialize
from tideline.llm.hashing import SEGMENT, Hashes, mix

LEAD = 48
#: Runs with the same beginning that one task may compare.
CROWD = 50_000

RUNS = "k1 long, k2 int, first int, last int, at int, lead long, whole long"
FOUND = "k1 long, k2 int, first int, last int"
STRINGS = "k1 long, k2 int, start int, string long"
KEY = ["k1", "k2"]


def runs(data: np.ndarray, length: int, lead: int) -> tuple[np.ndarray, ...]:
    """(first, last, at, lead, whole) of the runs in a text of up to SEGMENT strings.

    The strings that start from ``first`` to ``last`` share the suffix at ``at``;
    ``lead`` is the hash of its beginning, ``whole`` that of the run.
    """
    hashes = Hashes(data)
    leads = hashes.each(lead)
    low = np.uint64(SEGMENT * 2 - 1)
    least = (leads & ~low) | np.arange(len(leads), dtype="u8")
    width, step = length - lead + 1, 1
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if width > step:
        least = np.minimum(least[: step - width], least[width - step :])
    places = (least & low).astype("i8")
    first = np.flatnonzero(np.diff(places, prepend=-1))
    last = np.append(first[1:], len(places)) - 1
    at = places[first]
    shape = ((at - first) * length + last - first).astype("u8")
    whole = mix(hashes.of(first, last + length) ^ mix(shape))
    return first, last, at, leads[at], whole


def _segments(text: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    data = np.frombuffer(text, "u1")
    for base in range(0, len(data) - length + 1, SEGMENT):
        yield base, data[base : base + SEGMENT + length - 1]


def _runs_of(length: int, lead: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RUNS.split(", ")]
        for batch in batches:
            parts = [[np.empty(0, "i8")] * len(names)]
            for k1, k2, text in zip(*(batch[c] for c in [*KEY, "text"])):
                for base, data in _segments(text.encode(), length):
                    first, last, at, begin, whole = runs(data, length, lead)
                    keys = np.full(len(first), k1), np.full(len(first), k2)
                    hashes = begin.astype("i8"), whole.astype("i8")
                    parts.append([*keys, first + base, last + base, at + base, *hashes])
            yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*parts)))))

    return find


def _strings(batch: pd.DataFrame, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, offset in the row's run, key) of every string in a batch of runs.

    The key covers the string, its beginning's hash and its distance from that.
    """
    sizes = batch["content"].str.len().to_numpy("i8")
    count = sizes - length + 1
    row = np.repeat(np.arange(len(batch)), count)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    keys = [np.empty(0, "u8")]
    for content in batch["content"]:
        keys.append(Hashes(np.frombuffer(content, "u1")).each(length))
    before = (batch["at"] - batch["first"]).to_numpy("i8")[row] - offset
    lead = batch["lead"].to_numpy("i8").astype("u8")[row]
    return row, offset, mix(np.concatenate(keys) + mix(lead + before.astype("u8")))


def _neighbours(length: int):
    def spans(batch: pd.DataFrame) -> pd.DataFrame:
        row, offset, key = _strings(batch, length)
        order = np.argsort(key, kind="stable")
        same = key[order][1:] == key[order][:-1]
        repeated = np.zeros(len(key) + 1, bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        edge = np.diff(np.where(repeated[:-1], row + 1, 0), prepend=0, append=0) != 0
        cuts = np.flatnonzero(edge)
        begin = cuts[repeated[cuts]]
        end = np.append(cuts, len(key))[np.searchsorted(cuts, begin, "right")] - 1
        found = batch.iloc[row[begin]]
        start = found["first"].to_numpy("i8")
        return pd.DataFrame(
            {
                "k1": found["k1"].to_numpy(),
                "k2": found["k2"].to_numpy(),
                "first": start + offset[begin],
                "last": start + offset[end],
            }
        )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            tail = batch["lead"] == batch["lead"].iloc[-1]
            if not tail.all():
                yield spans(pd.concat([*held, batch[~tail]], ignore_index=True))
                held = [batch[tail]]
            elif held and held[-1]["lead"].iloc[0] != batch["lead"].iloc[0]:
                yield spans(pd.concat(held, ignore_index=True))
                held = [batch]
            else:
                held.append(batch)
        if held:
            yield spans(pd.concat(held, ignore_index=True))

    return compare


def _one_by_one(length: int):
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row, offset, key = _strings(batch, length)
            found = batch.iloc[row]
            yield pd.DataFrame(
                {
                    "k1": found["k1"].to_numpy(),
                    "k2": found["k2"].to_numpy(),
                    "start": found["first"].to_numpy() + offset,
                    "string": key.astype("i8"),
                }
            )

    return spread


def _contents(length: int):
    @F.pandas_udf("array<binary>")
    def contents(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for text, rows in zip(texts, found):
            data = text.encode()
            out.append([data[r["first"] : r["last"] + length] for r in rows])
        return pd.Series(out)

    return contents


def _cut(length: int):
    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(texts, found):
            data, kept, end, merged = text.encode(), [], 0, 0
            found_in = [] if spans is None else spans
            for span in sorted((s["first"], s["last"] + length) for s in found_in):
                if span[0] > end or not merged:
                    kept.append(data[end : span[0]])
                    merged += 1
                end = max(end, span[1])
            kept.append(data[end:])
            left = b"".join(kept)
            digest = sha256(left).hexdigest()
            rows.append((len(data), len(data) - len(left), merged, digest, left.decode(errors="ignore")))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])

    return cut


def without_repeats(
    docs: DataFrame,
    length: int = 400,
    carry: Sequence[str] = (),
    lead: int = LEAD,
    crowd: int = CROWD,
) -> DataFrame:
    """(doc_id, carried, n_bytes, n_removed, n_spans, kept_sha256, text) for every row of ``docs``.

    Texts are taken as UTF-8 bytes. Every byte covered by a string of ``length``
    bytes that also starts elsewhere, in the same text or another, is removed;
    ``n_spans`` counts the stretches removed. ``kept_sha256`` is that of the
    other bytes; ``text`` has them as text, without characters that were cut in
    half. ``carried`` is a struct of the columns named in ``carry``. Matches
    never cross texts. A null text is empty. Repeated rows are copies of
    each other, and so lose all their strings of that length.
    """
    text = F.coalesce("text", F.lit(""))
    carried = F.struct(F.col("doc_id"), *carry).alias("carried")
    texts = docs.select("doc_id", text.alias("text"), carried).withColumns(
        {"k1": F.xxhash64("doc_id", "text"), "k2": F.hash("text", "doc_id")}
    )
    long = texts.where(F.octet_length("text") >= length).select(*KEY, "text")
    found = long.mapInPandas(_runs_of(length, lead), RUNS)
    kinds = materialize(
        found.groupBy("lead", "whole").agg(F.count(F.lit(1)).alias("copies")), "runs"
    )
    mixed = kinds.groupBy("lead").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    marked = kinds.join(mixed, "lead", "left").where("copies > 1 or kinds > 1")
    repeated = materialize(
        found.join(marked, ["lead", "whole"]).select(
            *KEY, "first", "last", "at", "lead", "whole", "copies", "kinds"
        ),
        "repeated-runs",
    )
    unclear = (
        repeated.where("kinds > 1")
        .groupBy("lead", "whole")
        .agg(F.min(F.struct(*KEY, "first", "last", "at", "kinds")).alias("r"))
        .select("r.*", "lead")
        .groupBy(*KEY)
        .agg(F.collect_list(F.struct("first", "last", "at", "kinds", "lead")).alias("found"))
    )
    pieces = (
        long.join(unclear.hint("shuffle_hash"), KEY)
        .dropDuplicates(KEY)
        .select(
            *KEY, F.explode(F.arrays_zip("found", _contents(length)("text", "found").alias("content")))
        )
        .select(*KEY, "col.found.*", "col.content")
    )
    pieces = materialize(pieces, "run-contents")
    near = (
        pieces.where(F.col("kinds") <= crowd)
        .repartitionByRange("lead")
        .sortWithinPartitions("lead")
        .mapInPandas(_neighbours(length), FOUND)
    )
    spread = pieces.where(F.col("kinds") > crowd).mapInPandas(_one_by_one(length), STRINGS)
    twice = spread.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    alone = spread.join(twice, "string").select(*KEY, F.col("start").alias("first"), F.col("start").alias("last"))
    spans = (
        repeated.where("copies > 1")
        .select(*KEY, "first", "last")
        .unionByName(near)
        .unionByName(alone)
        .groupBy(*KEY)
        .agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    )
    return (
        texts.join(spans.hint("shuffle_hash"), KEY, "left")
        .select("doc_id", "carried", _cut(length)("text", "spans").alias("cut"))
        .select("doc_id", "carried", "cut.*")
    )
