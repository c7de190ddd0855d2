"""Packing documents into training sequences of fixed length, with little padding.

A document's tokens end with a separator id. Documents longer than a sequence
are cut into full pieces and a rest; all others stay whole.

The plan needs only how many pieces there are of each length, at most one
number per possible length, so the driver computes it for a corpus of any size:

* Pieces longer than a third of a sequence share it with at most one other such
  piece. They are matched greedily: the longest with the longest that fits.
* Shorter pieces go, longest first, into the sequence with the smallest gap
  that holds them. If none does, new sequences are filled with them.

Equal sequences are planned as one run. Each piece then finds its place from
its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.common import materialize, ranked
from tideline.llm.tokens import word_ids

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass
class Run:
    """Places for pieces of one length: ``each`` side by side in ``count`` successive sequences."""

    length: int
    rank: int
    sequence: int
    count: int
    each: int
    offset: int


class _Plan:
    def __init__(self, capacity: int):
        self.capacity = capacity
        self.runs: list[Run] = []
        self.used: dict[int, int] = defaultdict(int)
        self.sequences = 0
        self.gaps: list[int] = []
        self.open: dict[int, list[tuple[int, int]]] = {}

    def new(self, count: int) -> tuple[int, int]:
        self.sequences += count
        return self.sequences - count, count

    def put(self, length: int, block: tuple[int, int], each: int, gap: int) -> None:
        """Place ``each`` pieces into every sequence of the block, which has ``gap`` tokens left."""
        first, count = block
        self.runs.append(Run(length, self.used[length], first, count, each, self.capacity - gap))
        self.used[length] += count * each

    def leave(self, gap: int, block: tuple[int, int]) -> None:
        if gap and block[1]:
            if gap not in self.open:
                self.open[gap] = []
                insort(self.gaps, gap)
            self.open[gap].append(block)

    def take(self, least: int) -> tuple[int, tuple[int, int]] | None:
        """The open block with the smallest gap of at least ``least``."""
        at = bisect_left(self.gaps, least)
        if at == len(self.gaps):
            return None
        gap = self.gaps[at]
        block = self.open[gap].pop()
        if not self.open[gap]:
            del self.open[gap], self.gaps[at]
        return gap, block


def plan(counts: dict[int, int], capacity: int) -> list[Run]:
    """Runs that place every piece; ``counts`` has the number of pieces of each length."""
    out, left = _Plan(capacity), {n: c for n, c in counts.items() if n and c}
    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        long = large[-1]
        fit = bisect_right(large, capacity - long)
        if fit and large[fit - 1] == long and left[long] == 1:
            fit -= 1
        mate = large[fit - 1] if fit else 0
        each = 2 if mate == long else 1
        count = min(left[long] // each, left.get(mate, left[long]))
        block = out.new(count)
        out.put(long, block, each, capacity)
        gap = capacity - each * long
        left[long] -= each * count
        if mate and mate != long:
            out.put(mate, block, 1, gap)
            gap -= mate
            left[mate] -= count
            if not left[mate]:
                large.remove(mate)
        if not left[long]:
            large.remove(long)
        out.leave(gap, block)
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        rest = left[length]
        while rest:
            new = -(-rest // (capacity // length))
            gap, (first, count) = out.take(length) or (capacity, out.new(new))
            each = min(gap // length, rest)
            full = min(count, rest // each)
            out.put(length, (first, full), each, gap)
            out.leave(gap - each * length, (first, full))
            out.leave(gap, (first + full, count - full))
            rest -= full * each
    return out.runs


def _pieces_of(path: str, separator: int, capacity: int, words: int):
    end = separator.to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = word_ids(path, words)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                data = ids.of(text) + end
                for no, at in enumerate(range(0, len(data), 4 * capacity)):
                    piece = data[at : at + 4 * capacity]
                    rows.append((doc, no, at // 4, len(piece) // 4, zlib.crc32(piece)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return cut


def _places(runs: list[Run]):
    table = sorted((r.length, r.rank, r.sequence, r.each, r.offset) for r in runs)
    length, rank, sequence, each, offset = np.array(table, "i8").reshape(-1, 5).T
    code = length << 48 | rank

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        n, r = lengths.to_numpy("i8"), ranks.to_numpy("i8")
        run = np.searchsorted(code, n << 48 | r, "right") - 1
        step = r - rank[run]
        return pd.DataFrame(
            {
                "sequence_id": sequence[run] + step // each[run],
                "offset": offset[run] + step % each[run] * n,
            }
        )

    return place


def pack(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    separator: int = 0,
    words: int = 400_000,
) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) per piece of every document.

    ``docs`` has ``doc_id`` and ``text``; ``tokenizer`` is the path of a
    tokenizer file. ``start`` counts the document's ids before the piece and
    ``offset`` the sequence's. A worker remembers the ids of up to about
    ``words`` words, some 350 bytes each; fewer cost time only. A null or empty text gives a piece that holds
    only the separator. Repeated rows are packed one by one, rows without a
    ``doc_id`` too; an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    pieces = materialize(
        texts.mapInPandas(_pieces_of(tokenizer, separator, capacity, words), PIECES).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "pieces",
    )
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if not counts:
        return pieces.drop("row").withColumns(
            {"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}
        )
    runs = plan({n: c for n, c in counts.items() if n < capacity}, capacity)
    whole = pieces.where(F.col("length") == capacity).select(
        *pieces.columns[:-1],
        (-1 - F.col("row")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    if not runs:
        return whole
    ranges = isqrt(max(r.rank + r.count * r.each for r in runs)) + 1
    shared = pieces.where(F.col("length") < capacity).withColumn(
        "range", F.pmod(F.xxhash64("row"), F.lit(ranges))
    )
    placed = ranked(shared, ["length"], "range", ["row"]).withColumn(
        "place", _places(runs)("length", "rank")
    )
    return placed.select(*pieces.columns[:-1], "place.*").unionByName(whole)
