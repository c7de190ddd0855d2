"""Near-duplicate passages inside longer documents, found by compact windows.

Two passages that nearly repeat each other have a run of words in common: of 50
words at a similarity of 0.8, at least 25 in a row are the same. Under a hash
function, every such run has one place with the least hash of the words from
there on. All runs around the same place form a compact window: they start
somewhere from its left end and stop somewhere up to its right end. The windows
of a document are the nodes of the Cartesian tree over its hashes, cut where
ranges get shorter than a run; there are about two per run length instead of one
per run. Equal runs have the same least hash, which is their signature.

Places with equal signatures are brought together, and the text around each is
compared with that around the others. Places with equal surroundings are one from
then on. Where few documents are left, all are linked without that comparison. Otherwise a passage that is the same word by word links its documents
to the first that has it, and passages with edits are linked pair by pair. A
signature that many documents share is dealt into blocks, and each pair of blocks
is a task of its own. Linked documents are then compared word by word.

Where only the classes of connected documents are wanted, places that links connect
already are not compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.common import materialize
from tideline.llm.hashing import mix
from tideline.llm.jaccard import WIDTH, forest, shingles
from tideline.operators.graph import connected_components

#: Shingles of several documents that are handled at once.
CHUNK = 1 << 18
#: Documents that one task compares with the same hub.
CROWD = 1000
#: Places with one signature that a block may hold.
BLOCK = 1024
#: Documents with a common signature are linked at once if they have up to half as many pairs per place.
FEW = 16
#: Pairs of places that are compared at once.
PAIRS = 1 << 13
#: Bits of the map that tells quickly how much two places have in common.
BITS = 1 << 10
#: Base of the hash of a place's surroundings, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Low bits of a hash that hold its position.
PLACE = np.uint64((1 << 26) - 1)

WINDOWS = "doc_id long, signature long, place int, print long"
PLACES = "doc_id long, signature long, parts int, around binary"
LINKS = "doc_id long, other_id long"
PASSAGES = (
    "doc_id long, other_id long, first_word int, n_words int, "
    "other_first_word int, other_n_words int, similarity double"
)


def compact_windows(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place of the least hash, left, right) of all windows of at least ``least`` hashes.

    ``starts`` and ``ends`` bound the documents in ``hashes``. The Cartesian
    trees of all documents are built together, one level at a time: the minimum
    of each range comes from a table of minima over powers of two.
    """
    longest = int((ends - starts).max(initial=1))
    table = np.empty((longest.bit_length(), len(hashes)), "u8")
    table[0] = (hashes & ~PLACE) | np.arange(len(hashes), dtype="u8")
    for x in range(1, len(table)):
        step = 1 << x - 1
        np.minimum(table[x - 1, :-step], table[x - 1, step:], out=table[x, :-step])
    powers = np.frexp(np.arange(longest + 1, dtype="f8"))[1] - 1
    found = []
    while True:
        keep = ends - starts >= least
        starts, ends = starts[keep], ends[keep]
        if not len(starts):
            break
        level = powers[ends - starts]
        low = np.minimum(table[level, starts], table[level, ends - (1 << level)])
        place = (low & PLACE).astype("i8")
        found.append((place, starts, ends - 1))
        starts, ends = np.concatenate([starts, place + 1]), np.concatenate([place, ends])
    if not found:
        return (np.empty(0, "i8"),) * 3
    return tuple(np.concatenate(x) for x in zip(*found))


def ends_of_rows(place: np.ndarray, signature: np.ndarray, doc: np.ndarray, most: int) -> np.ndarray:
    """Which places to keep where a text repeats its own words: the first two and the last two of a row.

    In a row, places with one signature follow each other at equal distances of up to
    ``most``, so their windows overlap and the text is periodic from end to end. Two texts
    that agree around a place inside a row also agree around its first place or its last.
    """
    order = np.lexsort((place, signature, doc))
    place, signature, doc = place[order], signature[order], doc[order]
    gap = np.diff(place)
    row = (np.diff(signature.astype("i8")) == 0) & (np.diff(doc) == 0) & (gap <= most)
    steady = row[1:] & row[:-1] & (gap[1:] == gap[:-1])
    inside = np.zeros(len(place), bool)
    inside[2:-2] = steady[:-2] & steady[1:-1] & steady[2:]
    return np.sort(order[~inside])


def joined_windows(
    a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """The places of both least hashes wherever windows of two functions overlap.

    Each side has where the passages of its windows begin, in order, and the
    place of their least hash. A window's passages begin anywhere up to the next
    window's first, so each overlap begins where a window of either side does.
    """
    begins = np.union1d(a[0], b[0])
    return tuple(place[np.searchsorted(first, begins, "right") - 1] for first, place in (a, b))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, "u8")
    powers[:1] = 1
    return np.cumprod(powers, dtype="u8")


def prints(
    values: np.ndarray, place: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: int
) -> np.ndarray:
    """A hash of the shingles less than ``least`` away from each place, and of where they lie.

    ``starts`` and ``ends`` bound the document of each place.
    """
    sums = np.zeros(len(values) + 1, "u8")
    np.cumsum(values * _powers(BASE, len(values)), out=sums[1:])
    around = sums[np.minimum(place + least, ends)] - sums[np.maximum(place - least + 1, starts)]
    return (around * _powers(INVERSE, len(values))[place]).astype("i8")


def common_run(least: int, threshold: float) -> int:
    """Shingles in a row that two passages of at least ``least`` shingles have in common.

    Of their shingles, at least ``shared`` are in both. Each edit between two runs
    takes a word's shingles from one side and those over the gap from the other.
    """
    shared = 2 * threshold / (1 + threshold) * least
    a_edit = (2 * WIDTH - 1) * threshold / max(1 - threshold, 1e-9)
    return min(ceil(max(shared, n * a_edit) / (n + 1)) for n in range(least))


def _windows_of(least: int, threshold: float):
    run = common_run(least, threshold)
    # Shingles that lie side by side are hashed together, over about half a run.
    step = WIDTH - 1
    span = run // (2 * WIDTH) * step

    def windows(docs: list[int], sets: list[np.ndarray]) -> pd.DataFrame:
        sizes = np.array([len(s) for s in sets])
        ends = np.cumsum(sizes)
        starts = ends - sizes
        values = np.concatenate(sets)
        wide = values[: len(values) - span].copy()
        for by in range(step, span + 1, step):
            wide = mix(wide * np.uint64(BASE) + values[by : by + len(wide)])
        place, _, _ = compact_windows(mix(wide), starts, ends - span, run - span)
        own = np.searchsorted(ends, place, "right")
        kept = ends_of_rows(place, wide[place], own, span)
        place, own = place[kept], own[kept]
        return pd.DataFrame(
            {
                "doc_id": np.array(docs, "i8")[own],
                "signature": wide[place].astype("i8"),
                "place": place - starts[own],
                "print": prints(values, place, starts[own], ends[own], least),
            }
        )

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            docs, sets, held = [], [], 0
            for doc, text in zip(batch["doc_id"], batch["text"]):
                values = shingles(text)
                if len(values) >= least:
                    docs.append(doc)
                    sets.append(values)
                    held += len(values)
                if held > CHUNK:
                    yield windows(docs, sets)
                    docs, sets, held = [], [], 0
            if sets:
                yield windows(docs, sets)

    return find


def _surroundings(least: int):
    """The shingles around each wanted place, as 32 bits each; 0 is beyond the text."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in PLACES.split(", ")]
        for batch in batches:
            rows = []
            for doc, text, *wanted in zip(
                *(batch[c] for c in ["doc_id", "text", "signature", "place", "print", "parts"])
            ):
                signature, place, expected, parts = map(np.asarray, wanted)
                values = shingles(text)
                inside = place < len(values)
                signature, place, expected, parts = (
                    x[inside] for x in (signature, place, expected, parts)
                )
                # A repeated doc_id may bring another text, in which the place is something else.
                own = prints(values, place, 0, len(values), least) == expected
                short = np.maximum(values >> np.uint64(32), np.uint64(1)).astype("<u4")
                padded = np.pad(short, least - 1)
                around = np.lib.stride_tricks.sliding_window_view(padded, 2 * least - 1)
                for at in np.flatnonzero(own):
                    rows.append((doc, signature[at], parts[at], around[place[at]].tobytes()))
                if len(rows) > CHUNK >> 3:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
            yield pd.DataFrame(rows, columns=names)

    return cut


def alike(a: np.ndarray, b: np.ndarray, least: int, threshold: float) -> np.ndarray:
    """Whether each row of ``a`` has a passage that one of ``b`` repeats with edits.

    A row holds the shingles around a place, with the place in the middle. Rows
    with a passage that is the same word by word don't count.
    """
    middle, n = least - 1, a.shape[1]
    same = np.pad((a == b) & (a != 0), ((0, 0), (1, 1)))
    after = np.argmin(same[:, middle + 1 :], axis=1)
    before = np.argmin(same[:, middle + 1 :: -1], axis=1)
    found = np.zeros(len(a), bool)
    rest = np.flatnonzero(after + before - 1 < least)
    sums = np.cumsum(same[rest, :-1], axis=1, dtype="i2")
    shared = (sums[:, least:] - sums[:, :-least]).max(axis=1)
    edited = shared >= threshold * (2 * least - shared)
    found[rest[edited]] = True
    rest = rest[~edited]
    if not len(rest):
        return found
    # What is left may agree after an edit that moves one side. Moves by more leave too little.
    a, b = a[rest], b[rest]
    held, other_held = np.zeros((2, *a.shape), bool)
    most = int(n * (1 - threshold) / threshold)
    for by in range(-most, most + 1):
        x, y = slice(max(0, by), n + min(0, by)), slice(max(0, -by), n - max(0, by))
        equal = a[:, x] == b[:, y]
        held[:, x] |= equal
        other_held[:, y] |= equal
    likely = np.ones(len(a), bool)
    for of in (held & (a != 0), other_held & (b != 0)):
        at = np.flatnonzero(likely)
        sums = np.pad(np.cumsum(of[at], axis=1, dtype="i2"), ((0, 0), (1, 0)))
        likely[at] = (sums[:, least:] - sums[:, :-least]).max(axis=1) >= threshold * least
    for at in np.flatnonzero(likely):
        x, y = a[at], b[at]
        found[rest[at]] = bool(common_passages(x[x != 0], y[y != 0], least, threshold))
    return found


def _least_distinct(around: np.ndarray, least: int) -> np.ndarray:
    """The fewest different shingles that a passage of ``least`` shingles in each row has."""
    n = around.shape[1]
    order = np.argsort(around, axis=1, kind="stable")
    ordered = np.take_along_axis(around, order, axis=1)
    before = np.full(around.shape, -1, "i2")
    again = np.where(ordered[:, 1:] == ordered[:, :-1], order[:, :-1], -1).astype("i2")
    np.put_along_axis(before, order[:, 1:], again, axis=1)
    fewest = np.full(len(around), least)
    for at in range(n - least + 1):
        distinct = (before[:, at : at + least] < at).sum(axis=1)
        whole = (around[:, at] != 0) & (around[:, at + least - 1] != 0)
        fewest = np.where(whole, np.minimum(fewest, distinct), fewest)
    return fewest


def _bit_maps(around: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row, a map of its shingles, how many share a bit there, and how few a passage has."""
    maps = np.zeros((len(around), BITS), bool)
    maps[np.arange(len(around))[:, None], around % BITS] = True
    ordered = np.sort(around, axis=1)
    new = (np.diff(ordered, axis=1, prepend=0) != 0).sum(axis=1)
    # The empty places set bit 0 as well; that only lets more pairs through.
    maps = np.packbits(maps, axis=1).view("u8")
    hidden = np.maximum(new - np.bitwise_count(maps).sum(axis=1, dtype="i8"), 0) + 1
    fewest = np.full(len(around), least)
    repeats = np.flatnonzero(new < (around != 0).sum(axis=1))
    for at in range(0, len(repeats), PAIRS):
        some = repeats[at : at + PAIRS]
        fewest[some] = _least_distinct(around[some], least)
    return maps, hidden, fewest


def _copies(group: np.ndarray, side: np.ndarray, around: np.ndarray, least: int) -> np.ndarray:
    """(where the passage begins, first row, row) wherever rows of a group have the same passage.

    Rows are linked with the first on their side, and that one with the first of the other side.
    """
    sums = np.zeros((len(around), around.shape[1] + 1), "u8")
    np.cumsum(around * _powers(BASE, around.shape[1]), axis=1, out=sums[:, 1:])
    links = []
    for at in range(around.shape[1] - least + 1):
        rows = np.flatnonzero((around[:, at] != 0) & (around[:, at + least - 1] != 0))
        passage = mix(sums[rows, at + least] - sums[rows, at]) + group[rows].astype("u8")
        for kinds in (mix(passage) + side[rows], None):
            _, first, kind = np.unique(passage if kinds is None else kinds, return_index=True, return_inverse=True)
            head = rows[first[kind]]
            links.append(np.stack([np.full(len(rows), at), head, rows])[:, head != rows])
            rows, passage = rows[first], passage[first]
    return np.concatenate(links, axis=1)


def copied_passages(
    group: np.ndarray, around: np.ndarray, least: int
) -> tuple[np.ndarray, np.ndarray]:
    """Links each row with the first of its group that has the same passage around the place."""
    return tuple(np.unique(_copies(group, np.zeros(len(group), bool), around, least)[1:], axis=1))


def spanning(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the links a-b are enough to connect what all of them do, and the new roots."""
    chosen = [np.empty(0, "i8")]
    while len(apart := np.flatnonzero(root[a] != root[b])):
        # Each root takes one link to an earlier one, so no circle arises.
        _, first = np.unique(np.maximum(root[a[apart]], root[b[apart]]), return_index=True)
        chosen.append(apart[first])
        root = forest(root, a[chosen[-1]], b[chosen[-1]])
    return np.concatenate(chosen), root


def connecting_copies(
    group: np.ndarray, side: np.ndarray, across: np.ndarray, docs: np.ndarray,
    around: np.ndarray, least: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A few of the links by copied passages, and the first row that each row is connected to.

    They connect what all links connect. For each row they also include its first and its last
    passage that has a copy. Both contain the place, so no copied words lie outside of them.
    Where ``across`` holds, links within a side are left to the task that has only that side.
    """
    at, a, b = _copies(group, side, around, least)
    known = across[a] & (side[a] == side[b])
    # Places of one document are connected from the start.
    rows = np.arange(len(group))
    _, first, kind = np.unique(np.stack([group, docs]), axis=1, return_index=True, return_inverse=True)
    root = forest(rows, np.append(first[kind], a[known]), np.append(rows, b[known]))
    chosen, root = spanning(root, a, b)
    other = np.flatnonzero(docs[a] != docs[b])
    link, row = np.tile(other, 2), np.concatenate([a[other], b[other]])
    ends = [chosen]
    for begin in (at[link], -at[link]):
        order = np.lexsort((~known[link], begin, row))
        ends.append(link[order[np.diff(row[order], prepend=-1) != 0]])
    chosen = np.unique(np.concatenate(ends))
    chosen = chosen[~known[chosen]]
    return a[chosen], b[chosen], root


def edited_passages(
    group: np.ndarray, side: np.ndarray, across: np.ndarray, docs: np.ndarray,
    around: np.ndarray, least: int, threshold: float, root: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows of a group whose passages around the place differ by edits only.

    Rows are sorted by ``group``, numbered from 0. Where ``across`` holds, only rows
    on different sides are compared. With ``root``, the first row that each is connected
    to so far, rows that links connect already are not compared with each other, and no
    more links are returned than connect the rest.
    """
    maps, hidden, fewest = _bit_maps(around, least)
    needed = threshold * fewest - hidden
    last = np.cumsum(np.bincount(group))[group]
    links, waiting, held = [np.empty((2, 0), "i8")], [], 0
    rows, by = np.arange(len(group)), 0
    while len(rows) or waiting:
        by += 1
        rows = rows[rows + by < last[rows]]
        for at in range(0, len(rows), PAIRS):
            x = rows[at : at + PAIRS]
            y = x + by
            open_ = (docs[x] != docs[y]) & (~across[x] | (side[x] != side[y]))
            if root is not None:
                open_ &= root[x] != root[y]
            x, y = x[open_], y[open_]
            common = np.bitwise_count(maps[x] & maps[y]).sum(axis=1, dtype="i8")
            likely = common >= np.maximum(needed[x], needed[y])
            waiting.append(np.stack([x[likely], y[likely]]))
            held += waiting[-1].shape[1]
        if waiting and (held >= PAIRS or not len(rows)):
            pairs = np.concatenate(waiting, axis=1)
            for at in range(0, held, PAIRS):
                some = pairs[:, at : at + PAIRS]
                if root is not None:
                    some = some[:, root[some[0]] != root[some[1]]]
                x, y = some
                links.append(some[:, alike(around[x], around[y], least, threshold)])
                if root is not None:
                    chosen, root = spanning(root, *links[-1])
                    links[-1] = links[-1][:, chosen]
            waiting, held = [], 0
    return tuple(np.concatenate(links, axis=1))


def _linked(least: int, threshold: float, connecting: bool):
    """Links within each group of places; a group's rows follow each other."""

    def links(rows: pd.DataFrame, group: np.ndarray) -> pd.DataFrame:
        around = np.frombuffer(b"".join(rows["around"]), "<u4").reshape(len(rows), -1)
        across = (rows["i"] != rows["j"]).to_numpy()
        ids, side = rows["doc_id"].to_numpy("i8"), rows["side"].to_numpy(bool)
        if connecting:
            *copied, root = connecting_copies(group, side, across, ids, around, least)
        else:
            copied, root = copied_passages(group, around, least), None
        edited = edited_passages(group, side, across, ids, around, least, threshold, root)
        a, b = (np.concatenate(x) for x in zip(copied, edited))
        pairs = pd.DataFrame({"doc_id": np.maximum(ids[a], ids[b]), "other_id": np.minimum(ids[a], ids[b])})
        return pairs[pairs["doc_id"] != pairs["other_id"]].drop_duplicates()

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = rows[["signature", "i", "j"]].to_numpy("i8")
            group = np.cumsum(np.append(False, (keys[1:] != keys[:-1]).any(axis=1)))[: len(rows)]
            done = int(np.searchsorted(group, group[-1])) if len(rows) else 0
            if done:
                yield links(rows[:done], group[:done])
            rest = rows[done:]
        if rest is not None and len(rest):
            yield links(rest, np.zeros(len(rest), "i8"))

    return link


def common_passages(
    a: np.ndarray, b: np.ndarray, least: int, threshold: float
) -> list[tuple[int, int, int, int, float]]:
    """(start, stop, start in b, stop in b, similarity) of passages that two texts share.

    ``a`` and ``b`` are the texts' shingles in order. Stretches that agree word
    by word are joined over the edits between them as long as the joined
    passage reaches the threshold.
    """
    order = np.argsort(b, kind="stable")
    at = np.minimum(np.searchsorted(b[order], a), len(b) - 1)
    match = np.where(b[order][at] == a, order[at], -1)
    follows = np.zeros(len(a), bool)
    follows[1:] = (match[:-1] >= 0) & (match[:-1] + 1 < len(b))
    follows[1:] &= b[np.minimum(match[:-1] + 1, len(b) - 1)] == a[1:]
    passages: list[list[int]] = []
    stretch: list[int] = []
    for i in np.flatnonzero((match >= 0) & ~follows):
        if stretch and i < stretch[1]:
            continue
        start, n = int(match[i]), 1
        limit = min(len(a) - i, len(b) - start)
        differ = np.flatnonzero(a[i : i + limit] != b[start : start + limit])
        n = int(differ[0]) if len(differ) else limit
        stretch = [int(i), int(i) + n, start, start + n, n]
        if passages:
            p = passages[-1]
            shared = p[4] + n
            sizes = stretch[1] - p[0] + stretch[3] - p[2]
            if start >= p[3] and shared >= threshold * (sizes - shared):
                passages[-1] = [p[0], stretch[1], p[2], stretch[3], shared]
                continue
        passages.append(stretch)
    out = []
    for i, j, k, m, _ in passages:
        if min(j - i, m - k) >= least:
            both = len(np.intersect1d(a[i:j], b[k:m]))
            union = len(np.unique(a[i:j])) + len(np.unique(b[k:m])) - both
            if both >= threshold * union:
                out.append((i, j, k, m, both / union))
    return out


def _verified(least: int, threshold: float):
    """Compares each document with the hub that comes before it in the partition."""

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in PASSAGES.split(", ")]
        hub, b = None, np.empty(0, "u8")
        for batch in batches:
            rows = []
            for doc, other, text in zip(*(batch[c] for c in ["id", "hub", "text"])):
                if doc == other:
                    hub, b = (hub, b) if hub == other else (other, shingles(text))
                    continue
                for i, j, k, m, s in common_passages(shingles(text), b, least, threshold):
                    one, two = (i, j - i + WIDTH - 1), (k, m - k + WIDTH - 1)
                    rows += [(doc, other, *one, *two, s), (other, doc, *two, *one, s)]
            yield pd.DataFrame(rows, columns=names)

    return verify


def _places(
    windows: DataFrame, texts: DataFrame, least: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Links by equal places, likely links, and the other places with what is around them.

    Places with equal surroundings are linked to the first of their kind. Where the
    documents have few pairs for their number of places, all pairs are linked: documents
    with much in common meet in many such groups, and these become one link each.
    """
    common = (
        windows.groupBy("signature")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .where("low < high")
        .select("signature")
    )
    shared = materialize(windows.join(common, "signature"), "shared-windows")
    kinds = materialize(
        shared.groupBy("signature", "print").agg(
            F.min(F.struct("doc_id", "place")).alias("first"), F.max("doc_id").alias("last")
        ),
        "kinds-of-places",
    )
    copied = kinds.where("first.doc_id < last").select(
        "signature", "print", F.col("first.doc_id").alias("other_id")
    )
    copies = (
        shared.join(copied, ["signature", "print"])
        .where("doc_id != other_id")
        .select("doc_id", "other_id")
    )
    owners = kinds.groupBy("signature", F.col("first.doc_id").alias("doc_id")).agg(
        F.count(F.lit(1)).alias("n")
    )
    n, docs = F.col("n"), F.col("docs")
    groups = (
        owners.groupBy("signature")
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("docs"))
        .where("docs > 1")
        .select("signature", F.ceil(n / BLOCK).cast("int").alias("parts"), (docs * (docs - 1) <= FEW * n).alias("few"))
    )
    few = (
        owners.join(groups.where("few"), "signature")
        .groupBy("signature")
        .agg(F.sort_array(F.collect_list("doc_id")).alias("docs"))
        .select("docs")
        .distinct()
        .select(F.explode("docs").alias("doc_id"), "docs")
        .select("doc_id", F.explode(F.filter("docs", lambda x: x < F.col("doc_id"))).alias("other_id"))
    )
    several = groups.where("not few").select("signature", "parts")
    columns = ["signature", "place", "print", "parts"]
    wanted = (
        kinds.join(several, "signature")
        .select("first.*", "signature", "print", "parts")
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.collect_list(F.struct(*columns)).alias("wanted"))
    )
    around = (
        texts.join(wanted.hint("shuffle_hash"), F.col("doc_id") == F.col("id"))
        .select("doc_id", "text", *[F.col("wanted")[c].alias(c) for c in columns])
        .mapInPandas(_surroundings(least), PLACES)
    )
    return copies, few, around


def _texts(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text"
    )


def _candidates(texts: DataFrame, least: int, threshold: float, connecting: bool) -> DataFrame:
    """(doc_id, other_id, sure): documents to compare, and whether they surely share a passage.

    With ``connecting``, pairs that other pairs connect may be left out.
    """
    windows = texts.mapInPandas(_windows_of(least, threshold), WINDOWS)
    copies, few, around = _places(windows, texts, least)
    own = F.pmod(F.xxhash64("doc_id", "signature"), F.col("parts")).cast("int").alias("own")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    key = ["signature", "i", "j"]
    links = (
        around.select("*", own)
        .select("*", other)
        .select(
            "doc_id",
            "signature",
            F.least("own", "other").alias("i"),
            F.greatest("own", "other").alias("j"),
            (F.col("own") > F.col("other")).alias("side"),
            "around",
        )
        .repartition(*key)
        .sortWithinPartitions(*key, "doc_id")
        .mapInPandas(_linked(least, threshold, connecting), LINKS)
    )
    sure = copies.unionByName(links).withColumn("sure", F.lit(True))
    pairs = sure.unionByName(few.withColumn("sure", F.lit(False)))
    return materialize(
        pairs.groupBy("doc_id", "other_id").agg(F.max("sure").alias("sure")), "passage-candidates"
    )


def _compared(texts: DataFrame, pairs: DataFrame, least: int, threshold: float) -> DataFrame:
    """The passages that each pair of documents shares."""
    parts = F.ceil(F.count(F.lit(1)) / CROWD).cast("int").alias("parts")
    hubs = pairs.groupBy("other_id").agg(parts).withColumnRenamed("other_id", "hub")
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int").alias("part")
    sent = (
        pairs.withColumnRenamed("other_id", "hub")
        .join(hubs, "hub")
        .select(F.col("doc_id").alias("id"), "hub", part)
        .unionByName(
            hubs.select(
                F.col("hub").alias("id"),
                "hub",
                F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
            )
        )
    )
    return (
        texts.join(sent.hint("shuffle_hash"), texts["doc_id"] == sent["id"])
        .select("id", "hub", "part", "text")
        .repartition("hub", "part")
        .sortWithinPartitions("hub", "part", F.col("id") != F.col("hub"))
        .mapInPandas(_verified(least, threshold), PASSAGES)
    )


def similar_passages(docs: DataFrame, min_words: int = 50, threshold: float = 0.8) -> DataFrame:
    """Passages that near-duplicate one in another document.

    Returns doc_id, other_id, first_word, n_words, other_first_word,
    other_n_words, similarity: where the passage lies in each document, in words
    from 0, and the Jaccard similarity of their sets of five-word windows. Every
    row has its mirror image. A passage that several documents have word by word
    is listed for each of them with the first only; passages that differ are listed
    in all pairs. A passage that repeats its own phrases may be missed. Null and short
    texts and rows without a ``doc_id`` have no passages; rows that repeat a ``doc_id``
    count as one document.
    """
    least, texts = min_words - WIDTH + 1, _texts(docs)
    pairs = _candidates(texts, least, threshold, connecting=False)
    return _compared(texts, pairs, least, threshold).distinct()


def passage_classes(docs: DataFrame, min_words: int = 50, threshold: float = 0.8) -> DataFrame:
    """(doc_id, class_id, passages) for every document: which ones repeated passages connect.

    Passages repeat each other as in ``similar_passages``. ``class_id`` is the smallest
    ``doc_id`` that a document is connected to, over any number of others, and its own if it
    repeats nothing. Only pairs that connect documents are compared, so the work doesn't grow
    with the square of a class. ``passages`` holds where in the document repeated passages
    lie, as found in the pairs compared: ``first_word``, from 0, and ``n_words``. They may
    overlap, and one that only a left-out pair shares is not among them.
    """
    least, texts = min_words - WIDTH + 1, _texts(docs)
    pairs = _candidates(texts, least, threshold, connecting=True)
    found = materialize(
        _compared(texts, pairs, least, threshold).select("doc_id", "other_id", "first_word", "n_words"),
        "repeated-passages",
    )
    links = (
        pairs.where("sure")
        .select("doc_id", "other_id")
        .unionByName(found.select("doc_id", "other_id"))
        .select(F.col("doc_id").alias("src"), F.col("other_id").alias("dst"))
    )
    ends = links.select(F.explode(F.array("src", "dst")).alias("node"))
    classes = connected_components(ends, links).select(F.col("node").alias("doc_id"), "component")
    lying = found.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("first_word", "n_words"))).alias("passages")
    )
    ids = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    return (
        ids.join(classes, "doc_id", "left")
        .join(lying, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("component", "doc_id").alias("class_id"),
            F.coalesce("passages", F.array().cast(lying.schema["passages"].dataType)).alias("passages"),
        )
    )
