"""Documents whose word shingles overlap, joined by MinHash with Bayesian pruning.

Every text becomes the set of its five-word windows. Texts with equal sets are
one node from then on. Nodes that agree in a band of MinHash values are
compared:

1. MinHash values are compared step by step. After each step a pair is dropped
   if, given the matches so far, the probability that its similarity reaches
   the threshold is below the tolerance.
2. The pairs left link up to clusters. Only within a cluster are the texts
   themselves brought together, and the pairs that pass the same comparison
   are verified by the exact Jaccard similarity of their sets.

A group is compared inside its task and only sums per text and a spanning
forest of its links leave it, never the pairs. Larger groups are dealt into
blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.common import materialize
from tideline.llm.hashing import word_hashes
from tideline.operators.graph import connected_components

WIDTH = 5
BANDS, ROWS = 28, 5
#: Texts, and shingles, that one block may hold.
BLOCK, BLOCK_SHINGLES = 1024, 1 << 20
STEP = 20
#: Pairs that are compared at once.
PAIRS = 1 << 18


def shingles(text: str, width: int = WIDTH) -> np.ndarray:
    """64-bit hashes of the windows of ``width`` words, in order; fewer words are one window."""
    words = word_hashes(text)
    if not len(words):
        return words
    n = max(1, len(words) - width + 1)
    mixed = np.zeros(n, "u8")
    for i in range(min(width, len(words))):
        mixed = (mixed ^ words[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def shingle_set(text: str, width: int = WIDTH) -> np.ndarray:
    """The distinct shingles of a text, sorted."""
    return np.unique(shingles(text, width))


@lru_cache(maxsize=1)
def _multipliers(k: int) -> np.ndarray:
    return np.random.default_rng(5).integers(0, 2**63, k, "u8") * np.uint64(2) + np.uint64(1)


def minhash(values: np.ndarray, k: int = BANDS * ROWS) -> np.ndarray:
    """k MinHash values of 32 bits."""
    least = [(values * a).min() for a in _multipliers(k)]
    return (np.array(least, "u8") >> np.uint64(32)).astype("<u4")


SIGNED = "set_key long, n_shingles int, signature binary"


def _signed(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        values = shingle_set(text)
        if len(values):
            key = np.bitwise_xor.reduce(values * (values >> np.uint64(7) | np.uint64(1)))
            rows.append((int(key.astype("i8")), len(values), minhash(values).tobytes()))
        else:
            rows.append((None, 0, None))
    return pd.DataFrame(rows, columns=["set_key", "n_shingles", "signature"]).astype(
        {"set_key": "Int64"}
    )


@lru_cache(maxsize=64)
def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Fewest matches among the values compared that keep a pair.

    With a uniform prior, the probability of a similarity of at least t after m
    matches in n is that of at most m successes in n + 1 draws of chance t.
    """
    below, n = 0.0, compared + 1
    for m in range(n):
        below += comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
        if below >= tolerance:
            return m
    return n


def likely_pairs(
    signatures: np.ndarray, side: np.ndarray, threshold: float, tolerance: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that survive the step-by-step comparison, in portions.

    All pairs with the same first row are in one portion, side by side. With two
    sides, only pairs across them are compared.
    """
    across = side.any() and not side.all()
    rows = np.flatnonzero(~side) if across else np.arange(len(side))
    others = np.flatnonzero(side) if across else rows
    step = max(1, PAIRS // max(len(others), 1))
    for start in range(0, len(rows), step):
        part = rows[start : start + step]
        a, b = np.repeat(part, len(others)).astype("i4"), np.tile(others, len(part)).astype("i4")
        if not across:
            a, b = a[a < b], b[a < b]
        matches = np.zeros(len(a), "i2")
        for at in range(0, signatures.shape[1], STEP):
            for column in signatures.T[at : at + STEP]:
                matches += column[a] == column[b]
            done = min(at + STEP, signatures.shape[1])
            keep = matches >= least_matches(done, threshold, tolerance)
            a, b, matches = a[keep], b[keep], matches[keep]
        yield a, b


def forest(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row, the first row that it is connected to, after adding the links a-b.

    ``root`` has the same for the links so far; at first every row is its own.
    """
    a, b = np.append(a, np.arange(len(root))), np.append(b, root)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _blocks(members: DataFrame, group: str) -> DataFrame:
    """Members with the pairs of blocks they take part in, as ``block`` and ``side``."""
    parts = F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)
    )
    sizes = members.groupBy(group).agg(parts.cast("int").alias("parts"))
    own = F.pmod(F.xxhash64(F.lit(group), "set_key"), F.col("parts")).cast("int")
    dealt = members.join(sizes, group).withColumn("own", own)
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return dealt.withColumn("other", other).select(
        *members.columns,
        F.struct(F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).alias("block"),
        (F.col("own") > F.col("other")).alias("side"),
    )


def _cross_only(pdf: pd.DataFrame) -> bool:
    block = pdf["block"].iloc[0]
    return block["i"] != block["j"]


def _linked(threshold: float, tolerance: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def link(pdf: pd.DataFrame) -> pd.DataFrame:
        side = pdf["side"].to_numpy(bool)
        keys = pdf["set_key"].to_numpy("i8")
        if _cross_only(pdf) and (side.all() or not side.any()):
            return pd.DataFrame({"src": keys[:0], "dst": keys[:0]})
        signatures = np.frombuffer(b"".join(pdf["signature"]), "<u4").reshape(len(pdf), -1)
        root = np.arange(len(pdf))
        for a, b in likely_pairs(signatures, side, threshold, tolerance):
            root = forest(root, a, b)
        joined = root != np.arange(len(pdf))
        return pd.DataFrame({"src": keys[root[joined]], "dst": keys[joined]})

    return link


def _verified(threshold: float, tolerance: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def verify(pdf: pd.DataFrame) -> pd.DataFrame:
        side = pdf["side"].to_numpy(bool)
        keys, copies = pdf["set_key"].to_numpy("i8"), pdf["copies"].to_numpy("i8")
        links, root = np.zeros(len(pdf), "i8"), np.arange(len(pdf))
        if not _cross_only(pdf) or (side.any() and not side.all()):
            sets = [shingle_set(text) for text in pdf["text"]]
            sizes = np.array([len(s) for s in sets])
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            names, codes = np.unique(np.concatenate(sets), return_inverse=True)
            signatures = np.frombuffer(b"".join(pdf["signature"]), "<u4").reshape(len(pdf), -1)
            held = np.zeros(len(names), bool)
            for a, b in likely_pairs(signatures, side, threshold, tolerance):
                good = np.zeros(len(a), bool)
                for at in np.flatnonzero(np.diff(a, prepend=-1)):
                    one = a[at]
                    mates = slice(at, np.searchsorted(a, one, "right"))
                    own = codes[starts[one] : starts[one] + sizes[one]]
                    held[own] = True
                    if mates.stop - at > 8:
                        shared = np.add.reduceat(held[codes], starts, dtype="i8")[b[mates]]
                    else:
                        shared = np.array(
                            [held[codes[starts[x] : starts[x] + sizes[x]]].sum() for x in b[mates]]
                        )
                    held[own] = False
                    good[mates] = shared >= threshold * (sizes[one] + sizes[b[mates]] - shared)
                a, b = a[good], b[good]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                root = forest(root, a, b)
        return pd.DataFrame({"set_key": keys, "root": keys[root], "links": links})

    return verify


def similar_documents(
    docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6
) -> DataFrame:
    """(doc_id, class_id, n_links) for every row of ``docs``.

    Two documents are linked if the Jaccard similarity of their sets of
    five-word windows is at least ``threshold``; words are what white space
    separates, and a text of fewer than five words is one window. ``n_links``
    counts a document's links, copies included. ``class_id`` is the smallest
    ``doc_id`` among the documents that links connect. Texts without words, null
    ones too, have no links. Repeated rows count as copies. Pairs at the
    threshold are missed with a chance of about 1 in 70,000 for want of a common
    band, and of ``tolerance`` in the comparison; above it both fall quickly.
    """
    text = F.coalesce("text", F.lit(""))
    sign = F.pandas_udf(_signed, SIGNED)
    signed = materialize(
        docs.select("doc_id", F.xxhash64(text).alias("text_key"), sign(text).alias("s")).select(
            "doc_id", "text_key", "s.*"
        ),
        "signatures",
    )
    nodes = materialize(
        signed.where("n_shingles > 0")
        .groupBy("set_key")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min_by(F.struct("doc_id", "text_key", "n_shingles", "signature"), "text_key").alias("one"),
        )
        .select("set_key", "copies", "one.*"),
        "shingle-sets",
    )
    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))
    banded = nodes.select("set_key", "n_shingles", "signature", band.alias("band")).select(
        "set_key",
        F.xxhash64(
            "band", F.substring("signature", F.col("band") * (4 * ROWS) + 1, F.lit(4 * ROWS))
        ).alias("bucket"),
    )
    shared = (
        banded.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.expr("bit_xor(xxhash64(set_key))").alias("members"))
        .where("n > 1")
        .groupBy("n", "members")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket")
    )
    wide = nodes.select("set_key", "n_shingles", "signature")
    candidates = banded.join(shared, "bucket").join(wide, "set_key")
    likely = (
        _blocks(candidates, "bucket")
        .groupBy("bucket", "block")
        .applyInPandas(_linked(threshold, tolerance), "src long, dst long")
    )
    likely = materialize(likely, "likely-links")
    ends = likely.select(F.explode(F.array("src", "dst")).alias("node"))
    clusters = connected_components(ends, likely).select(
        F.col("node").alias("set_key"), F.col("component").alias("cluster")
    )
    members = nodes.join(clusters, "set_key").withColumnRenamed("doc_id", "id")
    texts = docs.select("doc_id", text.alias("text"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("text_key"))
    read = (
        texts.join(members.hint("shuffle_hash"), same)
        .select("cluster", "set_key", "copies", "n_shingles", "signature", "text")
        .dropDuplicates(["set_key"])
    )
    checked = materialize(
        _blocks(read, "cluster")
        .groupBy("cluster", "block")
        .applyInPandas(_verified(threshold, tolerance), "set_key long, root long, links long"),
        "verified-links",
    )
    links = checked.groupBy("set_key").agg(F.sum("links").alias("links"))
    edges = checked.where("set_key != root").select(
        F.col("set_key").alias("src"), F.col("root").alias("dst")
    )
    joined = connected_components(checked.select(F.col("set_key").alias("node")), edges)
    classes = links.join(joined, F.col("node") == F.col("set_key")).select(
        "set_key", "links", "component"
    )
    known = signed.join(nodes.select("set_key", "copies"), "set_key", "left").join(
        classes, "set_key", "left"
    )
    known = known.select(
        "doc_id",
        F.coalesce("component", "set_key").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
    )
    firsts = known.groupBy("component").agg(F.min("doc_id").alias("first"))
    return known.join(firsts, "component", "left").select(
        "doc_id",
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("first")).alias("class_id"),
        "n_links",
    )
