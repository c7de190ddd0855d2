"""Graph algorithms as iterated DataFrame joins and aggregates.

Both algorithms keep the graph distributed: no adjacency list, rank vector or
label set is collected to the driver. Each iteration's result is cut from its
lineage with a reliable ``checkpoint()`` into the session's checkpoint folder,
so plans stay small and a lost executor recomputes at most one iteration.
The driver only reads one or two numbers per iteration to test convergence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.session import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 1000,
) -> DataFrame:
    """PageRank of every node: (node, rank), ranks summing to 1.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst`` (each
    distinct pair once, no self-edges). A node without out-edges spreads its
    rank evenly over all nodes. Iterates until the total absolute change of
    the ranks is below ``tol``, and fails if that takes over ``max_iter`` rounds.
    """
    nodes = _cut(nodes.select("node").distinct())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = _cut(
        edges.join(out_deg, "src").select("src", "dst", (1.0 / F.col("deg")).alias("w"))
    )
    ranks = _cut(
        nodes.join(out_deg, nodes["node"] == out_deg["src"], "left").select(
            "node",
            F.lit(1.0 / n).alias("rank"),
            F.col("deg").isNull().alias("dangling"),
        )
    )
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    base = (1.0 - damping) / n
    for _ in range(max_iter):
        contrib = (
            weighted.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("w")).alias("c"))
        )
        new = _cut(
            ranks.join(contrib, ranks["node"] == contrib["dst"], "left").select(
                "node",
                (
                    F.lit(base)
                    + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling_mass / n))
                ).alias("rank"),
                "dangling",
                F.col("rank").alias("_old"),
            )
        )
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("dm"),
        ).first()
        ranks = new.drop("_old")
        dangling_mass = stats["dm"] or 0.0
        if stats["delta"] < tol:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still change by {stats['delta']} after {max_iter} iterations")


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    adj = _both_ways(edges)
    m = adj.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    out = adj.join(m, "src").where(F.col("dst") > F.col("src"))
    return out.select(F.col("dst").alias("src"), F.col("m").alias("dst")).where(
        F.col("src") != F.col("dst")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    adj = _both_ways(edges).where(F.col("dst") <= F.col("src"))
    m = adj.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    spokes = adj.join(m, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    hubs = m.select("src", F.col("m").alias("dst"))
    return spokes.unionByName(hubs).where(F.col("src") != F.col("dst")).distinct()


def _fingerprint(edges: DataFrame):
    row = edges.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("src", "dst") % F.lit(1_000_000_007)).alias("h"),
    ).first()
    return row["n"], row["h"]


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(node, component): each node labelled by the least node of its component.

    Edges are undirected (``src``, ``dst``). Uses alternating large-star and
    small-star rounds (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014), which converge in O(log^2 n) rounds; at the fixed point
    every node links directly to its component's least node. Nodes without
    edges are their own component.
    """
    e = _cut(
        edges.select(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        ).where(F.col("src") != F.col("dst")).distinct()
    )
    prev = _fingerprint(e)
    for _ in range(max_rounds):
        e = _cut(_small_star(_large_star(e)))
        cur = _fingerprint(e)
        if cur == prev:
            break
        prev = cur
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    labels = _both_ways(e).groupBy("src").agg(F.min("dst").alias("m"))
    all_nodes = nodes.select("node").distinct()
    return all_nodes.join(labels, all_nodes["node"] == labels["src"], "left").select(
        "node", F.least(F.coalesce("m", "node"), F.col("node")).alias("component")
    )


def triangles(edges: DataFrame) -> DataFrame:
    """(node, neighbours, triangles) of every node with a neighbour; edges are undirected.

    Each edge points from its end with fewer neighbours to the one with more
    (ties by name). A node then points to at most sqrt(2 * edges) others, however
    many neighbours it has, so listing the pairs it points to stays cheap for
    hubs: a star gives none. A pair that is itself an edge closes a triangle,
    which is found once and counted for its three corners.
    """
    once = _cut(
        edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .where("a != b")
        .distinct()
    )
    degree = (
        once.select(F.explode(F.array("a", "b")).alias("node"))
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("neighbours"))
    )
    sized = once.join(degree.toDF("a", "n_a"), "a").join(degree.toDF("b", "n_b"), "b")
    a = F.struct(F.col("n_a").alias("n"), F.col("a").alias("node"))
    b = F.struct(F.col("n_b").alias("n"), F.col("b").alias("node"))
    pointed = _cut(sized.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")))
    pairs = (
        pointed.toDF("low", "mid")
        .join(pointed, "low")
        .where(F.col("mid") < F.col("high"))
        .select("low", "mid", "high")
    )
    closed = pairs.join(pointed.toDF("mid", "high"), ["mid", "high"])
    corners = (
        closed.select(F.explode(F.array("low.node", "mid.node", "high.node")).alias("node"))
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("triangles"))
    )
    return degree.join(corners, "node", "left").select(
        "node", "neighbours", F.coalesce("triangles", F.lit(0).cast("long")).alias("triangles")
    )
