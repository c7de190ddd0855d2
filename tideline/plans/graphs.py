"""Graph reports: mention influence, mention communities and clusters of lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.text import mentions
from tideline.operators import graph
from tideline.operators import pages as pg
from tideline.plans.feed import list_sets
from tideline.session import use_utc
from tideline.sources import tables


def _deliveries(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return pg.deliveries(tables.timeline_pages(spark, root))


def mention_graph(d: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of the mention graph from each valid post's latest version.

    An edge runs from the lower-cased author handle to each lower-cased handle
    the body mentions; self-edges are dropped and repeated edges count once.
    Nodes are all authors and all mentioned handles.
    """
    latest = pg.latest_per(d, ["id"], ["user_screen_name", "body"])
    latest = latest.where(
        F.col("user_screen_name").isNotNull() & (F.col("user_screen_name") != "")
    ).select(F.lower("user_screen_name").alias("src"), mentions(F.col("body")).alias("m"))
    edges = (
        latest.select("src", F.explode("m").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )
    nodes = (
        latest.select(F.col("src").alias("node"))
        .unionByName(edges.select(F.col("dst").alias("node")))
        .distinct()
    )
    return nodes, edges


def mention_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of every handle in the mention graph (damping 0.85, ranks sum to 1)."""
    nodes, edges = mention_graph(_deliveries(spark, root))
    return graph.pagerank(nodes, edges).select(
        F.col("node").alias("handle"), "rank"
    )


def author_communities(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the undirected mention graph, labelled by least handle."""
    nodes, edges = mention_graph(_deliveries(spark, root))
    return graph.connected_components(nodes, edges).select(
        F.col("node").alias("handle"), "component"
    )


def list_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Lists linked by a shared valid post, grouped into connected components.

    Each distinct set of lists sharing a post links its lists as a chain in
    sorted order, which connects them without emitting every pair.
    """
    d = _deliveries(spark, root)
    nodes = d.select(F.col("list_id").alias("node")).distinct()
    sets = list_sets(d)
    n = F.size("lists")
    edges = sets.select(
        F.explode(
            F.transform(
                F.sequence(F.lit(1), n - 1),
                lambda i: F.struct(
                    F.element_at("lists", i).alias("src"),
                    F.element_at("lists", i + 1).alias("dst"),
                ),
            )
        ).alias("e")
    ).select("e.src", "e.dst")
    return graph.connected_components(nodes, edges).select(
        F.col("node").alias("list_id"), F.col("component").alias("cluster")
    )


def mention_triangles(spark: SparkSession, root: str) -> DataFrame:
    """How many neighbours and triangles each handle has in the undirected mention graph.

    ``clustering`` is the share of a handle's pairs of neighbours that are
    neighbours too: high in a community, low around a mere audience.
    """
    _, edges = mention_graph(_deliveries(spark, root))
    n = F.col("neighbours")
    return graph.triangles(edges).select(
        F.col("node").alias("handle"),
        "neighbours",
        "triangles",
        F.when(n > 1, F.col("triangles") / (n * (n - 1) / 2)).alias("clustering"),
    )
