"""Reports on authors: profiles over time, renames, activity, sessions, mentions.

Per-author ordered work (profile runs, posting sessions) goes through the
bucketed helpers in ``operators.ordered``, so an author with a large share of
all deliveries (a pinned post delivered on every poll) is processed by many
tasks in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.text import mentions
from tideline.operators import pages as pg
from tideline.operators.ordered import time_bucket, with_previous, with_running_max_before
from tideline.session import use_utc
from tideline.sources import tables

SESSION_GAP_SECONDS = 30 * 60


def _deliveries(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return pg.deliveries(tables.timeline_pages(spark, root))


def _with_author(d: DataFrame) -> DataFrame:
    """Deliveries whose user has a non-empty id."""
    return d.where(F.col("has_user") & F.col("user_id").isNotNull() & (F.col("user_id") != ""))


def author_latest_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per author id: name, handle and email of the most recent delivery, and when it was seen."""
    d = _with_author(_deliveries(spark, root))
    best = d.groupBy(F.col("user_id").alias("author_id")).agg(
        F.max(
            F.struct("polled_at", "user_screen_name", "user_name", "user_email")
        ).alias("_b")
    )
    return best.select(
        "author_id",
        F.col("_b.user_name").alias("name"),
        F.col("_b.user_screen_name").alias("screen_name"),
        F.col("_b.user_email").alias("email"),
        F.col("_b.polled_at").alias("last_seen"),
    )


def author_profile_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per author profile version, with the interval it was current.

    Deliveries of an author are ordered by poll time (ties by name, handle,
    email); each maximal run of equal profiles is one version. A profile that
    returns later starts a new version.
    """
    d = _with_author(_deliveries(spark, root)).select(
        F.col("user_id").alias("author_id"),
        "polled_at",
        F.col("user_name").alias("name"),
        F.col("user_screen_name").alias("screen_name"),
        F.col("user_email").alias("email"),
    ).distinct()
    d = d.withColumn("_bucket", time_bucket("polled_at"))
    order = [F.col("polled_at"), F.col("name"), F.col("screen_name"), F.col("email")]
    seq = with_previous(d, ["author_id"], "_bucket", order, ["name", "screen_name", "email"])
    same = (
        F.col("name").eqNullSafe(F.col("prev_name"))
        & F.col("screen_name").eqNullSafe(F.col("prev_screen_name"))
        & F.col("email").eqNullSafe(F.col("prev_email"))
    )
    starts = seq.where(F.col("_first_of_key") | ~same).select(
        "author_id", "name", "screen_name", "email", F.col("polled_at").alias("valid_from")
    )
    w = Window.partitionBy("author_id").orderBy("valid_from", "name", "screen_name", "email")
    return starts.withColumn("valid_to", F.lead("valid_from").over(w))


def author_renames(spark: SparkSession, root: str) -> DataFrame:
    """Authors seen under two or more handles, with the handles in the order first seen."""
    d = _with_author(_deliveries(spark, root)).where(F.col("user_screen_name").isNotNull())
    first = d.groupBy(F.col("user_id").alias("author_id"), "user_screen_name").agg(
        F.min("polled_at").alias("_first")
    )
    per = first.groupBy("author_id").agg(
        F.array_sort(F.collect_list(F.struct("_first", "user_screen_name"))).alias("_h")
    )
    return per.where(F.size("_h") >= 2).select(
        "author_id",
        F.size("_h").cast("int").alias("handle_count"),
        F.transform("_h", lambda h: h["user_screen_name"]).alias("handles"),
    )


def _latest_versions(d: DataFrame, columns: list[str]) -> DataFrame:
    return pg.latest_per(d, ["id"], columns)


def author_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posts per author (of each post's latest version) per UTC creation day."""
    latest = _latest_versions(_deliveries(spark, root), ["user_id", "createdAt"])
    latest = latest.where(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
    return latest.groupBy(
        F.col("user_id").alias("author_id"), F.to_date("createdAt").alias("day")
    ).agg(F.count(F.lit(1)).alias("posts"))


def author_posting_sessions(
    spark: SparkSession, root: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Per author, sessions of posts separated by gaps longer than ``gap_seconds``."""
    latest = _latest_versions(_deliveries(spark, root), ["user_id", "createdAt", "id_num"])
    posts = latest.where(F.col("user_id").isNotNull() & (F.col("user_id") != "")).select(
        F.col("user_id").alias("author_id"),
        "createdAt",
        F.struct("createdAt", "id_num").alias("_ord"),
        time_bucket("createdAt").alias("_bucket"),
    )
    seq = with_previous(posts, ["author_id"], "_bucket", [F.col("_ord")], ["createdAt"])
    gap = F.unix_micros("createdAt") - F.unix_micros("prev_createdAt")
    seq = seq.withColumn(
        "_start",
        F.when(
            F.col("prev_createdAt").isNull() | (gap > F.lit(gap_seconds * 1_000_000)),
            F.col("createdAt"),
        ),
    )
    seq = with_running_max_before(seq, ["author_id"], "_ord", "_start", "_bucket", "_start_before")
    seq = seq.withColumn("session_start", F.coalesce("_start", "_start_before"))
    return seq.groupBy("author_id", "session_start").agg(
        F.max("createdAt").alias("session_end"), F.count(F.lit(1)).alias("posts")
    )


def top_authors_per_list(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Per list, the ``top`` authors with the most distinct posts (latest version in the list)."""
    d = _deliveries(spark, root)
    latest = pg.latest_per(d, ["list_id", "id"], ["user_id"])
    latest = latest.where(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
    counts = latest.groupBy("list_id", F.col("user_id").alias("author_id")).agg(
        F.count(F.lit(1)).alias("posts")
    )
    w = Window.partitionBy("list_id").orderBy(F.col("posts").desc(), F.col("author_id"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(top))
        .select("list_id", F.col("rank").cast("int").alias("rank"), "author_id", "posts")
    )


def mention_edges(spark: SparkSession, root: str) -> DataFrame:
    """Author-to-handle mention counts over distinct posts (latest version of each post)."""
    latest = _latest_versions(_deliveries(spark, root), ["user_id", "body"])
    latest = latest.where(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
    edges = latest.select(
        F.col("user_id").alias("author_id"), "id", F.explode(mentions(F.col("body"))).alias("handle")
    )
    return edges.groupBy("author_id", "handle").agg(F.count(F.lit(1)).alias("posts"))


def approx_distinct_authors_daily(
    spark: SparkSession, root: str, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct authors posting per UTC creation day (HyperLogLog++, ``rsd`` error)."""
    d = _with_author(_deliveries(spark, root))
    return d.groupBy(F.to_date("createdAt").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("authors_estimate")
    )


def held_spans(seen: DataFrame) -> DataFrame:
    """(author_id, handle, start, end): each unbroken run of an author under one handle.

    ``seen`` has distinct (author_id, handle, polled_at) rows; an author's rows
    are ordered by poll time, ties by handle.
    """
    rows = seen.withColumn("_bucket", time_bucket("polled_at"))
    order = [F.col("polled_at"), F.col("handle")]
    steps = with_previous(rows, ["author_id"], "_bucket", order, ["handle", "polled_at"])
    starts = steps.where(~F.col("handle").eqNullSafe(F.col("prev_handle")))
    last = seen.groupBy("author_id").agg(F.max("polled_at").alias("_last"))
    runs = Window.partitionBy("author_id").orderBy("polled_at", "handle")
    return starts.join(last, "author_id").select(
        "author_id",
        "handle",
        F.col("polled_at").alias("start"),
        F.coalesce(F.lead("prev_polled_at").over(runs), "_last").alias("end"),
    )


def colliding_handles(spans: DataFrame) -> DataFrame:
    """(handle, author_ids, first_at) for handles that different authors held at one moment.

    A sweep over the start times of a handle's spans, without pairing them: a
    span meets another one if an earlier span ends at or after its start, or the
    next one starts at or before its end. Spans of one author never meet, so
    whatever a span meets is another author's. The sweep runs per hour of start
    times, so a handle with very many holders is spread over tasks.
    """
    starts = (
        spans.groupBy("handle", "start")
        .agg(F.collect_set("author_id").alias("authors"), F.max("end").alias("end"))
        .withColumn("_bucket", time_bucket("start"))
    )
    swept = with_running_max_before(starts, ["handle"], "start", "end", "_bucket", "_end_before")
    back = swept.withColumn("_bucket", -F.col("_bucket"))
    swept = with_previous(
        back, ["handle"], "_bucket", [-F.unix_micros("start")], ["start"], prefix="next_"
    )
    joins = (F.size("authors") > 1) | F.coalesce(F.col("_end_before") >= F.col("start"), F.lit(False))
    met = joins | F.coalesce(F.col("next_start") <= F.col("end"), F.lit(False))
    return (
        swept.where(met)
        .groupBy("handle")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("authors")))).alias("author_ids"),
            F.min(F.when(joins, F.col("start"))).alias("first_at"),
        )
    )


def author_handle_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Handles that two or more author ids held at the same time, which make permalinks ambiguous.

    An author holds a handle from the first to the last delivery of each
    unbroken run under it, both included. A handle taken over later is no collision.
    """
    use_utc(spark)
    d = _with_author(pg.deliveries(tables.timeline_pages(spark, root), once=False))
    seen = (
        d.where(F.col("user_screen_name") != "")
        .select(F.col("user_id").alias("author_id"), F.lower("user_screen_name").alias("handle"), "polled_at")
        .distinct()
    )
    return colliding_handles(held_spans(seen))
