"""Streaming jobs over landed pages.

Pages arrive in landing order. Copies of a landed response carry the same
``fetch_id`` and landing time; they are dropped with state bounded by a
watermark, so the state of the page stream does not grow without limit.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.posts import post_is_valid
from tideline.operators import pages as pg
from tideline.plans.ingest import ingest_records
from tideline.schemas import DEFAULT_TOPIC, PAGE
from tideline.session import scratch_path, use_utc
from tideline.sinks.log import log_publish as publish
from tideline.sinks.log import read_file_log
from tideline.sources.timeline import keep_lists
from tideline.streaming.runner import (
    read_changelog,
    run,
    start_changelog,
    start_file_sink,
    table_stream,
)

# Where a new author was seen.
FIRST_SEEN = ["landed_at", "polled_at", "list_id", "screen_name"]


def page_stream(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    use_utc(spark)
    return table_stream(spark, root, "timeline_pages", PAGE, max_files_per_trigger)


def distinct_landed_pages(pages: DataFrame, copy_delay: str | None = None) -> DataFrame:
    """Drop copies of a landed page from a stream, in whatever order pages land.

    The state holds every ``fetch_id`` seen, on disk in a session made by
    ``build_session``. With ``copy_delay`` it only holds that much landing time,
    and pages that land further behind the newest are dropped.
    """
    if copy_delay is None:
        return pages.dropDuplicates(["fetch_id"])
    return pages.withWatermark("landed_at", copy_delay).dropDuplicatesWithinWatermark(["fetch_id"])


def stream_rejects(pages: DataFrame) -> DataFrame:
    """Rejects of a stream of distinct pages: same rows and reasons as the batch rejects."""
    bad_pages = pages.where(pg.page_reject_reason().isNotNull()).select(
        "fetch_id",
        F.lit(None).cast("int").alias("pos"),
        "list_id",
        "polled_at",
        pg.page_reject_reason().alias("reason"),
        F.coalesce(
            F.col("error"),
            F.to_json(F.struct("list_id", "polled_at", "data"), {"ignoreNullFields": "false"}),
        ).alias("payload"),
    )
    bad_posts = (
        pg.valid_page_elements(pages)
        .where(~post_is_valid(F.col("p")))
        .select(
            "fetch_id",
            "pos",
            "list_id",
            "polled_at",
            F.lit(pg.INVALID_POST).alias("reason"),
            F.to_json(F.col("p"), {"ignoreNullFields": "false"}).alias("payload"),
        )
    )
    return bad_pages.unionByName(bad_posts)


def timeline_stream(
    spark: SparkSession,
    root: str,
    list_ids: Iterable[str] | None = None,
    out: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Read landed pages incrementally into a Parquet copy; return what was read.

    Each landed row is read once per checkpoint: rerunning with the same
    checkpoint reads only rows that landed since.
    """
    out = out or scratch_path(spark, "timeline-stream")
    checkpoint = checkpoint or scratch_path(spark, "timeline-stream-ckpt")
    pages = keep_lists(page_stream(spark, root), list_ids)
    run(start_file_sink(pages, out, checkpoint))
    return spark.read.schema(PAGE).parquet(out)


def start_ingest(
    pages: DataFrame,
    log_path: str | None,
    reject_path: str,
    checkpoint: str,
    topic: str = DEFAULT_TOPIC,
    trigger: dict | None = None,
    format: str = "parquet",
    options: dict[str, str] | None = None,
):
    """Start the streaming ingest: records to the log, rejects to their table.

    The log is a Parquet folder or, with ``format="kafka"`` and no path, a topic
    on the broker named in ``options``; a topic may get a replayed batch twice.

    Two queries with their own checkpoints read the same stream of distinct
    pages; each appends exactly once to files.
    """
    distinct = distinct_landed_pages(pages)
    records = ingest_records(distinct, topic)
    q1 = publish(records, format, log_path, options, f"{checkpoint}/records", trigger)
    q2 = start_file_sink(stream_rejects(distinct), reject_path, f"{checkpoint}/rejects", trigger)
    return q1, q2


def ingest_pages_stream(
    spark: SparkSession,
    root: str,
    log_path: str | None = None,
    reject_path: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Run the streaming page ingest to the file log; return the log as readers see it."""
    log_path = log_path or scratch_path(spark, "stream-log")
    reject_path = reject_path or scratch_path(spark, "stream-rejects")
    checkpoint = checkpoint or scratch_path(spark, "stream-ingest-ckpt")
    run(*start_ingest(page_stream(spark, root), log_path, reject_path, checkpoint))
    return read_file_log(spark, log_path).select("topic", "key", "value", "timestamp")


def log_publish_atomic(
    spark: SparkSession, root: str, path: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Publish the keyed records of arriving pages to a file log, one whole micro-batch at a time."""
    path = path or scratch_path(spark, "atomic-log")
    checkpoint = checkpoint or scratch_path(spark, "atomic-log-ckpt")
    records = ingest_records(distinct_landed_pages(page_stream(spark, root))).drop("headers")
    run(start_file_sink(records, path, checkpoint))
    return read_file_log(spark, path).select("topic", "key", "value", "timestamp")


def rejects_stream(
    spark: SparkSession, root: str, path: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Quarantine failed and malformed pages and invalid posts as pages land."""
    path = path or scratch_path(spark, "stream-quarantine")
    checkpoint = checkpoint or scratch_path(spark, "stream-quarantine-ckpt")
    rejects = stream_rejects(distinct_landed_pages(page_stream(spark, root)))
    run(start_file_sink(rejects, path, checkpoint))
    return spark.read.parquet(path).select(
        "fetch_id", "pos", "list_id", "polled_at", "reason", "payload"
    )


def _pages_by_poll_time(pages: DataFrame, delay: str | None) -> DataFrame:
    """Distinct pages with a poll time, counted however late they land.

    The state then holds every ``fetch_id`` and window. With ``delay`` it only
    holds that much poll time, and pages polled longer before the newest are dropped.
    """
    timed = pages.where(F.col("polled_at").isNotNull())
    if delay is None:
        return timed.dropDuplicates(["fetch_id"])
    return timed.withWatermark("polled_at", delay).dropDuplicates(["fetch_id", "polled_at"])


def list_volume_updates(pages: DataFrame, delay: str | None = None) -> DataFrame:
    """Per list and 10-minute window of poll time: usable pages and valid posts delivered."""
    distinct = _pages_by_poll_time(pages, delay).where(pg.page_is_valid())
    per_page = distinct.select(
        "list_id",
        "polled_at",
        F.size(F.filter("data", lambda p: post_is_valid(p))).alias("n_valid"),
    )
    return per_page.groupBy("list_id", F.window("polled_at", "10 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("polls"), F.sum("n_valid").cast("bigint").alias("deliveries")
    ).select(
        "list_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "polls",
        "deliveries",
    )


def list_volume_stream(
    spark: SparkSession, root: str, path: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Streaming per-list delivery counts in 10-minute windows of poll time, late pages included."""
    path = path or scratch_path(spark, "list-volume")
    checkpoint = checkpoint or scratch_path(spark, "list-volume-ckpt")
    updates = list_volume_updates(page_stream(spark, root))
    run(start_changelog(updates, path, checkpoint))
    return read_changelog(
        spark,
        path,
        updates.schema,
        ["list_id", "window_start"],
        ["window_end", "polls", "deliveries"],
    ).select("list_id", "window_start", "window_end", "polls", "deliveries")


def poll_failure_updates(pages: DataFrame, delay: str | None = None) -> DataFrame:
    """Per list and clock hour of poll time: failed polls."""
    distinct = _pages_by_poll_time(pages, delay).where(
        F.col("list_id").isNotNull() & F.col("error").isNotNull()
    )
    return distinct.groupBy("list_id", F.window("polled_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("failures")
    ).select(
        "list_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "failures",
    )


def poll_failure_alerts_stream(
    spark: SparkSession, root: str, path: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Alerts for lists with two or more failed polls within a clock hour."""
    path = path or scratch_path(spark, "failure-alerts")
    checkpoint = checkpoint or scratch_path(spark, "failure-alerts-ckpt")
    updates = poll_failure_updates(page_stream(spark, root)).where(F.col("failures") >= 2)
    run(start_changelog(updates, path, checkpoint))
    return read_changelog(
        spark, path, updates.schema, ["list_id", "window_start"], ["window_end", "failures"]
    ).select("list_id", "window_start", "window_end", "failures")


def new_author_updates(pages: DataFrame) -> DataFrame:
    """First arrival of each author id in a page stream, as an aggregate kept in state.

    Arrivals are ordered by landing time, page and position, in whatever order
    their files are read.
    """
    d = pg.valid_page_elements(pages).where(post_is_valid(F.col("p")))
    arrival = F.struct(
        "landed_at",
        "fetch_id",
        "pos",
        "polled_at",
        "list_id",
        F.col("p.user.screen_name").alias("screen_name"),
    )
    return (
        d.where(F.col("p.user.id_str") != "")
        .groupBy(F.col("p.user.id_str").alias("author_id"))
        .agg(F.min(arrival).alias("first"))
        .select("author_id", *[f"first.{c}" for c in FIRST_SEEN])
    )


def new_author_stream(
    spark: SparkSession, root: str, path: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Streaming discovery of authors: each author id once, where it first arrived."""
    path = path or scratch_path(spark, "new-authors")
    checkpoint = checkpoint or scratch_path(spark, "new-authors-ckpt")
    updates = new_author_updates(page_stream(spark, root))
    run(start_changelog(updates, path, checkpoint))
    return read_changelog(spark, path, updates.schema, ["author_id"], FIRST_SEEN)


__all__ = [
    "distinct_landed_pages",
    "ingest_pages_stream",
    "list_volume_stream",
    "log_publish_atomic",
    "new_author_stream",
    "page_stream",
    "poll_failure_alerts_stream",
    "rejects_stream",
    "start_ingest",
    "stream_rejects",
    "timeline_stream",
]
