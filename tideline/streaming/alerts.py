"""Streaming watches that must notice what does *not* arrive.

Both jobs keep a small order-free summary per key in checkpointed state and write
its changes to a table. What is missing then follows from the summaries and the
newest time seen anywhere, so rows may arrive in any order and in any micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideline.plans.publisher import POSITION
from tideline.schemas import PUBLISH_RECEIPT
from tideline.session import scratch_path, use_utc
from tideline.sources import tables
from tideline.streaming.log import log_stream
from tideline.streaming.pages import page_stream
from tideline.streaming.runner import (
    AVAILABLE_NOW,
    read_changelog,
    run,
    start_changelog,
    table_stream,
    write_changes,
)

MATCHED = ["polled_at", "logged_at"]
SIGNS = ["first_sign", "last_sign"]
SILENCE = ["list_id", "quiet_since"]


def receipt_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    use_utc(spark)
    return table_stream(spark, root, "publish_receipts", PUBLISH_RECEIPT, max_files_per_trigger)


def receipt_matches(receipts: DataFrame, log: DataFrame) -> DataFrame:
    """Per log position: the earliest poll time of its receipts and its record's timestamp.

    The two streams meet in one aggregate, so neither waits for the other and
    neither loses rows that come late. The state holds one row per position.
    """
    sent = receipts.dropna(subset=[*POSITION, "polled_at"]).select(
        *POSITION, "polled_at", F.lit(None).cast("timestamp").alias("logged_at")
    )
    logged = log.select(
        *POSITION, F.lit(None).cast("timestamp").alias("polled_at"), F.col("timestamp").alias("logged_at")
    )
    return sent.unionByName(logged).groupBy(*POSITION).agg(*[F.min(c).alias(c) for c in MATCHED])


def overdue_receipts(matches: DataFrame, limit: str = "5 minutes") -> DataFrame:
    """Acknowledged positions without a record in the log by ``polled_at`` + ``limit``.

    A position counts once the log, at any position, holds a later timestamp than that.
    ``logged_at`` is the time of a record that came too late, null if none came.
    """
    due = F.col("polled_at") + F.expr(f"INTERVAL {limit}")
    newest = matches.agg(F.max("logged_at").alias("newest"))
    return (
        matches.where(F.col("logged_at").isNull() | (F.col("logged_at") > due))
        .join(F.broadcast(newest), due < F.col("newest"))
        .select(*POSITION, *MATCHED)
    )


def receipt_match_stream(
    spark: SparkSession,
    root: str,
    limit: str = "5 minutes",
    path: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Live watch on the publisher: acknowledged records that the log doesn't show in time."""
    path = path or scratch_path(spark, "receipt-matches")
    checkpoint = checkpoint or scratch_path(spark, "receipt-matches-ckpt")
    matches = receipt_matches(receipt_stream(spark, root), log_stream(spark, root))
    run(start_changelog(matches, path, checkpoint))
    return overdue_receipts(read_changelog(spark, path, matches.schema, POSITION, MATCHED), limit)


def _allowed_silence(interval: str = "poll_interval_s") -> Column:
    """Microseconds a list may be quiet: twice its polling interval."""
    return F.col(interval).cast("long") * 2_000_000


def _watched(registry: DataFrame) -> DataFrame:
    return registry.where("active").select("list_id", "poll_interval_s", "added_at")


def signs_of_life(pages: DataFrame, registry: DataFrame) -> DataFrame:
    """First and last landing time per active list and span of its allowed silence.

    Two signs in one span are never too far apart, so the two ends of each span
    are all that is needed to find silences, whatever the order of landing.
    Pages of other lists or of none share one row with a null ``list_id``: they
    only show that time has passed. A changed polling interval needs a new checkpoint.
    """
    lists = _watched(registry).select(F.col("list_id").alias("watched"), "poll_interval_s")
    width = F.greatest(_allowed_silence(), F.lit(1))
    return (
        pages.select("list_id", "landed_at")
        .join(lists, F.col("list_id") == F.col("watched"), "left")
        .groupBy(
            F.col("watched").alias("list_id"),
            F.floor(F.unix_micros("landed_at") / width).alias("span"),
        )
        .agg(F.min("landed_at").alias("first_sign"), F.max("landed_at").alias("last_sign"))
    )


def silences(signs: DataFrame, registry: DataFrame) -> DataFrame:
    """(list_id, quiet_since, alert_at) for every silence over twice the polling interval.

    Watching starts when the list was added or the first page of any list landed,
    whichever is later; a list that never lands a page is quiet from then on.
    """
    seen = signs.agg(F.min("first_sign").alias("opened"), F.max("last_sign").alias("newest"))
    lists = (
        _watched(registry)
        .join(F.broadcast(seen.where("newest IS NOT NULL")), F.lit(True))
        .withColumn("start", F.greatest("added_at", "opened"))
    )
    starts = lists.select("list_id", F.col("start").alias("first_sign"), F.col("start").alias("last_sign"))
    later = signs.join(lists, "list_id").where("last_sign >= start").select(
        "list_id", F.greatest("first_sign", "start").alias("first_sign"), "last_sign"
    )
    following = F.lead("first_sign").over(Window.partitionBy("list_id").orderBy("last_sign", "first_sign"))
    alert_at = F.timestamp_micros(F.unix_micros("last_sign") + _allowed_silence())
    return (
        starts.unionByName(later)
        .withColumn("next_sign", following)
        .join(lists.select("list_id", "poll_interval_s", "newest"), "list_id")
        .withColumn("alert_at", alert_at)
        .where("alert_at < newest AND (next_sign IS NULL OR next_sign > alert_at)")
        .select("list_id", F.col("last_sign").alias("quiet_since"), "alert_at")
        .distinct()
    )


def start_quiet_alerts(
    pages: DataFrame, registry: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep a table of alerts at ``path``/alerts while pages land.

    After each micro-batch the alerts that are new are added, and those that a
    page landing late has disproved are taken back. A replayed batch replaces
    its own rows. ``read_quiet_alerts`` gives the alerts that stand.
    """
    spark = pages.sparkSession
    signs = signs_of_life(pages, registry)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, f"{path}/signs", batch_id)
        now = silences(read_changelog(spark, f"{path}/signs", signs.schema, ["list_id", "span"], SIGNS), registry)
        now = now.withColumn("stands", F.lit(True))
        if batch_id:
            told = _alerts(spark, path, before=batch_id).where("stands").withColumn("stands", F.lit(False))
            both = now.unionByName(told).groupBy(*SILENCE, "alert_at")
            now = both.agg(F.max("stands").alias("stands"), F.count(F.lit(1)).alias("n")).where("n = 1").drop("n")
        write_changes(now, f"{path}/alerts", batch_id)

    return (
        signs.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def _alerts(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    schema = "list_id string, quiet_since timestamp, alert_at timestamp, stands boolean"
    return read_changelog(spark, f"{path}/alerts", schema, SILENCE, ["alert_at", "stands"], before)


def read_quiet_alerts(spark: SparkSession, path: str) -> DataFrame:
    return _alerts(spark, path).where("stands").drop("stands")


def quiet_list_alerts_stream(
    spark: SparkSession, root: str, path: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Alerts for active lists that are no longer polled, raised while the list itself is silent."""
    path = path or scratch_path(spark, "quiet-lists")
    checkpoint = checkpoint or scratch_path(spark, "quiet-lists-ckpt")
    run(start_quiet_alerts(page_stream(spark, root), tables.followed_lists(spark, root), path, checkpoint))
    return read_quiet_alerts(spark, path)
