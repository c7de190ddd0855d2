"""Streaming jobs over the published log: decode, bounded dedupe, post table append."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import log as lg
from tideline.schemas import LOG, POST_FIELDS
from tideline.session import scratch_path, use_utc
from tideline.sinks.table import post_table_sink, read_post_table
from tideline.streaming.runner import run, start_file_sink, table_stream

DEFAULT_DELAY = "10 minutes"


def log_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    use_utc(spark)
    return table_stream(spark, root, "log_records", LOG, max_files_per_trigger)


def dedupe_within(posts: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Drop repeat deliveries of a post id arriving within ``delay`` of delivery time.

    State per id is kept until the watermark on delivered_at passes; after
    that, a new delivery of the same id is emitted again, and a delivery more
    than ``delay`` behind the newest seen is dropped as late.
    """
    return posts.withWatermark("delivered_at", delay).dropDuplicatesWithinWatermark(["id"])


def log_decode_stream(
    spark: SparkSession,
    root: str,
    path: str | None = None,
    reject_path: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Decode the log as it arrives into typed posts; undecodable records go to rejects."""
    path = path or scratch_path(spark, "decoded-log")
    reject_path = reject_path or scratch_path(spark, "decoded-log-rejects")
    checkpoint = checkpoint or scratch_path(spark, "decoded-log-ckpt")
    posts, rejects = lg.log_decode(log_stream(spark, root))
    run(
        start_file_sink(posts, path, f"{checkpoint}/posts"),
        start_file_sink(rejects, reject_path, f"{checkpoint}/rejects"),
    )
    return spark.read.parquet(path).select(
        "partition", "offset", *POST_FIELDS, "delivered_at"
    )


def post_dedupe_stream(
    spark: SparkSession,
    root: str,
    delay: str = DEFAULT_DELAY,
    path: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Decoded posts with repeat deliveries dropped using bounded state."""
    path = path or scratch_path(spark, "dedupe-stream")
    checkpoint = checkpoint or scratch_path(spark, "dedupe-stream-ckpt")
    posts, _ = lg.log_decode(log_stream(spark, root))
    deduped = dedupe_within(posts.drop("partition", "offset"), delay)
    run(start_file_sink(deduped, path, checkpoint))
    return spark.read.parquet(path).select(*POST_FIELDS, "delivered_at")


def log_to_post_table_stream(
    spark: SparkSession,
    root: str,
    delay: str = DEFAULT_DELAY,
    path: str | None = None,
    reject_path: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Decode the arriving log, drop repeats within ``delay``, append to the post table."""
    path = path or scratch_path(spark, "post-table-stream")
    reject_path = reject_path or scratch_path(spark, "post-table-stream-rejects")
    checkpoint = checkpoint or scratch_path(spark, "post-table-stream-ckpt")
    posts, rejects = lg.log_decode(log_stream(spark, root))
    deduped = lg.with_created_date(dedupe_within(posts.drop("partition", "offset"), delay))
    run(
        post_table_sink(deduped, path, checkpoint=f"{checkpoint}/posts"),
        start_file_sink(rejects, reject_path, f"{checkpoint}/rejects"),
    )
    return read_post_table(spark, path)


__all__ = [
    "F",
    "dedupe_within",
    "log_decode_stream",
    "log_stream",
    "log_to_post_table_stream",
    "post_dedupe_stream",
]
