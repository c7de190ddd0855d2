"""The post table: a Parquet table partitioned by the UTC creation date.

Batch writes refuse an existing target by default; streams always append, and
the file sink commits each micro-batch atomically. The upsert rewrites only the
date partitions that a merge touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideline.session import checkpoint_root
from tideline.functions.posts import post_struct_of_columns, wire_json
from tideline.operators.log import decoded_with_value, latest_decoded, log_decode, with_created_date
from tideline.schemas import POST_FIELDS, STORED_POST

TABLE_COLUMNS = [*POST_FIELDS, "created_date", "delivered_at"]


def post_table_sink(
    posts: DataFrame,
    path: str,
    mode: str = "errorifexists",
    checkpoint: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery | None:
    """Write posts partitioned by created_date (added from createdAt when missing), zstd Parquet.

    A batch write uses ``mode`` (refusing an existing target by default). A
    streaming input always appends and needs ``checkpoint``.
    """
    if "created_date" not in posts.columns:
        posts = with_created_date(posts)
    if posts.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming write needs a checkpoint location")
        writer = (
            posts.writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", checkpoint)
            .option("compression", "zstd")
            .partitionBy("created_date")
            .outputMode("append")
            .trigger(**(trigger or {"availableNow": True}))
        )
        return writer.start()
    (
        posts.write.mode(mode)
        .option("compression", "zstd")
        .partitionBy("created_date")
        .parquet(path)
    )
    return None


def read_post_table(spark: SparkSession, path: str) -> DataFrame:
    """The post table with its fixed schema (created_date comes from the folder names)."""
    return spark.read.schema(STORED_POST).parquet(path).select(*TABLE_COLUMNS)


def merge_candidates(records: DataFrame) -> DataFrame:
    """One candidate per post id from log records: the latest decoding record."""
    latest = latest_decoded(decoded_with_value(records))
    return with_created_date(latest).select(*TABLE_COLUMNS)


def _partition(path: str, date: dt.date | None) -> str:
    return f"{path}/created_date={date or '__HIVE_DEFAULT_PARTITION__'}"


def upsert_posts(spark: SparkSession, path: str, records: DataFrame, reject_path: str | None = None) -> int:
    """Merge the latest logged version of each post into the post table at ``path``, in place.

    A logged version wins if the post is new or its delivery is later than the
    stored one. First only ids, dates and delivery times are read, to find the
    dates that gain or lose a post; only these partitions are then read, merged
    and overwritten. The merge is checkpointed before, so the rewrite does not
    read the files it replaces. Records that don't decode are appended to
    ``reject_path``. Returns the number of rows inserted or replaced; a rerun with
    the same log returns 0 and leaves the table as it is.
    """
    checkpoint_root(spark)
    if reject_path:
        log_decode(records)[1].write.mode("append").parquet(reject_path)
    logged = merge_candidates(records)
    held = read_post_table(spark, path).select(
        "id", F.col("created_date").alias("old_date"), F.col("delivered_at").alias("old_time"), F.lit(True).alias("held")
    )
    newer = F.col("held").isNull() | (F.col("delivered_at") > F.col("old_time"))
    changed = logged.join(held, "id", "left").where(newer).checkpoint(eager=True)
    n_changed = changed.count()
    if n_changed == 0:
        return 0
    moved = F.when(F.col("held"), F.array("created_date", "old_date")).otherwise(F.array("created_date"))
    # At most one row per calendar day.
    dates = {r["date"] for r in changed.select(F.explode(moved).alias("date")).distinct().collect()}
    known = [d for d in dates if d]
    touched = F.col("created_date").isin(known) if known else F.lit(False)
    if None in dates:
        touched = touched | F.col("created_date").isNull()
    kept = read_post_table(spark, path).where(touched).join(changed.select("id"), "id", "left_anti")
    merged = kept.select(*TABLE_COLUMNS).unionByName(changed.select(*TABLE_COLUMNS)).checkpoint(eager=True)
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy("created_date")
        .parquet(path)
    )
    left = {r["created_date"] for r in merged.select("created_date").distinct().collect()}
    for date in dates - left:
        merged.limit(0).drop("created_date").write.mode("overwrite").parquet(_partition(path, date))
    return n_changed


def jsonl_lines(posts: DataFrame) -> DataFrame:
    """(id, created_date, line): each stored post as one JSON line in the wire format."""
    return posts.select("id", "created_date", wire_json(post_struct_of_columns()).alias("line"))


def export_jsonl(posts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write JSON Lines files, one folder per created_date."""
    jsonl_lines(posts).select("created_date", "line").write.mode(mode).partitionBy(
        "created_date"
    ).text(path)
