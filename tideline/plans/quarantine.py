"""One quarantine table for everything set aside, and the batch record publisher."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import log as lg
from tideline.operators import pages as pg
from tideline.plans.ingest import ingest_records, json_lines_split
from tideline.session import scratch_path, use_utc
from tideline.sinks.log import log_publish as publish
from tideline.sinks.log import read_file_log
from tideline.sources import tables

QUARANTINE_COLUMNS = ["source", "fetch_id", "list_id", "polled_at", "reason", "payload"]


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rejected pages, raw lines, posts and log records, each with its source table and reason."""
    pages = pg.rejects_of(tables.timeline_pages(spark, root)).select(
        F.lit("timeline_pages").alias("source"),
        "fetch_id",
        "list_id",
        "polled_at",
        "reason",
        "payload",
    )
    _, line_rejects = json_lines_split(tables.page_lines(spark, root))
    lines = line_rejects.select(
        F.lit("page_lines").alias("source"), "fetch_id", "list_id", "polled_at", "reason", "payload"
    )
    _, log_rejects = lg.log_decode(tables.log_records(spark, root))
    records = log_rejects.select(
        F.lit("log_records").alias("source"),
        F.lit(None).cast("long").alias("fetch_id"),
        F.lit(None).cast("string").alias("list_id"),
        "polled_at",
        "reason",
        "payload",
    )
    return pages.unionByName(lines).unionByName(records)


def reject_quarantine(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Append every reject to the quarantine table and return the table."""
    use_utc(spark)
    path = path or scratch_path(spark, "quarantine")
    quarantine_rows(spark, root).write.mode("append").parquet(path)
    return spark.read.parquet(path).select(*QUARANTINE_COLUMNS)


def log_publish(
    spark: SparkSession,
    root: str,
    path: str | None = None,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame | None:
    """Append the keyed records of the landed pages to a log; return what a reader finds.

    With ``format="kafka"``, ``options`` carry the broker settings and the
    producer settings (for example ``sinks.log.ACKED_KAFKA_OPTIONS``) and the
    records go to the topic named in each record; nothing is read back then.
    """
    use_utc(spark)
    records = ingest_records(tables.timeline_pages(spark, root)).drop("headers")
    if format == "kafka":
        publish(records, format, None, options)
        return None
    path = path or scratch_path(spark, "published-log")
    publish(records, format, path, options)
    return read_file_log(spark, path).select("topic", "key", "value", "timestamp")
