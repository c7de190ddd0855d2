"""Audits of the publisher: its receipts held against the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.quantiles import exact_percentiles
from tideline.session import use_utc
from tideline.sources import tables

POSITION = ["topic", "partition", "offset"]


def positions(spark: SparkSession, root: str) -> DataFrame:
    """One row per log position that the log holds or a receipt names.

    Columns: topic, partition, offset, logged, acknowledged, key, timestamp (of
    the log record) and polled_at (the earliest of the receipts). Both tables
    meet in one aggregate, which combines before the shuffle.
    """
    use_utc(spark)
    logged = tables.log_records(spark, root).select(
        *POSITION, F.lit(True).alias("logged"), "key", "timestamp"
    )
    receipts = tables.publish_receipts(spark, root).dropna(subset=POSITION)
    acknowledged = receipts.select(*POSITION, F.lit(True).alias("acknowledged"), "polled_at")
    return (
        logged.unionByName(acknowledged, allowMissingColumns=True)
        .groupBy(*POSITION)
        .agg(
            F.count("logged").cast("boolean").alias("logged"),
            F.count("acknowledged").cast("boolean").alias("acknowledged"),
            F.min("key").alias("key"),
            F.min("timestamp").alias("timestamp"),
            F.min("polled_at").alias("polled_at"),
        )
    )


def publish_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Acknowledged records that the log lacks, and logged records without a receipt."""
    return (
        positions(spark, root)
        .where("logged != acknowledged")
        .select(
            *POSITION,
            F.when(F.col("logged"), "unacknowledged").otherwise("lost").alias("problem"),
            "key",
            "polled_at",
        )
    )


def log_lag_by_partition(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition and UTC hour: seconds from a record's poll to its log timestamp.

    Records without a receipt that names a poll time count in ``records`` only.
    """
    micros = F.unix_micros("timestamp") - F.unix_micros("polled_at")
    lags = (
        positions(spark, root)
        .where("logged")
        .select(
            F.struct("topic", "partition", F.date_trunc("hour", "timestamp").alias("hour")).alias("at"),
            (micros / 1e6).alias("lag"),
        )
    )
    counts = lags.groupBy("at").agg(
        F.count(F.lit(1)).alias("records"), F.count("lag").alias("timed_records")
    )
    names = ["median_lag_s", "p95_lag_s", "max_lag_s"]
    shares = exact_percentiles(lags, "at", "lag", [0.5, 0.95, 1.0], names)
    return counts.join(shares, "at", "left").select("at.*", "records", "timed_records", *names)
