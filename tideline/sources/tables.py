"""Read the ingest tables with their fixed schemas.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part files).
Reading with an explicit schema keeps the plan stable and lets Catalyst push
filters and column selections into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One ingest table by name, read with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def timeline_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "timeline_pages")


def followed_lists(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "followed_lists")


def page_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_lines")


def log_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_records")


def stored_posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_posts")


def publish_receipts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "publish_receipts")
