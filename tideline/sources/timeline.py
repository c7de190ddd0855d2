"""Landed poll responses: batch scan and incremental stream with a list filter."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.schemas import PAGE


def check_list_ids(list_ids: Iterable[str] | None) -> list[str] | None:
    """Validate requested list ids: each must be a number written as digits."""
    if list_ids is None:
        return None
    ids = list(list_ids)
    for list_id in ids:
        if not isinstance(list_id, str) or not list_id.isascii() or not list_id.isdigit():
            raise ValueError(f"list id must be all digits: {list_id!r}")
    return ids


def keep_lists(pages: DataFrame, list_ids: Iterable[str] | None) -> DataFrame:
    """Keep pages of the requested lists, and pages whose list is unknown.

    Pages with a null list id are kept so that they reach the reject table
    instead of vanishing silently.
    """
    ids = check_list_ids(list_ids)
    if ids is None:
        return pages
    return pages.where(F.col("list_id").isNull() | F.col("list_id").isin(ids))


def timeline_scan(
    spark: SparkSession,
    path: str,
    list_ids: Iterable[str] | None = None,
    format: str = "parquet",
) -> DataFrame:
    """Read landed pages with the fixed page schema.

    ``format`` is ``parquet`` for pages landed as Parquet, or ``json`` for one
    page object per line. The list filter is pushed down to the Parquet scan.
    """
    ids = check_list_ids(list_ids)
    reader = spark.read.schema(PAGE)
    if format == "json":
        reader = reader.option("mode", "PERMISSIVE")
    pages = reader.format(format).load(path)
    return keep_lists(pages, ids)


def timeline_stream(
    spark: SparkSession,
    path: str,
    list_ids: Iterable[str] | None = None,
    format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed pages as a stream: each landed file is read once per checkpoint."""
    ids = check_list_ids(list_ids)
    reader = spark.readStream.schema(PAGE).format(format)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return keep_lists(reader.load(path), ids)
