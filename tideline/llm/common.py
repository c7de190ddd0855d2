"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.session import scratch_path

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = "[\\x20\\x09-\\x0D]+"
WORD = "[^\\x20\\x09-\\x0D]+"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table; ``root`` is the folder that holds ``<name>.parquet``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a result once to the shared checkpoint folder and read it back.

    Later steps then read it instead of computing it again, and a lost executor
    costs only the tasks it was running.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where lambdas in it repeat."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ranked(rows: DataFrame, group: list[str], bucket: str, order: list[str]) -> DataFrame:
    """Adds ``rank`` (from 0) and ``total`` per group, ordered by bucket and then by ``order``.

    Each bucket is ranked by itself and shifted by the rows of those before it,
    so no task holds a whole group. ``order`` must tell the rows of a bucket apart.
    """
    over = Window.partitionBy(*group).orderBy(bucket)
    sizes = rows.groupBy(*group, bucket).agg(F.count(F.lit(1)).alias("n"))
    starts = sizes.select(
        *group,
        bucket,
        (F.sum("n").over(over) - F.col("n")).alias("_before"),
        F.sum("n").over(Window.partitionBy(*group)).alias("total"),
    )
    inside = Window.partitionBy(*group, bucket).orderBy(*order)
    return (
        rows.withColumn("_inside", F.row_number().over(inside) - 1)
        .join(starts, [*group, bucket])
        .withColumn("rank", F.col("_before") + F.col("_inside"))
        .drop("_before", "_inside", bucket)
    )
