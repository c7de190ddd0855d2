"""Order-dependent steps that stay parallel when one key holds most rows.

A window partitioned by a key alone sends every row of that key to one task.
When one list, author or log partition holds a large share of the data, that
task becomes the whole job. These helpers split each key's ordered rows into
buckets (an hour of time, a range of offsets), do the ordered work inside each
(key, bucket) in parallel, and then stitch neighbouring buckets together using
one summary row per bucket, so the only per-key window runs over bucket
summaries whose number is bounded by the time span, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_SECONDS = 3600


def time_bucket(ts: Column | str, seconds: int = HOUR_SECONDS) -> Column:
    """The index of the fixed-length time bucket holding an instant."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000)).cast("long")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[Column],
    carry: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: its value on the previous row.

    Rows are ordered within ``keys`` by ``bucket`` and then by ``order``,
    which must be ascending column expressions (negate a number for a
    descending tie-break); ``bucket`` must not decrease along that order. The first row of a key gets
    nulls. The result also carries ``_first_of_key`` (true on the first row).
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, bucket).orderBy(*order)
    inner = df.withColumn("_rn", F.row_number().over(w))
    for c in carry:
        inner = inner.withColumn(f"{prefix}{c}", F.lag(c).over(w))
    sort_cols = [f"_s{i}" for i in range(len(order))]
    last = (
        inner.select(
            *keys,
            bucket,
            F.struct(
                *[o.alias(s) for o, s in zip(order, sort_cols)],
                *[F.col(c) for c in carry],
            ).alias("_row"),
        )
        .groupBy(*keys, bucket)
        .agg(F.max("_row").alias("_last"))
    )
    wb = Window.partitionBy(*keys).orderBy(bucket)
    last = last.select(*keys, bucket, F.lag("_last").over(wb).alias("_prev_last"))
    joined = inner.join(last, [*keys, bucket], "left")
    first_in_bucket = F.col("_rn") == 1
    for c in carry:
        joined = joined.withColumn(
            f"{prefix}{c}",
            F.when(first_in_bucket, F.col("_prev_last")[c]).otherwise(F.col(f"{prefix}{c}")),
        )
    joined = joined.withColumn(
        "_first_of_key", first_in_bucket & F.col("_prev_last").isNull()
    )
    return joined.drop("_rn", "_prev_last")


def with_running_max_before(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    bucket: str,
    out_col: str = "max_before",
) -> DataFrame:
    """Add the greatest ``value_col`` over rows with a smaller ``order_col`` in the same key.

    Within each (key, bucket) a running maximum is taken in parallel; the
    maxima of all earlier buckets of the key are combined from one summary row
    per bucket. Null when no earlier row exists.
    """
    keys = list(keys)
    w = (
        Window.partitionBy(*keys, bucket)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    inner = df.withColumn("_in_bucket_max", F.max(value_col).over(w))
    bucket_max = df.groupBy(*keys, bucket).agg(F.max(value_col).alias("_bmax"))
    wb = (
        Window.partitionBy(*keys)
        .orderBy(bucket)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_max = bucket_max.select(
        *keys, bucket, F.max("_bmax").over(wb).alias("_earlier_max")
    )
    joined = inner.join(bucket_max, [*keys, bucket], "left")
    return joined.withColumn(
        out_col, F.greatest(F.col("_in_bucket_max"), F.col("_earlier_max"))
    ).drop("_in_bucket_max", "_earlier_max")
