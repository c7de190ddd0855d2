"""Exact percentiles per group without sorting a whole group in one task.

The percentile p of n values is the k-th smallest, k = ceil(p * n), that is
the smallest value with at least p of the values at or below it.

A naive exact percentile sorts each group in one task. Instead, values are
first counted per (group, coarse bucket) with a map-side combined aggregate;
running counts over those bucket summaries locate the bucket holding each
target rank; only rows of the located buckets are then ranked, within
(group, bucket). The per-group window runs over bucket summaries, bounded by
the value range divided by the bucket width, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame,
    key: str,
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    bucket_width: float = 1.0,
) -> DataFrame:
    """Per ``key``: ``n`` and, for each p in ``probs``, the exact percentile in ``names``.

    Null values are ignored. ``bucket_width`` is the coarse bucket size in the
    units of ``value``; any positive width gives exact results.
    """
    vals = df.select(key, value).where(F.col(value).isNotNull())
    vals = vals.withColumn("_b", F.floor(F.col(value) / F.lit(bucket_width)).cast("long"))
    hist = vals.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_c"))
    wcum = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("_c").over(wcum)).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(key))
    )
    targets = hist.select(
        key,
        "_b",
        "_c",
        "_cum",
        "_n",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("q"), F.lit(float(p)).alias("p"))
                    for i, p in enumerate(probs)
                ]
            )
        ).alias("_t"),
    )
    targets = targets.withColumn(
        "_k", F.greatest(F.ceil(F.col("_t.p") * F.col("_n")), F.lit(1)).cast("long")
    ).where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
    targets = targets.select(
        key,
        "_b",
        "_n",
        F.col("_t.q").alias("_q"),
        (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_r"),
    )
    wanted = targets.select(key, "_b").distinct()
    ranked = vals.join(wanted, [key, "_b"], "left_semi").withColumn(
        "_r",
        F.row_number().over(Window.partitionBy(key, "_b").orderBy(value)),
    )
    picked = ranked.join(targets, [key, "_b", "_r"]).select(
        key, "_n", "_q", F.col(value).alias("_v")
    )
    out = picked.groupBy(key, "_n").pivot("_q", list(range(len(probs)))).agg(F.first("_v"))
    return out.select(
        key,
        F.col("_n").alias("n"),
        *[F.col(str(i)).alias(name) for i, name in enumerate(names)],
    )
