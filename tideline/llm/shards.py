"""Training shards that all have the corpus's mixture of sources.

Rows are shuffled by a seeded hash within each source and given their
fractional rank there, ``(rank + 0.5) / rows of the source``. Sorted by that
fraction the sources interleave in proportion, so cutting the order into equal
runs gives every shard its share of every source, to within one row.

Ranks are global but no group is ranked in one task. A source is dealt into
about sqrt(rows) ranges of the hash, ranked range by range, and each range is
shifted by the row count of those before it; the fractions are treated likewise.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.common import materialize, ranked


def proportional_shards(
    docs: DataFrame, shards: int, stratum: Column, seed: int = 17
) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns only serve ``stratum``.
    Shard sizes differ by one row at most; ``slot`` counts from 0 in each shard.
    ``size`` is the text's UTF-8 length plus 1. A null text has no bytes, null
    strata form a stratum of their own, repeated rows are placed one by one,
    and an empty table gives an empty result.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.coalesce(F.concat(F.lit("="), stratum.cast("string")), F.lit("")).alias("stratum"),
    ).withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_crc32"), 1)
    )
    total = docs.count()
    ranges = isqrt(total) + 2
    order = ["draw", "doc_id", "text_crc32", "size"]
    width = 2**63 // ranges + 1
    drawn = ranked(
        rows.withColumn("range", F.floor(F.col("draw") / F.lit(width))), ["stratum"], "range", order
    )
    shares = materialize(
        drawn.withColumn("share", (F.col("rank") + 0.5) / F.col("total")).drop("rank", "total"),
        "shares",
    )
    mixed = ranked(
        shares.withColumn("all", F.lit(0)).withColumn("range", F.floor(F.col("share") * ranges)),
        ["all"],
        "range",
        ["share", "stratum", *order],
    )
    placed = mixed.withColumn("shard", F.expr(f"rank * {shards} div {max(total, 1)}"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.col("shard").cast("int").alias("shard"),
        F.expr(f"rank - (shard * {total} + {shards - 1}) div {shards}").alias("slot"),
    )
