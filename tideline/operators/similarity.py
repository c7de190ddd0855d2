"""Near-duplicate detection by word shingles, MinHash and banded locality-sensitive hashing.

Shingles are hashed to 64 bits (a collision between two distinct shingles of
the compared posts has probability about 2^-64 per pair). Posts whose shingle
sets are identical are first collapsed to one representative set, so repeated bodies (retweets copy an earlier body) never
produce candidate pairs; only distinct sets go through LSH. Candidates that
share a band are verified with the exact Jaccard similarity, so every
returned pair truly qualifies. With 20 bands of 5 rows, a pair at similarity
0.8 becomes a candidate with probability 1 - (1 - 0.8^5)^20, above 0.999.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.functions.text import normalized_words
from tideline.operators import minhash_udf
from tideline.session import checkpoint_root

BANDS = 20
ROWS = 5


def hashed_shingles(body: Column, width: int = 3) -> Column:
    """Sorted distinct 64-bit hashes of a body's word shingles.

    Words are normalized by Spark expressions; the shingles are hashed in
    Arrow batches. A body with fewer than ``width`` words is one shingle.
    """

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def _hash(words: pd.Series) -> pd.Series:
        return minhash_udf.shingle_hashes(words, width)

    return _hash(normalized_words(body))


def minhash_of_hashes(hashes: Column, k: int) -> Column:
    """k MinHash values of a shingle-hash set, computed with numpy in Arrow batches."""

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def _sig(hs: pd.Series) -> pd.Series:
        return minhash_udf.minhash_signatures(hs, k)

    return _sig(hashes)


def jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def near_duplicate_pairs(
    posts: DataFrame,
    threshold: float = 0.8,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """Pairs (id_a, id_b, similarity) of posts with shingle Jaccard similarity >= threshold.

    ``posts`` has ``id`` (numeric text), ``id_num`` and ``body``; ids are
    ordered as numbers, id_a < id_b.
    """
    checkpoint_root(posts.sparkSession)
    sets = posts.select("id", "id_num", hashed_shingles(F.col("body")).alias("sh"))
    # Every branch below reads the hashed sets and signatures instead of hashing again.
    sets = sets.withColumn("set_key", F.xxhash64("sh")).checkpoint()
    reps = sets.groupBy("set_key", "sh").agg(F.count(F.lit(1)).alias("_n"))
    reps = reps.select("set_key", "sh").withColumn(
        "mh", minhash_of_hashes(F.col("sh"), bands * rows)
    ).checkpoint()
    banded = reps.select(
        "set_key",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(bands - 1)),
                lambda b: F.xxhash64(F.slice("mh", b * rows + 1, rows)),
            )
        ).alias("band", "bucket"),
    )
    cand = (
        banded.alias("x")
        .join(banded.alias("y"), ["band", "bucket"])
        .where(F.col("x.set_key") < F.col("y.set_key"))
        .select(F.col("x.set_key").alias("ka"), F.col("y.set_key").alias("kb"))
        .distinct()
    )
    shs = reps.select("set_key", "sh")
    verified = (
        cand.join(shs.withColumnRenamed("set_key", "ka").withColumnRenamed("sh", "sa"), "ka")
        .join(shs.withColumnRenamed("set_key", "kb").withColumnRenamed("sh", "sb"), "kb")
        .select("ka", "kb", jaccard(F.col("sa"), F.col("sb")).alias("similarity"))
        .where(F.col("similarity") >= F.lit(threshold))
    )
    members = sets.select("set_key", "id", "id_num")
    across = (
        verified.join(members.toDF("ka", "ia", "na"), "ka")
        .join(members.toDF("kb", "ib", "nb"), "kb")
        .select("ia", "na", "ib", "nb", "similarity")
    )
    within = (
        members.alias("x")
        .join(members.alias("y"), "set_key")
        .where(F.col("x.id_num") < F.col("y.id_num"))
        .select(
            F.col("x.id").alias("ia"),
            F.col("x.id_num").alias("na"),
            F.col("y.id").alias("ib"),
            F.col("y.id_num").alias("nb"),
            F.lit(1.0).alias("similarity"),
        )
    )
    pairs = across.unionByName(within)
    return pairs.select(
        F.when(F.col("na") < F.col("nb"), F.col("ia")).otherwise(F.col("ib")).alias("id_a"),
        F.when(F.col("na") < F.col("nb"), F.col("ib")).otherwise(F.col("ia")).alias("id_b"),
        "similarity",
    ).where(F.col("id_a") != F.col("id_b"))
