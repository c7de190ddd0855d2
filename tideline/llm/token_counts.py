"""Token totals by source, language and tokenizer version, kept up to date by deltas.

Changes to documents arrive in batches, as a change feed: inserted and deleted
rows, and updated rows as they were before and after. Each row adds or takes
away its tokens, so a batch boils down to one signed sum per group. The totals
are the sums over all committed batches; no document is counted again.

A rollup is a folder with two tables. ``deltas`` holds the sums of each
attempt to write a batch, and ``commits`` names the attempt that counts. A
batch sent twice, or written again after a failure, changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.tokens import word_ids

GROUP = ["source", "lang", "tokenizer"]
#: What a row of the change feed does to the totals.
SIGNS = {"insert": 1, "update_postimage": 1, "update_preimage": -1, "delete": -1}

_DELTAS = "batch string, attempt string, source string, lang string, tokenizer string, documents long, tokens long"
_COMMITS = "batch string, attempt string"


def _counter(path: str):
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        ids = word_ids(path)
        return pd.Series([len(ids.of(t)) // 4 for t in texts], dtype="int64")

    return count


def signed_totals(changes: DataFrame, tokenizers: Mapping[str, str]) -> DataFrame:
    """(source, lang, tokenizer, documents, tokens): what a batch of changes adds.

    ``changes`` has text, source, lang and change (a key of ``SIGNS``; null
    means insert); ``tokenizers`` maps each version to its tokenizer file. A
    null text is a document without tokens; null sources and languages form
    groups of their own. An unknown kind of change stops the job.
    """
    sign = F.coalesce(
        *[F.when(F.col("change") == k, F.lit(v)) for k, v in SIGNS.items()],
        F.when(F.col("change").isNull(), F.lit(1)),
        F.raise_error(F.concat(F.lit("unknown kind of change: "), "change")).cast("int"),
    )
    text = F.coalesce("text", F.lit(""))
    counts = F.array(
        *[
            F.struct(F.lit(name).alias("tokenizer"), _counter(path)(text).alias("n"))
            for name, path in tokenizers.items()
        ]
    )
    return (
        changes.select("source", "lang", sign.alias("sign"), F.inline(counts))
        .groupBy(*GROUP)
        .agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("n")).alias("tokens"))
    )


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def commit(
    changes: DataFrame, rollup: str, batch: str, tokenizers: Mapping[str, str]
) -> bool:
    """Add one batch of changes to the rollup; False if that batch was committed before."""
    spark = changes.sparkSession
    if not _read(spark, f"{rollup}/commits", _COMMITS).where(F.col("batch") == batch).isEmpty():
        return False
    attempt = uuid.uuid4().hex
    stamp = {"batch": F.lit(batch), "attempt": F.lit(attempt)}
    delta = signed_totals(changes, tokenizers).withColumns(stamp)
    names = [c.split()[0] for c in _DELTAS.split(", ")]
    delta.select(*names).write.mode("append").parquet(f"{rollup}/deltas")
    done = spark.range(1).select(*[v.alias(k) for k, v in stamp.items()])
    done.coalesce(1).write.mode("append").parquet(f"{rollup}/commits")
    return True


def totals(spark: SparkSession, rollup: str) -> DataFrame:
    """(source, lang, tokenizer, documents, tokens) over all committed batches.

    If two writers committed the same batch at once, one attempt counts. Groups
    whose documents were all deleted are left out.
    """
    valid = _read(spark, f"{rollup}/commits", _COMMITS).groupBy("batch").agg(
        F.min("attempt").alias("attempt")
    )
    return (
        _read(spark, f"{rollup}/deltas", _DELTAS)
        .join(valid, ["batch", "attempt"], "left_semi")
        .groupBy(*GROUP)
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents != 0 or tokens != 0")
    )
