"""Running streaming jobs: sources over tables, file sinks and an update changelog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tideline.sources.tables import table_path

AVAILABLE_NOW = {"availableNow": True}


def table_stream(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A table read as a stream of its files, each file read once per checkpoint.

    The path is given as a pattern so that a table stored as a single file and
    a table stored as a folder of part files are both accepted.
    """
    path = table_path(root, name)
    pattern = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(pattern)


def start_file_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    partition_by: Sequence[str] = (),
    name: str | None = None,
) -> StreamingQuery:
    """Append a stream to Parquet files, exactly once per checkpoint.

    The file sink records each committed micro-batch in ``_spark_metadata``;
    readers of ``path`` see only committed batches, and a batch replayed after
    a failure is not written twice.
    """
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or AVAILABLE_NOW))
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def write_changes(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to a changelog, in place of what an earlier try of it wrote.

    A batch without rows leaves an empty file, so that the changelog can be read.
    """
    rows.write.mode("overwrite").parquet(f"{path}/_batch={batch_id}")


def start_changelog(
    df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write the rows an update-mode aggregation emits to a changelog table.

    Each micro-batch goes to its own ``_batch`` partition, written with a
    dynamic partition overwrite, so a batch replayed after a failure replaces
    its earlier partial write instead of adding to it. ``read_changelog``
    gives the current value of every key.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("_batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_batch")
            .parquet(path)
        )

    return (
        df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def read_changelog(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    keys: Sequence[str],
    values: Sequence[str],
    before: int | None = None,
) -> DataFrame:
    """The latest value of each key in a changelog: the row of its greatest batch.

    ``before`` leaves out the batch of that number and later ones.

    ``schema`` is the schema of the rows written; an empty changelog reads as
    no rows.
    """
    fields = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    log = spark.read.schema(StructType(list(fields.fields)).add("_batch", "long")).parquet(path)
    if before is not None:
        log = log.where(F.col("_batch") < before)
    latest = log.groupBy(*keys).agg(
        F.max(F.struct(F.col("_batch"), *[F.col(v) for v in values])).alias("_l")
    )
    return latest.select(*keys, *[F.col("_l")[v].alias(v) for v in values])


def run(*queries: StreamingQuery) -> None:
    """Wait for queries started with an ``availableNow`` trigger to finish."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
