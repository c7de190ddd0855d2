"""Publishing keyed records: to a Kafka topic or to a Parquet file log.

Batch writes append with no transaction, so running the same batch twice
leaves two copies, as a producer without transactions would. Streaming writes
to the file log are atomic per micro-batch: the file sink commits each batch
in its ``_spark_metadata`` log, readers of the root folder only see committed
batches, and a replay of a committed batch after a restart adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tideline.schemas import LOG

# Producer settings of a publisher that has every record acknowledged by all
# replicas, with idempotent retries and a 1 ms linger.
ACKED_KAFKA_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.linger.ms": "1",
}

LOG_COLUMNS = ["topic", "key", "value", "headers", "timestamp"]


def _log_frame(records: DataFrame) -> DataFrame:
    cols = [c for c in LOG_COLUMNS if c in records.columns]
    return records.select(*cols)


def log_publish(
    records: DataFrame,
    format: str = "parquet",
    path: str | None = None,
    options: dict[str, str] | None = None,
    checkpoint: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery | None:
    """Append records to a topic (``format="kafka"``) or a file log.

    ``options`` pass through to the writer, e.g. ``kafka.bootstrap.servers``
    and the producer settings in ``ACKED_KAFKA_OPTIONS``. Each record's topic
    column routes it. A streaming input starts and returns a query, which
    needs ``checkpoint``.
    """
    options = dict(options or {})
    frame = _log_frame(records)
    if format == "kafka":
        frame = frame.selectExpr(
            "topic", "key", "value", *(["headers"] if "headers" in frame.columns else [])
        )
    if records.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming publish needs a checkpoint location")
        writer = (
            frame.writeStream.format(format)
            .options(**options)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
        )
        if path is not None:
            writer = writer.option("path", path)
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        return writer.start()
    writer = frame.write.format(format).mode("append").options(**options)
    if path is not None:
        writer.save(path)
    else:
        writer.save()
    return None


def log_publish_atomic(
    records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Publish a stream of records to a Parquet file log, each micro-batch all or nothing."""
    if not records.isStreaming:
        raise ValueError("log_publish_atomic takes a streaming DataFrame")
    return log_publish(records, "parquet", path, checkpoint=checkpoint, trigger=trigger)


def read_file_log(spark: SparkSession, path: str) -> DataFrame:
    """The file log as a reader finds it: committed records only."""
    fields = [f for f in LOG.fields if f.name in LOG_COLUMNS]
    from pyspark.sql import types as T

    return spark.read.schema(T.StructType(fields)).parquet(path)
