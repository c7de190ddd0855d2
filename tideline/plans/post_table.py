"""Jobs that turn the log into the post table, and reports on the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.posts import post_struct_of_columns, wire_json
from tideline.operators import log as lg
from tideline.operators import pages as pg
from tideline.operators import records as rec
from tideline.plans.ingest import json_line_posts
from tideline.plans.quarantine import quarantine_rows
from tideline.schemas import POST_FIELDS
from tideline.session import scratch_path, use_utc
from tideline.sinks import table as tb
from tideline.sources import tables


def log_to_post_table(
    spark: SparkSession, root: str, path: str | None = None, reject_path: str | None = None
) -> DataFrame:
    """Decode the log, keep each post's latest delivery, write the partitioned post table.

    The table at ``path`` is replaced, so a rerun on the same log gives the
    same table. Undecodable records are appended to ``reject_path``.
    """
    use_utc(spark)
    records = tables.log_records(spark, root)
    _, rejects = lg.log_decode(records)
    rejects.write.mode("append").parquet(reject_path or scratch_path(spark, "log-rejects"))
    posts = lg.with_created_date(lg.post_dedupe(records))
    path = path or scratch_path(spark, "post-table")
    tb.post_table_sink(posts, path, mode="overwrite")
    return tb.read_post_table(spark, path)


def post_table_sink(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Persist the deduplicated log as a new table partitioned by creation date; read it back."""
    use_utc(spark)
    posts = lg.post_dedupe(tables.log_records(spark, root))
    path = path or scratch_path(spark, "post-table")
    tb.post_table_sink(posts, path)
    return tb.read_post_table(spark, path).select(*POST_FIELDS, "delivered_at", "created_date")


def post_change_capture(spark: SparkSession, root: str) -> DataFrame:
    """Per post id in the stored table or the log: insert, keep, update or unchanged."""
    use_utc(spark)
    stored = tables.stored_posts(spark, root).select(
        F.col("id"), F.struct(*[c for c in POST_FIELDS if c != "id"]).alias("s")
    )
    logged = lg.post_dedupe(tables.log_records(spark, root)).select(
        F.col("id"), F.struct(*[c for c in POST_FIELDS if c != "id"]).alias("l")
    )
    j = stored.join(logged, "id", "full_outer")
    change = (
        F.when(F.col("s").isNull(), F.lit("insert"))
        .when(F.col("l").isNull(), F.lit("keep"))
        .when(F.col("s").eqNullSafe(F.col("l")), F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    return j.select("id", change.alias("change"))


def post_table_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the stored post table per creation-date partition."""
    return (
        tables.stored_posts(spark, root)
        .groupBy("created_date")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def post_jsonl_export(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Export the stored posts as JSON Lines per creation date; return the lines as written."""
    use_utc(spark)
    path = path or scratch_path(spark, "post-jsonl")
    tb.export_jsonl(tables.stored_posts(spark, root), path, mode="overwrite")
    lines = spark.read.text(path)
    return lines.select(
        F.get_json_object("value", "$.id").alias("id"),
        F.col("created_date").cast("date").alias("created_date"),
        F.col("value").alias("line"),
    )


def rebuild_candidates(
    pages: DataFrame, lines: DataFrame, records: DataFrame, stored: DataFrame
) -> DataFrame:
    """Every version of a post that pages, raw lines, the log and the stored table hold."""
    landed = rec.normalize_elements(pg.valid_page_elements(pages), keep=["polled_at"])
    from_lines, _ = json_line_posts(lines)
    polled = landed.unionByName(from_lines).withColumnRenamed("polled_at", "delivered_at")
    logged, _ = lg.log_decode(records)
    columns = [*POST_FIELDS, "delivered_at"]
    return polled.select(columns).unionByName(logged.select(columns)).unionByName(stored.select(columns))


def latest_versions(candidates: DataFrame) -> DataFrame:
    """Per post id its latest version; ties go to the greatest wire JSON in byte order.

    Versions are reduced before the shuffle, so a post published thousands of
    times is no hot key, and repeated rows change nothing.
    """
    value = wire_json(post_struct_of_columns()).cast("binary").alias("_value")
    version = F.struct("delivered_at", value, *[F.col(c) for c in POST_FIELDS if c != "id"])
    best = candidates.groupBy("id").agg(F.max(version).alias("_best"))
    return best.select("id", "_best.*").select(*POST_FIELDS, "delivered_at")


def post_table_rebuild(
    spark: SparkSession, root: str, path: str | None = None, reject_path: str | None = None
) -> DataFrame:
    """Rebuild the whole post table from everything kept, after a loss.

    Landed pages, raw lines, the log and the stored table are merged into a new
    table at ``path``, partitioned by creation date; what any of them had to set
    aside is appended to ``reject_path``. Running it again with the new table in
    place of the stored one gives the same table.
    """
    use_utc(spark)
    candidates = rebuild_candidates(
        tables.timeline_pages(spark, root),
        tables.page_lines(spark, root),
        tables.log_records(spark, root),
        tables.stored_posts(spark, root),
    )
    quarantine_rows(spark, root).write.mode("append").parquet(
        reject_path or scratch_path(spark, "rebuild-rejects")
    )
    path = path or scratch_path(spark, "rebuilt-post-table")
    tb.post_table_sink(latest_versions(candidates), path)
    return tb.read_post_table(spark, path)


def post_table_upsert(spark: SparkSession, root: str, reject_path: str | None = None) -> DataFrame:
    """The stored post table after merging the log into a copy of it; the given table stays as it is.

    Log records that don't decode are set aside in ``reject_path``.
    """
    use_utc(spark)
    path = scratch_path(spark, "post-table-upsert")
    tables.stored_posts(spark, root).select(*tb.TABLE_COLUMNS).write.partitionBy(
        "created_date"
    ).parquet(path)
    reject_path = reject_path or scratch_path(spark, "upsert-rejects")
    tb.upsert_posts(spark, path, tables.log_records(spark, root), reject_path)
    return tb.read_post_table(spark, path)
