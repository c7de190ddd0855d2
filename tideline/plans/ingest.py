"""Ingest jobs: landed pages (or raw JSON lines) in, publishable keyed records out.

Each job takes ``(spark, root, ...)`` where ``root`` is the folder holding the
ingest tables, and returns a DataFrame. Jobs that write (the file log, the
reject table) write under the session's shared checkpoint folder unless a
target is given, and return what a reader of the target then finds.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.posts import post_fields, post_is_valid, wire_json
from tideline.operators import pages as pg
from tideline.operators import records as rec
from tideline.schemas import DEFAULT_TOPIC, HEADERS, PAGE_LINE, POST_FIELDS
from tideline.session import scratch_path, use_utc
from tideline.sinks.log import log_publish, read_file_log
from tideline.sources import tables
from tideline.sources.timeline import keep_lists


def _pages(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.timeline_pages(spark, root)


def timeline_scan(
    spark: SparkSession, root: str, list_ids: Iterable[str] | None = None
) -> DataFrame:
    """Landed pages of the requested lists (all by default) and of unknown lists."""
    return keep_lists(_pages(spark, root), list_ids)


def timeline_unwrap(spark: SparkSession, root: str) -> DataFrame:
    """One row per post element of every landed row, with position."""
    return pg.timeline_unwrap(_pages(spark, root))


def landed_page_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Landed pages with copies of the same fetcher response removed."""
    return pg.landed_page_dedupe(_pages(spark, root))


def poll_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The rejects of landed pages: failed and malformed polls, invalid posts."""
    _, rejects = pg.poll_rejects(_pages(spark, root))
    return rejects


def author_resolve(spark: SparkSession, root: str) -> DataFrame:
    return rec.author_resolve(_pages(spark, root))


def post_permalink(spark: SparkSession, root: str) -> DataFrame:
    return rec.post_permalink(_pages(spark, root))


def post_normalize(spark: SparkSession, root: str) -> DataFrame:
    return rec.post_normalize(_pages(spark, root))


def post_encode_json(spark: SparkSession, root: str) -> DataFrame:
    """The wire JSON of every delivered valid post, by (fetch_id, pos)."""
    posts = rec.post_normalize(_pages(spark, root), keep=("fetch_id", "pos"))
    return rec.post_encode_json(posts).select("fetch_id", "pos", "value")


def ingest_records(
    pages: DataFrame,
    topic: str = DEFAULT_TOPIC,
    attributes: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Rejects, unwrap, normalize and keyed records: pages in, records out.

    One record per valid post of each usable page, repeats across polls kept:
    topic, key (permalink), value (wire JSON), timestamp (poll time) and
    headers (the given attributes in order, values as UTF-8 bytes).
    On batch pages, copies of a landed page are collapsed here; on a stream
    they are collapsed by ``streaming.pages.distinct_landed_pages`` upstream.
    """
    elements = pg.valid_page_elements(pages)
    posts = rec.normalize_elements(elements)
    if not pages.isStreaming:
        posts = posts.dropDuplicates(["fetch_id", "pos"])
    return rec.keyed_records(posts, topic).withColumn(
        "headers", rec.attribute_headers(attributes)
    )


def ingest_records_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_records(_pages(spark, root))


def keyed_records(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """One log record per delivered valid post: topic, key, value, timestamp."""
    return ingest_records(_pages(spark, root), topic).drop("headers")


def record_headers(spark: SparkSession, root: str) -> DataFrame:
    """Keyed records carrying their list and that list's registered attributes."""
    pages = _pages(spark, root)
    posts = rec.post_normalize(pages)
    records = posts.select(
        F.lit(DEFAULT_TOPIC).alias("topic"),
        F.col("url").alias("key"),
        wire_json(F.struct(*[F.col(c) for c in POST_FIELDS])).alias("value"),
        F.col("polled_at").alias("timestamp"),
        "list_id",
    )
    return rec.record_headers(records, tables.followed_lists(spark, root))


def ingest_registered_lists(
    spark: SparkSession, root: str, log_path: str | None = None
) -> DataFrame:
    """Append the records of lists active in the registry to the file log; return the log.

    Each record goes to its list's topic and has the list's attributes as
    headers. Pages of other lists are left out before their posts are read.
    """
    pages = _pages(spark, root)
    registry = tables.followed_lists(spark, root).where(F.col("active"))
    reg = registry.select(
        F.col("list_id").alias("_list_id"),
        F.coalesce(F.col("topic"), F.lit(DEFAULT_TOPIC)).alias("_topic"),
        rec.registry_headers(F.col("attributes")).alias("headers"),
    )
    active = pages.join(reg, pages["list_id"] == reg["_list_id"], "left_semi")
    posts = rec.post_normalize(active)
    routed = posts.join(reg, posts["list_id"] == reg["_list_id"], "inner")
    records = routed.select(
        F.col("_topic").alias("topic"),
        F.col("url").alias("key"),
        wire_json(F.struct(*[F.col(c) for c in POST_FIELDS])).alias("value"),
        "headers",
        F.col("polled_at").alias("timestamp"),
    )
    log_path = log_path or scratch_path(spark, "registered-log")
    log_publish(records, "parquet", log_path)
    return read_file_log(spark, log_path).select("topic", "key", "value", "headers", "timestamp")


def ingest_pages(
    pages: DataFrame,
    log_path: str | None,
    reject_path: str,
    list_ids: Iterable[str] | None = None,
    topic: str = DEFAULT_TOPIC,
    options: dict[str, str] | None = None,
    format: str = "parquet",
) -> None:
    """Batch ingest: set bad input aside, append keyed records to the log.

    Rejected pages and posts are appended to ``reject_path``. Records of valid
    posts are appended to the Parquet log at ``log_path`` or, with
    ``format="kafka"`` and no path, to ``topic`` on the broker in ``options``.
    """
    pages = keep_lists(pages, list_ids)
    _, rejects = pg.poll_rejects(pages)
    rejects.write.mode("append").parquet(reject_path)
    records = ingest_records(pages, topic)
    log_publish(records, format, log_path, options)


def ingest_pages_to_log(
    spark: SparkSession,
    root: str,
    log_path: str | None = None,
    reject_path: str | None = None,
    list_ids: Iterable[str] | None = None,
) -> DataFrame:
    """Run the batch ingest into a file log and return the log as a reader finds it."""
    pages = _pages(spark, root)
    log_path = log_path or scratch_path(spark, "ingest-log")
    reject_path = reject_path or scratch_path(spark, "ingest-rejects")
    ingest_pages(pages, log_path, reject_path, list_ids)
    return read_file_log(spark, log_path).select("topic", "key", "value", "timestamp")


def parse_page_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse raw JSON lines with the fixed page schema.

    Adds ``page`` (the parsed object; missing keys are null) and ``is_object``
    (the line is a JSON object at all). Other columns pass through.
    """
    line = F.col(line_col)
    return lines.withColumn(
        "page", F.from_json(line, PAGE_LINE, {"mode": "PERMISSIVE", "timeZone": "UTC"})
    ).withColumn("is_object", F.coalesce(F.json_object_keys(line).isNotNull(), F.lit(False)))


def line_reject_reason():
    """Why a raw line is set aside; null for a usable line. The first match wins."""
    page = F.col("page")
    return F.when(F.col("is_object") & page["error"].isNotNull(), F.lit(pg.POLL_FAILED)).when(
        ~F.col("is_object")
        | page["list_id"].isNull()
        | page["polled_at"].isNull()
        | page["data"].isNull(),
        F.lit(pg.MALFORMED_PAGE),
    )


def json_lines_split(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Raw lines to ``(records, rejects)``, as ``json_line_posts`` with keyed records."""
    posts, rejects = json_line_posts(lines, line_col)
    return rec.keyed_records(posts), rejects


def json_line_posts(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Raw lines to ``(posts, rejects)``.

    Every line counts: a file landed twice gives its records twice. Rejects
    carry list_id, polled_at (when readable), reason and the raw line or post.
    """
    parsed = parse_page_lines(lines, line_col).withColumn("_reason", line_reject_reason())
    bad_lines = parsed.where(F.col("_reason").isNotNull()).select(
        F.lit(None).cast("long").alias("fetch_id"),
        F.lit(None).cast("int").alias("pos"),
        F.col("page.list_id").alias("list_id"),
        F.col("page.polled_at").alias("polled_at"),
        F.col("_reason").alias("reason"),
        F.col(line_col).alias("payload"),
    )
    elements = parsed.where(F.col("_reason").isNull()).select(
        F.col("page.list_id").alias("list_id"),
        F.col("page.polled_at").alias("polled_at"),
        F.posexplode("page.data").alias("pos", "p"),
    )
    bad_posts = elements.where(~post_is_valid(F.col("p"))).select(
        F.lit(None).cast("long").alias("fetch_id"),
        "pos",
        "list_id",
        "polled_at",
        F.lit(pg.INVALID_POST).alias("reason"),
        F.to_json(F.col("p"), {"ignoreNullFields": "false"}).alias("payload"),
    )
    posts = elements.where(post_is_valid(F.col("p"))).select(
        "polled_at", *post_fields(F.col("p"))
    )
    return posts, bad_lines.unionByName(bad_posts)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON Lines files as (file_name, line) rows, for ``json_lines_split``."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )


def ingest_json_lines(
    spark: SparkSession, root: str, reject_path: str | None = None
) -> DataFrame:
    """Keyed records from the older fetcher's raw JSON lines, bad lines quarantined."""
    use_utc(spark)
    records, rejects = json_lines_split(tables.page_lines(spark, root))
    reject_path = reject_path or scratch_path(spark, "json-line-rejects")
    rejects.write.mode("append").parquet(reject_path)
    return records


def ingest_sources_to_topic(
    pages: DataFrame,
    lines: DataFrame,
    reject_path: str,
    topic: str = DEFAULT_TOPIC,
    format: str = "kafka",
    path: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The main ingest: landed pages and raw JSON lines in, keyed records published.

    ``lines`` comes from ``read_json_lines``. Rejects of both sources are appended
    to ``reject_path`` with their reasons. ``format``, ``path`` and ``options`` go
    to the writer; for Kafka, ``sinks.log.ACKED_KAFKA_OPTIONS`` asks for
    acknowledgement by all replicas. A writer that gets no acknowledgement for a
    record fails its task and so the job; a rerun then publishes everything
    again, since there is no transaction. Returns (topic, key, value) of the
    records handed over, repeats included.
    """
    line_records, line_rejects = json_lines_split(lines)
    rejects = pg.rejects_of(pages).withColumn("source", F.lit("timeline_pages")).unionByName(
        line_rejects.withColumn("source", F.lit("page_lines"))
    )
    rejects.write.mode("append").parquet(reject_path)
    records = (
        ingest_records(pages)
        .drop("headers")
        .unionByName(line_records)
        .withColumn("topic", F.lit(topic))
    )
    log_publish(records, format, path, options)
    return records.select("topic", "key", "value")


def latest_newest_n(
    pages: DataFrame, n_by_list: DataFrame | None = None, n: int = 20
) -> DataFrame:
    """Per list, its n newest distinct valid posts at their latest delivery.

    ``n_by_list`` (list_id, n) overrides ``n`` per list. The per-list ranking
    keeps a literal upper bound on the rank so Spark inserts a partial
    group limit before the shuffle: a list holding a tenth of all rows is cut
    to its top rows in every task instead of being sorted whole in one.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    el = pg.valid_page_elements(pages).where(post_is_valid(F.col("p")))
    latest = el.groupBy("list_id", F.col("p.id_str").alias("id_str")).agg(
        F.max(
            F.struct(
                F.col("polled_at").alias("_o1"),
                F.col("fetch_id").alias("_o2"),
                (-F.col("pos")).alias("_o3"),
                F.col("p").alias("post"),
            )
        ).alias("_v")
    )
    latest = latest.select(
        "list_id",
        "id_str",
        F.col("_v._o1").alias("polled_at"),
        F.col("_v.post").alias("post"),
        F.col("id_str").try_cast("bigint").alias("_id_num"),
    )
    bound = n
    if n_by_list is not None:
        latest = latest.join(n_by_list, "list_id", "left").withColumn(
            "_n", F.coalesce(F.col("n"), F.lit(n))
        )
        top = n_by_list.agg(F.max("n")).first()[0]
        bound = max(n, int(top or n))
    else:
        latest = latest.withColumn("_n", F.lit(n))
    w = Window.partitionBy("list_id").orderBy(F.col("_id_num").desc())
    ranked = latest.withColumn("rank", F.row_number().over(w))
    return ranked.where((F.col("rank") <= F.lit(bound)) & (F.col("rank") <= F.col("_n"))).select(
        "list_id", "rank", "id_str", "polled_at", "post"
    )


def timeline_latest_n(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Per list, the n newest distinct valid posts, newest first, as one poll would return."""
    return latest_newest_n(_pages(spark, root), n=n)


def poll_tick_newest(spark: SparkSession, root: str) -> DataFrame:
    """For each list, the records one poll would publish: its newest page_size posts.

    Each post once, at its latest delivery (ties: greatest JSON value); the
    list's page_size comes from the registry, 20 for unregistered lists.
    """
    pages = _pages(spark, root)
    el = pg.valid_page_elements(pages)
    posts = rec.normalize_elements(el, keep=("list_id", "polled_at"))
    keyed = posts.select(
        "list_id",
        "polled_at",
        F.col("id"),
        F.col("url"),
        wire_json(F.struct(*[F.col(c) for c in POST_FIELDS])).alias("value"),
    )
    latest = keyed.groupBy("list_id", "id").agg(
        F.max(F.struct("polled_at", "value", "url")).alias("_v")
    )
    registry = tables.followed_lists(spark, root).select(
        "list_id", F.col("page_size").alias("n")
    )
    reg = registry
    bound = int(registry.agg(F.max("n")).first()[0] or 20)
    bound = max(bound, 20)
    ranked = (
        latest.join(reg, "list_id", "left")
        .withColumn("_n", F.coalesce(F.col("n"), F.lit(20)))
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("list_id").orderBy(F.col("id").try_cast("bigint").desc())
            ),
        )
        .where((F.col("rank") <= F.lit(bound)) & (F.col("rank") <= F.col("_n")))
    )
    return ranked.select(
        "list_id",
        F.col("rank").cast("int").alias("rank"),
        F.lit(DEFAULT_TOPIC).alias("topic"),
        F.col("_v.url").alias("key"),
        F.col("_v.value").alias("value"),
        F.col("_v.polled_at").alias("timestamp"),
    )


__all__ = [
    "HEADERS",
    "ingest_json_lines",
    "ingest_pages",
    "ingest_pages_to_log",
    "ingest_records",
    "ingest_registered_lists",
    "ingest_sources_to_topic",
    "json_line_posts",
    "json_lines_split",
    "keyed_records",
    "latest_newest_n",
    "parse_page_lines",
    "poll_tick_newest",
    "read_json_lines",
    "record_headers",
    "timeline_latest_n",
]
