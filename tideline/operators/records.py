"""From raw post elements to normalized posts and publishable keyed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.posts import (
    permalink,
    post_fields,
    post_is_valid,
    post_struct_of_columns,
    resolve_author,
    wire_json,
)
from tideline.operators.pages import valid_page_elements
from tideline.schemas import DEFAULT_TOPIC, HEADERS, POST_FIELDS


def author_resolve(pages: DataFrame) -> DataFrame:
    """The resolved author of every post element on a usable page.

    One row per (fetch_id, pos), page copies collapsed, invalid posts included:
    the author is resolved whatever else is wrong with the post.
    """
    return (
        valid_page_elements(pages)
        .select("fetch_id", "pos", resolve_author(F.col("p.user")).alias("author"))
        .dropDuplicates(["fetch_id", "pos"])
    )


def post_permalink(pages: DataFrame) -> DataFrame:
    """The permalink of every post element on a usable page, (fetch_id, pos) once."""
    return (
        valid_page_elements(pages)
        .select(
            "fetch_id",
            "pos",
            permalink(F.col("p.user.screen_name"), F.col("p.id_str")).alias("url"),
        )
        .dropDuplicates(["fetch_id", "pos"])
    )


def post_normalize(
    pages: DataFrame, keep: Sequence[str] = ("fetch_id", "pos", "list_id", "polled_at")
) -> DataFrame:
    """Every valid post of every usable page as the seven-field post record.

    One row per delivery: repeats across polls are kept, copies of a landed
    page are not. The ``keep`` page columns come first. Works on batch pages;
    for a stream, collapse copies upstream (see ``normalize_elements``).
    """
    return normalize_elements(valid_page_elements(pages), keep).dropDuplicates(
        ["fetch_id", "pos"]
    )


def normalize_elements(
    elements: DataFrame, keep: Sequence[str] = ("fetch_id", "pos", "list_id", "polled_at")
) -> DataFrame:
    """Normalize exploded elements (column ``p``), keeping only valid posts."""
    return elements.where(post_is_valid(F.col("p"))).select(
        *[F.col(c) for c in keep], *post_fields(F.col("p"))
    )


def post_encode_json(posts: DataFrame) -> DataFrame:
    """Add ``value``: the post's compact JSON in the wire format.

    ``posts`` holds the seven post columns; other columns pass through.
    """
    return posts.withColumn("value", wire_json(post_struct_of_columns()))


def attribute_headers(attributes: Sequence[tuple[str, str]] = ()) -> Column:
    """Literal headers from ordered key/value pairs; repeated keys are kept."""
    if not attributes:
        return F.array().cast(HEADERS)
    return F.array(
        *[
            F.struct(F.lit(k).alias("key"), F.lit(v).cast("binary").alias("value"))
            for k, v in attributes
        ]
    ).cast(HEADERS)


def keyed_records(posts: DataFrame, topic: str | Column = DEFAULT_TOPIC) -> DataFrame:
    """One log record per post: topic, key = permalink, value = JSON, timestamp = poll time.

    ``posts`` holds the seven post columns and ``polled_at``. Passing a column
    as ``topic`` routes each record by that column instead of one topic.
    """
    topic_col = topic if isinstance(topic, Column) else F.lit(topic)
    return posts.select(
        topic_col.alias("topic"),
        F.col("url").alias("key"),
        wire_json(post_struct_of_columns()).alias("value"),
        F.col("polled_at").alias("timestamp"),
    )


def registry_headers(attributes: Column) -> Column:
    """Headers from a registry attributes column, in order, values as UTF-8 bytes."""
    return F.coalesce(
        F.transform(
            attributes,
            lambda a: F.struct(a["key"].alias("key"), a["value"].cast("binary").alias("value")),
        ),
        F.array().cast(HEADERS),
    ).cast(HEADERS)


def record_headers(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach each list's registered attributes to its records as ordered headers.

    ``records`` carries ``list_id``. Lists that are not registered, or have no
    attributes, get an empty array; no record is dropped. The registry is one
    row per list and does not grow with the data, so it is broadcast after a
    size check.
    """
    reg = registry.select(
        F.col("list_id").alias("_reg_list_id"),
        registry_headers(F.col("attributes")).alias("_reg_headers"),
    )
    joined = records.join(reg, records["list_id"] == reg["_reg_list_id"], "left")
    return joined.withColumn(
        "headers", F.coalesce(F.col("_reg_headers"), F.array().cast(HEADERS))
    ).drop("_reg_list_id", "_reg_headers")


__all__ = [
    "POST_FIELDS",
    "attribute_headers",
    "author_resolve",
    "keyed_records",
    "normalize_elements",
    "post_encode_json",
    "post_normalize",
    "post_permalink",
    "record_headers",
    "registry_headers",
]
