"""Landed pages: copies, unwrapping, validity and the per-delivery view.

A poll response may land twice; both copies carry the same ``fetch_id`` and
are identical, so every count here treats rows sharing a ``fetch_id`` as one
page. Deduplication happens after unwrapping and projecting, on the narrow
``(fetch_id, pos)`` rows, so the shuffle carries only the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.posts import (
    id_is_valid,
    id_number,
    parse_created_at,
    post_body,
    post_is_valid,
)

POLL_FAILED = "poll_failed"
MALFORMED_PAGE = "malformed_page"
INVALID_POST = "invalid_post"
MALFORMED_RECORD = "malformed_record"


def page_is_valid() -> Column:
    """A page is usable when the poll succeeded and list, time and posts are set.

    ``data.id_str`` is null exactly when ``data`` is, and doesn't read the bodies.
    """
    return (
        F.col("error").isNull()
        & F.col("list_id").isNotNull()
        & F.col("polled_at").isNotNull()
        & F.col("data.id_str").isNotNull()
    )


def page_reject_reason() -> Column:
    """Why a page is set aside; null for a usable page. The first match wins."""
    return F.when(F.col("error").isNotNull(), F.lit(POLL_FAILED)).when(
        F.col("list_id").isNull() | F.col("polled_at").isNull() | F.col("data").isNull(),
        F.lit(MALFORMED_PAGE),
    )


def landed_page_dedupe(pages: DataFrame) -> DataFrame:
    """One row per fetcher response: a page landed twice is kept once."""
    return pages.dropDuplicates(["fetch_id"])


def timeline_unwrap(pages: DataFrame) -> DataFrame:
    """One row per post element, with its page's list, poll time and 0-based position.

    Every row of the input is unwrapped, copies included; a null or empty page
    gives no rows.
    """
    return pages.select(
        "fetch_id",
        "list_id",
        "polled_at",
        F.posexplode("data").alias("pos", "post"),
    )


def valid_page_elements(pages: DataFrame) -> DataFrame:
    """Post elements of usable pages, before copies are collapsed."""
    return pages.where(page_is_valid()).select(
        "fetch_id",
        "list_id",
        "polled_at",
        "landed_at",
        F.posexplode("data").alias("pos", "p"),
    )


def _delivery_columns() -> list[Column]:
    p = F.col("p")
    return [
        F.col("fetch_id"),
        F.col("pos"),
        F.col("list_id"),
        F.col("polled_at"),
        F.col("landed_at"),
        p["id_str"].alias("id"),
        id_number(p["id_str"]).alias("id_num"),
        post_body(p).alias("body"),
        p["lang"].alias("lang"),
        parse_created_at(p["created_at"]).alias("createdAt"),
        F.coalesce(p["retweeted"], F.lit(False)).alias("retweeted"),
        p["user"].isNotNull().alias("has_user"),
        p["user"]["id_str"].alias("user_id"),
        p["user"]["name"].alias("user_name"),
        p["user"]["screen_name"].alias("user_screen_name"),
        p["user"]["email"].alias("user_email"),
        post_is_valid(p).alias("valid"),
    ]


def deliveries(pages: DataFrame, valid_only: bool = True, once: bool = True) -> DataFrame:
    """One row per post element of a usable page, page copies collapsed.

    Columns: fetch_id, pos, list_id, polled_at, landed_at, id, id_num, body,
    lang, createdAt, retweeted (null as false), has_user, user_id, user_name,
    user_screen_name, user_email and valid. With ``valid_only`` (the default)
    only publishable posts are kept; ``id_num`` is then never null. With
    ``once=False`` copies of landed pages stay, which saves a shuffle where
    repeats can't change the result (a minimum, a maximum, a distinct set).

    Columns a query does not use are pruned before the shuffle that collapses
    page copies.
    """
    elements = valid_page_elements(pages).select(*_delivery_columns())
    if valid_only:
        elements = elements.where(F.col("valid"))
    return elements.dropDuplicates(["fetch_id", "pos"]) if once else elements


def pages_once(pages: DataFrame) -> DataFrame:
    """Page-level facts, one row per fetch_id, without the posts themselves.

    Columns: fetch_id, list_id, polled_at, landed_at, error, has_data, n_posts,
    valid. Only these narrow columns are shuffled to collapse copies.
    """
    return (
        pages.select(
            "fetch_id",
            "list_id",
            "polled_at",
            "landed_at",
            "error",
            F.col("data.id_str").isNotNull().alias("has_data"),
            F.coalesce(F.size("data.id_str"), F.lit(0)).alias("n_posts"),
            page_is_valid().alias("valid"),
        )
        .dropDuplicates(["fetch_id"])
    )


def latest_per(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per key, the given columns of its latest delivery.

    Latest means greatest polled_at, then greatest fetch_id, then lowest
    position. It is an aggregate of a struct maximum rather than a window, so a
    hot key (a pinned post delivered on every poll) is reduced on the map side
    and never lands whole in one task.
    """
    order = F.struct(
        F.col("polled_at").alias("_o1"),
        F.col("fetch_id").alias("_o2"),
        (-F.col("pos")).alias("_o3"),
        *[F.col(c) for c in columns],
    )
    return df.groupBy(*keys).agg(F.max(order).alias("_v")).select(
        *keys, *[F.col("_v")[c].alias(c) for c in columns]
    )


def poll_rejects(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split pages into usable pages and rejects.

    Returns ``(good_pages, rejects)``. ``good_pages`` are the usable pages,
    unchanged, one per fetch_id. ``rejects`` has one row per failed or malformed
    page (pos null) and per invalid post on a usable page, with a reason and
    the rejected text as payload. An invalid post does not reject its page.
    """
    good = landed_page_dedupe(pages.where(page_is_valid()))
    return good, rejects_of(pages)


def rejects_of(pages: DataFrame) -> DataFrame:
    """Reject rows of landed pages: fetch_id, pos, list_id, polled_at, reason, payload."""
    bad_pages = (
        pages.where(page_reject_reason().isNotNull())
        .select(
            "fetch_id",
            F.lit(None).cast("int").alias("pos"),
            "list_id",
            "polled_at",
            page_reject_reason().alias("reason"),
            F.when(F.col("error").isNotNull(), F.col("error"))
            .otherwise(
                F.to_json(
                    F.struct("list_id", "polled_at", "data"), {"ignoreNullFields": "false"}
                )
            )
            .alias("payload"),
        )
        .dropDuplicates(["fetch_id"])
    )
    bad_posts = (
        valid_page_elements(pages)
        .where(~post_is_valid(F.col("p")))
        .select(
            "fetch_id",
            "pos",
            "list_id",
            "polled_at",
            F.lit(INVALID_POST).alias("reason"),
            F.to_json(F.col("p"), {"ignoreNullFields": "false"}).alias("payload"),
        )
        .dropDuplicates(["fetch_id", "pos"])
    )
    return bad_pages.unionByName(bad_posts)


def count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


__all__ = [
    "INVALID_POST",
    "MALFORMED_PAGE",
    "MALFORMED_RECORD",
    "POLL_FAILED",
    "count_if",
    "deliveries",
    "id_is_valid",
    "landed_page_dedupe",
    "latest_per",
    "page_is_valid",
    "page_reject_reason",
    "pages_once",
    "poll_rejects",
    "rejects_of",
    "timeline_unwrap",
    "valid_page_elements",
]
