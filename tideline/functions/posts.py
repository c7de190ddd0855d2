"""Column expressions for raw posts: validity, normalization and the wire format.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tideline.schemas import AUTHOR

# Start of a permalink; the handle and the post id follow.
PERMALINK_PREFIX = "https://twitter.com/"
PERMALINK_STATUS = "/status/"

# Raw creation times look like "Mon Mar 02 00:57:05 +0000 2026", the pattern
# 'EEE MMM dd HH:mm:ss Z yyyy'. Spark refuses a weekday field when parsing, so
# the whole shape, weekday included, is checked by CREATED_AT_SHAPE and the
# part after the weekday is parsed with CREATED_AT_TAIL_FORMAT.
CREATED_AT_SHAPE = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}\z"
CREATED_AT_TAIL_FORMAT = "MMM dd HH:mm:ss Z yyyy"

# Options that make to_json write the wire format: explicit nulls, whole-second
# UTC instants with a literal Z.
WIRE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "timeZone": "UTC",
}


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_is_valid(id_str: Column | str) -> Column:
    """True when the id is all ASCII digits and fits a signed 64-bit integer."""
    c = _c(id_str)
    return F.coalesce(c.rlike(r"^[0-9]+\z") & c.try_cast("bigint").isNotNull(), F.lit(False))


def id_number(id_str: Column | str) -> Column:
    """The id as a number, for ordering: text order would put "9" after "10"."""
    return _c(id_str).try_cast("bigint")


def post_body(post: Column | str) -> Column:
    """The whole body: full_text in extended mode, else text."""
    p = _c(post)
    return F.coalesce(p["full_text"], p["text"])


def parse_created_at(created_at: Column | str) -> Column:
    """The raw creation time as a UTC instant, or null when it does not parse."""
    c = _c(created_at)
    tail = c.substr(F.lit(5), F.length(c))
    return F.when(
        c.rlike(CREATED_AT_SHAPE),
        F.try_to_timestamp(tail, F.lit(CREATED_AT_TAIL_FORMAT)),
    )


def post_is_valid(post: Column | str) -> Column:
    """A post is published when its id, body and creation time are usable."""
    p = _c(post)
    return (
        id_is_valid(p["id_str"])
        & post_body(p).isNotNull()
        & parse_created_at(p["created_at"]).isNotNull()
    )


def resolve_author(user: Column | str) -> Column:
    """The four-field author; a missing user or field becomes "", email stays null."""
    u = _c(user)
    return F.struct(
        F.coalesce(u["id_str"], F.lit("")).alias("id"),
        F.coalesce(u["name"], F.lit("")).alias("name"),
        F.coalesce(u["screen_name"], F.lit("")).alias("screen_name"),
        u["email"].alias("email"),
    ).cast(AUTHOR)


def permalink(screen_name: Column | str, id_str: Column | str) -> Column:
    """The post URL, unescaped. A missing handle gives a double slash."""
    return F.concat(
        F.lit(PERMALINK_PREFIX),
        F.coalesce(_c(screen_name), F.lit("")),
        F.lit(PERMALINK_STATUS),
        _c(id_str),
    )


def normalized_post(post: Column | str) -> Column:
    """The seven-field post record of a raw post element."""
    p = _c(post)
    return F.struct(
        p["id_str"].alias("id"),
        post_body(p).alias("text"),
        permalink(p["user"]["screen_name"], p["id_str"]).alias("url"),
        p["lang"].alias("lang"),
        parse_created_at(p["created_at"]).alias("createdAt"),
        resolve_author(p["user"]).alias("author"),
        F.coalesce(p["retweeted"], F.lit(False)).alias("retweeted"),
    )


def post_fields(post: Column | str) -> list[Column]:
    """The seven post fields of a raw post element, as separate columns."""
    p = _c(post)
    return [
        p["id_str"].alias("id"),
        post_body(p).alias("text"),
        permalink(p["user"]["screen_name"], p["id_str"]).alias("url"),
        p["lang"].alias("lang"),
        parse_created_at(p["created_at"]).alias("createdAt"),
        resolve_author(p["user"]).alias("author"),
        F.coalesce(p["retweeted"], F.lit(False)).alias("retweeted"),
    ]


def wire_json(post_struct: Column) -> Column:
    """Compact JSON of a post struct in field order, nulls written, createdAt as ...Z."""
    return F.to_json(post_struct, WIRE_JSON_OPTIONS)


def post_struct_of_columns() -> Column:
    """The post struct made from top-level columns named like its fields."""
    return F.struct(
        F.col("id"),
        F.col("text"),
        F.col("url"),
        F.col("lang"),
        F.col("createdAt"),
        F.col("author"),
        F.col("retweeted"),
    )
