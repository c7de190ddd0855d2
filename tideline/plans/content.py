"""Reports on post bodies: hashtags and body edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.text import hashtags, links
from tideline.operators import pages as pg
from tideline.session import use_utc
from tideline.sources import tables


def _deliveries(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return pg.deliveries(tables.timeline_pages(spark, root))


def post_hashtags(d: DataFrame) -> DataFrame:
    """(id, createdAt, hashtag): each tag once per post, from the post's latest version."""
    latest = pg.latest_per(d, ["id"], ["body", "createdAt"])
    return latest.select("id", "createdAt", F.explode(hashtags(F.col("body"))).alias("hashtag"))


def hashtag_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC creation day and lower-cased hashtag: distinct posts using it."""
    tags = post_hashtags(_deliveries(spark, root))
    return tags.groupBy(F.to_date("createdAt").alias("day"), "hashtag").agg(
        F.count(F.lit(1)).alias("posts")
    )


def approx_top_hashtags(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The ``top`` most used hashtags overall, ranked by posts using them (ties by tag).

    Counts are exact: a map-side combined count per tag is cheap because the
    tag vocabulary is small next to the posts, and the final top-k is taken
    per partition before a single small merge.
    """
    tags = post_hashtags(_deliveries(spark, root))
    counts = tags.groupBy("hashtag").agg(F.count(F.lit(1)).cast("double").alias("posts_estimate"))
    best = counts.orderBy(F.col("posts_estimate").desc(), F.col("hashtag")).limit(top)
    ranking = Window.orderBy(F.col("posts_estimate").desc(), F.col("hashtag"))
    return best.select(
        F.row_number().over(ranking).cast("int").alias("rank"), "hashtag", "posts_estimate"
    )


def post_text_changes(spark: SparkSession, root: str) -> DataFrame:
    """Posts whose body changed between deliveries: versions, first and last body."""
    d = _deliveries(spark, root)
    order = F.struct(
        F.col("polled_at").alias("_o1"),
        F.col("fetch_id").alias("_o2"),
        (-F.col("pos")).alias("_o3"),
        F.col("body").alias("body"),
    )
    per = d.groupBy("id").agg(
        F.countDistinct("body").alias("versions"),
        F.min(order).alias("_first"),
        F.max(order).alias("_last"),
    )
    return per.where(F.col("versions") >= 2).select(
        "id",
        F.col("versions").cast("int").alias("versions"),
        F.col("_first.body").alias("first_body"),
        F.col("_last.body").alias("last_body"),
    )


def shared_links(spark: SparkSession, root: str) -> DataFrame:
    """Every link in the posts' latest versions: posts and authors that share it, and the first post."""
    latest = pg.latest_per(_deliveries(spark, root), ["id"], ["body", "id_num", "user_id"])
    found = latest.select("id", "id_num", "user_id", F.explode(links(F.col("body"))).alias("link"))
    return found.groupBy("link").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct(F.nullif("user_id", F.lit(""))).alias("authors"),
        F.min(F.struct("id_num", "id"))["id"].alias("first_id"),
    )


#: A retweet's body: the mark, the handle of the post it repeats, and that post's body.
RETWEET_PATTERN = r"(?s)\ART @([A-Za-z0-9_]+): (.*)\z"
#: Parts into which the retweets of one body are spread.
RETWEET_PARTS = 64


def retweet_links(d: DataFrame, parts: int = RETWEET_PARTS) -> DataFrame:
    """(id, handle, source_id): the first post that each retweet in deliveries ``d`` repeats.

    Of all posts under a handle with one body only the smallest id matters: if
    that is not smaller than the retweet's own, none is. So sources are reduced
    to one row per handle and body before the join. Bodies meet as SHA-256
    hashes. Retweets of one body are dealt into ``parts``, and the body's source
    is copied once to each part that occurs, so a body repeated a million times
    is not one task.
    """
    latest = pg.latest_per(d, ["id"], ["id_num", "body"]).where(F.col("body").rlike(RETWEET_PATTERN))
    retweets = latest.select(
        "id",
        "id_num",
        F.lower(F.regexp_extract("body", RETWEET_PATTERN, 1)).alias("handle"),
        F.sha2(F.regexp_extract("body", RETWEET_PATTERN, 2), 256).alias("sha"),
        F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"),
    )
    sources = (
        d.where(F.col("user_screen_name") != "")
        .groupBy(F.lower("user_screen_name").alias("handle"), F.sha2("body", 256).alias("sha"))
        .agg(F.min(F.struct("id_num", "id")).alias("source"))
    )
    wanted = retweets.select("handle", "sha", "part").distinct().join(sources, ["handle", "sha"])
    return retweets.join(wanted, ["handle", "sha", "part"], "left").select(
        "id",
        "handle",
        F.when(F.col("source.id_num") < F.col("id_num"), F.col("source.id")).alias("source_id"),
    )


def retweet_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every retweet with the earliest ingested post that it repeats word for word, if there is one."""
    use_utc(spark)
    return retweet_links(pg.deliveries(tables.timeline_pages(spark, root), once=False))
