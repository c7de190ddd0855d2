"""Reports on polls and deliveries: per day, per list, per page and per post.

Every report reads landed pages with the same rules as the ingest: a usable
page has no error and has list, poll time and posts; a valid post has a
64-bit numeric id, a body and a parseable creation time; copies of a landed
page count once. All aggregates are map-side combined, so a list holding a
large share of all pages is reduced in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.posts import parse_created_at, post_is_valid
from tideline.operators import pages as pg
from tideline.operators.ordered import time_bucket, with_previous
from tideline.operators.quantiles import exact_percentiles
from tideline.session import use_utc
from tideline.sources import tables

count_if = pg.count_if


def _pages(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.timeline_pages(spark, root)


def _seconds_between(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def daily_ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per UTC day of poll time: polls, failures, deliveries, new posts, rejected posts."""
    pages = _pages(spark, root)
    polls = (
        pg.pages_once(pages)
        .where(F.col("polled_at").isNotNull())
        .groupBy(F.to_date("polled_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("polls"),
            count_if(F.col("error").isNotNull()).alias("failed"),
        )
    )
    elements = pg.deliveries(pages, valid_only=False)
    posts = elements.groupBy(F.to_date("polled_at").alias("day")).agg(
        count_if(F.col("valid")).alias("deliveries"),
        count_if(~F.col("valid")).alias("rejected_posts"),
    )
    first_seen = (
        elements.where(F.col("valid"))
        .groupBy("id")
        .agg(F.min("polled_at").alias("first"))
        .groupBy(F.to_date("first").alias("day"))
        .agg(F.count(F.lit(1)).alias("new_posts"))
    )
    out = polls.join(posts, "day", "left").join(first_seen, "day", "left")
    return out.select(
        "day",
        "polls",
        "failed",
        F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"),
        F.coalesce("new_posts", F.lit(0)).cast("bigint").alias("new_posts"),
        F.coalesce("rejected_posts", F.lit(0)).cast("bigint").alias("rejected_posts"),
    )


def list_poll_health(spark: SparkSession, root: str) -> DataFrame:
    """Per list and UTC day: polls, failed, malformed, empty, deliveries and invalid posts."""
    pages = _pages(spark, root)
    once = pg.pages_once(pages).where(
        F.col("list_id").isNotNull() & F.col("polled_at").isNotNull()
    )
    polls = once.groupBy("list_id", F.to_date("polled_at").alias("day")).agg(
        F.count(F.lit(1)).alias("polls"),
        count_if(F.col("error").isNotNull()).alias("failed"),
        count_if(F.col("error").isNull() & ~F.col("has_data")).alias("malformed"),
        count_if(F.col("valid") & (F.col("n_posts") == 0)).alias("empty"),
    )
    posts = (
        pg.deliveries(pages, valid_only=False)
        .groupBy("list_id", F.to_date("polled_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            count_if(~F.col("valid")).alias("invalid_posts"),
        )
    )
    out = polls.join(posts, ["list_id", "day"], "left")
    return out.select(
        "list_id",
        "day",
        "polls",
        "failed",
        "malformed",
        "empty",
        F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"),
        F.coalesce("invalid_posts", F.lit(0)).cast("bigint").alias("invalid_posts"),
    )


def delivery_overlap_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per list: deliveries, distinct posts and the share of deliveries that were repeats."""
    d = pg.deliveries(_pages(spark, root))
    per_post = d.groupBy("list_id", "id").agg(F.count(F.lit(1)).alias("n"))
    out = per_post.groupBy("list_id").agg(
        F.sum("n").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("distinct_posts"),
    )
    return out.withColumn(
        "repeat_share", 1.0 - F.col("distinct_posts") / F.col("deliveries")
    )


def list_cursor_state(spark: SparkSession, root: str) -> DataFrame:
    """Per list seen in the pages: last good poll, newest valid post id, ok and failed polls."""
    pages = _pages(spark, root)
    once = pg.pages_once(pages).where(F.col("list_id").isNotNull())
    polls = once.groupBy("list_id").agg(
        F.max(F.when(F.col("valid"), F.col("polled_at"))).alias("last_polled_at"),
        count_if(F.col("valid")).alias("ok_polls"),
        count_if(F.col("error").isNotNull()).alias("failed_polls"),
    )
    newest = (
        pg.deliveries(pages)
        .groupBy("list_id")
        .agg(F.max(F.struct("id_num", "id")).alias("_m"))
        .select("list_id", F.col("_m.id").alias("newest_id"))
    )
    return polls.join(newest, "list_id", "left").select(
        "list_id", "last_polled_at", "newest_id", "ok_polls", "failed_polls"
    )


def page_size_shortfall(spark: SparkSession, root: str) -> DataFrame:
    """Per registered list with usable pages: how often a poll returned fewer posts than asked."""
    pages = _pages(spark, root)
    registry = tables.followed_lists(spark, root).select("list_id", "page_size")
    once = pg.pages_once(pages).where(F.col("valid"))
    out = (
        once.join(registry, "list_id")
        .groupBy("list_id", "page_size")
        .agg(
            F.count(F.lit(1)).alias("polls"),
            count_if(F.col("n_posts") < F.col("page_size")).alias("short_polls"),
        )
    )
    return out.withColumn("short_share", F.col("short_polls") / F.col("polls"))


def list_registry_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Registered lists never polled and polled lists not registered, with poll counts."""
    pages = _pages(spark, root)
    registry = tables.followed_lists(spark, root).select(
        "list_id", F.lit(True).alias("registered"), "active"
    )
    polled = (
        pg.pages_once(pages)
        .where(F.col("list_id").isNotNull())
        .groupBy("list_id")
        .agg(
            count_if(F.col("valid")).alias("ok_polls"),
            count_if(F.col("error").isNotNull()).alias("failed_polls"),
            F.max(F.when(F.col("valid"), F.col("polled_at"))).alias("last_polled_at"),
        )
    )
    out = registry.join(polled, "list_id", "full_outer")
    return out.select(
        "list_id",
        F.coalesce("registered", F.lit(False)).alias("registered"),
        "active",
        F.coalesce("ok_polls", F.lit(0)).cast("bigint").alias("ok_polls"),
        F.coalesce("failed_polls", F.lit(0)).cast("bigint").alias("failed_polls"),
        "last_polled_at",
    )


def poll_interval_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per registered list: mean and max gap between polls, and gaps over twice the interval."""
    pages = _pages(spark, root)
    registry = tables.followed_lists(spark, root).select("list_id", "poll_interval_s")
    once = pg.pages_once(pages).where(
        F.col("list_id").isNotNull() & F.col("polled_at").isNotNull()
    )
    once = once.join(registry, "list_id")
    polls = once.groupBy("list_id", "poll_interval_s").agg(
        F.count(F.lit(1)).alias("polls"),
        F.countDistinct("polled_at").alias("_times"),
        F.min("polled_at").alias("_first"),
        F.max("polled_at").alias("_last"),
    )
    times = once.select("list_id", "poll_interval_s", "polled_at").distinct()
    times = times.withColumn("_bucket", time_bucket("polled_at"))
    gaps = with_previous(times, ["list_id"], "_bucket", [F.col("polled_at")], ["polled_at"])
    gaps = gaps.where(F.col("prev_polled_at").isNotNull()).withColumn(
        "_gap", _seconds_between(F.col("polled_at"), F.col("prev_polled_at"))
    )
    gap_stats = gaps.groupBy("list_id").agg(
        F.max("_gap").alias("max_gap_s"),
        count_if(F.col("_gap") > 2 * F.col("poll_interval_s")).alias("late_gaps"),
    )
    out = polls.where(F.col("polls") >= 2).join(gap_stats, "list_id", "left")
    return out.select(
        "list_id",
        "poll_interval_s",
        "polls",
        F.when(
            F.col("_times") >= 2,
            _seconds_between(F.col("_last"), F.col("_first")) / (F.col("_times") - 1),
        ).alias("mean_gap_s"),
        "max_gap_s",
        F.coalesce("late_gaps", F.lit(0)).cast("bigint").alias("late_gaps"),
    )


def poll_gap_detection(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive polls of a list between which posts were probably missed.

    A gap is a page with at least page_size elements whose oldest valid post
    is newer than the previous page's newest valid post.
    """
    pages = _pages(spark, root)
    registry = tables.followed_lists(spark, root).select("list_id", "page_size")
    d = pg.deliveries(pages)
    per_page = d.groupBy("fetch_id", "list_id", "polled_at").agg(
        F.min(F.struct("id_num", "id")).alias("_lo"),
        F.max(F.struct("id_num", "id")).alias("_hi"),
    )
    sizes = pg.pages_once(pages).where(F.col("valid")).select("fetch_id", "n_posts")
    per_page = per_page.join(sizes, "fetch_id").join(registry, "list_id", "left")
    per_page = per_page.select(
        "list_id",
        "fetch_id",
        "polled_at",
        "n_posts",
        F.coalesce("page_size", F.lit(20)).alias("n"),
        F.col("_lo.id_num").alias("lo_num"),
        F.col("_lo.id").alias("lo"),
        F.col("_hi.id_num").alias("hi_num"),
        F.col("_hi.id").alias("hi"),
        time_bucket("polled_at").alias("_bucket"),
    )
    seq = with_previous(
        per_page,
        ["list_id"],
        "_bucket",
        [F.col("polled_at"), F.col("fetch_id")],
        ["polled_at", "hi_num", "hi"],
    )
    gaps = seq.where(
        F.col("prev_hi_num").isNotNull()
        & (F.col("n_posts") >= F.col("n"))
        & (F.col("lo_num") > F.col("prev_hi_num"))
    )
    return gaps.select(
        "list_id",
        F.col("prev_polled_at"),
        "polled_at",
        F.col("prev_hi").alias("prev_newest_id"),
        F.col("lo").alias("oldest_id"),
    )


def page_order_check(spark: SparkSession, root: str) -> DataFrame:
    """Usable pages whose valid post ids are not in strictly descending numeric order.

    Checked per page with array functions, so it needs no shuffle beyond the
    one that collapses copies of a landed page.
    """
    pages = _pages(spark, root).where(pg.page_is_valid())
    start = F.struct(F.lit(None).cast("bigint").alias("last"), F.lit(False).alias("rose"))

    def step(seen: Column, post: Column) -> Column:
        id_num = post["id_str"].try_cast("bigint")
        rose = seen["rose"] | F.coalesce(id_num >= seen["last"], F.lit(False))
        return F.when(
            post_is_valid(post), F.struct(id_num.alias("last"), rose.alias("rose"))
        ).otherwise(seen)

    return (
        pages.where(F.aggregate("data", start, step)["rose"])
        .select("fetch_id", "list_id", "polled_at", F.size("data").cast("int").alias("posts"))
        .dropDuplicates(["fetch_id"])
    )


def hourly_post_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per list and clock hour of creation: distinct valid posts."""
    d = pg.deliveries(_pages(spark, root)).select(
        "list_id", "id", F.date_trunc("hour", "createdAt").alias("window_start")
    )
    out = d.distinct().groupBy("list_id", "window_start").agg(F.count(F.lit(1)).alias("posts"))
    return out.select(
        "list_id",
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "posts",
    )


def sliding_post_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per list: distinct posts created in one-hour windows sliding every fifteen minutes."""
    d = pg.deliveries(_pages(spark, root)).select("list_id", "id", "createdAt").distinct()
    w = d.select(
        "list_id", "id", F.window("createdAt", "1 hour", "15 minutes").alias("w")
    ).distinct()
    out = w.groupBy("list_id", "w").agg(F.count(F.lit(1)).alias("posts"))
    return out.select(
        "list_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "posts",
    )


def first_delays(d: DataFrame) -> DataFrame:
    """Per list and valid post: seconds from creation to its first delivery in the list."""
    first = d.groupBy("list_id", "id").agg(F.min(F.struct("polled_at", "createdAt")).alias("_f"))
    return first.select(
        "list_id",
        "id",
        _seconds_between(F.col("_f.polled_at"), F.col("_f.createdAt")).alias("delay_s"),
    )


def ingest_latency_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per list: posts and min, median, p95 and max delay from creation to first delivery."""
    delays = first_delays(pg.deliveries(_pages(spark, root)))
    extremes = delays.groupBy("list_id").agg(
        F.min("delay_s").alias("min_s"), F.max("delay_s").alias("max_s")
    )
    pct = exact_percentiles(delays, "list_id", "delay_s", [0.5, 0.95], ["median_s", "p95_s"])
    out = pct.join(extremes, "list_id")
    return out.select(
        "list_id", F.col("n").alias("posts"), "min_s", "median_s", "p95_s", "max_s"
    )


def approx_latency_quantiles(
    spark: SparkSession, root: str, accuracy: int = 10_000
) -> DataFrame:
    """Per list: estimated p50, p90 and p99 of first-delivery delay.

    Uses Spark's mergeable quantile sketch; with the default accuracy the rank
    error is at most 1/10000 of the list's posts, and every value returned is
    one of the list's delays.
    """
    delays = first_delays(pg.deliveries(_pages(spark, root)))
    out = delays.groupBy("list_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.percentile_approx("delay_s", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return out.select(
        "list_id",
        "posts",
        F.col("_q")[0].alias("p50_s"),
        F.col("_q")[1].alias("p90_s"),
        F.col("_q")[2].alias("p99_s"),
    )


def post_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per valid post: first and last delivery time, delivery count and the lists that had it."""
    d = pg.deliveries(_pages(spark, root))
    out = d.groupBy("id").agg(
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
        F.count(F.lit(1)).alias("deliveries"),
        F.array_sort(F.collect_set("list_id")).alias("lists"),
    )
    return out


def cross_list_posts(spark: SparkSession, root: str) -> DataFrame:
    """Valid posts that at least two lists delivered, with the lists."""
    d = pg.deliveries(_pages(spark, root)).select("id", "list_id").distinct()
    out = d.groupBy("id").agg(F.array_sort(F.collect_list("list_id")).alias("lists"))
    return out.select(
        "id", F.size("lists").cast("bigint").alias("list_count"), "lists"
    ).where(F.col("list_count") >= 2)


def list_sets(d: DataFrame) -> DataFrame:
    """Distinct sets of lists sharing a post, with how many posts have each set.

    Posts are grouped by the sorted set of lists that delivered them, so pair
    counting works on one row per distinct set rather than one per post.
    """
    per_post = d.select("id", "list_id").distinct().groupBy("id").agg(
        F.array_sort(F.collect_list("list_id")).alias("lists")
    )
    return (
        per_post.where(F.size("lists") >= 2)
        .groupBy("lists")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def list_overlap_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of lists that delivered a common valid post, with the number shared."""
    sets = list_sets(pg.deliveries(_pages(spark, root)))
    # One list at a time, so that no row holds all pairs of a set.
    first = sets.select("posts", "lists", F.posexplode("lists").alias("i", "list_a"))
    later = F.slice("lists", F.col("i") + 2, F.size("lists"))
    pairs = first.select("posts", "list_a", F.explode(later).alias("list_b"))
    return pairs.groupBy("list_a", "list_b").agg(
        F.sum("posts").cast("bigint").alias("shared_posts")
    )


def retweet_share_per_list(spark: SparkSession, root: str) -> DataFrame:
    """Per list: distinct posts, those flagged as retweets in any delivery, and the share."""
    d = pg.deliveries(_pages(spark, root))
    per_post = d.groupBy("list_id", "id").agg(F.max("retweeted").alias("rt"))
    out = per_post.groupBy("list_id").agg(
        F.count(F.lit(1)).alias("posts"), count_if(F.col("rt")).alias("retweeted_posts")
    )
    return out.withColumn("share", F.col("retweeted_posts") / F.col("posts"))


def email_exposure_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per list: posts, posts carrying an author email, and authors whose email was published."""
    d = pg.deliveries(_pages(spark, root))
    has_email = F.col("user_email").isNotNull() & (F.col("user_email") != "")
    posts = d.groupBy("list_id").agg(F.countDistinct("id").alias("posts"))
    with_email = (
        d.where(has_email)
        .groupBy("list_id")
        .agg(
            F.countDistinct("id").alias("posts_with_email"),
            F.countDistinct("user_id").alias("authors_with_email"),
        )
    )
    out = posts.join(with_email, "list_id", "left")
    return out.select(
        "list_id",
        "posts",
        F.coalesce("posts_with_email", F.lit(0)).cast("bigint").alias("posts_with_email"),
        F.coalesce("authors_with_email", F.lit(0)).cast("bigint").alias("authors_with_email"),
    )


def lang_share_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per list, creation day and language: posts and their share of the list's day."""
    d = pg.deliveries(_pages(spark, root))
    latest = pg.latest_per(d, ["list_id", "id"], ["lang", "createdAt"])
    per = latest.groupBy("list_id", F.to_date("createdAt").alias("day"), "lang").agg(
        F.count(F.lit(1)).alias("posts")
    )
    w = Window.partitionBy("list_id", "day")
    return per.withColumn("share", F.col("posts") / F.sum("posts").over(w))


def post_sample_per_list(
    spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """A reproducible sample of about ``fraction`` of each list's distinct valid posts.

    Each (list, post) pair is kept when a seeded hash of the pair falls below
    the fraction, so the choice is independent per pair, the same for the
    same seed, and does not depend on how the data is partitioned.
    """
    d = pg.deliveries(_pages(spark, root)).select("list_id", "id").distinct()
    bits = F.xxhash64(F.lit(seed), "list_id", "id").bitwiseAND(F.lit((1 << 53) - 1))
    u = bits / F.lit(float(1 << 53))
    return d.where(u < F.lit(fraction))


def list_freshness_report(spark: SparkSession, root: str) -> DataFrame:
    """Per poll, the age of the newest post its list had delivered by then.

    Polls of a list at the same moment see each other's posts, whatever the
    order in which pages landed. The running maximum is taken per hour of poll
    time and carried over from earlier hours, so a list with a large share of
    all polls is spread over tasks.
    """
    created = F.transform(
        "data", lambda p: F.when(post_is_valid(p), parse_created_at(p["created_at"]))
    )
    polls = (
        _pages(spark, root)
        .where(F.col("list_id").isNotNull() & F.col("polled_at").isNotNull())
        .select(
            "fetch_id",
            "list_id",
            "polled_at",
            pg.page_is_valid().alias("ok"),
            F.when(pg.page_is_valid(), F.array_max(created)).alias("_newest"),
            time_bucket("polled_at").alias("_hour"),
        )
        .dropDuplicates(["fetch_id"])
    )
    # Ordered by time alone, a window's frame includes all rows of the same moment.
    so_far = Window.partitionBy("list_id", "_hour").orderBy("polled_at")
    earlier = Window.partitionBy("list_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        polls.groupBy("list_id", "_hour")
        .agg(F.max("_newest").alias("_max"))
        .select("list_id", "_hour", F.max("_max").over(earlier).alias("_before"))
    )
    newest = F.greatest(F.col("_so_far"), F.col("_before"))
    age = (F.unix_micros("polled_at") - F.unix_micros("newest_created_at")) / F.lit(1_000_000.0)
    return (
        polls.withColumn("_so_far", F.max("_newest").over(so_far))
        .join(before, ["list_id", "_hour"])
        .select("fetch_id", "list_id", "polled_at", "ok", newest.alias("newest_created_at"))
        .withColumn("age_s", age)
    )
