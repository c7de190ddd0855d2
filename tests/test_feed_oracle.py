"""Poll and delivery reports agree with independent SQL over the same tables."""

from __future__ import annotations

import pytest

from support import assert_same_rows, sf_dir
from tideline.plans import feed
from tideline.plans import feed_sql as sql

CASES = [
    (feed.daily_ingest_summary, sql.DAILY_INGEST_SUMMARY_SQL),
    (feed.list_poll_health, sql.LIST_POLL_HEALTH_SQL),
    (feed.delivery_overlap_rate, sql.DELIVERY_OVERLAP_RATE_SQL),
    (feed.list_cursor_state, sql.LIST_CURSOR_STATE_SQL),
    (feed.page_size_shortfall, sql.PAGE_SIZE_SHORTFALL_SQL),
    (feed.list_registry_coverage, sql.LIST_REGISTRY_COVERAGE_SQL),
    (feed.poll_interval_drift, sql.POLL_INTERVAL_DRIFT_SQL),
    (feed.poll_gap_detection, sql.POLL_GAP_DETECTION_SQL),
    (feed.page_order_check, sql.PAGE_ORDER_CHECK_SQL),
    (feed.hourly_post_volume, sql.HOURLY_POST_VOLUME_SQL),
    (feed.sliding_post_volume, sql.SLIDING_POST_VOLUME_SQL),
    (feed.ingest_latency_stats, sql.INGEST_LATENCY_STATS_SQL),
    (feed.post_first_last_seen, sql.POST_FIRST_LAST_SEEN_SQL),
    (feed.cross_list_posts, sql.CROSS_LIST_POSTS_SQL),
    (feed.list_overlap_pairs, sql.LIST_OVERLAP_PAIRS_SQL),
    (feed.retweet_share_per_list, sql.RETWEET_SHARE_PER_LIST_SQL),
    (feed.email_exposure_audit, sql.EMAIL_EXPOSURE_AUDIT_SQL),
    (feed.lang_share_daily, sql.LANG_SHARE_DAILY_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_matches_sql(spark, job, query, scale):
    root = sf_dir(scale)
    assert_same_rows(job(spark, root), query, root)
