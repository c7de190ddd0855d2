"""Estimating reports stay within their stated error of the exact values."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from support import duckdb_frame, sf_dir
from tideline.plans import authors, authors_sql, feed, feed_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latency_quantiles_are_delays_of_nearly_the_right_rank(spark, scale):
    exact = dict(duckdb_frame(feed_sql.FIRST_DELIVERY_DELAYS_SQL, sf_dir(scale))[1])
    found = feed.approx_latency_quantiles(spark, sf_dir(scale)).collect()
    assert len(found) == len(exact) and {r.list_id for r in found} == exact.keys()
    for r in found:
        delays = exact[r.list_id]
        assert r.posts == len(delays)
        for share, value in [(0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)]:
            assert value in delays
            allowed = 1 + 0.01 * len(delays)
            first, last = bisect_left(delays, value) + 1, bisect_right(delays, value)
            assert first - allowed <= share * len(delays) <= last + allowed


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_authors_are_within_five_standard_errors(spark, scale):
    exact = dict(duckdb_frame(authors_sql.DISTINCT_AUTHORS_DAILY_SQL, sf_dir(scale))[1])
    found = authors.approx_distinct_authors_daily(spark, sf_dir(scale)).collect()
    assert len(found) == len(exact) and {r.day for r in found} == exact.keys()
    for r in found:
        assert abs(r.authors_estimate - exact[r.day]) <= max(0.5, 0.05 * exact[r.day])
