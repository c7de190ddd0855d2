"""Quarantine collects every reject with its source; publishing appends without a transaction."""

from __future__ import annotations

from support import assert_same_rows, rows_of_spark, sf_dir
from tideline.plans import ingest_sql, quarantine
from tideline.session import scratch_path
from tideline.sinks.log import read_file_log


def test_quarantine_has_every_source_and_reason(spark):
    root = sf_dir("odd")
    q = quarantine.reject_quarantine(spark, root)
    got = {(r.source, r.reason) for r in q.select("source", "reason").distinct().collect()}
    assert ("timeline_pages", "poll_failed") in got
    assert ("page_lines", "malformed_page") in got
    assert ("log_records", "malformed_record") in got
    pages = q.where("source = 'timeline_pages'").select("fetch_id", "list_id", "polled_at", "reason")
    assert pages.where("fetch_id IS NULL").count() == 0
    others = q.where("source <> 'timeline_pages'")
    assert others.where("fetch_id IS NOT NULL").count() == 0


def test_publish_twice_appends_twice(spark):
    root = sf_dir("sf0.01")
    path = scratch_path(spark, "publish-twice")
    once = quarantine.log_publish(spark, root, path)
    assert_same_rows(once, ingest_sql.KEYED_RECORDS_SQL, root)
    n = once.count()
    quarantine.log_publish(spark, root, path)
    again = read_file_log(spark, path)
    assert again.count() == 2 * n
    a = rows_of_spark(again.select("topic", "key", "value", "timestamp").distinct())
    assert len(a) <= n
