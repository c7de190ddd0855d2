"""Watches for what doesn't arrive: equal to SQL over whole tables, whatever the order of arrival."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest

from support import assert_same_rows, sf_dir
from tideline.schemas import LOG, PAGE, PUBLISH_RECEIPT
from tideline.sources import tables
from tideline.streaming import alerts, streams_sql
from tideline.streaming.runner import read_changelog, run, start_changelog, table_stream


def land(src: str, root, name: str, order: str, parts: range, of: int = 4) -> None:
    """Add some of a table's files to a folder, the rows greatest in ``order`` first."""
    rows = pq.read_table(os.path.join(src, f"{name}.parquet")).sort_by([(order, "descending")])
    folder, step = root / f"{name}.parquet", -(-rows.num_rows // of)
    folder.mkdir(exist_ok=True)
    for i in parts:
        pq.write_table(rows.slice(i * step, step), folder / f"part-{i}.parquet")
        time.sleep(0.05)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,query",
    [
        (alerts.receipt_match_stream, streams_sql.RECEIPT_MATCH_STREAM_SQL),
        (alerts.quiet_list_alerts_stream, streams_sql.QUIET_LIST_ALERTS_STREAM_SQL),
    ],
    ids=["receipts", "quiet"],
)
def test_alerts_match_sql(spark, job, query, scale):
    assert_same_rows(job(spark, sf_dir(scale)), query, sf_dir(scale))


def test_receipts_match_when_the_log_is_far_behind(spark, tmp_path):
    """All receipts come before most of the log, with a restart halfway."""
    src = sf_dir("sf0.01")
    land(src, tmp_path, "publish_receipts", "send_id", range(4))
    for half in (range(2), range(2, 4)):
        land(src, tmp_path, "log_records", "timestamp", half)
        matches = alerts.receipt_matches(
            table_stream(spark, str(tmp_path), "publish_receipts", PUBLISH_RECEIPT, 2),
            table_stream(spark, str(tmp_path), "log_records", LOG, 1),
        )
        run(start_changelog(matches, f"{tmp_path}/out", f"{tmp_path}/ckpt"))
    got = read_changelog(spark, f"{tmp_path}/out", matches.schema, alerts.POSITION, alerts.MATCHED)
    assert_same_rows(alerts.overdue_receipts(got), streams_sql.RECEIPT_MATCH_STREAM_SQL, src)


def test_quiet_lists_are_told_once_and_taken_back_when_a_page_lands_late(spark, tmp_path):
    src = sf_dir("sf0.01")
    lists, told = tables.followed_lists(spark, src), []
    for half in (range(2), range(2, 4), range(0)):
        land(src, tmp_path, "timeline_pages", "landed_at", half)
        pages = table_stream(spark, str(tmp_path), "timeline_pages", PAGE, 1)
        run(alerts.start_quiet_alerts(pages, lists, f"{tmp_path}/out", f"{tmp_path}/ckpt"))
        told.append(spark.read.parquet(f"{tmp_path}/out/alerts").count())
    assert told[0] and told[1] == told[2]
    assert_same_rows(alerts.read_quiet_alerts(spark, f"{tmp_path}/out"), streams_sql.QUIET_LIST_ALERTS_STREAM_SQL, src)


def test_a_list_is_reported_while_only_others_land_pages(spark, tmp_path):
    def at(minute: int) -> str:
        return f"TIMESTAMP '2024-01-01 00:{minute:02d}:00'"

    lists = spark.sql(
        f"SELECT list_id, 300 AS poll_interval_s, active, {at(0)} AS added_at FROM VALUES"
        " ('a', true), ('never', true), ('off', false) AS t(list_id, active)"
    )
    pages = " UNION ALL ".join(
        f"SELECT {name} AS list_id, {at(m)} AS landed_at"
        for name, m in [("'a'", 1), ("'a'", 11), ("'a'", 11), ("'b'", 21), ("NULL", 22)]
    )
    found = alerts.silences(alerts.signs_of_life(spark.sql(pages), lists), lists).collect()
    assert sorted((r.list_id, r.quiet_since.minute, r.alert_at.minute) for r in found) == [
        ("a", 11, 21), ("never", 1, 11),
    ]
    assert alerts.silences(alerts.signs_of_life(spark.sql(pages).limit(0), lists), lists).count() == 0
