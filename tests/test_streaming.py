"""Streaming jobs: final results equal the batch results whatever the micro-batches,
and a restart from the checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from support import assert_same_rows, rows_of_spark, sf_dir
from tideline.plans import ingest
from tideline.schemas import PAGE
from tideline.sinks.log import read_file_log
from tideline.streaming import log as slog
from tideline.streaming import pages as sp
from tideline.streaming import streams_sql
from tideline.streaming.runner import read_changelog, run, start_changelog, table_stream
from tideline.sources import tables


def split_table(src_root: str, name: str, parts: int, dest_root: str, first: int | None = None):
    """Copy a table into a folder of ``parts`` files in row order; write only ``first`` of them."""
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    folder = os.path.join(dest_root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts if first is None else first):
        part = os.path.join(folder, f"part-{i:05d}.parquet")
        if not os.path.exists(part):
            pq.write_table(table.slice(i * step, step), part)
            time.sleep(0.05)
    return folder


@pytest.fixture(scope="module")
def staged(tmp_path_factory):
    return str(tmp_path_factory.mktemp("staged"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_stream_restart_equals_batch(spark, staged, scale):
    """Also with pages out of landing order, as in the odd tables."""
    src = sf_dir(scale)
    root = os.path.join(staged, f"ingest-{scale}")
    work = tempfile.mkdtemp(prefix="ingest-stream-")
    log, rej, ckpt = f"{work}/log", f"{work}/rej", f"{work}/ckpt"
    split_table(src, "timeline_pages", 6, root, first=3)
    pages = table_stream(spark, root, "timeline_pages", PAGE, max_files_per_trigger=1)
    run(*sp.start_ingest(pages, log, rej, ckpt))
    partial = read_file_log(spark, log).count()
    split_table(src, "timeline_pages", 6, root)
    pages = table_stream(spark, root, "timeline_pages", PAGE, max_files_per_trigger=1)
    run(*sp.start_ingest(pages, log, rej, ckpt))
    pages = table_stream(spark, root, "timeline_pages", PAGE, max_files_per_trigger=1)
    run(*sp.start_ingest(pages, log, rej, ckpt))
    got = read_file_log(spark, log).select("topic", "key", "value", "timestamp")
    assert 0 < partial < got.count()
    assert_same_rows(got, streams_sql.INGEST_PAGES_STREAM_SQL, src)
    want = sorted(rows_of_spark(ingest.poll_rejects(spark, src)), key=repr)
    seen = sorted(rows_of_spark(spark.read.parquet(rej).select(*ingest.pg.rejects_of(
        tables.timeline_pages(spark, src)).columns)), key=repr)
    assert seen == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "updates_of,keys,values,query",
    [
        (
            sp.list_volume_updates,
            ["list_id", "window_start"],
            ["window_end", "polls", "deliveries"],
            streams_sql.LIST_VOLUME_STREAM_SQL,
        ),
        (
            lambda pages: sp.poll_failure_updates(pages).where("failures >= 2"),
            ["list_id", "window_start"],
            ["window_end", "failures"],
            streams_sql.POLL_FAILURE_ALERTS_STREAM_SQL,
        ),
    ],
    ids=["volume", "failures"],
)
def test_windows_count_pages_that_land_in_reverse_order(spark, tmp_path, updates_of, keys, values, query, scale):
    """The newest pages land first, one file per micro-batch, with a restart halfway."""
    src = sf_dir(scale)
    rows = pq.read_table(os.path.join(src, "timeline_pages.parquet")).sort_by([("polled_at", "descending")])
    folder, step = tmp_path / "timeline_pages.parquet", -(-rows.num_rows // 6)
    folder.mkdir()
    for half in (range(3), range(3, 6)):
        for i in half:
            pq.write_table(rows.slice(i * step, step), folder / f"part-{i}.parquet")
            time.sleep(0.05)
        updates = updates_of(table_stream(spark, str(tmp_path), "timeline_pages", PAGE, max_files_per_trigger=1))
        run(start_changelog(updates, f"{tmp_path}/out", f"{tmp_path}/ckpt"))
    got = read_changelog(spark, f"{tmp_path}/out", updates.schema, keys, values).select(*keys, *values)
    assert_same_rows(got, query, src)


@pytest.mark.parametrize(
    "job,query",
    [
        (sp.timeline_stream, streams_sql.TIMELINE_STREAM_SQL),
        (sp.ingest_pages_stream, streams_sql.INGEST_PAGES_STREAM_SQL),
        (sp.log_publish_atomic, streams_sql.LOG_PUBLISH_ATOMIC_SQL),
        (sp.list_volume_stream, streams_sql.LIST_VOLUME_STREAM_SQL),
        (sp.poll_failure_alerts_stream, streams_sql.POLL_FAILURE_ALERTS_STREAM_SQL),
        (sp.new_author_stream, streams_sql.NEW_AUTHOR_STREAM_SQL),
        (slog.log_decode_stream, streams_sql.LOG_DECODE_STREAM_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_jobs_match_sql(spark, job, query, scale):
    root = sf_dir(scale)
    assert_same_rows(job(spark, root), query, root)


def test_rejects_stream_equals_batch_rejects(spark):
    root = sf_dir("odd")
    got = sorted(rows_of_spark(sp.rejects_stream(spark, root)), key=repr)
    want = sorted(rows_of_spark(ingest.poll_rejects(spark, root)), key=repr)
    assert got == want
