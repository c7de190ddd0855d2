"""Ingest jobs agree with independent SQL over the same tables."""

from __future__ import annotations

import pytest

from support import assert_same_rows, sf_dir
from tideline.plans import ingest
from tideline.plans import ingest_sql as sql

CASES = [
    (ingest.timeline_scan, sql.TIMELINE_SCAN_SQL),
    (ingest.timeline_unwrap, sql.TIMELINE_UNWRAP_SQL),
    (ingest.landed_page_dedupe, sql.LANDED_PAGE_DEDUPE_SQL),
    (ingest.author_resolve, sql.AUTHOR_RESOLVE_SQL),
    (ingest.post_permalink, sql.POST_PERMALINK_SQL),
    (ingest.post_normalize, sql.POST_NORMALIZE_SQL),
    (ingest.post_encode_json, sql.POST_ENCODE_JSON_SQL),
    (ingest.keyed_records, sql.KEYED_RECORDS_SQL),
    (ingest.ingest_records_job, sql.INGEST_RECORDS_SQL),
    (ingest.record_headers, sql.RECORD_HEADERS_SQL),
    (ingest.ingest_registered_lists, sql.INGEST_REGISTERED_LISTS_SQL),
    (ingest.ingest_pages_to_log, sql.INGEST_PAGES_TO_LOG_SQL),
    (ingest.timeline_latest_n, sql.TIMELINE_LATEST_N_SQL),
    (ingest.poll_tick_newest, sql.POLL_TICK_NEWEST_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_sql(spark, job, query, scale):
    root = sf_dir(scale)
    assert_same_rows(job(spark, root), query, root)
