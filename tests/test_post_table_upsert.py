"""The staged upsert equals its independent SQL, and a second merge changes nothing."""

from __future__ import annotations

import pytest

from support import assert_same_rows, sf_dir
from tideline.plans.log_sql import POST_TABLE_UPSERT_SQL
from tideline.plans.post_table import post_table_upsert
from tideline.session import scratch_path
from tideline.sinks import table as tb
from tideline.sources import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upsert_matches_sql(spark, scale):
    root = sf_dir(scale)
    assert_same_rows(post_table_upsert(spark, root), POST_TABLE_UPSERT_SQL, root)


def test_upsert_twice_equals_once(spark):
    root = sf_dir("sf0.01")
    path = scratch_path(spark, "upsert-twice")
    tables.stored_posts(spark, root).select(*tb.TABLE_COLUMNS).write.partitionBy(
        "created_date"
    ).parquet(path)
    log = tables.log_records(spark, root)
    assert tb.upsert_posts(spark, path, log) > 0
    once = sorted(map(tuple, tb.read_post_table(spark, path).collect()), key=repr)
    assert tb.upsert_posts(spark, path, log) == 0
    twice = sorted(map(tuple, tb.read_post_table(spark, path).collect()), key=repr)
    assert once == twice
    ids = [r[0] for r in once]
    assert len(ids) == len(set(ids))
