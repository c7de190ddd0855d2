"""Merging log records into a stored post table whose posts move between dates."""

from __future__ import annotations

import json

from tideline.session import scratch_path
from tideline.sinks import table as tb

AUTHOR = {"id": "1", "name": "a", "screen_name": "a", "email": None}


def record(post_id: str, created: str | None, at: str) -> tuple:
    """One log record, made up for this test."""
    post = {"id": post_id, "text": "t", "url": f"u/{post_id}", "lang": "en", "createdAt": created}
    value = json.dumps(post | {"author": AUTHOR, "retweeted": False})
    return ("topic", f"u/{post_id}", value, at)


def log(spark, *rows):
    schema = "topic string, key string, value string, timestamp string"
    df = spark.createDataFrame(list(rows), schema)
    return df.selectExpr(
        "topic", "0 as partition", "monotonically_increasing_id() as offset", "key", "value",
        "cast(timestamp as timestamp) as timestamp",
    )


def test_a_moved_post_leaves_its_old_date_and_a_second_merge_changes_nothing(spark):
    path = scratch_path(spark, "merge-test")
    first = log(spark, record("1", "2026-03-01T10:00:00Z", "2026-03-02 00:00:00"))
    tb.merge_candidates(first).write.partitionBy("created_date").parquet(path)
    moved = log(
        spark,
        record("1", "2026-03-02T10:00:00Z", "2026-03-03 00:00:00"),
        record("2", "2026-03-02T11:00:00Z", "2026-03-03 00:00:00"),
    )
    assert tb.upsert_posts(spark, path, moved) == 2
    once = sorted((r["id"], str(r["created_date"])) for r in tb.read_post_table(spark, path).collect())
    assert once == [("1", "2026-03-02"), ("2", "2026-03-02")]
    assert tb.upsert_posts(spark, path, moved) == 0
    assert tb.read_post_table(spark, path).count() == 2


def test_rejects_are_set_aside_and_no_other_row_or_date_changes(spark):
    path, aside = scratch_path(spark, "merge-test"), scratch_path(spark, "merge-rejects")
    first = log(
        spark,
        record("1", "2026-03-01T10:00:00Z", "2026-03-02 00:00:00"),
        record("3", "2026-03-05T10:00:00Z", "2026-03-02 00:00:00"),
        record("4", None, "2026-03-02 00:00:00"),
    )
    tb.merge_candidates(first).write.partitionBy("created_date").parquet(path)

    def files(date: str) -> set[str]:
        rows = spark.read.parquet(path).where(f"created_date <=> date'{date}'")
        return {r[0] for r in rows.select("_metadata.file_name").distinct().collect()}

    untouched = files("2026-03-05")
    broken = ("topic", "k", '{"id": "5", "text', "2026-03-03 00:00:00")
    later = [record(i, "2026-03-02T10:00:00Z", "2026-03-03 00:00:00") for i in ("1", "4")]
    assert tb.upsert_posts(spark, path, log(spark, broken, *later), aside) == 2
    rows = spark.read.parquet(path)
    assert {r["id"]: str(r["created_date"]) for r in rows.collect()} == {
        "1": "2026-03-02", "3": "2026-03-05", "4": "2026-03-02",
    }
    assert rows.count() == 3 and files("2026-03-05") == untouched
    assert [r["payload"] for r in spark.read.parquet(aside).collect()] == [broken[2]]
