"""Publishing with acknowledgements, rebuilding the post table, and erasing emails from the log."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from support import assert_same_rows, rows_of_spark, sf_dir
from tideline.plans import ingest, ingest_sql, log_sql, post_table, quarantine
from tideline.session import scratch_path
from tideline.sinks.log import read_file_log
from tideline.sources import tables


def stub_topic() -> type[DataSource]:
    """A topic whose broker acknowledges every record but those with a given key."""

    class Writer(DataSourceWriter):
        def __init__(self, refused: str | None):
            self.refused = refused

        def write(self, iterator):
            for row in iterator:
                if row.key == self.refused:
                    raise RuntimeError(f"not acknowledged: {row.key}")
            return WriterCommitMessage()

    class StubTopic(DataSource):
        @classmethod
        def name(cls):
            return "stub_topic"

        def writer(self, schema, overwrite):
            return Writer(self.options.get("refuse"))

    return StubTopic


def raw_files(spark, root: str) -> str:
    path = scratch_path(spark, "raw-files")
    tables.page_lines(spark, root).select("line").write.text(path)
    return path


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_raw_text_files_give_the_records_of_the_lines(spark, scale):
    root = sf_dir(scale)
    assert_same_rows(ingest.ingest_json_lines(spark, root), ingest_sql.INGEST_JSON_LINES_SQL, root)
    records, _ = ingest.json_lines_split(ingest.read_json_lines(spark, raw_files(spark, root)))
    assert_same_rows(records, ingest_sql.INGEST_JSON_LINES_SQL, root)


def test_both_sources_are_published_and_their_rejects_set_aside(spark):
    root = sf_dir("odd")
    lines = ingest.read_json_lines(spark, raw_files(spark, root))
    log, aside = scratch_path(spark, "topic"), scratch_path(spark, "aside")
    pages = tables.timeline_pages(spark, root)
    sent = ingest.ingest_sources_to_topic(pages, lines, aside, format="parquet", path=log)
    assert_same_rows(sent, ingest_sql.INGEST_SOURCES_TO_TOPIC_SQL, root)
    found = read_file_log(spark, log).select("topic", "key", "value")
    assert_same_rows(found, ingest_sql.INGEST_SOURCES_TO_TOPIC_SQL, root)
    columns = ["source", "fetch_id", "list_id", "polled_at", "reason", "payload"]
    want = quarantine.quarantine_rows(spark, root).where("source != 'log_records'")
    got = spark.read.parquet(aside)
    assert sorted(rows_of_spark(got.select(columns)), key=repr) == sorted(rows_of_spark(want.select(columns)), key=repr)


def test_a_refused_record_fails_the_job(spark):
    spark.dataSource.register(stub_topic())
    root = sf_dir("sf0.001")
    pages = tables.timeline_pages(spark, root)
    lines = ingest.read_json_lines(spark, raw_files(spark, root))

    def publish(**options):
        aside = scratch_path(spark, "aside")
        return ingest.ingest_sources_to_topic(pages, lines, aside, "t", "stub_topic", options=options)

    key = publish().orderBy("key").first().key
    with pytest.raises(Exception, match="not acknowledged"):
        publish(refuse=key)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rebuild_matches_sql(spark, scale):
    root = sf_dir(scale)
    assert_same_rows(post_table.post_table_rebuild(spark, root), log_sql.POST_TABLE_REBUILD_SQL, root)
