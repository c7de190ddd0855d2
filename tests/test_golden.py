"""Golden posts and bad pages built in the test, with hand-derived expected output."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from tideline.operators import pages as pg
from tideline.plans.ingest import ingest_records, json_lines_split
from tideline.schemas import PAGE
from tideline.sources import tables

# Made-up posts for the test: a full post whose id does not fit a double, a post
# with no user and no language, escapes with an offset that changes the UTC date,
# and the first post again after its author was renamed.
POSTS = [
    {"id_str": "1400000000000000001", "text": "Spark…", "full_text": "Spark tips", "lang": "en",
     "created_at": "Sun Oct 10 20:19:24 +0000 2021", "retweeted": False,
     "user": {"id_str": "7", "name": "Data Desk", "screen_name": "desk", "email": "desk@example.com"}},
    {"id_str": "9", "text": "", "created_at": "Sun Oct 10 20:19:25 +0000 2021", "retweeted": True},
    {"id_str": "10", "text": "RT \"día\" \\ 1\n😀", "lang": "es",
     "created_at": "Mon Oct 11 01:00:00 +0200 2021", "retweeted": False,
     "user": {"id_str": "8", "name": "Año", "screen_name": "anio"}},
    {"id_str": "1400000000000000001", "full_text": "Spark tips", "lang": "en",
     "created_at": "Sun Oct 10 20:19:24 +0000 2021", "retweeted": False,
     "user": {"id_str": "7", "name": "Data Desk", "screen_name": "desk2"}},
]

EXPECTED = [
    '{"id":"1400000000000000001","text":"Spark tips","url":"https://twitter.com/desk/status/1400000000000000001","lang":"en","createdAt":"2021-10-10T20:19:24Z","author":{"id":"7","name":"Data Desk","screen_name":"desk","email":"desk@example.com"},"retweeted":false}',
    '{"id":"9","text":"","url":"https://twitter.com//status/9","lang":null,"createdAt":"2021-10-10T20:19:25Z","author":{"id":"","name":"","screen_name":"","email":null},"retweeted":true}',
    '{"id":"10","text":"RT \\"día\\" \\\\ 1\\n😀","url":"https://twitter.com/anio/status/10","lang":"es","createdAt":"2021-10-10T23:00:00Z","author":{"id":"8","name":"Año","screen_name":"anio","email":null},"retweeted":false}',
    '{"id":"1400000000000000001","text":"Spark tips","url":"https://twitter.com/desk2/status/1400000000000000001","lang":"en","createdAt":"2021-10-10T20:19:24Z","author":{"id":"7","name":"Data Desk","screen_name":"desk2","email":null},"retweeted":false}',
]

T0 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def _page(spark, rows):
    data = spark.sparkContext.parallelize([json.dumps(r) for r in rows], 1)
    return spark.read.schema(PAGE).json(data)


def _golden_pages(spark):
    first = {"fetch_id": 1, "list_id": "1", "polled_at": "2024-02-01T00:00:00Z",
             "landed_at": "2024-02-01T00:00:01Z", "data": POSTS[:3]}
    later = {"fetch_id": 2, "list_id": "1", "polled_at": "2024-02-01T00:00:10Z",
             "landed_at": "2024-02-01T00:00:11Z", "data": POSTS[3:]}
    return _page(spark, [first, first, later])


def test_golden_records(spark):
    records = ingest_records(_golden_pages(spark)).collect()
    assert sorted(r.value for r in records) == sorted(EXPECTED)
    for r in records:
        assert r.key == json.loads(r.value)["url"]
        assert r.topic == "twitter_de_content"
        assert r.headers == []


def test_bad_pages_and_lines(spark):
    # made-up raw lines for the test: empty page, failed poll, truncated, empty object,
    # and a page with one good post, one bad id and one bad date
    lines = [
        '{"list_id":"1","polled_at":"2024-02-01T00:00:00Z","data":[]}',
        '{"list_id":"1","polled_at":"2024-02-01T00:00:10Z","error":"rate limit"}',
        '{"list_id":',
        "{}",
        '{"list_id":"1","polled_at":"2024-02-01T00:00:20Z","data":[{"id_str":"1","text":"ok",'
        '"created_at":"Sun Oct 10 20:19:24 +0000 2021"},{"id_str":"x","text":"bad id",'
        '"created_at":"Sun Oct 10 20:19:24 +0000 2021"},{"id_str":"3","text":"bad date",'
        '"created_at":"junk"}]}',
        "",
        "<html>502 Bad Gateway</html>",
    ]
    df = spark.createDataFrame([(f"f{i}", i + 1, v) for i, v in enumerate(lines)],
                               "file_name string, line_no long, line string")
    records, rejects = json_lines_split(df)
    out = records.collect()
    assert len(out) == 1
    assert json.loads(out[0].value)["retweeted"] is False
    reasons = sorted(r.reason for r in rejects.collect())
    assert reasons == sorted(
        ["poll_failed", "malformed_page", "malformed_page", "malformed_page", "malformed_page",
         "invalid_post", "invalid_post"]
    )


def test_page_rejects_keep_good_page(spark):
    bad = {"fetch_id": 5, "list_id": "1", "polled_at": "2024-02-01T00:00:20Z",
           "landed_at": "2024-02-01T00:00:21Z",
           "data": [{"id_str": "1", "text": "ok", "created_at": "Sun Oct 10 20:19:24 +0000 2021"},
                    {"id_str": "1.4e18", "text": "x", "created_at": "Sun Oct 10 20:19:24 +0000 2021"},
                    {"id_str": "99999999999999999999", "text": "too big",
                     "created_at": "Sun Oct 10 20:19:24 +0000 2021"},
                    {"id_str": "4", "created_at": "Sun Oct 10 20:19:24 +0000 2021"}]}
    failed = {"fetch_id": 6, "list_id": "1", "polled_at": "2024-02-01T00:00:30Z",
              "landed_at": "2024-02-01T00:00:31Z", "error": "Over capacity"}
    nolist = {"fetch_id": 7, "polled_at": "2024-02-01T00:00:40Z",
              "landed_at": "2024-02-01T00:00:41Z", "data": []}
    pages = _page(spark, [bad, bad, failed, nolist])
    good, rejects = pg.poll_rejects(pages)
    assert [r.fetch_id for r in good.collect()] == [5]
    got = sorted((r.fetch_id, r.pos, r.reason) for r in rejects.collect())
    assert got == [(5, 1, "invalid_post"), (5, 2, "invalid_post"), (5, 3, "invalid_post"),
                   (6, None, "poll_failed"), (7, None, "malformed_page")]


def test_sample_is_reproducible_and_sized(spark):
    import math

    from support import sf_dir
    from tideline.plans import feed

    root = sf_dir("sf0.01")
    a = feed.post_sample_per_list(spark, root)
    b = feed.post_sample_per_list(spark, root)
    rows_a = sorted(map(tuple, a.collect()))
    assert rows_a == sorted(map(tuple, b.collect()))
    assert len(rows_a) == len(set(rows_a))
    d = pg.deliveries(tables.timeline_pages(spark, root))
    sizes = {r.list_id: r.n for r in d.groupBy("list_id").agg(F.countDistinct("id").alias("n")).collect()}
    kept = {}
    for list_id, _ in rows_a:
        kept[list_id] = kept.get(list_id, 0) + 1
    for list_id, n in sizes.items():
        k = kept.get(list_id, 0)
        assert abs(k - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1
    assert feed.post_sample_per_list(spark, root, seed=7).collect() != rows_a
