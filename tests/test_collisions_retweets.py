"""Handle collisions, retweet sources, list freshness and mention triangles against brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest

from support import assert_same_rows, sf_dir
from tideline.operators.graph import triangles
from tideline.plans import authors, authors_sql, content, feed, feed_sql, graphs
from tideline.schemas import PAGE

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize(
    "job,query",
    [
        (authors.author_handle_collisions, authors_sql.AUTHOR_HANDLE_COLLISIONS_SQL),
        (content.retweet_sources, authors_sql.RETWEET_SOURCES_SQL),
        (feed.list_freshness_report, feed_sql.LIST_FRESHNESS_REPORT_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, job, query, scale):
    assert_same_rows(job(spark, sf_dir(scale)), query, sf_dir(scale))


def test_collisions_equal_all_pairs(spark):
    rng = random.Random(5)
    rows = {(f"a{rng.randrange(40)}", f"h{rng.randrange(6)}", at(rng.randrange(600))) for _ in range(300)}
    by_author, spans = defaultdict(list), []
    for author, handle, time in rows:
        by_author[author].append((time, handle))
    for author, seen in by_author.items():
        for handle, run in itertools.groupby(sorted(seen), key=lambda x: x[1]):
            times = [t for t, _ in run]
            spans.append((author, handle, times[0], times[-1]))
    want = defaultdict(lambda: (set(), []))
    for (a, h, s, e), (b, g, t, f) in itertools.combinations(spans, 2):
        if h == g and a != b and s <= f and t <= e:
            want[h][0].update((a, b))
            want[h][1].append(max(s, t))
    df = spark.createDataFrame(list(rows), "author_id string, handle string, polled_at timestamp")
    held = authors.held_spans(df)
    assert held.count() == len(spans)
    got = {r.handle: (r.author_ids, r.first_at.astimezone(dt.timezone.utc)) for r in authors.colliding_handles(held).collect()}
    assert got == {h: (sorted(ids), min(times)) for h, (ids, times) in want.items()}


def test_a_handle_with_very_many_holders(spark):
    """Half the holders follow one another without overlap; the others hold it all day."""
    spans = [(f"s{i}", "busy", at(2 * i), at(2 * i + 1)) for i in range(700)]
    spans += [(f"late{i}", "busy", at(5000), at(6000)) for i in range(700)]
    df = spark.createDataFrame(spans, "author_id string, handle string, start timestamp, end timestamp")
    row = authors.colliding_handles(df).first()
    assert row.author_ids == sorted(f"late{i}" for i in range(700))
    assert row.first_at.astimezone(dt.timezone.utc) == at(5000)


def test_retweets_name_the_earliest_post(spark):
    """Made-up posts: copies of one body, a later copy only, odd endings, a retweet of a retweet."""
    posts = [
        (10, "Ann", "hello\n"), (12, "ann", "hello\n"), (11, "bob", "hello\n"), (90, "eve", "late"),
        (13, "cat", "RT @ANN: hello\n"), (14, "dan", "RT @ann: hello"), (15, "dan", "RT @eve: late"),
        (16, "fay", "RT @cat: RT @ANN: hello\n"), (17, "gus", "RT @a-b: no"), (18, "hal", ""), (19, "ida", "RT @hal: "),
    ]
    posts += [(100 + i, "many", "RT @ann: hello\n") for i in range(500)]
    rows = [(1, 0, at(0), str(i), i, who, body) for i, who, body in posts]
    d = spark.createDataFrame(
        rows, "fetch_id long, pos int, polled_at timestamp, id string, id_num long, user_screen_name string, body string"
    )
    got = {int(r.id): (r.handle, r.source_id) for r in content.retweet_links(d, parts=3).collect()}
    want = {13: ("ann", "10"), 14: ("ann", None), 15: ("eve", None), 16: ("cat", "13"), 19: ("hal", "18")}
    assert got == want | {100 + i: ("ann", "10") for i in range(500)}


def post(created: dt.datetime) -> dict:
    """A valid post, made up for this test."""
    return {"id_str": "1", "text": "t", "created_at": created.strftime("%a %b %d %H:%M:%S +0000 %Y")}


def test_freshness_counts_polls_of_the_same_moment_in_any_landing_order(spark, tmp_path):
    pages = [
        (1, "5", at(60), at(900), None, []),
        (2, "5", at(120), at(800), None, [post(at(50))]),
        (3, "5", at(120), at(700), "rate limit", None),
        (4, "5", at(120), at(600), None, [post(at(90)), {"id_str": "x", "text": "t"}]),
        (5, "5", at(300), at(500), None, [post(at(10))]),
        (5, "5", at(300), at(500), None, [post(at(10))]),
        (6, "6", at(300), at(400), None, None),
        (7, None, at(300), at(400), None, [post(at(10))]),
    ]
    spark.createDataFrame(pages, PAGE).write.parquet(f"{tmp_path}/timeline_pages.parquet")
    got = {r.fetch_id: (r.ok, r.age_s) for r in feed.list_freshness_report(spark, str(tmp_path)).collect()}
    assert got == {
        1: (True, None), 2: (True, 1800.0), 3: (False, 1800.0), 4: (True, 1800.0),
        5: (True, 210 * 60.0), 6: (False, None),
    }


def test_triangles_equal_brute_force(spark):
    rng = random.Random(2)
    edges = [(f"n{rng.randrange(30)}", f"n{rng.randrange(30)}") for _ in range(150)]
    edges += [("hub", f"n{i}") for i in range(30)] + [("hub", f"leaf{i}") for i in range(2000)]
    near = defaultdict(set)
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    want = {n: (len(s), sum(b in near[a] for a, b in itertools.combinations(s, 2))) for n, s in near.items()}
    rows = triangles(spark.createDataFrame(edges, "src string, dst string")).collect()
    assert {r.node: (r.neighbours, r.triangles) for r in rows} == want


def test_mention_triangles_laws(spark):
    rows = graphs.mention_triangles(spark, sf_dir("sf0.01")).collect()
    handles = {r.handle for r in rows}
    assert len(handles) == len(rows) and sum(r.triangles for r in rows) % 3 == 0
    assert all((r.clustering is None) == (r.neighbours == 1) for r in rows)
    assert all(0 <= r.clustering <= 1 for r in rows if r.clustering is not None)
