"""Graph and text jobs checked against brute-force versions and held-out accuracy."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from support import sf_dir
from tideline.functions.text import normalized_words
from tideline.operators import graph
from tideline.operators import pages as pg
from tideline.operators.similarity import near_duplicate_pairs
from tideline.plans import graphs, text_models
from tideline.sources import tables


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_small_graph(spark):
    # made-up handles for the test: a chain, a star, a pair and an isolated node
    edges = [("e", "d"), ("d", "c"), ("c", "b"), ("b", "a"), ("x", "y"), ("hub", "s1"),
             ("hub", "s2"), ("s3", "hub"), ("p", "q"), ("q", "p")]
    nodes = sorted({n for e in edges for n in e} | {"lonely"})
    e = spark.createDataFrame(edges, "src string, dst string")
    n = spark.createDataFrame([(x,) for x in nodes], "node string")
    got = {r.node: r.component for r in graph.connected_components(n, e).collect()}
    assert got == _components(nodes, edges)


def test_author_communities_match_union_find(spark):
    root = sf_dir("sf0.01")
    d = pg.deliveries(tables.timeline_pages(spark, root))
    nodes, edges = graphs.mention_graph(d)
    want = _components(
        [r.node for r in nodes.collect()], [(r.src, r.dst) for r in edges.collect()]
    )
    got = {r.handle: r.component for r in graphs.author_communities(spark, root).collect()}
    assert got == want


def test_list_clusters_match_union_find(spark):
    root = sf_dir("odd")
    d = pg.deliveries(tables.timeline_pages(spark, root))
    pairs = d.select("id", "list_id").distinct().collect()
    by_post = {}
    for r in pairs:
        by_post.setdefault(r.id, set()).add(r.list_id)
    lists = sorted({r.list_id for r in pairs})
    edges = [e for s in by_post.values() for e in itertools.combinations(sorted(s), 2)]
    want = _components(lists, edges)
    got = {r.list_id: r.cluster for r in graphs.list_clusters(spark, root).collect()}
    assert got == want


def _power_iteration(nodes, edges, d=0.85, tol=1e-10):
    n = len(nodes)
    out = {x: [] for x in nodes}
    for a, b in edges:
        out[a].append(b)
    rank = {x: 1.0 / n for x in nodes}
    while True:
        dangling = sum(rank[x] for x in nodes if not out[x])
        new = {x: (1 - d) / n + d * dangling / n for x in nodes}
        for a in nodes:
            for b in out[a]:
                new[b] += d * rank[a] / len(out[a])
        delta = sum(abs(new[x] - rank[x]) for x in nodes)
        rank = new
        if delta < tol:
            return rank


def test_pagerank_matches_power_iteration(spark):
    root = sf_dir("sf0.001")
    got = {r.handle: r.rank for r in graphs.mention_pagerank(spark, root).collect()}
    d = pg.deliveries(tables.timeline_pages(spark, root))
    nodes, edges = graphs.mention_graph(d)
    want = _power_iteration(
        [r.node for r in nodes.collect()], [(r.src, r.dst) for r in edges.collect()]
    )
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9


def _shingles(body):
    words = " ".join(body.lower().split()).split(" ")
    if len(words) < 3:
        return {" ".join(words)}
    return {" ".join(words[i : i + 3]) for i in range(len(words) - 2)}


def test_near_duplicates_precise_and_recall(spark):
    # made-up bodies for the test: exact copies, a one-word edit, unrelated text, odd spacing
    base = "spark streaming with watermarks keeps state bounded for late data in every batch"
    bodies = {
        "1": base,
        "2": base,
        "3": base.replace("every", "each"),
        "4": "completely different words about lakehouse tables and parquet files",
        "5": "  " + base.upper() + " \n",
        "6": "",
        "7": "",
        "8": "two words",
        "9": base + " extra",
    }
    df = spark.createDataFrame(
        [(k, int(k), v) for k, v in bodies.items()], "id string, id_num long, body string"
    )
    got = {(r.id_a, r.id_b) for r in near_duplicate_pairs(df).collect()}
    want = set()
    for a, b in itertools.combinations(sorted(bodies, key=int), 2):
        sa, sb = _shingles(bodies[a]), _shingles(bodies[b])
        if len(sa & sb) / len(sa | sb) >= 0.8:
            want.add((a, b))
    assert got <= want
    assert len(got) >= 0.9 * len(want)


def test_near_duplicate_posts_equal_brute_force(spark):
    root = sf_dir("sf0.01")
    posts = text_models._latest_posts(spark, root, ["body"])
    groups = defaultdict(list)
    for post, words in posts.select("id", normalized_words(F.col("body"))).collect():
        windows = [tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        groups[frozenset(windows)].append(int(post))
    having = defaultdict(list)
    for no, windows in enumerate(groups):
        for window in windows:
            having[window].append(no)
    shared = Counter(pair for sets in having.values() for pair in itertools.combinations(sets, 2))
    sets, ids = list(groups), list(groups.values())
    want = {pair for same in ids for pair in itertools.combinations(sorted(same), 2)}
    for (a, b), n in shared.items():
        if n >= 0.8 * (len(sets[a]) + len(sets[b]) - n):
            want.update((min(x, y), max(x, y)) for x in ids[a] for y in ids[b])
    rows = text_models.near_duplicate_posts(spark, root).collect()
    assert sorted((int(r["id_a"]), int(r["id_b"])) for r in rows) == sorted(want)


def test_language_model_held_out_accuracy(spark):
    root = sf_dir("sf0.01")
    posts = text_models._latest_posts(spark, root, ["body", "lang"]).withColumn(
        "grams", text_models.char_ngrams(F.col("body"))
    )
    labelled = text_models.language_training_set(posts)
    fold = F.abs(F.xxhash64("id")) % 10
    model = text_models.LanguageModel.fit(labelled.where(fold < 8))
    held = model.predict(labelled.where(fold >= 8))
    right = held.where(F.col("lang") == F.col("lang_pred")).count()
    assert right / held.count() >= 0.9
    filled = text_models.lang_fill_model(spark, root)
    missing = posts.where(F.col("lang").isNull()).count()
    assert filled.count() == missing
    assert filled.select("id").distinct().count() == missing


def test_topic_clusters_cover_every_post(spark):
    root = sf_dir("sf0.01")
    out = text_models.post_topic_clusters(spark, root)
    d = pg.deliveries(tables.timeline_pages(spark, root)).select("id").distinct()
    assert out.count() == d.count()
    assert out.select("id").distinct().count() == d.count()
    sizes = [r["count"] for r in out.groupBy("topic").count().collect()]
    assert max(sizes) < sum(sizes) / 2 and min(sizes) > 1
