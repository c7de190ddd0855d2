"""Phrase mining against a plain version that counts every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from support import sf_dir
from tideline.llm import collocations


def plain(rows, least=10, top=2000, inside=50):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, own in counts.items():
        found = {p: n for p, n in own.items() if len(p) > 1 and n >= least}
        longer = Counter()
        for p, n in found.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    longer[part] = max(longer[part], n)
        rows = []
        for p, a in found.items():
            if p not in longer or 100 * longer[p] < inside * a:
                cuts = [(1000000 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                rows.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


def texts() -> list[tuple]:
    rng = random.Random(3)
    words = [*"abcdefgh", "É", "ß", "漢字", "San", "New", "York", "x" * 300]
    rows = [(" ".join(rng.choices(words, k=rng.randrange(40))), rng.choice(["xx", "yy", None, "und"])) for _ in range(300)]
    rows += [("New York City, new\tYORK  city. San\nJose", "xx")] * 12 + [("rare pair only here", "zz")] * 10
    return [*rows, (None, "xx"), ("", None), (" .,; \n", "yy"), ("a b " * 5000, "xx"), ("one two three " * 9, "vv")]


@pytest.mark.parametrize("sample", [10_000, 20, 0])
def test_equals_counting_every_phrase(spark, sample):
    rows = texts()
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "text string, lang string, phrase string, n int")
    passes = []
    found = collocations.mine_collocations(docs.repartition(3), top=40, sample=sample, passes=passes)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, top=40)
    # With all documents in the sample one pass settles everything; with none, each length takes one.
    assert passes[-1] == 0 and (sample == 20 or len(passes) == {10_000: 1, 0: 3}[sample])


def test_equals_counting_every_phrase_of_the_documents(spark):
    docs = spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet")
    want = plain([tuple(r) for r in docs.select("text", "lang").collect()])
    assert {tuple(r) for r in collocations.mine_collocations(docs, sample=300).collect()} == want


def test_chunks_do_not_change_phrases(monkeypatch):
    import pyarrow as pa

    rows = texts()
    batch = pa.RecordBatch.from_pydict({"lang": ["l"] * 200, "text": [r[0] or "" for r in rows[:200]]})
    whole = list(collocations._counter(None, None, True)([batch]))
    monkeypatch.setattr(collocations, "CHUNK", 300)
    parts = list(collocations._counter(None, None, True)([batch]))
    assert whole == parts


def test_phrases_are_found_in_either_part_of_the_texts(spark):
    """Made-up texts with phrases that the first part has and others that it lacks."""
    rng = random.Random(5)
    lines = [" ".join(rng.choices("abcdefghijklmnop", k=3)) for _ in range(400)]
    rows = [(". ".join(rng.sample(lines, 100)), "xx") for _ in range(320)]
    texts = spark.createDataFrame(rows, "text string, lang string").repartition(16)
    counts = collocations.frequent_phrases(texts, 10, 1000)
    phrases = counts.where("size > 1").select("code", "size", "n")
    cuts = collocations.phrase_cuts(texts, phrases)
    assert {r.code for r in cuts.collect()} == {r.code for r in phrases.collect()}
    best = collocations.mine_collocations(texts, top=5)
    assert {tuple(r) for r in best.collect()} == plain(rows, top=5)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert collocations.mine_collocations(docs).collect() == []
