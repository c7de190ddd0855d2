"""Language labels: held-out accuracy, mixed texts, odd rows, and the search for the best labels."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from support import sf_dir
from tideline.llm import languages, queries

#: Made-up word endings that set four invented languages apart; the last uses another script.
ENDINGS = {"aa": "tion ing the".split(), "bb": "keit ung der".split(), "cc": "eaux ment les".split(), "dd": ["ение", "ать", "ка"]}


def sentence(rng: random.Random, lang: str, n: int) -> str:
    letters = "абвгд" if lang == "dd" else "abdeklmo"
    return " ".join("".join(rng.choices(letters, k=3)) + rng.choice(ENDINGS[lang]) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang, 40), lang) for i, lang in enumerate(list(ENDINGS) * 20)]
    rows += [(900, None, "aa"), (901, "12 34", "bb"), (902, "unlabelled", None)]
    return languages.LanguageModel.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_spans_of_mixed_and_odd_texts(spark, model):
    rng = random.Random(7)
    mixed = " ".join([sentence(rng, "aa", 30), sentence(rng, "cc", 20), sentence(rng, "dd", 5), sentence(rng, "bb", 60)])
    texts = [mixed, None, "", "123 ½ ... ́", "漢字", sentence(rng, "dd", 1), sentence(rng, "bb", 30_000)]
    rows = [(2**60 + i, t, "x", 0.5) for i, t in enumerate(texts)] + [(None, mixed, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang_pred string, score double").coalesce(1)
    got = {r.doc_id: r for r in languages.label_languages(docs, model).collect()}
    spans = [(s["first"], s["words"], s["lang"]) for s in got[2**60].spans]
    assert spans == [(0, 30, "aa"), (30, 20, "cc"), (50, 5, "dd"), (55, 60, "bb")]
    assert got[2**60].lang_pred == "bb" and 0.4 < got[2**60].score < 0.7
    assert got[None].spans == got[2**60].spans
    for i in (1, 2, 3):
        row = got[2**60 + i]
        assert (row.lang_pred, row.score, row.spans) == ("und", 0.0, [])
    assert got[2**60 + 4].lang_pred in ENDINGS and got[2**60 + 5].lang_pred == "dd"
    assert [tuple(s) for s in got[2**60 + 6].spans] == [(0, 30_000, "bb")]


def test_best_labels_equal_exhaustive_search():
    rng = np.random.default_rng(4)
    sizes, start, penalty = np.array([5, 0, 1, 6]), rng.normal(size=3), 1.3
    scores, words = rng.normal(size=(9, 3)) * 2, rng.integers(0, 9, 12)
    got = languages.best_labels(scores, words, sizes, start, penalty)
    for begin, size in zip(np.cumsum(sizes) - sizes, sizes):
        own = words[begin : begin + size]

        def value(path):
            changes = sum(a != b for a, b in zip(path, path[1:]))
            return start[path[0]] + scores[own, list(path)].sum() - penalty * changes

        if size:
            best = max(itertools.product(range(3), repeat=int(size)), key=value)
            assert value(got[begin : begin + size].tolist()) == pytest.approx(value(best))


def test_no_labelled_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    model = languages.LanguageModel.learn(docs)
    assert [tuple(r) for r in languages.label_languages(docs, model).collect()] == [(1, "und", 0.0, [])]
    assert languages.label_languages(docs.limit(0), model).collect() == []


def test_held_out_documents_are_labelled_right(spark):
    root = sf_dir("sf0.01")
    found = queries.document_languages(spark, root).where("held_out")
    right = found.join(spark.read.parquet(f"{root}/documents.parquet"), "doc_id").where("lang is not null")
    assert right.where("lang = lang_pred").count() >= 0.97 * right.count() > 0
