"""Every stage of the corpus pipeline on small rows, with missing and repeated ids."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline
from tideline.llm import quality
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    """Invented sentences of ten words."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abdeghiklmnorstu", k=rng.randint(2, 8))) for _ in range(n)]
    return " ".join(w + ("." if i % 10 == 9 else "") for i, w in enumerate(words)) + " end."


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA).repartition(3)


def test_near_copies_leave_one_document_each(spark):
    base = prose(1, 300)
    words = base.split(" ")
    near = [" ".join([*words[:i], "changed", *words[i + 1 :]]) for i in (50, 120, 200)]
    rows = [(None, base), (7, near[0]), (None, near[1]), (7, near[2]), (7, prose(2, 80)), (3, prose(3, 80)), (4, None)]
    kept = pipeline.keep_one_version(spark, docs(spark, rows), "").collect()
    texts = [r.text for r in kept]
    assert len(kept) == 4 and sum(t in [base, *near] for t in texts if t) == 1
    assert {prose(2, 80), prose(3, 80), None} < set(texts)
    assert all(r.doc_id == 7 for r in kept if r.text in near)
    nulls = [(None, base), (None, near[1]), (None, prose(4, 80))]
    assert pipeline.keep_one_version(spark, docs(spark, nulls), "").count() == 2


def test_exact_copies_leave_one_row(spark):
    a, b = prose(1, 60), prose(2, 60)
    rows = [(2, a), (1, a.replace(" ", "\n")), (1, a.replace(" ", "\n")), (None, b), (None, b), (5, None), (6, "")]
    kept = pipeline.keep_one_copy(spark, docs(spark, rows), "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, b), (1, a.replace(" ", "\n")), (5, "")]


def test_passages_of_fifty_words_are_cut(spark):
    shared = prose(9, 50)
    rows = [(i, f"{prose(20 + i, 60)} {shared} {prose(40 + i, 60)}") for i in range(3)] + [(9, prose(8, 90)), (None, shared)]
    kept = {r.doc_id: r for r in pipeline.drop_repeats(spark, docs(spark, rows), "").collect()}
    assert set(kept) == {0, 1, 2, 9} and kept[9].text == prose(8, 90)
    for i in range(3):
        assert shared[5:-5] not in kept[i].text and prose(20 + i, 60)[:-7] in kept[i].text
        assert kept[i].n_chars == len(kept[i].text)


def test_texts_are_cut_once(spark, capsys):
    """Each further Python step in a task takes another worker, with its memory."""
    rows = [(i, f"{prose(i, 60)} {prose(9, 50)}") for i in range(3)]
    pipeline.drop_repeats(spark, docs(spark, rows), "").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_all_stages_in_a_row(spark, tmp_path):
    good = [(i, prose(i, 100 + i)) for i in range(5)]
    rows = [*good, (8, good[2][1]), (None, good[3][1]), (9, "Home | Shop | Login"), (10, None)]
    docs(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == set(range(5))
    docs(spark, rows).limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert pipeline.run(spark, f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("packed", [0, 1 << 16])
def test_repeated_words_equal_a_plain_count(spark, packed):
    rng = random.Random(6)
    texts = [[rng.choice("abcdefg") for _ in range(n)] for n in (0, 1, 2, 3, 4, 9, 40, 400)] + [["x"] * 9]

    def plain(words):
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, w array<string>")
    rows = df.select("i", quality.repeated_words(F.col("w"), packed).alias("n")).collect()
    assert {r.i: r.n for r in rows} == {i: plain(t) for i, t in enumerate(texts)}
