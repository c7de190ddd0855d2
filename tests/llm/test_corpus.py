"""Corpus operators against brute-force versions, on small rows that the tests make up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tideline.llm import exact, jaccard, packing, passages, pieces, quality, shards
from tideline.llm import site_tree, suffixes, token_counts
from tideline.session import scratch_path

SCHEMA = "doc_id long, text string, source string, kept string, n string"
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def prose(rng: random.Random, n: int) -> str:
    """Invented words in sentences of ten."""
    words = ["".join(rng.choices("abdeghiklmnorstu", k=rng.randint(2, 8))) for _ in range(n)]
    return " ".join(w + ("." if i % 10 == 9 else "") for i, w in enumerate(words)) + " end."


def corpus() -> list[tuple]:
    """Plain, odd, copied and nearly copied texts; one row repeats and two share an id."""
    rng = random.Random(3)
    plain = [prose(rng, n) for n in (60, 80, 120, 300, 5, 4000)]
    passage = prose(rng, 90)
    edited = plain[3].split(" ")
    edited[100] = "changed"
    texts = [
        *plain,
        plain[1].replace(" ", "\n\t", 7),
        " ".join(edited),
        f"{prose(rng, 70)} {passage} {prose(rng, 30)}",
        f"{prose(rng, 40)} {passage}",
        None, "", "", " \n", "é漢😀" * 200, "x" * 900, "Menu | Home | News | Login",
    ]
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "clash", None) for i, t in enumerate(texts)]
    return [*rows, rows[2], (3, prose(rng, 60), "s0", None, None), (None, plain[0], None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def normal(text: str | None) -> str:
    return re.sub("[\x20\x09-\x0d]+", " ", text or "")


@pytest.mark.parametrize("piece, prime", [(exact.PIECE, exact.PRIME), (50, 17)])
def test_equal_texts_share_a_group_even_if_fingerprints_collide(docs, rows, piece, prime):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[normal(text)].append(doc_id)
    found = exact.exact_duplicates(docs, piece, prime).collect()
    expected = Counter()
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        sha = hashlib.sha256(text.encode()).hexdigest()
        expected.update((i, keep, len(ids), sha) for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)


def test_fingerprints_combine():
    left, right = b"some text, " * 9, b"and more"
    whole = exact.combine(exact.fingerprint(left), exact.fingerprint(right), len(right))
    assert whole == exact.fingerprint(left + right)


@pytest.mark.parametrize("crowd", [suffixes.CROWD, 1])
def test_repeated_bytes_are_removed(docs, rows, crowd):
    data = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = Counter(t[i : i + 400] for _, t in data for i in range(len(t) - 399))
    expected = Counter()
    for doc_id, text in data:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if seen[text[i : i + 400]] > 1:
                gone[i : i + 400] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected[doc_id, len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest()] += 1
    found = suffixes.without_repeats(docs, carry=["kept"], crowd=crowd).collect()
    assert Counter(
        (r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found
    ) == expected


def test_similar_documents_are_linked(spark):
    rng = random.Random(8)
    base = prose(rng, 200).split(" ")
    texts = [prose(rng, 100) for _ in range(20)]
    for i in range(25):
        words = [*base]
        for _ in range(i % 6):
            words[rng.randrange(len(words))] = "edit"
        texts.append(" ".join(words))
    texts += [texts[0], None, "", "", "one two", "one two"]
    sets = []
    for text in texts:
        w = (text or "").split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [
        sum(i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets))
        for i, a in enumerate(sets)
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in jaccard.similar_documents(docs).collect()}
    assert [found[i].n_links for i in range(len(texts))] == links
    assert found[45].class_id == 0 and found[50].class_id == 49 and found[47].class_id == 47


def test_repeated_passages_are_found(docs):
    found = {(r.doc_id, r.other_id) for r in passages.similar_passages(docs).collect()}
    assert (9, 8) in found and (7, 3) in found | {(b, a) for a, b in found}
    assert not {i for pair in found for i in pair} & {4, 5, 10, 11, 16}


@pytest.mark.parametrize("block", [passages.BLOCK, 3])
def test_passages_are_found_whatever_else_shares_their_sentences(spark, monkeypatch, block):
    monkeypatch.setattr(passages, "BLOCK", block)
    rng = random.Random(21)
    common = prose(rng, 30)
    texts = [f"{prose(rng, 80)} {common} {prose(rng, 80)}" for _ in range(60)]
    pairs = []
    for at in range(5, 55, 5):
        words = f"{prose(rng, 15)} {common} {prose(rng, 15)}".split(" ")
        texts[at] = f"{prose(rng, 70)} {' '.join(words)} {prose(rng, 70)}"
        words[3] = "edited"
        texts[at + 2] = f"{prose(rng, 90)} {' '.join(words)} {prose(rng, 60)}"
        pairs.append((at, at + 2))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.other_id) for r in passages.similar_passages(docs).collect()}
    assert found == {*pairs, *((b, a) for a, b in pairs)}


@pytest.mark.parametrize("few", [passages.FEW, 0])
def test_all_edited_versions_of_a_passage_are_linked(spark, monkeypatch, few):
    monkeypatch.setattr(passages, "FEW", few)
    rng = random.Random(12)
    passage, texts = prose(rng, 60).split(" "), []
    for version in range(5):
        words = [*passage[:25], f"new{version}", *passage[26:]]
        texts.append(f"{prose(rng, 60)} {' '.join(words)} {prose(rng, 60)}")
    assert all(nearly_repeats(texts[i], texts[j]) for i in range(5) for j in range(i))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.other_id) for r in passages.similar_passages(docs).collect()}
    assert found == {(i, j) for i in range(5) for j in range(5) if i != j}


def nearly_repeats(a: str, b: str, n_words: int = 50, threshold: float = 0.8) -> bool:
    """Whether any passage of ``n_words`` words in one text nearly repeats one in the other."""
    passages_of = []
    for text in (a, b):
        words = text.split(" ")
        grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        passages_of.append([{*grams[i : i + n_words - 4]} for i in range(len(words) - n_words + 1)])
    return any(
        len(x & y) >= threshold * len(x | y) for x in passages_of[0] for y in passages_of[1]
    )


def test_edited_passages_are_found_as_by_comparing_all(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(80):
        passage = prose(rng, rng.randint(50, 90)).split(" ")
        edited = list(passage)
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(edited))
            edited[at : at + 1] = rng.choice([[], ["new"], ["two", "words"]])
        for words in (passage, edited):
            texts.append(f"{prose(rng, rng.randint(0, 30))} {' '.join(words)} {prose(rng, rng.randint(0, 30))}")
    expected = {(i, i + 1) for i in range(0, len(texts), 2) if nearly_repeats(texts[i], texts[i + 1])}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.other_id) for r in passages.similar_passages(docs).collect()}
    found = {pair for pair in found if pair[0] < pair[1]}
    assert len(expected) > 50 and len(found & expected) >= 0.9 * len(expected)
    assert all(j == i + 1 and i % 2 == 0 for i, j in found)


def test_repeated_passages_connect_documents(spark):
    rng = random.Random(31)
    passage, texts = prose(rng, 60).split(" "), []
    for version in range(40):
        words = [*passage[: 5 + version], f"new{version}", *passage[6 + version :]]
        texts.append(f"{prose(rng, 60)} {' '.join(words)} {prose(rng, 60)}")
    # Made up: texts that say the same few words over and over, as spam does.
    texts += [" ".join(w for w in ("buy", "now", "best", "price") for _ in range(25 + i % 3)) for i in range(20)]
    texts += [prose(rng, 90), prose(rng, 8), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in passages.passage_classes(docs).collect()}
    assert [found[i].class_id for i in range(len(texts))] == [0] * 40 + [40] * 20 + [60, 61, 62]
    assert all(r.passages for i, r in found.items() if i < 40)
    assert all(50 <= p.first_word <= 90 for i in range(40) for p in found[i].passages)
    assert not any(found[i].passages for i in (60, 61, 62))


def test_connected_passages_are_not_compared_again():
    rng = np.random.default_rng(6)
    around = np.tile(rng.integers(1, 2**32, 91, "u8").astype("<u4"), (300, 1))
    for row in range(300):
        around[row, 20:25] = around[row, 70:75] = rng.integers(1, 2**32, 5, "u8")
    rows, no = np.arange(300), np.zeros(300, bool)
    args = (np.zeros(300, "i8"), no, no, rows, around, 46, 0.8)
    assert len(passages.edited_passages(*args)[0]) == 300 * 299 // 2
    a, b = passages.edited_passages(*args, rows)
    assert len(a) <= passages.PAIRS and not jaccard.forest(rows, a, b).any()


def test_links_of_a_large_class_grow_with_its_rows():
    rng = np.random.default_rng(6)
    n = 600
    around = np.tile(rng.integers(1, 2**32, 91, "u8").astype("<u4"), (n, 1))
    for row in range(n):
        at = row % 40
        around[row, at : at + 5] = rng.integers(1, 2**32, 5, "u8")
        around[row, 86 - row % 7 :] = rng.integers(1, 2**32, 5 + row % 7, "u8")
    rows, group, side = np.arange(n), np.zeros(n, "i8"), np.arange(n) % 2 == 1
    every = passages.copied_passages(group, around, 46)
    for across, most in ((~side | side, 20), (side & ~side, 4 * n)):
        a, b, root = passages.connecting_copies(group, side & across, across, rows, around, 46)
        assert len(a) <= most and (root == jaccard.forest(rows, *every)).all()
        within = side[a] == side[b]
        assert not (across[a] & within).any()


def test_periodic_text_keeps_the_ends_of_its_places():
    place = np.array([*range(10, 60), 90, *range(5, 8)])
    doc = np.array([0] * 51 + [1] * 3)
    kept = passages.ends_of_rows(place, np.ones(54, "u8"), doc, 8)
    assert place[kept].tolist() == [10, 11, 58, 59, 90, 5, 6, 7]


def test_signatures_are_those_of_all_passages():
    rng = np.random.default_rng(4)
    a, b = rng.integers(0, 2**62, (2, 300), "u8")
    sides = []
    for values in (a, b):
        place, left, _ = passages.compact_windows(values, np.array([0]), np.array([300]), 10)
        first = np.maximum(left, place - 9)
        order = np.argsort(first)
        sides.append((first[order], place[order]))
    expected = {
        (i + int(np.argmin(a[i : i + 10])), i + int(np.argmin(b[i : i + 10]))) for i in range(291)
    }
    assert {*zip(*(x.tolist() for x in passages.joined_windows(*sides)))} == expected


def test_windows_are_those_of_the_cartesian_tree():
    rng = np.random.default_rng(2)
    for n in (1, 7, 100, 300):
        values = rng.integers(0, 2**62, n, "u8")
        expected, todo = set(), [(0, n)]
        while todo:
            a, b = todo.pop()
            if b - a >= 10:
                x = a + int(np.argmin(values[a:b]))
                expected.add((x, a, b - 1))
                todo += [(a, x), (x + 1, b)]
        got = passages.compact_windows(values, np.array([0]), np.array([n]), 10)
        assert set(zip(*(x.tolist() for x in got))) == expected


def test_packing_places_every_token_once(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(WORDS)
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for no, at in enumerate(range(0, len(ids), 64)):
            part = np.array(ids[at : at + 64], "<u4")
            expected[doc_id, no, at, len(part), zlib.crc32(part.tobytes())] += 1
    found = packing.pack(docs, WORDS, capacity=64).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
    ends = defaultdict(int)
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64


def test_shards_match_the_mixture(spark):
    data = [(i, f"text {i}", None if i % 7 == 0 else "big" if i % 3 else "small") for i in range(500)]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string")
    found = shards.proportional_shards(docs, 7, F.col("source")).collect()
    source = {i: s for i, _, s in data}
    for name in set(source.values()):
        counts = Counter(r.shard for r in found if source[r.doc_id] == name)
        assert max(counts.values()) - min(counts.values()) <= 2
    for shard in range(7):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == [*range(len(slots))] and len(slots) in (71, 72)


def test_quality_counts_and_verdicts(docs, rows):
    found = quality.clean_lines(docs).collect()
    by_text = {normal(r[1]): r for r in rows}
    assert len(found) == len(rows) and len(by_text) > 10
    kept = {r.doc_id for r in found if r.kept}
    assert {0, 1, 2, 3, 5, 8, 9} <= kept and not kept & {4, 10, 11, 13, 15, 16}


def test_a_stock_phrase_removes_short_lines_only(spark):
    story = f"{prose(random.Random(4), 200)} You can read more in her book."
    # Invented lines of a web page around it.
    text = f"Read more.\n{story}\nSign up for our letter today."
    df = spark.createDataFrame([(1, text), (2, story)], "doc_id long, text string")
    assert [(r.kept, r.clean_text) for r in quality.clean_lines(df).collect()] == [(True, story)] * 2


def test_repeated_words_count_every_word_once(spark):
    # Deliberately repetitive texts.
    texts = ["a b c a b c", "a a a a", "a b c d", "x y", "", "a b c x a b c y b c x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    words = F.filter(F.split("t", " "), lambda w: w != "")
    assert [r[0] for r in df.select(quality.repeated_words(words)).collect()] == [6, 4, 0, 0, 0, 10]


def test_merge_dropout_is_lossless_and_plain_without_dropout(docs, rows):
    from sentencepiece import SentencePieceProcessor

    plain, model = pieces.Pieces(PIECES), SentencePieceProcessor(model_file=PIECES)
    for text in {r[1] for r in rows if r[1]}:
        assert plain.encode(text).tolist() == model.encode(text)
    found = pieces.encode_documents(docs, PIECES, dropout=0.3).collect()
    assert len(found) == len(rows) and all(r.lossless for r in found)
    assert found != pieces.encode_documents(docs, PIECES, dropout=0.3, seed=9).collect()


def test_merge_dropout_cuts_a_word_anew_wherever_it_occurs(spark):
    df = spark.createDataFrame([(i, "understanding " * 500) for i in range(4)], "doc_id long, text string")
    rows = pieces.encode_documents(df, PIECES, dropout=0.3).collect()
    assert len({tuple(r.ids) for r in rows}) == 4 and all(r.lossless for r in rows)
    model = pieces.Pieces(PIECES, dropout=0.3)
    for r in rows:
        spelled = " ".join(model.spelled[i].decode() for i in r.ids)
        cuts = {c.replace(" ", "|") for c in spelled.split("  ") if c}
        assert len(cuts) > 10


def test_words_take_their_turns_together_as_each_would_alone(monkeypatch):
    model = pieces.Pieces(PIECES, dropout=0.3)
    words = re.sub("[.]", "", prose(random.Random(8), 2000)).split(" ") + ["understanding" * 7] * 100
    cuts = pieces._cuts(5, len(words)).tolist()
    alone = [symbol for word, cut in zip(words, cuts) for symbol in model.split(" " + word, cut)]
    monkeypatch.setattr(model, "split", None)
    assert [model.spelled[i].decode() for i in model.encode(" ".join(words), 5)] == alone


def test_token_totals_follow_changes_once(spark):
    rollup = scratch_path(spark, "rollup-test")
    schema = "text string, source string, lang string, change string"
    tokenizers = {"words": WORDS}
    load = spark.createDataFrame(
        [("one two", "a", "en", "insert"), ("three", "a", None, None), (None, "b", "en", "insert")], schema
    )
    update = spark.createDataFrame(
        [("one two", "a", "en", "update_preimage"), ("one two six", "a", "en", "update_postimage"),
         ("three", "a", None, "delete")], schema,
    )
    assert token_counts.commit(load, rollup, "1", tokenizers)
    assert token_counts.commit(update, rollup, "2", tokenizers)
    assert not token_counts.commit(update, rollup, "2", tokenizers)
    found = {(r.source, r.lang, r.documents, r.tokens) for r in token_counts.totals(spark, rollup).collect()}
    assert found == {("a", "en", 1, 3), ("b", "en", 1, 0)}


def test_page_text_leaves_out_what_surrounds_the_article(spark):
    # Invented pages; the unnamed block recurs on every page of the site.
    page = (
        "<html><body><nav>Menu</nav><div><p>Call us</p></div>{}<footer>End</footer>"
        '<div class="comments">Nice</div></body>'
    )
    rows = [(i, "http://a.example/x", page.format(f"<section><p>Story {i} &amp;\n more<p>two</section>")) for i in range(30)]
    rows += [(90, None, None), (91, "", ""), (92, "http://b.example", "<article><b>a<br>b</article>c")]
    found = {r.page_id: r for r in site_tree.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    ).collect()}
    assert found[7].text == "Story 7 & more two" and found[7].n_chars == 18
    assert [found[i].text for i in (90, 91, 92)] == ["", "", "a b c"]


def test_pages_with_nothing_but_a_menu_have_no_text(spark):
    # Invented pages; half of them hold only the menu, a long teaser is an article element of its own.
    menu = "<body><div class='x'><p>Home</p><p>Shop</p></div>"
    story = "<div class='y'><p>Story {0}.</p></div><article><p>A much longer teaser for story {0}, in many words.</p></article>"
    rows = [(i, "http://d.example/x", menu + (story.format(i) if i % 2 else "")) for i in range(20)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in site_tree.main_text(df).collect()}
    assert found == {
        i: f"Story {i}. A much longer teaser for story {i}, in many words." if i % 2 else "" for i in range(20)
    }
    assert site_tree.main_text(df.limit(0)).count() == 0


def test_a_teaser_does_not_replace_the_page_and_small_sites_lose_their_menus(spark):
    # Invented pages of a site with four pages; two of them are the same.
    page = (
        "<body><div class='x'><p>Home</p><p>Shop</p></div><div class='y'><p>Story {0} is a long one, "
        "told in many words.</p></div><div class='z'><article><p>Next: {0}</p></article></div></body>"
    )
    rows = [(i, "http://c.example/x", page.format(min(i, 2))) for i in range(4)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in site_tree.main_text(df).collect()}
    assert found == {
        i: f"Story {min(i, 2)} is a long one, told in many words. Next: {min(i, 2)}" for i in range(4)
    }


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("false")
    for result in (
        exact.exact_duplicates(none), suffixes.without_repeats(none), jaccard.similar_documents(none),
        passages.similar_passages(none), passages.passage_classes(none), packing.pack(none, WORDS), quality.clean_lines(none),
        shards.proportional_shards(none, 4, F.col("source")), pieces.encode_documents(none, PIECES),
    ):
        assert result.count() == 0
