"""Tokenizer alignment against a plain version that compares byte offsets."""

from __future__ import annotations

import hashlib
import itertools
import os
from collections import Counter

import pytest

from tideline.llm import alignment

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
COLUMNS = "n_a n_b n_groups n_links n_best count_sum groups_sha256 groups".split()

TEXTS = [
    "The quick brown fox, isn't it?", "The quick brown fox, isn't it?", " two  spaces\tand\n\nlines ",
    "Unabhängigkeitserklärungen über naïve façades", "é漢😀 漢字かな交じり文 <|endoftext|> <s> <0x41>", "x" * 900, " ", "\n",
    "a ▁ mark that one tokenizer can't give back", None, "", "é   nbsp", "1234567890 3.14159 http://a.b/c?d=e",
    " ".join(f"word{i % 37}" for i in range(900)),
]


def plain(texts: list[str | None]) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    tokenizer, model = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    tokenizer.encode_special_tokens = True
    letters = alignment.byte_letters()
    rows, documents = [], Counter()
    for text in texts:
        whole = f" {text}".encode()
        a = [(i, bytes(letters[c] for c in tokenizer.id_to_token(i)))
             for i in tokenizer.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = []
        for i in model.encode(text) if text else []:
            piece = model.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()))
        if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
            rows.append(None)
            continue
        ends = [list(itertools.accumulate(len(t) for _, t in side)) for side in (a, b)]
        groups = []
        for end in sorted(set(ends[0]) & set(ends[1])):
            start = groups[-1][0] if groups else 0
            groups.append((end, *([i for (i, _), e in zip(side, at) if start < e <= end]
                                  for side, at in zip((a, b), ends))))
        links = [pair for _, x, y in groups for pair in itertools.product(x, y)]
        documents.update(set(links))
        rows.append((len(a), len(b), groups, links))
    best = Counter()
    for (one, _), n in documents.items():
        best[one] = max(best[one], n)
    out = []
    for row in rows:
        if row is None:
            out.append((0, 0, 0, 0, 0, 0, "", ""))
            continue
        n_a, n_b, groups, links = row
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for _, x, y in groups)
        out.append((
            n_a, n_b, len(groups), len(links), sum(documents[p] == best[p[0]] for p in links),
            sum(documents[p] for p in links), hashlib.sha256(written.encode()).hexdigest(), written,
        ))
    return out


@pytest.mark.parametrize("hot_pairs", [5, 1 << 17])
def test_alignment_equals_plain_version(spark, hot_pairs, monkeypatch):
    rows = [(i if i != 3 else None, t, "clash", 1) for i, t in enumerate(TEXTS)] + [(2, TEXTS[2], None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, links int").repartition(2)
    found = alignment.align_tokenizers(docs, BYTES, PIECES, with_groups=True, hot_pairs=hot_pairs)
    want = [(r[0], *w) for r, w in zip(rows, plain([r[1] for r in rows]))]
    got = [tuple(r) for r in found.select("doc_id", *COLUMNS).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_long_texts_are_tokenized_in_parts(monkeypatch):
    text = " ".join(TEXTS[i] or "" for i in (0, 2, 3, 4, 12, 13)) * 3
    tool = alignment.Aligner(BYTES, PIECES, 1000)
    whole = [ids.tolist() for ids in tool.encode(text)]
    monkeypatch.setattr(alignment, "PART", 50)
    monkeypatch.setattr(alignment, "WINDOWS", 7)
    assert [ids.tolist() for ids in tool.encode(text)] == whole
    row = tool.rows([text], True)[0]
    assert row[5] == plain([text])[0][7] and row[4] == plain([text])[0][6]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokenizers(docs, BYTES, PIECES).collect() == []
