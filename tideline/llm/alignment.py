"""Which tokens of two tokenizers cover the same text, and how often corpus-wide.

Every text is tokenized whole by both: A is a byte-level BPE, B a SentencePiece
model. Both see a space before the text. A place where tokens of both end and
the next token of both starts with a space is an anchor. Anchors cut the two id
sequences into short windows, mostly one word each. Windows repeat, so each pair
of id tuples is aligned once per worker and looked up from then on. Inside a
window, every byte offset where tokens of both end closes a group; all tokens of
A in a group are linked to all of B in it.

A link's count is the number of documents that hold its id pair linked. A bounded
number of the most frequent pairs, which make up most links, go to all workers;
the others are joined. So no frequent pair becomes a hot key.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.common import materialize
from tideline.llm.hashing import byte_letters, ranges

#: How a byte-level BPE splits a text before merging: contractions, words, numbers, marks, spaces.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that are tokenized in one call; longer texts are cut before single spaces.
PART = 1 << 20
#: Bytes of text aligned together, and windows looked up together.
CHUNK, WINDOWS = 2 << 20, 1 << 19

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long,"
    " groups_sha256 string, groups string, pairs array<long>, links array<long>"
)


def byte_tokens(path: str) -> list[bytes]:
    """The bytes of each ordinary token of a byte-level BPE file, by id."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    letters = byte_letters()
    tokens = sorted(vocabulary, key=vocabulary.get)
    if [vocabulary[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError(f"the ids in {path} have gaps")
    return [bytes(letters[c] for c in token) for token in tokens]


class Aligner:
    """Tokenizes texts with both tokenizers and aligns their windows, each once."""

    def __init__(self, byte_bpe: str, piece_model: str, windows: int):
        import sentencepiece
        import tiktoken

        a = byte_tokens(byte_bpe)
        ranks = {token: i for i, token in enumerate(a)}
        self.bpe = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.model = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        self.pieces = []
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            code = bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else None
            self.pieces.append(code or piece.replace("▁", " ").encode())
        self.sizes = [np.array([len(t) for t in tokens], "i8") for tokens in (a, self.pieces)]
        self.spaced = [np.array([t[:1] == b" " for t in tokens]) for tokens in (a, self.pieces)]
        # An id as text, followed by a comma or by the end of its part of a group.
        self.written = [f"{i}{end}" for i in range(len(a)) for end in ",|"]
        self.first_b = len(self.written)
        self.written += [f"{i}{end}" for i in range(len(self.pieces)) for end in ",;"]
        self.windows = windows
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.texts: list[str] = []
        self.groups, self.links = array("q"), array("q")
        self.ends, self.pairs, self.times = array("q", [0]), array("q"), array("q")

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of both tokenizers, or None if one doesn't give back the text."""
        ids_a, ids_b = [], []
        at = 0
        while at < len(text):
            end = at + PART
            # Between two words, a single space starts a token of both tokenizers.
            while end < len(text) and not (
                text[end] == " " and not text[end - 1].isspace() and not text[end + 1 : end + 2].isspace()
            ):
                end += 1
            part = text[at:end]
            a = self.bpe.encode_to_numpy(" " + part, disallowed_special=())
            b = self.model.encode(part, num_threads=1)
            whole = (" " + part).encode()
            # A byte-level BPE only ever joins bytes, so their number tells.
            if b"".join(map(self.pieces.__getitem__, b)) != whole or self.sizes[0][a].sum() != len(whole):
                return None
            ids_a.append(a.astype("i8"))
            ids_b.append(np.array(b, "i8"))
            at = end + 1
        return (np.concatenate(ids_a), np.concatenate(ids_b)) if ids_a else None

    def align(self, ids_a: np.ndarray, ids_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> None:
        """Note the groups and links of new windows; ``n_a`` and ``n_b`` are their numbers of ids."""
        ends_a, ends_b = np.cumsum(self.sizes[0][ids_a]), np.cumsum(self.sizes[1][ids_b])
        marks = np.zeros(ends_a[-1] + 1, "u1")
        marks[ends_a] = 1
        last_b = marks[ends_b] == 1
        marks[ends_b] += 1
        last_a = marks[ends_a] == 2
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        window = np.repeat(np.arange(len(n_a)), n_a)[last_a]
        self.groups.frombytes(np.bincount(window, minlength=len(n_a)).tobytes())

        size_a, size_b = np.bincount(group_a), np.bincount(group_b)
        text = np.empty(len(ids_a) + len(ids_b), "i8")
        text[np.arange(len(ids_a)) + (np.cumsum(size_b) - size_b)[group_a]] = 2 * ids_a + last_a
        text[np.arange(len(ids_b)) + np.cumsum(size_a)[group_b]] = self.first_b + 2 * ids_b + last_b
        parts = list(map(self.written.__getitem__, text.tolist()))
        cuts = np.append(0, np.cumsum(n_a + n_b)).tolist()
        self.texts += ["".join(parts[i:j]) for i, j in zip(cuts, cuts[1:])]

        a, times_a = np.unique(group_a << 32 | ids_a, return_counts=True)
        b, times_b = np.unique(group_b << 32 | ids_b, return_counts=True)
        partners = np.bincount(b >> 32)
        first = np.cumsum(partners) - partners
        each = partners[a >> 32]
        one = np.repeat(np.arange(len(a)), each)
        other = ranges(first[a >> 32], each)
        low = (1 << 32) - 1
        times = times_a[one] * times_b[other]
        ends = np.cumsum(np.bincount(window[a[one] >> 32], minlength=len(n_a)))
        self.links.frombytes(np.add.reduceat(times, np.append(0, ends[:-1])).tobytes())
        self.ends.frombytes((ends + len(self.pairs)).tobytes())
        self.pairs.frombytes(((a[one] & low) * len(self.pieces) + (b[other] & low)).tobytes())
        self.times.frombytes(times.tobytes())

    def cuts(self, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the windows start in both id sequences; both start with a space."""
        places, spaced = [], []
        for ids, sizes, space in zip((ids_a, ids_b), self.sizes, self.spaced):
            length = sizes[ids]
            spaced.append(np.flatnonzero(space[ids]))
            places.append((np.cumsum(length) - length)[spaced[-1]])
        marks = np.zeros(max(p[-1] for p in places) + 1, "u1")
        marks[places[0]] = 1
        marks[places[1]] += 2 * marks[places[1]]
        return tuple(at[marks[place] == 3] for at, place in zip(spaced, places))

    def numbers(self, ids_a: np.ndarray, ids_b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> np.ndarray:
        """The number of each window of a text or of several texts in a row."""
        found, known = [], self.known
        for at in range(0, len(cut_a) - 1, WINDOWS):
            a, b = cut_a[at : at + WINDOWS + 1], cut_b[at : at + WINDOWS + 1]
            n_a, n_b = np.diff(a), np.diff(b)
            # Both id tuples of a window side by side; ids of B are shifted to tell them apart.
            both = np.empty(a[-1] - a[0] + b[-1] - b[0], "<u4")
            starts = (a - a[0]) + (b - b[0])
            both[ranges(starts[:-1], n_a)] = ids_a[a[0] : a[-1]]
            both[ranges(starts[:-1] + n_a, n_b)] = ids_b[b[0] : b[-1]] + len(self.sizes[0])
            data, cuts, before = both.tobytes(), (4 * starts).tolist(), len(known)
            numbers = np.array([known.setdefault(data[i:j], len(known)) for i, j in zip(cuts, cuts[1:])])
            new = np.flatnonzero(numbers >= before)
            new = new[np.unique(numbers[new], return_index=True)[1]]
            if len(new):
                self.align(
                    ids_a[ranges(a[new], n_a[new])], ids_b[ranges(b[new], n_b[new])], n_a[new], n_b[new]
                )
            found.append(numbers)
        return np.concatenate(found)

    def rows(self, texts: list[str | None], with_groups: bool) -> list[tuple]:
        """(n_a, n_b, n_groups, n_links, groups_sha256, groups, pairs, links) of each text."""
        if len(self.texts) > self.windows:
            self.forget()
        out = [(0, 0, 0, 0, "", "" if with_groups else None, [], [])] * len(texts)
        coded = [(no, ids) for no, t in enumerate(texts) if t and (ids := self.encode(t))]
        if not coded:
            return out
        n_a, n_b = (np.array([len(ids[side]) for _, ids in coded]) for side in (0, 1))
        ids_a, ids_b = (np.concatenate([ids[side] for _, ids in coded]) for side in (0, 1))
        cut_a, cut_b = self.cuts(ids_a, ids_b)
        first = np.searchsorted(cut_a, np.cumsum(n_a) - n_a)
        windows = self.numbers(ids_a, ids_b, np.append(cut_a, len(ids_a)), np.append(cut_b, len(ids_b)))
        bounds = np.append(first, len(windows))
        groups, links, ends, pairs, times = (
            np.array(x) for x in (self.groups, self.links, self.ends, self.pairs, self.times)
        )
        length = ends[windows + 1] - ends[windows]
        at = ranges(ends[windows], length)
        owner = np.repeat(np.repeat(np.arange(len(coded)), np.diff(bounds)), length)
        span = len(self.sizes[0]) * len(self.pieces)
        key = owner * span + pairs[at]
        order = np.argsort(key)
        key = key[order]
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        times = np.add.reduceat(times[at][order], starts)
        key = key[starts]
        limits = np.searchsorted(key, np.arange(len(coded) + 1) * span)
        for k, (no, _) in enumerate(coded):
            own = windows[bounds[k] : bounds[k + 1]]
            digest, parts = hashlib.sha256(), []
            for i in range(0, len(own), WINDOWS):
                part = "".join(map(self.texts.__getitem__, own[i : i + WINDOWS].tolist()))
                part = part if i + WINDOWS < len(own) else part[:-1]
                digest.update(part.encode())
                parts += [part] if with_groups else []
            here = slice(limits[k], limits[k + 1])
            out[no] = (
                int(n_a[k]), int(n_b[k]), int(groups[own].sum()), int(links[own].sum()),
                digest.hexdigest(), "".join(parts) if with_groups else None,
                key[here] - k * span, times[here],
            )
        return out


@lru_cache(maxsize=1)
def aligner(byte_bpe: str, piece_model: str, windows: int) -> Aligner:
    """One per Python worker."""
    return Aligner(byte_bpe, piece_model, windows)


def _aligned(byte_bpe: str, piece_model: str, windows: int, with_groups: bool):
    schema = pa.schema(
        [("row", pa.int64()), ("doc_id", pa.int64()), *[(c, pa.int64()) for c in COUNTS]]
        + [("groups_sha256", pa.string()), ("groups", pa.string())]
        + [(c, pa.list_(pa.int64())) for c in ("pairs", "links")]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(byte_bpe, piece_model, windows)
        for batch in batches:
            size = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
            at = 0
            while at < len(size):
                end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + CHUNK)))
                part = batch.slice(at, end - at)
                columns = zip(*tool.rows(part["text"].to_pylist(), with_groups))
                values = [pa.array(c, f.type) for c, f in zip(columns, list(schema)[2:])]
                yield pa.RecordBatch.from_arrays([part["row"], part["doc_id"], *values], schema=schema)
                at = end

    return run


def _hot_sums(pairs: np.ndarray, counts: np.ndarray, best: np.ndarray):
    """Sums over the links whose pairs are given, and the other links for a join."""
    schema = pa.schema(
        [("row", pa.int64()), ("doc_id", pa.int64()), *[(c, pa.int64()) for c in COUNTS]]
        + [("groups_sha256", pa.string()), ("groups", pa.string())]
        + [("n_best", pa.int64()), ("count_sum", pa.int64())]
        + [(c, pa.list_(pa.int64())) for c in ("pairs", "links")]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.append(0, np.cumsum([len(x) for x in batch["pairs"]]))
            own, links = (batch[c].flatten().to_numpy() for c in ("pairs", "links"))
            at = np.minimum(np.searchsorted(pairs, own), len(pairs) - 1)
            hot = pairs[at] == own

            def sums(values: np.ndarray) -> np.ndarray:
                return np.diff(np.append(0, np.cumsum(values))[ends])

            left = np.append(0, np.cumsum(~hot))[ends].astype("i4")
            rest = [pa.ListArray.from_arrays(pa.array(left), pa.array(x[~hot])) for x in (own, links)]
            kept = [batch[c] for c in schema.names[:8]]
            values = [sums(links * hot * best[at]), sums(links * hot * counts[at])]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, values), *rest], schema=schema)

    return run


def align_tokenizers(
    docs: DataFrame,
    byte_bpe: str,
    piece_model: str,
    with_groups: bool = False,
    hot_pairs: int = 1 << 17,
    windows: int = 150_000,
) -> DataFrame:
    """How the tokens of two tokenizers cover each document of ``docs`` (``doc_id``, ``text``).

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose
    count is the highest of their A id, ties included), count_sum (over links),
    groups_sha256 and, if asked for, ``groups``: ids as ``a1,a2|b1;a3|b2,b3``.
    ``byte_bpe`` and ``piece_model`` are tokenizer files.

    A text that is null or empty, or that a tokenizer doesn't give back byte for
    byte, has no tokens: zeros and empty strings. Repeated rows are documents of
    their own, rows without a ``doc_id`` too. An empty table gives an empty
    result; other columns are not read. ``hot_pairs`` bounds the pairs sent to
    all workers and ``windows`` those a worker remembers; neither changes results.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    found = materialize(
        texts.mapInArrow(_aligned(byte_bpe, piece_model, windows, with_groups), ALIGNED), "aligned"
    )
    n_pieces = _number_of_pieces(piece_model)
    counts = (
        found.select(F.explode("pairs").alias("pair"))
        .groupBy("pair")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("a", F.floor(F.col("pair") / n_pieces))
    )
    counts = materialize(counts, "pair-counts")
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    ranked = counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    hot = ranked.orderBy(F.col("n").desc(), "pair").limit(hot_pairs).toArrow().sort_by("pair")
    # No pair has the code -1, which stands in where there are none.
    tables = (np.append(-1, hot[c].to_numpy()) for c in ("pair", "n", "best"))
    schema = ALIGNED.replace("pairs", "n_best long, count_sum long, pairs")
    summed = found.mapInArrow(_hot_sums(*tables), schema)
    rest = (
        summed.where(F.size("pairs") > 0)
        .select("row", F.explode(F.arrays_zip("pairs", "links")).alias("link"))
        .select("row", F.col("link.pairs").alias("pair"), F.col("link.links").alias("links"))
        .join(ranked, "pair")
        .groupBy("row")
        .agg(F.sum(F.col("links") * F.col("best")).alias("more_best"), F.sum(F.col("links") * F.col("n")).alias("more"))
    )
    return summed.join(rest, "row", "left").select(
        "doc_id",
        *COUNTS,
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"),
        "groups_sha256",
        *(["groups"] if with_groups else []),
    )


def _number_of_pieces(piece_model: str) -> int:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=piece_model).get_piece_size()
