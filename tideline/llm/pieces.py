"""SentencePiece BPE encoding with seeded merge dropout, and its exact inverse.

Encoding merges symbols in the order of an agenda: the best-ranked pair first,
then the leftmost. With dropout, a keyed hash decides whether a candidate merge
is skipped when its turn comes. The same seed gives the same segmentation on
every machine and rerun; another seed gives another one. Any segmentation
decodes to the text it came from.

Merges never cross the space before a word, so each word is encoded by itself.
With dropout there are many patterns of skipped turns, and the document and the
word's place in it choose one for each occurrence. Most patterns skip nothing in a
short word, so it is first encoded without them, and again only where they matter.
The words of many documents take their turns together, one turn at a time.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.hashing import ranges

#: The sign that stands for a space in the vocabulary.
MARK = "▁"
#: A word with the spaces before it; line feeds and trailing spaces stand alone.
_WORD = re.compile(" *[^ \n]+| +|\n")
#: Letters with marks behind them, which most vocabularies never merge.
_MARKED = re.compile("( *[^\\W\\d_]+)([.,!?]+)")
_MIXED = re.compile("[^\\W\\d_][.,!?]")
#: Modulus of the keyed hash, a Mersenne prime.
PRIME = 2**61 - 1
#: Cuts of each word that dropout chooses from.
CUTS = 64
#: Words of up to so many characters take their turns together, longer ones by themselves.
SHORT = 100
#: Words whose turns are taken together, and words that are numbered together.
BLOCK, WORDS = 1 << 11, 1 << 17
#: Characters of several documents that are encoded together.
CHUNK = 1 << 21
#: Bits of an agenda entry that hold the place; the rank is above them.
PLACE = 7
#: An agenda entry for symbols that don't merge.
NEVER = 1 << 30
_BYTE = re.compile("<0x([0-9A-F]{2})>")

ENCODED = "doc_id long, variant int, n_tokens int, ids array<int>, lossless boolean"


def _cuts(key: int, n: int) -> np.ndarray:
    """The cut of each of a document's ``n`` words."""
    mixed = np.arange(n, dtype="u8") * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key % 2**64)
    mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ mixed >> np.uint64(31)) % np.uint64(CUTS)).astype("i8")


class Pieces:
    """A vocabulary with its merge ranks; ``dropout`` is the share of merges to skip."""

    def __init__(self, path: str, dropout: float = 0.0, seed: int = 0):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes = np.zeros(256, "<i4")
        self.spelled: list[bytes] = []
        ids: dict[str, int] = {}
        scores: dict[str, float] = {}
        for i, name in enumerate(names):
            if found := _BYTE.fullmatch(name):
                self.bytes[int(found[1], 16)] = i
                self.spelled.append(bytes([int(found[1], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.spelled.append(b"")
            else:
                piece = name.replace(MARK, " ")
                scores[piece] = model.get_score(i)
                ids[piece] = i
                self.spelled.append(piece.encode())
        best_first = sorted(scores, key=lambda piece: -scores[piece])
        self.order = {piece: n for n, piece in enumerate(best_first)}
        self.marks_apart = not any(_MIXED.search(piece) for piece in self.order)
        #: Ids by rank. Symbols are ranks; characters that are no piece come after all ranks.
        self.ids = np.array([*map(ids.get, best_first), 0], "<i4")
        self.others = len(self.order)
        self.letters = np.arange(self.others, self.others + 0x110000, dtype="i4")
        for piece, rank in self.order.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = rank
        self._find_merges()
        self.limit = round(dropout * PRIME)
        self.patterns = [self._pattern(seed, cut) for cut in range(CUTS)]
        turns = range(3 * SHORT if self.limit else 0)
        #: Whether a cut skips a turn, and the first turn that it skips.
        self.skips = np.array([[self._skipped(t, cut) for cut in range(CUTS)] for t in turns], bool)
        never = np.full((1, CUTS), True)
        self.first_skip = np.argmax(np.concatenate([self.skips.reshape(-1, CUTS), never]), axis=0)

    def _find_merges(self) -> None:
        """All pairs of symbols that join to a piece, and the agenda entry of each."""
        pairs, entries = [], []
        for piece, rank in self.order.items():
            for at in range(1, len(piece)):
                pair = self._symbol(piece[:at]), self._symbol(piece[at:])
                if None not in pair:
                    pairs.append(pair[0] << 32 | pair[1])
                    entries.append(rank << PLACE)
        self.pairs = pd.Index(np.array(pairs, "i8"))
        self.entries = np.array([*entries, NEVER], "i4")

    def _symbol(self, text: str) -> int | None:
        return int(self.letters[ord(text)]) if len(text) == 1 else self.order.get(text)

    def _pattern(self, seed: int, cut: int) -> tuple[int, int]:
        """Factors of the hash that decides which turns of the agenda this cut skips."""
        drawn = blake2b(f"{seed} {cut}".encode(), digest_size=16).digest()
        return int.from_bytes(drawn[:8], "little"), int.from_bytes(drawn[8:], "little")

    def _skipped(self, turn: int, cut: int) -> bool:
        a, b = self.patterns[cut]
        return (turn * a + b) % PRIME < self.limit

    def split(self, word: str, cut: int = 0) -> list[str]:
        """The word's symbols after all merges that are possible and not skipped."""
        n, order = len(word), self.order
        end, before, turn = [*range(1, n + 1)], [*range(-1, n - 1)], 0
        agenda = [
            (order[pair], i, i + 2) for i in range(n - 1) if (pair := word[i : i + 2]) in order
        ]
        heapq.heapify(agenda)
        while agenda:
            _, left, stop = heapq.heappop(agenda)
            right = end[left]
            if not right or right >= n or end[right] != stop:
                continue
            turn += 1
            if self._skipped(turn - 1, cut):
                continue
            end[left], end[right] = stop, 0
            if stop < n:
                before[stop] = left
                if (pair := word[left : end[stop]]) in order:
                    heapq.heappush(agenda, (order[pair], left, end[stop]))
            if (first := before[left]) >= 0 and (pair := word[first:stop]) in order:
                heapq.heappush(agenda, (order[pair], first, stop))
        out, at = [], 0
        while at < n:
            out.append(word[at : end[at]])
            at = end[at]
        return out

    def _entries(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.entries[self.pairs.get_indexer(left.astype("i8") << 32 | right)]

    def _take_turns(
        self, words: list[str], cuts: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(symbols, how many each word has, its turns) as ``split`` finds them; no cuts skip nothing.

        Symbols and agendas have a row for each place in a word and a column for each word.
        """
        sizes, n = np.fromiter(map(len, words), "i8", len(words)), len(words)
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        height, nothing = int(sizes.max()) + 2, self.others + 0x110000
        symbols = np.full(height * n, nothing, "i4")
        symbols[ranges(np.ones(n, "i8"), sizes) * n + np.repeat(np.arange(n), sizes)] = self.letters[codes]
        place = np.repeat(np.arange(height, dtype="i4"), n)
        before, after = place - 1, place + 1
        agenda = np.full(height * n, NEVER, "i4")
        agenda[:-n] = self._entries(symbols[:-n], symbols[n:]) | place[:-n]
        turns, turn = np.zeros(n, "i8"), 0
        while True:
            best = agenda.reshape(height, n).min(axis=0)
            word = np.flatnonzero(best < NEVER)
            if not len(word):
                break
            best, turn = best[word], turn + 1
            turns[word] = turn
            at = (best & (1 << PLACE) - 1) * n + word
            if cuts is not None:
                skipped = self.skips[turn - 1][cuts[word]]
                agenda[at[skipped]] = NEVER
                best, word, at = best[~skipped], word[~skipped], at[~skipped]
            joined = best >> PLACE
            right, left = after[at] * n + word, before[at] * n + word
            stop = after[right] * n + word
            symbols[at], symbols[right], agenda[right] = joined, -1, NEVER
            after[at], before[stop] = after[right], best & (1 << PLACE) - 1
            pairs = np.concatenate([joined, symbols[left]]), np.concatenate([symbols[stop], joined])
            agenda[at], agenda[left] = np.split(self._entries(*pairs) | place[np.concatenate([at, left])], 2)
        symbols = symbols.reshape(height, n).T
        kept = (symbols >= 0) & (symbols < nothing)
        return symbols[kept], kept.sum(axis=1), turns

    def _spell(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each word's symbols, and how many there are; other characters become bytes."""
        other = symbols >= self.others
        ids = self.ids[np.minimum(symbols, self.others)]
        if not other.any():
            return ids, sizes
        spelled = [chr(c).encode() for c in (symbols[other] - self.others).tolist()]
        lengths = np.ones(len(symbols), "i8")
        lengths[other] = [*map(len, spelled)]
        ids = np.repeat(ids, lengths)
        ids[np.repeat(other, lengths)] = self.bytes[np.frombuffer(b"".join(spelled), "u1")]
        return ids, np.add.reduceat(lengths, np.cumsum(sizes) - sizes)

    def _encode_each(
        self, words: list[str], cuts: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(ids, where each word's begin, how many it has, its turns).

        Without cuts, words that are too long to take turns together get no ids if there is dropout.
        """
        lengths = np.fromiter(map(len, words), "i8", len(words))
        order = np.argsort(lengths, kind="stable")
        short = int(np.searchsorted(lengths[order], SHORT, "right"))
        found, sizes, turns = [np.empty(0, "<i4")], np.zeros(len(words), "i8"), np.full(len(words), 3 * SHORT + 1)
        for at in range(0, short, BLOCK):
            some = order[at : min(at + BLOCK, short)]
            symbols, n, turns[some] = self._take_turns(
                [words[i] for i in some.tolist()], None if cuts is None else cuts[some]
            )
            ids, sizes[some] = self._spell(symbols, n)
            found.append(ids)
        if cuts is not None or not self.limit:
            for i in order[short:].tolist():
                symbols = np.array([*map(self._symbol, self.split(words[i], 0 if cuts is None else int(cuts[i])))])
                ids, sizes[i : i + 1] = self._spell(symbols, np.array([len(symbols)]))
                found.append(ids)
        starts = np.empty(len(words), "i8")
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        return np.concatenate(found), starts, sizes, turns

    def _encode_words(self, words: list[str], cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        numbers = defaultdict(count().__next__)
        word = np.fromiter(map(numbers.__getitem__, words), "i8", len(words))
        distinct = [*numbers]
        parts_of = np.stack([np.arange(len(distinct)), np.full(len(distinct), -1)], axis=1)
        # Marks behind a word are a part of their own.
        for i, text in enumerate(distinct) if self.marks_apart else ():
            if text[-1] in ".,!?" and (apart := _MARKED.fullmatch(text)):
                distinct[i], parts_of[i, 1] = apart[1], numbers[apart[2]]
        distinct += [*numbers][len(distinct) :]
        part = parts_of[word]
        there = part >= 0
        part, cut = part[there], np.repeat(cuts, there.sum(axis=1))
        ids, starts, sizes, turns = self._encode_each(distinct)
        if self.limit:
            changed = np.flatnonzero(self.first_skip[cut] < turns[part])
            kinds, kind = np.unique(part[changed] * CUTS + cut[changed], return_inverse=True)
            texts = [distinct[i] for i in (kinds // CUTS).tolist()]
            part[changed] = len(distinct) + kind
            more = self._encode_each(texts, kinds % CUTS)
            starts, sizes = np.append(starts, more[1] + len(ids)), np.append(sizes, more[2])
            ids = np.append(ids, more[0])
        n = np.zeros(there.shape, "i8")
        n[there] = sizes[part]
        return ids[ranges(starts[part], sizes[part])], n.sum(axis=1)

    def encode_all(self, texts: list[str], keys: list[int]) -> list[np.ndarray]:
        """The ids of each text; with dropout, its key and a word's place choose the word's cut."""
        words, cuts, ends = [], [np.empty(0, "i8")], []
        for text, key in zip(texts, keys):
            found = _WORD.findall(" " + text) if text else []
            words += found
            cuts.append(_cuts(key, len(found)))
            ends.append(len(words))
        cut, ids, sizes = np.concatenate(cuts), [np.empty(0, "<i4")], [np.zeros(1, "i8")]
        for at in range(0, len(words), WORDS):
            some, n = self._encode_words(words[at : at + WORDS], cut[at : at + WORDS])
            ids.append(some)
            sizes.append(n)
        return np.split(np.concatenate(ids), np.cumsum(np.concatenate(sizes))[ends])[: len(texts)]

    def encode(self, text: str, key: int = 0) -> np.ndarray:
        return self.encode_all([text], [key])[0]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.spelled.__getitem__, ids.tolist())).decode()[1:]


@lru_cache(maxsize=16)
def _pieces(path: str, dropout: float, seed: int) -> Pieces:
    return Pieces(path, dropout, seed)


def encode_documents(
    docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 0, variants: int = 2
) -> DataFrame:
    """(doc_id, variant, n_tokens, ids, lossless) for every row of ``docs``.

    ``model`` is the path of a SentencePiece BPE model with byte fallback. A
    keyed hash of the ``doc_id`` deals the documents over ``variants`` seeds, and
    under each a word is cut in up to 64 ways, chosen anew wherever it occurs;
    raise ``seed`` by ``variants`` for the next epoch. ``lossless`` says that decoding gave the
    text back. Null and empty texts have no tokens. Repeated rows get equal ids.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chunk = batch["text"].str.len().cumsum() // CHUNK
            for _, part in batch.groupby([chunk, "variant"], sort=False):
                pieces = _pieces(model, dropout, seed + int(part["variant"].iloc[0]))
                ids = pieces.encode_all(part["text"].tolist(), part["key"].tolist())
                lossless = [pieces.decode(i) == text for i, text in zip(ids, part["text"])]
                part = part.assign(ids=ids, n_tokens=[*map(len, ids)], lossless=lossless)
                yield part[[c.split()[0] for c in ENCODED.split(", ")]]

    key = F.xxhash64(F.lit(seed), "doc_id")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.pmod(key, F.lit(variants)).cast("int").alias("variant"),
        key.alias("key"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return texts.mapInPandas(encode, ENCODED)
