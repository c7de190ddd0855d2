"""Vectorized 64-bit hashes of substrings and of words, and other helpers with bytes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Starts of substrings that are hashed at once; a place then fits the low bits of a hash.
SEGMENT = 1 << 20
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte, and the powers of the hash base and of its inverse."""
    base, powers = 0x9E3779B97F4A7C15, []
    for b in (base, pow(base, -1, 2**64)):
        table, n = np.ones(2 * SEGMENT, "u8"), 1
        while n < len(table):
            table[n : 2 * n] = table[:n] * np.uint64(pow(b, n, 2**64))
            n *= 2
        powers.append(table)
    return np.random.default_rng(9).integers(0, 2**63, 256, "u8") * np.uint64(2) + np.uint64(1), *powers


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(32)


class Hashes:
    """Hashes of any substring of ``data``, from sums over its prefixes."""

    def __init__(self, data: np.ndarray):
        values, powers, self.inverse = _tables()
        self.sums = np.zeros(len(data) + 1, "u8")
        np.cumsum(values[data] * powers[: len(data)], out=self.sums[1:])

    def of(self, start, stop) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.inverse[start])

    def each(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


def word_hashes(text: str) -> np.ndarray:
    """The hash of every word of a text; ASCII white space separates words.

    A word is cut only if it is longer than a million bytes.
    """
    data = np.frombuffer(text.encode(), "u1")
    parts = []
    while len(data):
        part = data[:SEGMENT]
        space = _SPACE[part]
        if len(data) > SEGMENT and (gaps := np.flatnonzero(space)).size:
            part, space = part[: gaps[-1] + 1], space[: gaps[-1] + 1]
        edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
        parts.append(Hashes(part).of(edges[::2], edges[1::2]))
        data = data[len(part) :]
    return np.concatenate(parts) if parts else np.empty(0, "u8")


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``starts[i]``, ``starts[i] + 1`` and so on, ``lengths[i]`` of them for each i, in a row."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def byte_letters() -> dict[str, int]:
    """The letters in which byte-level vocabularies write bytes.

    Visible Latin-1 characters stand for themselves, the other bytes in order for
    the characters from 256 on.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
