"""Vectorized shingle hashing and MinHash, run in Arrow batches on the executors.

This module is pickled by value, so Python workers run it without having the
package installed; it depends on numpy, pandas and xxhash only.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle

# Multipliers and offsets of the multiply-shift hash family, one pair per
# MinHash row, drawn once from a fixed seed so signatures are reproducible.
SEED = 20240201


def shingle_hashes(words: pd.Series, width: int) -> pd.Series:
    """Sorted distinct 64-bit hashes of each row's ``width``-word shingles."""
    out = []
    for ws in words:
        ws = list(ws) if ws is not None else [""]
        if len(ws) < width:
            grams = {" ".join(ws)}
        else:
            grams = {" ".join(ws[i : i + width]) for i in range(len(ws) - width + 1)}
        hs = sorted({xxhash.xxh64_intdigest(g.encode("utf-8")) - 2**63 for g in grams})
        out.append(np.array(hs, dtype=np.int64))
    return pd.Series(out)


def minhash_signatures(hashes: pd.Series, k: int) -> pd.Series:
    """k MinHash values per row of shingle hashes."""
    draws = np.random.default_rng(SEED).integers(1, 2**63 - 1, size=(k, 2)).astype(np.uint64)
    a, b = draws[:, :1] | np.uint64(1), draws[:, 1:]
    out = []
    with np.errstate(over="ignore"):
        for hs in hashes:
            h = np.asarray(hs, dtype=np.int64).astype(np.uint64)[None, :]
            sig = ((a * h + b) >> np.uint64(1)).min(axis=1).astype(np.int64)
            out.append(sig)
    return pd.Series(out)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
