"""Sparse linear models: hashed features and a follow-the-regularised-leader learner."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.words import ALNUM, WHITE, span_hashes, split_words, text_slices


class Ftrl:
    """Follow-the-regularised-leader with elastic-net penalties, a column of
    weights for each output.  Weights of weak features stay exactly zero."""

    def __init__(self, size: int, outputs: int = 1, rate: float = 0.2, l1: float = 0.5, l2: float = 1e-3):
        self.z, self.n = np.zeros((size, outputs)), np.zeros((size, outputs))
        self.rate, self.l1, self.l2 = rate, l1, l2

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / ((1 + np.sqrt(n)) / self.rate + self.l2)

    def update(self, at: np.ndarray, x: np.ndarray, slope: np.ndarray | float) -> None:
        """One step for an example with values ``x`` at distinct features
        ``at``; ``slope``: the loss's derivative by each output's score."""
        g = x[:, None] * slope
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.rate * self.weights(at)
        self.n[at] = n + g * g


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def about(df: DataFrame, rows: int, key: Column) -> DataFrame:
    """A repeatable sample of about ``rows`` rows, all if there are fewer: those
    whose key hashes low."""
    total = df.count()
    return df.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(min(1, rows / max(total, 1)) * (1 << 30)))


def word_features(texts: pa.Array, bits: int, symbols: bool = False, prefixes: tuple[int, ...] = ()) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(row, row after, first feature of each document, features, counts) by
    slices: hashed distinct words, A-Z lower-cased, and if asked for runs of
    symbols and the first bytes of longer words."""
    for lo, hi, data, at in text_slices(texts):
        keys = []
        for inside in (ALNUM, ~ALNUM & ~WHITE)[: 1 + symbols]:
            words = split_words(data, at, inside, lower=True)
            doc = words.doc.astype(np.uint64) << np.uint64(bits)
            keys.append(doc | words.hashes() >> np.uint64(64 - bits))
            for n in prefixes:
                long = np.flatnonzero(words.end - words.start > n)
                start = words.start[long]
                keys.append(doc[long] | span_hashes(words.data, start, start + n, seed=1) >> np.uint64(64 - bits))
        found, n = np.unique(np.concatenate(keys), return_counts=True)
        yield lo, hi, np.searchsorted(found >> np.uint64(bits), np.arange(hi - lo + 1)), (found & np.uint64((1 << bits) - 1)).astype(np.int64), n


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums over the ranges that ``first`` cuts all values into, 0 for empty ones."""
    out, some = np.zeros((len(first) - 1, *values.shape[1:])), first[1:] > first[:-1]
    if some.any():
        out[some] = np.add.reduceat(values, first[:-1][some], axis=0, dtype=np.float64)
    return out
