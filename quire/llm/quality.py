"""Document quality by co-training two views.

One classifier sees what a document says (its words and symbols), the other
only its page data: source, language and layout.  Each labels the unlabelled
documents it is sure of for the other, round by round.  Both are then
calibrated on labelled documents kept apart, and their log-odds added.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quire.llm.linear import Ftrl, about, sigmoid, sums, word_features
from quire.llm.words import ALNUM, WHITE, split_words, text_slices

TEXT_BITS, PAGE_BITS = 20, 12
#: Documents used for fitting, about: labelled ones (a fifth of them calibrates) and others.
LABELLED, UNLABELLED = 8_000, 8_000
#: Rounds of exchange, and the documents each view labels in one: a share of
#: those left, if their probability for or against is at least SURE.
ROUNDS, SHARE, SURE = 3, 0.2, 0.95

_UPPER = np.isin(np.arange(256), range(0x41, 0x5B))
_DIGIT = np.isin(np.arange(256), range(0x30, 0x3A))
_SYMBOL = ~ALNUM & ~WHITE & ~_UPPER


def _text_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first feature of each document, features, values); feature 0 is the
    share of words that repeat the word before."""
    counts, features, values = [], [], []
    for lo, hi, data, at in text_slices(texts):
        words = split_words(data, at, ~WHITE)
        h, doc = words.hashes(), words.doc
        again = np.zeros(len(h))
        again[1:] = (h[1:] == h[:-1]) & (doc[1:] == doc[:-1])
        share = sums(again, words.first) / np.maximum(words.count, 1)
        for _, _, first, found, _ in word_features(texts[lo:hi], TEXT_BITS, symbols=True):
            n = np.diff(first)
            x = np.ones(len(found))
            features.append(np.insert(np.maximum(found, 1), first[:-1], 0))
            values.append(np.insert(x, first[:-1], 5 * share[: len(n)]))
            counts.append(n + 1)
            share = share[len(n) :]
    return _joined(counts, features, values)


def _page_view(texts: pa.Array, sources: pa.Array, languages: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Layout measures, each cut into steps, with source and language."""
    counts, features = [], []
    names = [pa.array([f"{k}:{v}" for v in column.to_pylist()]) for k, column in (("source", sources), ("lang", languages))]
    name_hash = [np.concatenate([split_words(d, at, np.ones(256, bool)).hashes() for *_, d, at in text_slices(x)] or [np.zeros(0, np.uint64)]) for x in names]
    for lo, hi, data, at in text_slices(texts):
        size = np.maximum(np.diff(at), 1)
        words = split_words(data, at, ~WHITE)
        share = lambda table: sums(table[data].astype(np.float32), at) / size
        lines = sums((data == 0x0A).astype(np.float32), at) + 1
        steps = [np.log2(size), np.log2(lines), np.log2(size / lines), 40 * share(_SYMBOL), 20 * share(_UPPER), 20 * share(_DIGIT), size / np.maximum(words.count, 1)]
        keys = [np.minimum(s, 31).astype(np.int64) + 32 * k for k, s in enumerate(steps)]
        keys += [(256 + (h[lo:hi] % np.uint64((1 << PAGE_BITS) - 512) + np.uint64(128 * k))).astype(np.int64) for k, h in enumerate(name_hash)]
        features.append(np.stack(keys, 1).ravel())
        counts.append(np.full(hi - lo, len(keys)))
    return _joined(counts, features, [np.ones(len(f)) for f in features])


def _joined(counts, features, values):
    first = np.concatenate([[0], np.cumsum(np.concatenate(counts))]) if counts else np.zeros(1, np.int64)
    none = np.zeros(0, np.int64)
    return first.astype(np.int64), np.concatenate([none, *features]).astype(np.int64), np.concatenate([np.zeros(0), *values])


def _views(texts: pa.Array, sources: pa.Array, languages: pa.Array) -> pa.Array:
    out = {}
    for name, (first, at, x) in (("text", _text_view(texts)), ("page", _page_view(texts, sources, languages))):
        pair = np.stack([at, x], 1).astype("<f4")
        out[name] = pa.array([pair[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())
    return pa.StructArray.from_arrays(list(out.values()), list(out))


@dataclass
class QualityModel:
    """Weights of both views, and slope and offset of their calibrated log-odds."""

    weights: list[np.ndarray]
    scales: list[tuple[float, float]]


def _fit(rows: list[tuple[np.ndarray, np.ndarray]], truth: np.ndarray, bits: int, rounds: int = 3) -> np.ndarray:
    learner, rng = Ftrl(1 << bits, rate=0.1, l1=2.0), np.random.default_rng(0)
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            at, x = rows[i]
            learner.update(at, x, sigmoid(x @ learner.weights(at)[:, 0]) - truth[i])
    return learner.weights()[:, 0]


def _calibrate(scores: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Slope and offset that fit the labels best, by Newton steps with a small penalty."""
    x, w = np.stack([scores, np.ones(len(scores))], 1), np.array([1.0, 0.0])
    for _ in range(25):
        p = sigmoid(x @ w)
        h = (x * (p * (1 - p))[:, None]).T @ x + np.eye(2)
        w -= np.linalg.solve(h, x.T @ (p - truth) + (w - [1.0, 0.0]))
    return float(max(w[0], 0.0)), float(w[1])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Co-trains on about LABELLED rows of ``labels`` (``id_col``, ``label_col``
    0 or 1) and UNLABELLED other rows of ``docs``, which has ``source`` and ``lang``."""
    view = arrow_udf(_views, "struct<text:binary,page:binary>")(F.col(text_col), F.col("source"), F.col("lang")).alias("view")
    known = labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).alias("label"))
    sampled = about(known, LABELLED, F.col(id_col)).join(docs, id_col).select("label", view).collect()
    others = about(docs.join(known, id_col, "left_anti"), UNLABELLED, F.col(id_col)).select(view).collect()

    def rows(found) -> list[list[tuple[np.ndarray, np.ndarray]]]:
        pairs = [[np.frombuffer(r["view"][k], "<f4").reshape(-1, 2) for r in found] for k in ("text", "page")]
        return [[(p[:, 0].astype(np.int64), p[:, 1].astype(float)) for p in each] for each in pairs]

    truth = np.array([r["label"] for r in sampled], float)
    held = np.random.default_rng(0).permutation(len(truth)) < len(truth) // 5
    labelled, pool = rows(sampled), rows(others)
    own = [[x for x, h in zip(each, held) if not h] for each in labelled]
    given = [truth[~held], truth[~held]]
    left, bits = np.arange(len(others)), (TEXT_BITS, PAGE_BITS)
    score = lambda each, w: np.array([x @ w[at] for at, x in each])
    for round_ in range(ROUNDS + 1):
        weights = [_fit(own[v], given[v], bits[v]) for v in (0, 1)]
        if round_ == ROUNDS or not len(left):
            break
        used = []
        for v in (0, 1):
            p = sigmoid(score([pool[v][i] for i in left], weights[v]))
            sure = np.flatnonzero(np.abs(p - 0.5) >= SURE - 0.5)
            sure = sure[np.argsort(-np.abs(p[sure] - 0.5), kind="stable")][: int(SHARE * len(left))]
            own[1 - v] = own[1 - v] + [pool[1 - v][i] for i in left[sure]]
            given[1 - v] = np.concatenate([given[1 - v], (p[sure] > 0.5).astype(float)])
            used.append(sure)
        left = np.delete(left, np.concatenate(used))
    scales = [_calibrate(score([x for x, h in zip(labelled[v], held) if h], weights[v]), truth[held]) if held.any() else (1.0, 0.0) for v in (0, 1)]
    return QualityModel([w.astype(np.float32) for w in weights], scales)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", out: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``out``: the probability of good quality by
    ``text``, by ``page`` data and by ``both``.  Nulls count as empty values."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array, sources: pa.Array, languages: pa.Array) -> pa.Array:
        odds = []
        for (first, at, x), w, (slope, offset) in zip((_text_view(texts), _page_view(texts, sources, languages)), held.value.weights, held.value.scales):
            odds.append(slope * sums(w[at] * x, first) + offset)
        return pa.StructArray.from_arrays([pa.array(sigmoid(o)) for o in (*odds, odds[0] + odds[1])], ["text", "page", "both"])

    return docs.withColumn(out, arrow_udf(score, "struct<text:double,page:double,both:double>")(F.col(text_col), F.col("source"), F.col("lang")))
