"""Severity of toxic language by cumulative-link ordinal regression.

One weight for each word hash serves all grades; ordered thresholds on the
weighted sum part them: P(grade <= k) = sigmoid(threshold k - sum).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quire.llm.linear import Ftrl, about, sigmoid, sums, word_features

BITS = 22
#: Word beginnings, in bytes, that are features too: insults take many endings.
PREFIXES = (4, 5)
#: Labelled documents that the weights are fitted on, about.
FIT_DOCUMENTS = 12_000
#: Penalty that leaves only clear evidence with a weight; else long documents add up noise.
L1 = 8.0
#: A word is typical of toxic documents if it is in so many times the share of them.
TYPICAL = 8.0


@dataclass
class SeverityModel:
    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def table(self) -> np.ndarray:
        dense = np.zeros(1 << BITS, np.float32)
        dense[self.words] = self.weights
        return dense

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each grade from 1 on, or a higher one."""
        return sigmoid(scores[:, None] - self.thresholds)


def _words(texts: pa.Array) -> pa.Array:
    out = []
    for _, _, first, word, n in word_features(texts, BITS, prefixes=PREFIXES):
        pair = np.stack([word, n], 1).astype("<u4")
        out += [pair[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
    return pa.array(out, pa.binary())


def severity_grades(rows: list[tuple[bool, np.ndarray, np.ndarray]], grades: int = 3) -> list[int]:
    """Grades of documents that are only labelled toxic or not: 0 for the rest,
    else from 1 on by the share of their words that are typical of toxic ones."""
    counts = np.ones((2, 1 << BITS), np.float32)
    for toxic, word, _ in rows:
        counts[int(toxic), word] += 1
    n_toxic = sum(t for t, *_ in rows)
    typical = (counts[1] > 3) & (counts[1] / max(n_toxic, 1) > TYPICAL * counts[0] / max(len(rows) - n_toxic, 1))
    share = np.array([n[typical[word]].sum() / max(n.sum(), 1) for toxic, word, n in rows if toxic])
    cuts = np.quantile(share, np.arange(1, grades) / grades) if len(share) else []
    graded = iter((1 + np.searchsorted(cuts, share)).tolist())
    return [next(graded) if toxic else 0 for toxic, *_ in rows]


def fit_severity(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", documents: int = FIT_DOCUMENTS, grades: int = 3, rounds: int = 4) -> SeverityModel:
    """Fits on about ``documents`` rows of ``labelled``; ``label_col`` is 0 or 1."""
    sample = about(labelled.where(F.col(label_col).isNotNull()), documents, F.col(id_col))
    found = sample.select(F.col(label_col).cast("boolean").alias("toxic"), arrow_udf(_words, "binary")(F.col(text_col)).alias("words")).collect()
    rows = [(r["toxic"], *np.frombuffer(r["words"], "<u4").reshape(-1, 2).T.astype(np.int64)) for r in found]
    truth = severity_grades(rows, grades)
    learner, cuts = Ftrl(1 << BITS, rate=0.3, l1=L1), 1.0 + np.arange(grades)
    rng = np.random.default_rng(0)
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            _, word, _ = rows[i]
            if not len(word):
                continue
            y, s = truth[i], float(learner.weights(word).sum())
            below = sigmoid(cuts - s)
            a, b = below[y] if y < grades else 1.0, below[y - 1] if y else 0.0
            learner.update(word, np.ones(len(word)), 1 - a - b)
            if y < grades:
                cuts[y] += 0.02 * a * (1 - a) / max(a - b, 1e-3)
            if y:
                cuts[y - 1] -= 0.02 * b * (1 - b) / max(a - b, 1e-3)
            cuts = np.maximum.accumulate(cuts + 1e-3 * np.arange(grades)) - 1e-3 * np.arange(grades)
    weights = learner.weights()[:, 0]
    words = np.flatnonzero(weights)
    return SeverityModel(words, weights[words], cuts)


def score_severity(docs: DataFrame, model: SeverityModel, text_col: str = "text", out: str = "toxicity") -> DataFrame:
    """``docs`` with a struct column ``out``: ``severity`` (the expected grade),
    ``grade`` (the most probable one) and ``probability`` of any toxic grade.
    Null or empty text has no words and scores like the plainest text."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        table, parts = held.value.table(), [np.zeros((0, len(held.value.thresholds)))]
        for _, _, first, word, _ in word_features(texts, BITS, prefixes=PREFIXES):
            parts.append(held.value.at_least(sums(table[word], first)))
        p = np.concatenate(parts)
        each = -np.diff(np.concatenate([np.ones((len(p), 1)), p, np.zeros((len(p), 1))], 1), axis=1)
        return pa.StructArray.from_arrays([pa.array(p.sum(1)), pa.array(each.argmax(1).astype(np.int32)), pa.array(p[:, 0])], ["severity", "grade", "probability"])

    return docs.withColumn(out, arrow_udf(score, "struct<severity:double,grade:int,probability:double>")(F.col(text_col)))
