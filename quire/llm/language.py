"""Language identification by multinomial logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quire.llm.linear import Ftrl, about, sums
from quire.llm.words import text_slices

#: Buckets of hashed n-grams, as a power of two, and their longest length.
BITS, LONGEST = 16, 3
#: Labelled documents that the weights are fitted on, about; a fifth of them calibrates.
FIT_DOCUMENTS = 5_000
UNKNOWN = "und"
#: Text bytes handled at once; each brings several n-grams with a row of weights.
SLICE_BYTES = 1 << 18
#: Mean term weights are small; this brings them to the learner's usual scale.
SCALE = 20.0


@cache
def _letters() -> np.ndarray:
    """Lower case of every code point that is a letter, else 0."""
    table = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        if chr(c).isalpha():
            low = chr(c).lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


def _grams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(row, row after, first n-gram of each document, hashed n-grams) by slices;
    an n-gram lies in one document and begins with a letter or the gap before a word."""
    for lo, hi, data, at in text_slices(texts, SLICE_BYTES):
        codes = _letters()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")]
        first = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[at]
        doc = np.repeat(np.arange(hi - lo, dtype=np.int32), np.diff(first))
        h, feature, owner = np.zeros(len(codes), np.uint32), [], []
        for n in range(LONGEST):
            size = len(codes) - n
            if size <= 0:
                break
            h = h[:size] * np.uint32(0x01000193) + codes[n:] + np.uint32(1)
            ok = (codes[n:] > 0) & (doc[:size] == doc[n:])
            if n > 1:
                ok &= codes[1 : size + 1] > 0
            feature.append(((h[ok] ^ h[ok] >> np.uint32(15)) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - BITS))
            owner.append(doc[:size][ok])
        owner = np.concatenate(owner) if owner else np.zeros(0, np.int32)
        order = np.argsort(owner, kind="stable")
        yield lo, hi, np.searchsorted(owner[order], np.arange(hi - lo + 1)), (np.concatenate(feature) if feature else np.zeros(0, np.uint32))[order]


@dataclass
class LanguageModel:
    """Weights by n-gram and language (inverse document frequency included) and the temperature."""

    languages: list[str]
    weights: np.ndarray
    temperature: float = 1.0

    def scores(self, first: np.ndarray, grams: np.ndarray) -> np.ndarray:
        """Score of each language for each document, by the mean weight of its n-grams."""
        return sums(self.weights[grams], first) / np.maximum(np.diff(first), 1)[:, None]

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        p = np.exp((scores - scores.max(1, keepdims=True)) / self.temperature)
        return p / p.sum(1, keepdims=True)


def _document_counts(batches):
    """Number of documents with each n-gram."""
    total, seen = np.zeros(1 << BITS, np.int64), np.zeros(1 << BITS, bool)
    for batch in batches:
        for _, _, first, grams in _grams(batch.column(0)):
            for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                seen[grams[a:b]] = True
                total += seen
                seen[grams[a:b]] = False
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["gram", "n"])


def _term_counts(texts: pa.Array) -> pa.Array:
    out = []
    for lo, hi, first, grams in _grams(texts):
        for a, b in zip(first[:-1], first[1:]):
            gram, n = np.unique(grams[a:b], return_counts=True)
            out.append(np.stack([gram, n]).astype("<u4").tobytes())
    return pa.array(out, pa.binary())


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang", documents: int = FIT_DOCUMENTS, rounds: int = 3) -> LanguageModel:
    """Fits weights on a sample of about ``documents`` rows of ``labelled``.
    Document frequencies cover all its rows."""
    labelled = labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())
    df = np.zeros(1 << BITS)
    for row in labelled.select(text_col).mapInArrow(_document_counts, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        df[row["gram"]] = row["n"]
    idf = np.log((1 + labelled.count()) / (1 + df)) + 1
    sample = about(labelled, documents, F.col(id_col)).select(F.col(label_col).alias("label"), arrow_udf(_term_counts, "binary")(F.col(text_col)).alias("terms"))
    rows = [(r["label"], np.frombuffer(r["terms"], "<u4").reshape(2, -1).astype(np.int64)) for r in sample.collect()]
    rows = [(label, gram, SCALE * idf[gram] * n / n.sum()) for label, (gram, n) in rows if len(n)]
    languages = sorted({label for label, *_ in rows})
    learner = Ftrl(1 << BITS, len(languages), rate=0.5, l1=0.02, l2=1e-3)
    order = np.random.default_rng(0).permutation(len(rows))
    held, used = order[: len(rows) // 5], order[len(rows) // 5 :]
    for _ in range(rounds):
        for i in used:
            label, gram, x = rows[i]
            s = x @ learner.weights(gram)
            p = np.exp(s - s.max())
            learner.update(gram, x, p / p.sum() - (np.arange(len(languages)) == languages.index(label)))
    weights = learner.weights()
    model = LanguageModel(languages, (SCALE * idf[:, None] * weights).astype(np.float32))
    if len(held):
        scores = np.stack([rows[i][2] @ weights[rows[i][1]] for i in held])
        truth = [languages.index(rows[i][0]) for i in held]

        def loss(t: float) -> float:
            model.temperature = t
            return -np.log(np.maximum(model.probabilities(scores)[np.arange(len(held)), truth], 1e-12)).mean()

        model.temperature = min(np.geomspace(0.05, 20, 60).tolist(), key=loss)
    return model


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", out: str = "language") -> DataFrame:
    """``docs`` with a struct column ``out``: ``lang`` and its probability
    ``score``.  Text that is null or has no letter gets ``und`` and 0."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        languages, scores, model = [], [], held.value
        for lo, hi, first, grams in _grams(texts):
            if not model.languages:
                languages += [UNKNOWN] * (hi - lo)
                scores += [0.0] * (hi - lo)
                continue
            p = model.probabilities(model.scores(first, grams))
            some = np.diff(first) > 0
            languages += [model.languages[k] if s else UNKNOWN for k, s in zip(p.argmax(1), some)]
            scores += np.where(some, p.max(1), 0.0).tolist()
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    # Named nondeterministic, it runs once even if a later filter asks for its result.
    return docs.withColumn(out, arrow_udf(predict, "struct<lang:string,score:double>").asNondeterministic()(F.col(text_col)))
