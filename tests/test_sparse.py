"""BM25 and TF-IDF operators against plain-Python computations on a small
corpus built here."""

import math
from collections import Counter

import pytest

from quire.functions import text as tx
from quire.operators import sparse

DOCS = [
    ("d1", "The cat sat on the mat."),
    ("d2", "Dogs and cats living together!"),
    ("d3", "A cat, a dog: friends?"),
    ("d4", "Nothing to see here"),
    ("d5", ""),
]
QUERIES = [(1, "cat dog"), (2, "cat cat mat"), (3, "unknown words")]


def _bm25_tokens(t):
    stop = set(tx.STOP_WORDS)
    punct = tx.ASCII_PUNCTUATION
    out = [w.strip(punct) for w in t.lower().split()]
    return [w for w in out if w and w not in stop]


def _bm25_expected(k1=1.5, b=0.75):
    toks = {d: _bm25_tokens(t) for d, t in DOCS}
    n = len(toks)
    avgdl = sum(len(v) for v in toks.values()) / n
    df = Counter(w for v in toks.values() for w in set(v))
    idf = {w: math.log(n - c + 0.5) - math.log(c + 0.5) for w, c in df.items()}
    mean_idf = sum(idf.values()) / len(idf)
    idf = {w: (0.25 * mean_idf if v < 0 else v) for w, v in idf.items()}
    out = {}
    for q, text in QUERIES:
        for d, words in toks.items():
            tf = Counter(words)
            s = 0.0
            hit = False
            for w in _bm25_tokens(text):
                if tf[w]:
                    hit = True
                    s += idf[w] * tf[w] * (k1 + 1) / (tf[w] + k1 * (1 - b + b * len(words) / avgdl))
            if hit:
                out[(q, d)] = s
    return out


def test_bm25_scores_match_definition(spark):
    docs = spark.createDataFrame(DOCS, "key string, text string")
    queries = spark.createDataFrame(QUERIES, "query_id long, query_text string")
    hits = sparse.bm25_search(queries, sparse.passage_index(docs), k=10).collect()
    got = {(r["query_id"], r["key"]): r["score"] for r in hits}
    exp = _bm25_expected()
    assert got.keys() == exp.keys()
    for key, v in exp.items():
        assert got[key] == pytest.approx(v)
    for q in {r["query_id"] for r in hits}:
        ranked = sorted((r for r in hits if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
        assert all(x["score"] >= y["score"] for x, y in zip(ranked, ranked[1:]))


def test_postings_alone_hold_what_a_search_scores(spark):
    index = sparse.passage_index(spark.createDataFrame(DOCS, "key string, text string"))
    queries = spark.createDataFrame(QUERIES, "query_id long, query_text string")
    # Without the table of lengths, which would have to be joined to every posting.
    hits = sparse.bm25_search(queries, {t: index[t] for t in ("postings", "terms", "params")}, k=10).collect()
    assert {(r["query_id"], r["key"]) for r in hits} == _bm25_expected().keys()


def test_index_positions_and_lengths(spark):
    docs = spark.createDataFrame(DOCS, "key string, text string")
    idx = sparse.passage_index(docs)
    post = {(r["term"], r["key"]): (r["tf"], list(r["positions"])) for r in idx["postings"].collect()}
    assert post[("cat", "d1")] == (1, [0])
    assert post[("cat", "d3")] == (1, [0])
    lengths = {r["key"]: r["doc_len"] for r in idx["doc_lengths"].collect()}
    assert lengths == {d: len(_bm25_tokens(t)) for d, t in DOCS}


def test_top_k_keeps_k_per_key_with_tie_break(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (1, "b", 1.0), (1, "c", 0.5), (2, "a", 0.1)],
                               "q int, id string, s double")
    from pyspark.sql import functions as F
    rows = sparse.top_k(df, ["q"], [F.col("s").desc(), F.col("id")], 2).collect()
    got = sorted((r["q"], r["rank"], r["id"]) for r in rows)
    assert got == [(1, 1, "a"), (1, 2, "b"), (2, 1, "a")]


def test_smart_search_breaks_ties_by_key(spark):
    docs = spark.createDataFrame([("b", "tabby kitten"), ("a10", "tabby kitten"), ("a9", "tabby kitten"), ("c", "granite"), ("d", "")], "key string, text string")
    queries = spark.createDataFrame([(1, "kitten")], "query_id long, query_text string")
    hits = sparse.smart_search(docs, queries, ["nnc"], k=2).collect()
    assert sorted((r["rank"], r["key"]) for r in hits) == [(1, "a10"), (2, "a9")]
