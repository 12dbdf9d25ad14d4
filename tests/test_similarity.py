"""String similarity measures against plain-Python versions of their
definitions, on small pairs built here (empty, unicode and repeated
characters included)."""

import difflib
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quire.functions import similarity as sim

PAIRS = [
    ("martha", "marhta"),
    ("dixon", "dicksonx"),
    ("night", "nacht"),
    ("", ""),
    ("", "abc"),
    ("aaaa", "aa"),
    ("café crème", "cafe creme"),
    ("the same text", "the same text"),
    ("abc", "xyz"),
]


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        cur = [i]
        for j, y in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (x != y)))
        prev = cur
    return prev[-1]


def _expected(a, b):
    c1, c2 = Counter(a), Counter(b)
    i = sum((c1 & c2).values())
    n1, n2 = len(a), len(b)
    m = max(n1, n2)
    if n1 == n2 == 0:
        return dict(jaccard=1.0, sorensen=1.0, overlap=1.0, bag=1.0, levenshtein=1.0, length=1.0)
    return dict(
        jaccard=i / (n1 + n2 - i),
        sorensen=2 * i / (n1 + n2),
        overlap=(i / min(n1, n2)) if min(n1, n2) else None,
        bag=1 - max(n1 - i, n2 - i) / m,
        levenshtein=1 - _levenshtein(a, b) / m,
        length=1 - abs(n1 - n2) / m,
    )


@pytest.fixture(scope="module")
def pair_df(spark):
    return spark.createDataFrame(PAIRS, "a string, b string")


def test_multiset_and_edit_measures(pair_df):
    i = sim.multiset_intersection(sim.char_count_map("a"), sim.char_count_map("b"))
    q = sim.qgram_measures(i, F.length("a"), F.length("b"))
    e = sim.edit_measures("a", "b")
    rows = pair_df.select("a", "b", *[q[k].alias(k) for k in ("jaccard", "sorensen", "overlap", "bag")],
                          e["levenshtein"].alias("levenshtein"), e["length"].alias("length")).collect()
    for r in rows:
        exp = _expected(r["a"], r["b"])
        for k, v in exp.items():
            if v is None:
                assert r[k] is None
            else:
                assert r[k] == pytest.approx(v), (r["a"], r["b"], k)


def test_symmetric_and_self_similarity(pair_df):
    i = sim.multiset_intersection(sim.char_count_map("a"), sim.char_count_map("b"))
    j = sim.multiset_intersection(sim.char_count_map("b"), sim.char_count_map("a"))
    rows = pair_df.select(
        sim.qgram_measures(i, F.length("a"), F.length("b"))["jaccard"].alias("ab"),
        sim.qgram_measures(j, F.length("b"), F.length("a"))["jaccard"].alias("ba"),
        sim.qgram_measures(sim.multiset_intersection(sim.char_count_map("a"), sim.char_count_map("a")),
                           F.length("a"), F.length("a"))["jaccard"].alias("self"),
    ).collect()
    for r in rows:
        assert r["ab"] == pytest.approx(r["ba"])
        assert r["self"] == pytest.approx(1.0)
        assert 0.0 <= r["ab"] <= 1.0


def test_jaro_known_values():
    j = sim.jaro("martha", "marhta")
    assert j == pytest.approx(0.944444, abs=1e-6)
    assert sim.jaro_winkler("martha", "marhta", j) == pytest.approx(0.961111, abs=1e-6)
    assert sim.jaro("", "") == 1.0
    assert sim.jaro("abc", "") == 0.0


def test_lcs_kernels_match_dynamic_programming():
    def lcs_dp(a, b):
        t = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for x in range(len(a)):
            for y in range(len(b)):
                t[x + 1][y + 1] = t[x][y] + 1 if a[x] == b[y] else max(t[x][y + 1], t[x + 1][y])
        return t[-1][-1]

    def substr_brute(a, b):
        best = 0
        for x in range(len(a)):
            for y in range(x + 1, len(a) + 1):
                if a[x:y] in b:
                    best = max(best, y - x)
        return best

    for a, b in PAIRS:
        assert sim.lcs_length(a, b) == lcs_dp(a, b)
        assert sim.longest_common_substring(a, b) == substr_brute(a, b)
        assert sim.lcs_length(a.split(), b.split()) == lcs_dp(a.split(), b.split())


def test_rouge_f1_on_word_sets(spark):
    df = spark.createDataFrame([("a b c d", "a b x"), ("", "a"), ("a a a", "a")], "x string, y string")
    rows = df.select(
        "x", "y",
        sim.rouge_f1(sim.ngram_set(sim.words("x"), 1), sim.ngram_set(sim.words("y"), 1)).alias("r1"),
        sim.rouge_f1(sim.ngram_set(sim.words("x"), 2), sim.ngram_set(sim.words("y"), 2)).alias("r2"),
    ).collect()
    got = {(r["x"], r["y"]): (r["r1"], r["r2"]) for r in rows}
    # unigram sets {a,b,c,d} and {a,b,x}: overlap 2, p = 2/3, r = 2/4
    assert got[("a b c d", "a b x")][0] == pytest.approx(2 * (2 / 3) * 0.5 / (2 / 3 + 0.5))
    # bigram sets {ab, bc, cd} and {ab, bx}: overlap 1, p = 1/2, r = 1/3
    assert got[("a b c d", "a b x")][1] == pytest.approx(2 * 0.5 * (1 / 3) / (0.5 + 1 / 3))
    assert got[("", "a")] == (0.0, 0.0)
    assert got[("a a a", "a")][0] == pytest.approx(1.0)


def test_ncd_of_identical_texts_is_one(spark):
    df = spark.createDataFrame([("hello world",), ("aab",)], "t string")
    m = sim.ncd_measures(sim.char_count_map("t"), sim.char_count_map("t"))
    for r in df.select(m["sqrt_ncd"].alias("s"), m["entropy_ncd"].alias("e")).collect():
        # C(xx) for the square-root size is sqrt(2) x C(x): similarity 2 - sqrt(2)
        assert r["s"] == pytest.approx(2 - math.sqrt(2))
        assert r["e"] == pytest.approx(1.0)
