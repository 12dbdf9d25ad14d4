"""String similarity measures for text pairs.

Multiset, n-gram, edit, prefix and word measures are Spark expressions over
per-text columns prepared once per text (:func:`text_profile`), so the pair
job only combines two profiles.  Measures with no Spark built-in (Jaro,
longest common subsequence/substring, Ratcliff-Obershelp) are Arrow-batched
Python kernels.
"""

from __future__ import annotations

import difflib

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions.text import chars


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


# ---------------------------------------------------------------------------
# Per-text profile
# ---------------------------------------------------------------------------


def char_count_map(text) -> Column:
    """map<char, count> of the characters of ``text``."""
    cs = chars(text)
    d = F.array_distinct(cs)
    counts = F.transform(d, lambda ch: F.size(F.filter(cs, lambda x: x == ch)))
    return F.map_from_arrays(d, counts)


def words(text) -> Column:
    """Single-space separated words of a cleaned text ('' has none)."""
    t = _c(text)
    return F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, " "))


def ngram_set(word_arr, n: int) -> Column:
    """Distinct word n-grams (joined by one space) of a word array."""
    w = _c(word_arr)
    grams = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - n, F.lit(-1))),
        lambda i: F.array_join(F.slice(w, i + 1, n), " "),
    )
    return F.when(F.size(w) >= n, F.array_distinct(grams)).otherwise(F.array().cast("array<string>"))


def text_profile(text) -> list[Column]:
    """Columns computed once per text: n, cmap, words, g1..g5."""
    w = words(text)
    return [
        F.length(_c(text)).alias("n"),
        char_count_map(text).alias("cmap"),
        w.alias("words"),
        *[ngram_set(w, k).alias(f"g{k}") for k in range(1, 6)],
    ]


# ---------------------------------------------------------------------------
# Multiset measures
# ---------------------------------------------------------------------------


def _sum_values(m: Column, f=lambda v: v, zero: Column | None = None) -> Column:
    start = F.lit(0) if zero is None else zero
    return F.aggregate(F.map_values(m), start, lambda acc, v: acc + f(v))


def multiset_intersection(m1, m2) -> Column:
    both = F.map_zip_with(_c(m1), _c(m2), lambda k, a, b: F.least(F.coalesce(a, F.lit(0)), F.coalesce(b, F.lit(0))))
    return _sum_values(both)


def multiset_sum(m1, m2) -> Column:
    return F.map_zip_with(_c(m1), _c(m2), lambda k, a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def ratio(num: Column, den: Column, both_empty: Column) -> Column:
    """num/den; 1 when both texts are empty; null on a zero denominator."""
    return F.when(both_empty, F.lit(1.0)).otherwise(F.try_divide(num.cast("double"), den.cast("double")))


def qgram_measures(i: Column, n1: Column, n2: Column) -> dict[str, Column]:
    """Character multiset similarities from the intersection size and lengths."""
    empty = (n1 == 0) & (n2 == 0)
    jac = ratio(i, n1 + n2 - i, empty)
    return {
        "jaccard": jac,
        "sorensen": ratio(2 * i, n1 + n2, empty),
        "overlap": ratio(i, F.least(n1, n2), empty),
        "cosine": ratio(i, F.sqrt((n1 * n2).cast("double")), empty),
        "tanimoto": F.when(i > 0, F.log2(jac)).when(empty, F.lit(0.0)),
        "tversky": ratio(i, i + (n1 - i) + (n2 - i), empty),
        "bag": F.when(empty, F.lit(1.0)).otherwise(
            1 - F.try_divide(F.greatest(n1 - i, n2 - i).cast("double"), F.greatest(n1, n2).cast("double"))
        ),
    }


def _sqrt_size(m: Column) -> Column:
    return _sum_values(m, lambda v: F.sqrt(v.cast("double")), F.lit(0.0))


def _entropy_size(m: Column) -> Column:
    total = _sum_values(m)
    h = F.aggregate(
        F.map_values(m), F.lit(0.0),
        lambda acc, v: acc - (v / total) * F.log2(v / total),
    )
    return F.when(total > 0, 1 + h).otherwise(F.lit(0.0))


def _ncd_similarity(cx: Column, cy: Column, cxy: Column) -> Column:
    mx = F.greatest(cx, cy)
    return F.when(mx > 0, 1 - (cxy - F.least(cx, cy)) / mx)


def ncd_measures(m1, m2) -> dict[str, Column]:
    """Compression-distance similarities with square-root and entropy sizes."""
    m1, m2 = _c(m1), _c(m2)
    mxy = multiset_sum(m1, m2)
    return {
        "sqrt_ncd": _ncd_similarity(_sqrt_size(m1), _sqrt_size(m2), _sqrt_size(mxy)),
        "entropy_ncd": _ncd_similarity(_entropy_size(m1), _entropy_size(m2), _entropy_size(mxy)),
    }


# ---------------------------------------------------------------------------
# Edit-style measures
# ---------------------------------------------------------------------------


def common_prefix_length(a, b) -> Column:
    a, b = _c(a), _c(b)
    m = F.least(F.length(a), F.length(b))
    same = F.transform(F.sequence(F.lit(1), F.greatest(m, F.lit(1))), lambda i: F.substring(a, i, 1) == F.substring(b, i, 1))
    first_diff = F.array_position(same, False)
    return F.when(m == 0, F.lit(0)).when(first_diff == 0, m).otherwise(first_diff - 1)


def hamming_distance(a, b) -> Column:
    a, b = _c(a), _c(b)
    m = F.greatest(F.length(a), F.length(b))
    return F.when(m == 0, F.lit(0)).otherwise(
        F.aggregate(
            F.sequence(F.lit(1), F.greatest(m, F.lit(1))), F.lit(0),
            lambda acc, i: acc + F.when(F.substring(a, i, 1) != F.substring(b, i, 1), 1).otherwise(0),
        )
    )


def edit_measures(a, b) -> dict[str, Column]:
    a, b = _c(a), _c(b)
    n1, n2 = F.length(a), F.length(b)
    m = F.greatest(n1, n2).cast("double")
    empty = m == 0

    def sim(x: Column) -> Column:
        return F.when(empty, F.lit(1.0)).otherwise(x / m)

    return {
        "prefix": sim(common_prefix_length(a, b)),
        "postfix": sim(common_prefix_length(F.reverse(a), F.reverse(b))),
        "length": F.when(empty, F.lit(1.0)).otherwise(1 - F.abs(n1 - n2) / m),
        "hamming": F.when(empty, F.lit(1.0)).otherwise(1 - hamming_distance(a, b) / m),
        "levenshtein": F.when(empty, F.lit(1.0)).otherwise(1 - F.levenshtein(a, b) / m),
    }


def monge_elkan(w1, w2) -> Column:
    """Mean over words of side 1 of the best Levenshtein similarity in side 2."""
    w1, w2 = _c(w1), _c(w2)
    best = F.transform(
        w1,
        lambda w: F.array_max(
            F.transform(w2, lambda v: 1 - F.levenshtein(w, v) / F.greatest(F.length(w), F.length(v)))
        ),
    )
    total = F.aggregate(best, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(w1) == 0, F.lit(None).cast("double")).when(F.size(w2) == 0, F.lit(0.0)).otherwise(
        total / F.size(w1)
    )


def rouge_f1(g1, g2) -> Column:
    """F1 of two n-gram sets: precision over side 2, recall over side 1."""
    g1, g2 = _c(g1), _c(g2)
    o = F.size(F.array_intersect(g1, g2)).cast("double")
    p = o / F.size(g2)
    r = o / F.size(g1)
    return F.when((o == 0) | (F.size(g1) == 0) | (F.size(g2) == 0), F.lit(0.0)).otherwise(2 * p * r / (p + r))


# ---------------------------------------------------------------------------
# Python kernels (one pair at a time, on Arrow batches)
# ---------------------------------------------------------------------------


def lcs_length(a, b) -> int:
    """Length of the longest common subsequence (bit-parallel, any items)."""
    if not a or not b:
        return 0
    masks: dict = {}
    for i, x in enumerate(a):
        masks[x] = masks.get(x, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for y in b:
        u = v & masks.get(y, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def longest_common_substring(a: str, b: str) -> int:
    if not a or not b:
        return 0
    xa = np.frombuffer(a.encode("utf-32-le"), dtype=np.uint32)
    xb = np.frombuffer(b.encode("utf-32-le"), dtype=np.uint32)
    prev = np.zeros(len(xa) + 1, dtype=np.int32)
    best = 0
    for ch in xb:
        cur = np.zeros_like(prev)
        hit = xa == ch
        cur[1:] = np.where(hit, prev[:-1] + 1, 0)
        m = int(cur.max())
        if m > best:
            best = m
        prev = cur
    return best


def jaro(a: str, b: str) -> float:
    n1, n2 = len(a), len(b)
    if n1 == 0 and n2 == 0:
        return 1.0
    if n1 == 0 or n2 == 0:
        return 0.0
    window = max(max(n1, n2) // 2 - 1, 0)
    positions: dict[str, list[int]] = {}
    for j, ch in enumerate(b):
        positions.setdefault(ch, []).append(j)
    used = [False] * n2
    matched_a = []
    for i, ch in enumerate(a):
        for j in positions.get(ch, ()):
            if j < i - window:
                continue
            if j > i + window:
                break
            if not used[j]:
                used[j] = True
                matched_a.append(ch)
                break
    m = len(matched_a)
    if m == 0:
        return 0.0
    matched_b = [b[j] for j in range(n2) if used[j]]
    t = sum(1 for x, y in zip(matched_a, matched_b) if x != y) / 2
    return (m / n1 + m / n2 + (m - t) / m) / 3


def jaro_winkler(a: str, b: str, jaro_value: float) -> float:
    prefix = 0
    for x, y in zip(a[:4], b[:4]):
        if x != y:
            break
        prefix += 1
    return jaro_value + 0.1 * prefix * (1 - jaro_value)


def _both(s1: pd.Series, s2: pd.Series, fn) -> pd.Series:
    return pd.Series([None if x is None or y is None else fn(x, y) for x, y in zip(s1, s2)], dtype="object")


@F.pandas_udf(T.StructType([T.StructField("jaro", T.DoubleType()), T.StructField("jaro_winkler", T.DoubleType())]))
def jaro_udf(s1: pd.Series, s2: pd.Series) -> pd.DataFrame:
    j, jw = [], []
    for x, y in zip(s1, s2):
        if x is None or y is None:
            j.append(None)
            jw.append(None)
            continue
        v = jaro(x, y)
        j.append(v)
        jw.append(jaro_winkler(x, y, v))
    return pd.DataFrame({"jaro": pd.Series(j, dtype="float64"), "jaro_winkler": pd.Series(jw, dtype="float64")})


@F.pandas_udf(T.StructType([T.StructField("lcs_seq", T.DoubleType()), T.StructField("lcs_str", T.DoubleType())]))
def lcs_udf(s1: pd.Series, s2: pd.Series) -> pd.DataFrame:
    seq, sub = [], []
    for x, y in zip(s1, s2):
        if x is None or y is None:
            seq.append(None)
            sub.append(None)
            continue
        m = max(len(x), len(y))
        if m == 0:
            seq.append(1.0)
            sub.append(1.0)
            continue
        seq.append(lcs_length(x, y) / m)
        sub.append(longest_common_substring(x, y) / m)
    return pd.DataFrame({"lcs_seq": pd.Series(seq, dtype="float64"), "lcs_str": pd.Series(sub, dtype="float64")})


def rouge_l_value(w1, w2) -> float:
    k1, k2 = len(w1), len(w2)
    if k1 == 0 or k2 == 0:
        return 0.0
    lcs = lcs_length(list(w1), list(w2))
    if lcs == 0:
        return 0.0
    p, r = lcs / k2, lcs / k1
    return 2 * p * r / (p + r)


@F.pandas_udf(T.DoubleType())
def rouge_l_udf(w1: pd.Series, w2: pd.Series) -> pd.Series:
    return pd.Series(
        [None if x is None or y is None else rouge_l_value(x, y) for x, y in zip(w1, w2)], dtype="float64"
    )
