"""Column expressions for text normalisation and tokenisation.

Everything here returns a :class:`pyspark.sql.Column` built from Spark
built-ins, so it runs JVM-side inside whole-stage code generation.  The only
Python is the stemming of words, done on Arrow batches with each distinct
word of a batch stemmed once.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions.stemmers import porter, porter2

# The 32 ASCII punctuation characters.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Stop words removed when cleaning texts and tokenising for BM25.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "as", "was",
    "with", "be", "by", "on", "not", "this", "are", "or", "from", "at", "an",
]

# White space as Python's str.split() sees it (Unicode white space plus the
# ASCII separator controls).
WHITESPACE_RE = "(?U)[\\s\\x1c-\\x1f]+"

_PUNCT_CLASS = "[" + "".join("\\" + c for c in ASCII_PUNCTUATION) + "]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_ws(text) -> Column:
    """Tokens of ``text`` split on runs of white space, empty tokens dropped."""
    return F.filter(F.split(_col(text), WHITESPACE_RE), lambda t: t != "")


def drop_stop_words(tokens) -> Column:
    stops = F.array(*[F.lit(w) for w in STOP_WORDS])
    return F.filter(_col(tokens), lambda t: ~F.array_contains(stops, t))


def _stem_series(s: pd.Series, stem) -> pd.Series:
    cache: dict[str, str] = {}

    def one(tokens):
        if tokens is None:
            return None
        out = []
        for t in tokens:
            r = cache.get(t)
            if r is None:
                r = stem(t)
                cache[t] = r
            out.append(r)
        return out

    return s.map(one)


@F.pandas_udf(T.ArrayType(T.StringType()))
def porter2_tokens(s: pd.Series) -> pd.Series:
    """Snowball English stem of every token of an array column."""
    return _stem_series(s, porter2)


@F.pandas_udf(T.ArrayType(T.StringType()))
def porter_tokens(s: pd.Series) -> pd.Series:
    """Original Porter stem of every token of an array column."""
    return _stem_series(s, porter)


@F.pandas_udf(T.StringType())
def porter2_word(s: pd.Series) -> pd.Series:
    """Snowball English stem of a single-word column."""
    return s.map(lambda w: None if w is None else porter2(w))


def clean_tokens(text, stem: bool = True) -> Column:
    """Tokens of the pair-matching normal form of ``text``.

    In order: delete non-ASCII characters, delete the ASCII punctuation,
    lower-case, split on white space, drop stop words, stem (Snowball).
    Deleting punctuation before the stop-word test keeps "don't" as "dont".
    """
    t = F.regexp_replace(_col(text), "[^\\x00-\\x7F]", "")
    t = F.translate(t, ASCII_PUNCTUATION, "")
    t = F.lower(F.regexp_replace(t, " {2,}", " "))
    toks = drop_stop_words(split_ws(t))
    return porter2_tokens(toks) if stem else toks


def clean_text(text, stem: bool = True) -> Column:
    """Cleaned text joined by single spaces; null stays null, '' when empty."""
    return F.when(_col(text).isNotNull(), F.array_join(clean_tokens(text, stem), " "))


def bm25_tokens(text) -> Column:
    """Lower-case, split on white space, strip edge ASCII punctuation, drop
    empty tokens and stop words."""
    edge = f"^{_PUNCT_CLASS}+|{_PUNCT_CLASS}+$"
    toks = F.transform(split_ws(F.lower(_col(text))), lambda t: F.regexp_replace(t, edge, ""))
    return drop_stop_words(F.filter(toks, lambda t: t != ""))


def word_tokens(text) -> Column:
    """Maximal runs of two or more word characters of the lower-cased text."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit("[\\p{L}\\p{N}_]{2,}"), 0)


def unicode_word_runs(text) -> Column:
    """Lower-cased runs of Unicode letters or digits."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit("[\\p{L}\\p{N}]+"), 0)


def analyze_standard(text) -> Column:
    """Lower-cased text split at runs of characters that are not letters or digits."""
    return F.filter(F.split(F.lower(_col(text)), "[^\\p{L}\\p{N}]+"), lambda t: t != "")


def analyze_simple(text) -> Column:
    """Lower-cased text split at runs of non-letters."""
    return F.filter(F.split(F.lower(_col(text)), "[^\\p{L}]+"), lambda t: t != "")


def analyze_keyword(text) -> Column:
    """The whole text as one term (empty text gives no term)."""
    return F.filter(F.array(_col(text)), lambda t: t != "")


def analyze_pattern(text, pattern: str = "\\W+") -> Column:
    """Text split by a regular expression, case kept, empty pieces dropped."""
    return F.filter(F.split(_col(text), pattern), lambda t: t != "")


@F.pandas_udf(T.StringType())
def _nfd(s: pd.Series) -> pd.Series:
    return s.map(lambda t: None if t is None else unicodedata.normalize("NFD", t))


def fold_accents(text) -> Column:
    """Unicode decomposition (NFD, on Arrow batches) with combining marks removed."""
    return F.regexp_replace(_nfd(_col(text)), "\\p{M}+", "")


def fingerprint(text) -> Column:
    """Order-, case- and repetition-free word fingerprint of ``text``."""
    t = F.regexp_replace(fold_accents(F.lower(_col(text))), "(?U)[^\\p{L}\\p{N}\\s]", "")
    return F.array_join(F.array_sort(F.array_distinct(split_ws(t))), " ")


def preprocess_tokens(text) -> Column:
    """Topic-model token chain: strip tags, punctuation, white space, digits,
    lower-case, drop stop words and tokens shorter than 3, Porter stem."""
    t = F.regexp_replace(_col(text), "<[^>]*>", "")
    t = F.regexp_replace(t, _PUNCT_CLASS, " ")
    t = F.regexp_replace(t, WHITESPACE_RE, " ")
    t = F.lower(F.regexp_replace(t, "[0-9]", ""))
    toks = drop_stop_words(split_ws(t))
    return porter_tokens(F.filter(toks, lambda x: F.length(x) >= 3))


def chars(text) -> Column:
    """The characters of ``text`` as an array ('' gives an empty array)."""
    c = _col(text)
    return F.when(F.length(c) == 0, F.array().cast("array<string>")).otherwise(
        F.split(c, "(?!$)")
    )
