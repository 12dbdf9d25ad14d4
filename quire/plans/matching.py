"""Duplicate-matching jobs over snippets and their pair judgements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import pairs as pr
from quire.operators import sparse
from quire.session import new_output_dir, write_and_read
from quire.sources.tables import read_table


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judged snippet pairs with both cleaned text profiles attached."""
    profiles = pr.cleaned_profiles(read_table(spark, data_dir, "snippets"))
    return pr.labeled_pairs(read_table(spark, data_dir, "pair_labels"), profiles)


def char_qgram_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character-multiset similarities (jaccard, sorensen, overlap, cosine, tanimoto, tversky, bag) per judged pair."""
    return pr.qgram_features(_pairs(spark, data_dir))


def ncd_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compression-distance similarities with square-root and entropy sizes per judged pair."""
    return pr.ncd_features(_pairs(spark, data_dir))


def edit_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix, suffix, length, Hamming and Levenshtein similarities per judged pair."""
    return pr.edit_features(_pairs(spark, data_dir))


def jaro_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jaro and Jaro-Winkler similarities per judged pair."""
    return pr.jaro_features(_pairs(spark, data_dir))


def lcs_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest common subsequence and substring similarities per judged pair."""
    return pr.lcs_features(_pairs(spark, data_dir))


def monge_elkan_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monge-Elkan word similarity (Levenshtein between words) per judged pair."""
    return pr.monge_elkan_features(_pairs(spark, data_dir))


def rouge_n_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROUGE-1 to ROUGE-5 F1 of word n-gram sets per judged pair."""
    return pr.rouge_n_features(_pairs(spark, data_dir))


def rouge_l_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROUGE-L F1 from the longest common word subsequence per judged pair."""
    return pr.rouge_l_features(_pairs(spark, data_dir))


def sentiment_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference of lexicon polarity between the two texts of each judged pair."""
    profiles = pr.cleaned_profiles(read_table(spark, data_dir, "snippets"))
    pairs = pr.labeled_pairs(read_table(spark, data_dir, "pair_labels"), profiles)
    polarity = pr.polarity_per_text(profiles, read_table(spark, data_dir, "polarity_lexicon"))
    return pr.sentiment_features(pairs, polarity)


def pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pair feature table as a lazy plan (not written)."""
    return pr.pair_feature_table(_pairs(spark, data_dir))


def pair_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the labeled pair feature table; returns it read back."""
    return write_and_read(pair_features(spark, data_dir), new_output_dir(spark, "pair_features"))


def tfidf_cosine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF cosine of each judged pair, both texts weighted over one shared corpus."""
    feats = pair_features(spark, data_dir).select("index1", "index2", "clean1", "clean2")
    texts = (
        feats.select(F.col("index1").alias("id"), F.col("clean1").alias("clean"))
        .unionByName(feats.select(F.col("index2").alias("id"), F.col("clean2").alias("clean")))
        .distinct()
    )
    return sparse.tfidf_cosine_pairs(feats.select("index1", "index2"), texts)


def tfidf_fit_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF vocabulary fitted on snippet texts and applied to the search queries."""
    return sparse.tfidf_fit_transform(
        read_table(spark, data_dir, "snippets"), "snippet_id", "text",
        read_table(spark, data_dir, "search_queries"), "query_id", "query_text",
    )


def blocked_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snippet pairs sharing a rare word: the candidate set that replaces all pairs."""
    return pr.rare_token_pairs(read_table(spark, data_dir, "snippets"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above, used by the tests
# ---------------------------------------------------------------------------

BLOCKED_CANDIDATE_PAIRS_SQL = """
WITH t AS (
  SELECT DISTINCT id, tok FROM (
    SELECT snippet_id AS id, unnest(regexp_extract_all(lower(text), '[\\p{L}\\p{N}]+')) AS tok
    FROM snippets WHERE text IS NOT NULL)),
rare AS (SELECT tok FROM t GROUP BY tok HAVING count(*) <= 50),
r AS (SELECT t.* FROM t JOIN rare USING (tok))
SELECT a.id AS index1, b.id AS index2, count(*) AS shared
FROM r a JOIN r b ON a.tok = b.tok AND a.id < b.id GROUP BY 1, 2
"""

TFIDF_FIT_TRANSFORM_SQL = """
WITH c AS (SELECT snippet_id, regexp_extract_all(lower(text), '[\\p{L}\\p{N}_]{2,}') AS toks
           FROM snippets WHERE text IS NOT NULL),
n AS (SELECT count(*) AS n FROM c),
df AS (SELECT tok, count(DISTINCT snippet_id) AS df FROM (SELECT snippet_id, unnest(toks) AS tok FROM c) GROUP BY tok),
idf AS (SELECT tok, ln((1 + n.n) / (1 + df.df)) + 1 AS idf FROM df, n),
q AS (SELECT query_id, unnest(regexp_extract_all(lower(query_text), '[\\p{L}\\p{N}_]{2,}')) AS tok
      FROM search_queries),
w AS (SELECT q.query_id, q.tok, count(*) * any_value(idf.idf) AS w FROM q JOIN idf USING (tok) GROUP BY 1, 2),
nw AS (SELECT query_id, sqrt(sum(w * w)) AS norm FROM w GROUP BY 1)
SELECT w.query_id, w.tok AS term, w.w / nw.norm AS weight FROM w JOIN nw USING (query_id) WHERE nw.norm > 0
"""
