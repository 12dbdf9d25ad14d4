"""Text preparation jobs over the article and snippet tables.

Each function takes a session and the folder holding the tables and returns
the job's result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions import text as tx
from quire.operators import chunking, sentences, text_ops
from quire.session import new_output_dir, write_and_read
from quire.sources.tables import distinct_articles, first_by, read_table


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct articles, longest body for differing repeats."""
    return distinct_articles(read_table(spark, data_dir, "articles"))


def text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair-matching normal form of every snippet text."""
    return text_ops.clean_texts(read_table(spark, data_dir, "snippets"))


def token_stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct ASCII-letter word of the articles with its stem,
    frequency and document count."""
    a = read_table(spark, data_dir, "articles")
    one_per_uuid = first_by(a.select("article_uuid", "text"), ["article_uuid"], [F.col("text")])
    return text_ops.stem_vocabulary(one_per_uuid)


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens (2+ word characters) of every article with positions."""
    docs = articles(spark, data_dir)
    return text_ops.token_positions(docs, "article_uuid", tx.word_tokens("text"))


def corpus_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic-model token lists of every article."""
    docs = articles(spark, data_dir)
    return docs.select("article_uuid", tx.preprocess_tokens("text").alias("tokens"))


def analyzer_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title terms under the four analyzers."""
    docs = articles(spark, data_dir).where(F.col("title").isNotNull())
    return text_ops.analyzer_terms(docs, "article_uuid", "title")


def fingerprint_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snippets grouped by equal word fingerprints."""
    return text_ops.fingerprint_groups(read_table(spark, data_dir, "snippets"))


def sentence_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered sentences of every article body."""
    return text_ops.split_sentences(articles(spark, data_dir), "article_uuid", "text")


def sentences_by_habit(docs: DataFrame) -> DataFrame:
    """Sentences of ``docs`` (article_uuid, text), not broken after abbreviations.
    What the texts taught about words is written to one table, the sentences to
    another, returned read back."""
    path = new_output_dir(docs.sparkSession, "sentences")
    habits = write_and_read(sentences.word_habits(docs, "text"), f"{path}/word_habits")
    return write_and_read(sentences.split_sentences(docs, habits, "article_uuid", "text"), f"{path}/sentences")


def char_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 000-character chunks of bodies longer than 150 000 characters."""
    return chunking.char_chunks(articles(spark, data_dir), "article_uuid", "text")


def token_window_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping 200-token passages (60 shared) of every article."""
    return chunking.token_windows(articles(spark, data_dir), "article_uuid", "text")


def recursive_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separator-aware chunks of at most 512 characters, overlap 100."""
    return chunking.recursive_chunks(articles(spark, data_dir), "article_uuid", "text")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above, used by the tests
# ---------------------------------------------------------------------------

# One row per uuid: longest text, then smallest url (then the other columns).
DISTINCT_ARTICLES_SQL = """
SELECT * FROM articles
QUALIFY row_number() OVER (
  PARTITION BY article_uuid
  ORDER BY length(text) DESC NULLS LAST, url NULLS FIRST, published NULLS FIRST, title NULLS FIRST,
           author NULLS FIRST, site NULLS FIRST, lang NULLS FIRST, text NULLS FIRST) = 1
"""

WORD_TOKENS_SQL = f"""
WITH a AS ({DISTINCT_ARTICLES_SQL}),
t AS (SELECT article_uuid, regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]{{2,}}') AS toks FROM a)
SELECT article_uuid, (generate_subscripts(toks, 1) - 1)::INTEGER AS pos, unnest(toks) AS token FROM t
"""

ANALYZER_TERMS_SQL = f"""
WITH a AS (SELECT article_uuid, title FROM ({DISTINCT_ARTICLES_SQL}) WHERE title IS NOT NULL),
x AS (
  SELECT article_uuid, 'standard' AS analyzer,
         list_filter(string_split_regex(lower(title), '[^\\p{{L}}\\p{{N}}]+'), lambda s: s <> '') AS terms FROM a
  UNION ALL
  SELECT article_uuid, 'simple', list_filter(string_split_regex(lower(title), '[^\\p{{L}}]+'), lambda s: s <> '')
  FROM a
  UNION ALL
  SELECT article_uuid, 'keyword', list_filter([title], lambda s: s <> '') FROM a
  UNION ALL
  SELECT article_uuid, 'pattern', list_filter(string_split_regex(title, '\\W+'), lambda s: s <> '') FROM a
)
SELECT article_uuid, analyzer, (generate_subscripts(terms, 1) - 1)::INTEGER AS pos, unnest(terms) AS term FROM x
"""

CHAR_CHUNKS_SQL = f"""
WITH a AS ({DISTINCT_ARTICLES_SQL}),
c AS (
  SELECT article_uuid, text, length(text) AS n,
         CASE WHEN length(text) > 150000 THEN ceil(length(text) / 20000)::INTEGER ELSE 1 END AS k FROM a)
SELECT article_uuid, i::INTEGER AS chunk,
       CASE WHEN n > 150000 THEN substring(text, i * 20000 + 1, 20000) ELSE text END AS text
FROM c, range(0, k) AS r(i)
"""
