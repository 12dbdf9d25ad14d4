"""Ingestion, profiling and export jobs over articles, feed items, model
responses and series observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import eda
from quire.operators.ordering import row_number_within
from quire.session import new_output_dir, write_and_read
from quire.sinks.bulk import bulk_lines, null_report, write_bulk_file
from quire.sources import feeds, files, news
from quire.sources.tables import read_table

# ---------------------------------------------------------------------------
# Profiling
# ---------------------------------------------------------------------------

RESPONSE_NUMERIC = ["prompt_tokens", "completion_tokens"]
ARTICLE_CATEGORICAL = ["author", "site", "lang"]


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every numeric column of the response table (one aggregate pass)."""
    return eda.column_means(read_table(spark, data_dir, "llm_responses"), RESPONSE_NUMERIC)


def mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response table with missing numeric values replaced by their column mean."""
    return eda.impute_mean(read_table(spark, data_dir, "llm_responses"), "response_id", RESPONSE_NUMERIC)


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value of each string column of the articles, ties to the smallest value."""
    return eda.column_modes(read_table(spark, data_dir, "articles"), ARTICLE_CATEGORICAL)


def mode_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles with missing author, site and lang filled with the column mode; no row dropped."""
    return eda.impute_mode(read_table(spark, data_dir, "articles"), ["article_uuid"], ARTICLE_CATEGORICAL)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct feed URLs of the feed items, with how often each occurs."""
    return eda.value_counts(read_table(spark, data_dir, "feed_items"), "feed_url")


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every feed-item column, all columns in one pass."""
    return eda.null_counts(read_table(spark, data_dir, "feed_items"))


def column_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide per text column of the series table whether it holds integers, decimals or text, and cast it."""
    return eda.infer_types(eda.as_strings(read_table(spark, data_dir, "series_obs")))


def date_column_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the article string columns whose every non-null value parses as a date and convert them."""
    return eda.date_columns(read_table(spark, data_dir, "articles"), news.parse_published)


def load_typed_table(text: DataFrame, path: str) -> DataFrame:
    """Find the type of every column of a table delivered as text, write the
    converted table at ``path`` and return it read back."""
    return write_and_read(eda.cast_to_inferred(text, news.parse_published), path)


def first_row_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article row with the smallest uuid as a single JSON object."""
    a = read_table(spark, data_dir, "articles")
    return eda.first_row_json(a, [F.col("article_uuid")] + [F.col(c) for c in a.columns[1:]])


# ---------------------------------------------------------------------------
# Articles
# ---------------------------------------------------------------------------


def news_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean article table: declared schema, one row per uuid, parsed
    publication time; written with its bad-date count, returned read back."""
    raw = news.read_articles(spark, f"{data_dir.rstrip('/')}/articles.parquet")
    out = new_output_dir(spark, "articles")
    table = write_and_read(news.clean_articles(raw), f"{out}/articles")
    news.bad_date_count(table).write.mode("errorifexists").parquet(f"{out}/ingest_stats")
    return table


def get_document(spark: SparkSession, data_dir: str, uuid: str | None = None) -> DataFrame:
    """All stored rows of one article.  Without ``uuid`` the smallest stored
    uuid is fetched (a one-row aggregate), then the filter is pushed to the
    Parquet scan."""
    a = read_table(spark, data_dir, "articles")
    if uuid is None:
        uuid = a.agg(F.min("article_uuid")).first()[0]
    return a.where(F.col("article_uuid") == F.lit(uuid))


def bulk_index_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated bulk-load lines for the article index, written as NDJSON."""
    a = read_table(spark, data_dir, "articles")
    fields = ["site", "url", "text"]
    report = null_report(a, fields)
    bad = report.where(F.col("nulls") > 0).collect()
    if bad:
        raise ValueError(f"bulk load rejected, null values in: {[(r['column'], r['nulls']) for r in bad]}")
    lines = bulk_lines(a, "article_uuid", "articles", fields)
    stored = write_and_read(lines, new_output_dir(spark, "bulk_lines"))
    write_bulk_file(stored, new_output_dir(spark, "bulk_ndjson"))
    return stored


# ---------------------------------------------------------------------------
# Feed items
# ---------------------------------------------------------------------------


def rss_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest fetch of every feed item with repeated content removed, ready for report building."""
    items = feeds.ingest_items(read_table(spark, data_dir, "feed_items"))
    return write_and_read(items, new_output_dir(spark, "feed_items"))


def first_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feed item per distinct content text: the one with the smallest item id."""
    f = read_table(spark, data_dir, "feed_items").select("item_id", "feed_url", "guid", "content", "fetched_ts")
    return feeds.first_per_content(f)


def fixed_size_batches(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """Consecutive batches of ``size`` items per feed in fetch order.

    One feed may hold a large share of all items, so rows are numbered by a
    distributed sort, not by a window over the feed."""
    f = read_table(spark, data_dir, "feed_items").select("item_id", "feed_url", "fetched_ts")
    n = row_number_within(f, ["feed_url"], [F.col("fetched_ts"), F.col("item_id")])
    return n.select("item_id", "feed_url", F.floor((F.col("rn") - 1) / size).cast("int").alias("batch"))


def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain text of each feed item's HTML content, for chunking and search."""
    return feeds.items_text(read_table(spark, data_dir, "feed_items"))


def html_tag_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of chosen elements of feed HTML as ordered rows per item."""
    return feeds.items_elements(read_table(spark, data_dir, "feed_items"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above, used by the tests
# ---------------------------------------------------------------------------

COLUMN_MEANS_SQL = """
SELECT 'prompt_tokens' AS "column", avg(prompt_tokens)::DOUBLE AS mean FROM llm_responses
UNION ALL
SELECT 'completion_tokens', avg(completion_tokens)::DOUBLE FROM llm_responses
"""

MEAN_IMPUTE_SQL = """
SELECT response_id,
       coalesce(prompt_tokens::DOUBLE, (SELECT avg(prompt_tokens) FROM llm_responses)) AS prompt_tokens,
       coalesce(completion_tokens::DOUBLE, (SELECT avg(completion_tokens) FROM llm_responses)) AS completion_tokens
FROM llm_responses
"""

_MODE_OF = """
(SELECT '{c}' AS "column", {c} AS mode, count(*) AS count FROM articles WHERE {c} IS NOT NULL
 GROUP BY {c} ORDER BY count(*) DESC, {c} ASC LIMIT 1)
"""

COLUMN_MODES_SQL = " UNION ALL ".join(_MODE_OF.format(c=c) for c in ["author", "site", "lang"])

MODE_IMPUTE_SQL = (
    "WITH m AS (" + COLUMN_MODES_SQL + ") SELECT a.article_uuid, "
    + ", ".join(
        f"coalesce(a.{c}, (SELECT mode FROM m WHERE \"column\" = '{c}')) AS {c}" for c in ["author", "site", "lang"]
    )
    + " FROM articles a"
)

DISTINCT_VALUES_SQL = "SELECT feed_url, count(*) AS n FROM feed_items GROUP BY feed_url"

MISSING_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) - count({c}) AS nulls FROM feed_items"
    for c in ["item_id", "feed_url", "guid", "title", "link", "content", "published_ts", "fetched_ts", "categories"]
)

GET_DOCUMENT_SQL = "SELECT * FROM articles WHERE article_uuid = (SELECT min(article_uuid) FROM articles)"

FIRST_ROW_PER_KEY_SQL = """
SELECT item_id, feed_url, guid, content, fetched_ts FROM feed_items WHERE content IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY content ORDER BY item_id) = 1
"""

FIXED_SIZE_BATCHES_SQL = """
SELECT item_id, feed_url,
       ((row_number() OVER (PARTITION BY feed_url ORDER BY fetched_ts, item_id) - 1) // 1000)::INTEGER AS batch
FROM feed_items
"""
