"""Readers for the workload's Parquet tables and shared input clean-ups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def first_by(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order``.

    Implemented as ``min(struct(order..., row))`` so the reduction runs as a
    partial (map-side) aggregate before the shuffle on the keys, instead of a
    full sort of every group.  ``order`` must end in enough columns to make
    the choice unique where that matters.
    """
    others = [c for c in df.columns if c not in keys]
    sort_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*sort_fields, F.struct(*[F.col(c) for c in others], F.lit(0).alias("_end")).alias("_row"))
    # The keys themselves are returned: who reads only them moves no other column,
    # and rows that are grouped by them again stay where they are.
    return (
        df.groupBy(*keys)
        .agg(F.min(packed).alias("_m"))
        .select(*[F.col(c) if c in keys else F.col(f"_m._row.{c}").alias(c) for c in df.columns])
    )


def distinct_articles(articles: DataFrame) -> DataFrame:
    """One row per article_uuid: the longest text, then the smallest url.

    Exact repeats collapse; where rows of one uuid differ the longest body
    wins, so every text job sees one body per article.
    """
    return first_by(
        articles,
        ["article_uuid"],
        [
            -F.coalesce(F.length("text"), F.lit(-1)),
            F.col("url"),
            F.col("published"),
            F.col("title"),
            F.col("author"),
            F.col("site"),
            F.col("lang"),
            F.col("text"),
        ],
    )


def latest_fetch_per_guid(feed_items: DataFrame) -> DataFrame:
    """Per guid the row with the latest fetched_ts (ties: largest item_id)."""
    return first_by(feed_items, ["guid"], [-F.unix_micros("fetched_ts"), -F.col("item_id")])
