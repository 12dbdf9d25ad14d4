"""Prepares the ``documents`` table for training, stage by stage.

Every stage takes what the one before kept, and all but the last return the
columns of ``documents``.  :func:`run` writes each stage's result as Parquet
below the session's checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.benchmark import remove_copied_passages
from quire.llm.language import UNKNOWN, fit_language_model, identify_language
from quire.llm.lines import drop_repeated_lines
from quire.llm.near_duplicates import near_duplicate_components
from quire.llm.packing import pack, token_pieces
from quire.llm.tables import free_name, stored
from quire.sources.tables import read_table

#: Least probability of the most likely language.
MIN_LANGUAGE_SCORE = 0.5


def _with_size(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs``, with ``n_chars`` counted again."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*[F.col(f"`{c}`") for c in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents without text in a language that the labelled ones teach."""
    language = free_name(docs, "_language")
    found = identify_language(docs, fit_language_model(docs), out=language)
    return found.where((F.col(language)["lang"] != UNKNOWN) & (F.col(language)["score"] >= MIN_LANGUAGE_SCORE)).drop(language)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that an earlier document holds too; documents stay, unless nothing is left of them."""
    return _with_size(drop_repeated_lines(docs), docs.columns).where(F.trim("text") != "")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near duplicates, keeps one row: that with the smallest
    id.  Rows without an id take part, but only stay if none in their group has one."""
    row = free_name(docs, "_row")
    docs = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicate_components(docs, id_col=row).select(F.col("doc").alias(row), "component")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(row).alias("row"))
    first = docs.join(groups, row).groupBy("component").agg(F.min(order).alias("first")).select(F.col("first.row").alias(row))
    return docs.join(first, row, "left_semi").drop(row)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages copied from benchmark items, and documents that mostly consist of them."""
    return _with_size(remove_copied_passages(docs, read_table(spark, sf_dir, "benchmark")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenises the documents and packs them into sequences of 4096 tokens."""
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
