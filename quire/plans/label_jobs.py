"""Jobs over labeled pairs: class rebalancing, stratified splits and the
F1 of the character-jaccard duplicate rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import pairs as pr
from quire.operators import sampling
from quire.sources.tables import read_table


def labeled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judgement rows with a target, one output row per input row."""
    return read_table(spark, data_dir, "pair_labels").where(F.col("target").isNotNull()).select(
        "index1", "index2", "target", "annotator"
    )


def minority_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled pairs balanced by drawing the rarer class with replacement up to the larger class."""
    return sampling.oversample_minority(labeled_rows(spark, data_dir), "target", seed=42)


def majority_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled pairs balanced by keeping as many rows of each class as the rarer class has."""
    return sampling.undersample_majority(labeled_rows(spark, data_dir), "target", seed=42)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five seeded folds over the labeled pairs, balanced within each class."""
    return sampling.stratified_folds(labeled_rows(spark, data_dir), "target", k=5, seed=42)


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 train/test split of the labeled pairs, stratified on the label."""
    return sampling.stratified_split(labeled_rows(spark, data_dir), "target", 0.2, seed=42)


def f_beta_score(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """F1 of 'jaccard >= threshold means duplicate' per annotator and overall."""
    snippets = read_table(spark, data_dir, "snippets")
    labels = read_table(spark, data_dir, "pair_labels")
    jac = pr.qgram_features(pr.labeled_pairs(labels, pr.cleaned_profiles(snippets))).select(
        "index1", "index2", "jaccard"
    ).where(F.col("jaccard").isNotNull())
    rows = labels.where(F.col("target").isNotNull()).join(jac, ["index1", "index2"])
    rows = rows.withColumn("predicted", (F.col("jaccard") >= threshold).cast("int"))
    return sampling.f1_counts(rows, "target", "predicted", "annotator")
