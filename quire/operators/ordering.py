"""Skew-safe ordering helpers.

``row_number().over(Window.partitionBy(k).orderBy(...))`` puts a whole key in
one task.  When one key may hold a large share of the rows (a hot feed, a
dominant class) that task becomes the job.  The helpers here number rows
with a distributed, range-partitioned sort instead: each partition is
numbered locally and shifted by the row counts of the partitions before it
(a table with one row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import cut_lineage


def global_row_number(df: DataFrame, order: list[Column], name: str = "rn") -> DataFrame:
    """Add ``name`` = 1-based position of each row in the total ``order``.

    ``order`` must be a total order (end in a unique key) so the numbering is
    reproducible when a partition is recomputed.
    """
    # Counts and rows must see the same partitions, so the sorted rows are computed once and kept.
    with_pos = cut_lineage(df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    ))
    counts = with_pos.groupBy("_pid").agg(F.count("*").alias("_cnt"))
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"),
    ).fillna(0, ["_off"])
    # One row per partition: bounded by the partition count, safe to broadcast.
    out = with_pos.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.col("_off") + F.col("_local") + 1).drop("_pid", "_local", "_off")


def row_number_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "rn") -> DataFrame:
    """1-based row number within each group of ``keys`` in ``order``, without
    sorting a whole group in one task.

    Rows are numbered globally over (keys, order); each group's first global
    number comes from a per-group minimum, a partial aggregate.
    """
    numbered = global_row_number(df, [F.col(k) for k in keys] + order, "_g")
    starts = numbered.groupBy(*keys).agg(F.min("_g").alias("_start"))
    return (
        numbered.join(starts, [numbered[k].eqNullSafe(starts[k]) for k in keys])
        .select(numbered["*"], starts["_start"])
        .withColumn(name, F.col("_g") - F.col("_start") + 1)
        .drop("_g", "_start")
    )
