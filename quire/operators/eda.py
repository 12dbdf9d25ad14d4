"""Column profiling and imputation: means, modes, distinct values, null
counts, type inference and date detection.

Every profile is one aggregate pass over the table (all columns at once)
followed by an unpivot, instead of one job per column or per value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _unpivot_row(df: DataFrame, cols: list[str], name: str) -> DataFrame:
    """One-row frame with one column per input column -> (column, name)."""
    return df.unpivot([], cols, "column", name)


def column_means(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, mean) of non-null values in double, null when none."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols])
    return _unpivot_row(row, cols, "mean")


def impute_mean(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Nulls of ``cols`` replaced by the column mean; columns become double.

    The means are one row, broadcast to every task.
    """
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in cols])
    j = df.crossJoin(F.broadcast(means))
    return j.select(key, *[F.coalesce(F.col(c).cast("double"), F.col(f"_m_{c}")).alias(c) for c in cols])


def column_modes(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, mode, count): most frequent non-null value per column, ties
    to the smallest value.  Value counts are partial aggregates; the pick
    per column is an arg-min over structs, so no group is sorted whole."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols]))
        .alias("kv")
    ).select("kv.column", "kv.value").where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count("*").alias("count"))
    best = counts.groupBy("column").agg(F.min(F.struct((-F.col("count")).alias("neg"), "value")).alias("m"))
    return best.select("column", F.col("m.value").alias("mode"), (-F.col("m.neg")).alias("count"))


def impute_mode(df: DataFrame, keep: list[str], cols: list[str]) -> DataFrame:
    """Nulls of ``cols`` replaced by the column mode, every row kept."""
    modes = column_modes(df, cols)
    wide = modes.groupBy().pivot("column", cols).agg(F.first("mode"))
    j = df.crossJoin(F.broadcast(wide.select(*[F.col(c).alias(f"_mode_{c}") for c in cols])))
    return j.select(*keep, *[F.coalesce(F.col(c), F.col(f"_mode_{c}")).alias(c) for c in cols])


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col`` with their row counts."""
    return df.groupBy(col).agg(F.count("*").alias("n"))


def null_counts(df: DataFrame) -> DataFrame:
    """(column, nulls) for every column in table order, one pass."""
    cols = df.columns
    row = df.agg(*[F.sum(F.col(c).isNull().cast("long")).alias(c) for c in cols])
    out = _unpivot_row(row, cols, "nulls")
    order = F.array(*[F.lit(c) for c in cols])
    return out.withColumn("_o", F.array_position(order, F.col("column"))).orderBy("_o").drop("_o")


def as_strings(df: DataFrame) -> DataFrame:
    """Every column as its string form; timestamps as 'yyyy-MM-dd HH:mm:ss'."""
    out = []
    for f in df.schema.fields:
        t = f.dataType.typeName()
        if t in ("timestamp", "timestamp_ntz"):
            out.append(F.date_format(F.col(f.name), "yyyy-MM-dd HH:mm:ss").alias(f.name))
        else:
            out.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(*out)


def infer_types(strings: DataFrame) -> DataFrame:
    """(column, type): 'bigint' when every non-null value is a 64-bit
    integer, 'double' when every one is a number ('NaN' included), else
    'string'.  One pass over all columns."""
    cols = strings.columns
    aggs = []
    for c in cols:
        v = F.trim(F.col(c))
        is_int = v.rlike("^[+-]?[0-9]+$") & v.try_cast("bigint").isNotNull()
        # A cast would also take numbers with a type suffix, such as 1d.
        is_num = v.try_cast("double").isNotNull() & ~v.rlike("[0-9.][dDfF]$")
        aggs.append(F.bool_and(F.col(c).isNull() | is_int).alias(f"{c}__int"))
        aggs.append(F.bool_and(F.col(c).isNull() | is_num).alias(f"{c}__num"))
    row = strings.agg(*aggs)
    per_col = [
        F.struct(
            F.lit(c).alias("column"),
            F.when(F.coalesce(F.col(f"{c}__int"), F.lit(True)), "bigint")
            .when(F.coalesce(F.col(f"{c}__num"), F.lit(True)), "double")
            .otherwise("string")
            .alias("type"),
        )
        for c in cols
    ]
    return row.select(F.explode(F.array(*per_col)).alias("t")).select("t.column", "t.type")


def cast_to_inferred(strings: DataFrame, parse) -> DataFrame:
    """Each text column in the type that all its values have: integer, decimal,
    timestamp (if ``parse``, a column -> timestamp function, reads them) or text."""
    # One row per column.
    types = {r["column"]: r["type"] for r in infer_types(strings).collect()}
    text = [c for c in strings.columns if types[c] == "string"]
    dates = {r["column"] for r in date_columns(strings.select(*text), parse).collect() if r["is_date"]} if text else set()

    def typed(c: str) -> Column:
        if c in dates:
            return parse(F.col(c))
        return F.col(c) if types[c] == "string" else F.trim(F.col(c)).cast(types[c])

    return strings.select(*[typed(c).alias(c) for c in strings.columns])


def date_columns(df: DataFrame, parse) -> DataFrame:
    """(column, is_date) for every string column: true when all non-null,
    non-empty values parse with ``parse`` (a column -> timestamp function)
    and at least one such value exists."""
    cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    aggs = []
    for c in cols:
        present = F.col(c).isNotNull() & (F.col(c) != "")
        aggs.append(F.sum(present.cast("long")).alias(f"{c}__n"))
        aggs.append(F.sum((present & parse(F.col(c)).isNull()).cast("long")).alias(f"{c}__bad"))
    row = df.agg(*aggs)
    per_col = [
        F.struct(F.lit(c).alias("column"),
                 ((F.col(f"{c}__n") > 0) & (F.col(f"{c}__bad") == 0)).alias("is_date"))
        for c in cols
    ]
    return row.select(F.explode(F.array(*per_col)).alias("t")).select("t.column", F.coalesce("t.is_date", F.lit(False)).alias("is_date"))


def first_row_json(df: DataFrame, order: list[Column]) -> DataFrame:
    """The first row by ``order`` as one JSON object, nulls written as null."""
    first = df.orderBy(*order).limit(1)
    return first.select(
        F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("json")
    )
