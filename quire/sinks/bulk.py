"""Full-text bulk-load export: null validation and action/source line pairs
written as newline-delimited JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.sources.tables import first_by


def null_report(df: DataFrame, fields: list[str]) -> DataFrame:
    """(column, nulls) for the chosen fields, one pass."""
    row = df.agg(*[F.sum(F.col(c).isNull().cast("long")).alias(c) for c in fields])
    return row.unpivot([], fields, "column", "nulls")


def bulk_lines(df: DataFrame, id_col: str, index: str, fields: list[str]) -> DataFrame:
    """Two lines per distinct id: line 0 the index action, line 1 the JSON of
    the chosen fields (in the given order, nulls as null).  Differing rows of
    one id keep the row with the smallest url, then the smallest other fields."""
    one = first_by(df.select(id_col, *fields), [id_col], [F.col(c) for c in sorted(fields, key=lambda c: c != "url")])
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col(id_col).alias("_id")).alias("index")))
    source = F.to_json(F.struct(*[F.col(c) for c in fields]), {"ignoreNullFields": "false"})
    lines = F.array(
        F.struct(F.lit(0).alias("line_no"), action.alias("line")),
        F.struct(F.lit(1).alias("line_no"), source.alias("line")),
    )
    return one.select(F.col(id_col), F.explode(lines).alias("l")).select(
        id_col, F.col("l.line_no").alias("line_no"), F.col("l.line").alias("line")
    )


def write_bulk_file(lines: DataFrame, path: str, id_col: str = "article_uuid", max_records: int = 2000) -> None:
    """Write the lines as NDJSON files, action before source for each id,
    files capped at ``max_records`` lines (bulk requests of bounded size)."""
    (
        lines.repartitionByRange(id_col)
        .sortWithinPartitions(id_col, "line_no")
        .select("line")
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", max_records)
        .text(path)
    )
