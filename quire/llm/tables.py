"""Tables that a job writes for itself, and column names that clash with none."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from quire.session import checkpoint_dir, write_and_read


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the session's checkpoint folder
    and read back: later steps reuse it instead of computing it again, and a
    lost executor costs only the files' readers a retry."""
    return write_and_read(df, f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_fields(df: DataFrame, struct: str, fields: dict[str, str]) -> DataFrame:
    """``df`` with ``fields`` (output column: field of ``struct``) in place of
    the struct column.  Columns that have an output's name are replaced."""
    new = {k.lower() for k in fields}
    kept = [df[f"`{c}`"] for c in df.columns if c != struct and c.lower() not in new]
    return df.select(*kept, *[df[f"`{struct}`.`{f}`"].alias(k) for k, f in fields.items()])
