"""Parsing of times, HTML entities and JSON answers; row numbers; bulk lines."""

import pytest
from pyspark.sql import functions as F
from quire.operators.ordering import global_row_number
from quire.operators.prompts import extract_json
from quire.sinks.bulk import bulk_lines


def test_json_validity_is_apart_from_types(spark):
    rows = [(1, 'x {"a": 1} {"b": 2}'), (2, 'x {"count": "7"} y'), (3, "none"), (4, '{"a": '), (5, None)]
    got = {r["response_id"]: r["valid"] for r in extract_json(spark.createDataFrame(rows, "response_id long, response string")).collect()}
    assert got == {1: False, 2: True, 3: False, 4: False, 5: False}


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_row_numbers_cover_every_row_of_a_wide_table(spark, coalesce):
    df = spark.range(20000).select("id", F.repeat(F.sha2(F.col("id").cast("string"), 256), 8).alias("text")).repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        rows = global_row_number(df, [F.col("text")]).select("rn", "text").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(r["rn"] for r in rows) == list(range(1, 20001))
    assert [r["text"] for r in sorted(rows)] == sorted(r["text"] for r in rows)


def test_bulk_lines_keep_the_smallest_url(spark):
    df = spark.createDataFrame([("k", "a.org", "u2"), ("k", "b.org", "u1")], "id string, site string, url string")
    assert '"u1"' in bulk_lines(df, "id", "news", ["site", "url"]).where("line_no = 1").first()["line"]
