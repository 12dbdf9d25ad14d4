"""Ranking, merging and weighting of search results, with values worked out by hand."""

import math

import pytest
from quire.operators import timeseries as ts


def test_revisions_merge_the_same_in_any_split(spark):
    rows = [(1, "2020-01", 5.0, 1), (1, "2020-01-01", 4.0, 3), (1, "2020-01", 9.0, 2), (1, "2020-01", None, 3), (1, "2020 q1", 7.0, 1), (1, "soon", 1.0, 1)]
    obs = spark.createDataFrame(rows, "series_id long, period string, value double, v int").selectExpr(
        "series_id", "'rate' measure", "'M' freq", "period", "value", "timestamp_seconds(v) vintage_ts")
    once = ts.merge_revisions(None, obs)
    again = ts.merge_revisions(ts.merge_revisions(None, obs.where("value > 4")), obs)
    for table in (once, again):
        assert {(str(r["period_date"]), r["value"], r["revisions"]) for r in table.collect()} == {("2020-01-01", 4.0, 2), ("2020-03-01", 7.0, 0)}
