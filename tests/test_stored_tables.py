"""Jobs that load text tables, keep a stored index current, assemble reports
and forecast series.  All rows, model responses included, are made up here."""

import datetime as dt
import json
import math

import pytest

from quire.functions.dates import interval_number, interval_start
from quire.operators import prompts, sparse
from quire.operators import timeseries as ts
from quire.plans.series_jobs import shifted_dates


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def _fetches(spark, rows):
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, g, day + dt.timedelta(days=d), c) for i, g, d, c in rows], "item_id long, guid string, fetched_ts timestamp, content string")


def test_report_takes_the_latest_usable_response(spark):
    day = [dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 5)]
    answers = [
        (1, "a", "summary", day[0], "old"), (2, "a", "summary", day[1], " new "), (3, "a", "summary", day[2], " \n"),
        (4, "a", "risks", day[0], "<risks>\n- r1 ::: d ::: high\n- broken\n- r1 ::: d ::: high\n</risks>"),
        (5, "a", "risks", day[1], "<risks>\n- broken\n</risks>"), (6, "b", "controls", day[0], "no block"), (7, None, "summary", day[0], "lost"),
    ]
    responses = spark.createDataFrame(answers, "response_id long, article_uuid string, task string, created_ts timestamp, response string")
    articles = spark.createDataFrame([("a",), ("a",), ("b",)], "article_uuid string")
    got = {r["article_uuid"]: r for r in prompts.assemble_reports(articles, responses).collect()}
    assert len(got) == 2 and got["a"]["summary"] == " new "
    assert [tuple(x) for x in got["a"]["risks"]] == [("r1", "d", "high")] * 2
    assert got["a"]["missing"] == ["controls", "test_procedures"] and got["a"]["controls"] == []
    assert got["b"]["missing"] == ["summary", "risks", "controls", "test_procedures"] and got["b"]["summary"] is None


def test_dates_shift_by_whole_intervals(spark):
    parts = spark.createDataFrame([(2024, 2, 29), (1969, 12, 31)], "year int, month int, day int")
    got = {(str(r["date"]), r["interval"]): (r["number"], str(r["shifted_date"])) for r in shifted_dates(parts).collect()}
    assert got[("2024-02-29", "M")] == (649, "2024-03-01") and got[("2024-02-29", "Y")] == (54, "2025-01-01")
    assert [got[("1969-12-31", i)] for i in "DMY"] == [(-1, "1970-01-01")] * 3
    back = shifted_dates(parts, 0).where("interval = 'Y'").select(interval_start(interval_number("date", "Y"), "Y")).collect()
    assert {str(r[0]) for r in back} == {"2024-01-01", "1969-01-01"}


def _calendar(spark, series):
    rows = []
    for key, (freq, values) in series.items():
        step = 3 if freq == "Q" else 1
        rows += [(key, freq, dt.date(2015 + i * step // 12, i * step % 12 + 1, 1), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_id long, freq string, period date, value double")


def test_lagged_growth_counts_quarters(spark):
    calendar = _calendar(spark, {1: ("Q", [1.0, 2.0, 4.0, 0.0, 5.0, 6.0, None]), 2: ("M", [float(i) for i in range(1, 18)])})
    got = {(r["series_id"], r["period"]): r for r in ts.lagged_growth(calendar).collect()}
    row = got[(1, dt.date(2016, 4, 1))]
    assert (row["yoypctlag1"], row["yoydiflag1"], row["qoqratlag1"], row["qoqpctlag2"]) == (4.0, 4.0, None, -1.0)
    assert row["qoqld"] == pytest.approx(math.log(6 / 5)) and row["qoqldlag1"] is None
    row = got[(2, dt.date(2016, 5, 1))]  # value 17, quarters earlier 14, 11, 8, 5, 2
    assert row["yoypctlag1"] == 6.0 and row["qoqratlag1"] == pytest.approx(14 / 11) and row["qoqpctlag2"] == pytest.approx(11 / 8 - 1)


def test_forecast_continues_trend_and_season(spark):
    season = [1.0, 1.5, 0.8, 1.2]
    grows = [100 * 1.02**i * season[i % 4] for i in range(20)]
    gap = [*grows[:6], None, *grows[7:]]
    calendar = _calendar(spark, {1: ("Q", gap), 2: ("Q", grows[:11]), 3: ("Q", [0.0] * 12), 4: ("Q", grows[:2]), 5: ("M", [5.0] * 36)})
    out = ts.seasonal_forecast(calendar).collect()
    by = {}
    for r in sorted(out, key=lambda r: r["period"]):
        by.setdefault((r["series_id"], r["run"]), []).append(r["forecast"])
    assert by[(1, "test")] == pytest.approx(grows[16:]) and by[(1, "next")] == pytest.approx([100 * 1.02**i * season[i % 4] for i in range(20, 24)])
    assert by[(2, "test")] == [None] * 4 and by[(2, "next")] == pytest.approx(grows[11:15])
    assert by[(3, "next")] == [0.0] * 4 and by[(4, "test")] == [None] * 2 and by[(4, "next")] == [None] * 4
    assert by[(5, "test")] == pytest.approx([5.0] * 12) and len(by[(5, "next")]) == 12
    errors = {r["series_id"]: r["error"] for r in ts.forecast_error(ts.seasonal_forecast(calendar)).collect()}
    assert set(errors) == {1, 5} and max(errors.values()) < 1e-6


def test_scores_are_rounded_before_ranking(spark):
    index = sparse.passage_index(spark.createDataFrame([("b", "sun"), ("a", "sun"), ("c", "moon"), ("d", "star"), ("e", "sea")], "key string, text string"))
    queries = spark.createDataFrame([(1, "sun")], "query_id long, query_text string")
    got = sparse.bm25_search(queries, index, digits=3).collect()
    assert [(r["rank"], r["key"]) for r in got] == [(1, "a"), (2, "b")] and got[0]["score"] == round(got[0]["score"], 3)
