"""Profiling, rebalancing, series and prompt-table operators on small rows
built here (nulls, repeated keys and malformed lines included)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quire.functions.dates import interval_number, interval_start
from quire.operators import eda, prompts, timeseries


def test_column_means_and_modes_ignore_nulls(spark):
    df = spark.createDataFrame(
        [(1, 2.0, "x"), (2, None, "y"), (3, 4.0, "y"), (4, None, None), (5, 6.0, "x")],
        "id long, v double, s string",
    )
    means = {r["column"]: r["mean"] for r in eda.column_means(df, ["v"]).collect()}
    assert means == {"v": pytest.approx(4.0)}
    modes = {r["column"]: (r["mode"], r["count"]) for r in eda.column_modes(df, ["s"]).collect()}
    # x and y tie at two rows each: the smaller value wins
    assert modes == {"s": ("x", 2)}
    filled = {r["id"]: r["s"] for r in eda.impute_mode(df, ["id"], ["s"]).collect()}
    assert len(filled) == 5 and filled[4] == "x"
    imputed = {r["id"]: r["v"] for r in eda.impute_mean(df, "id", ["v"]).collect()}
    assert imputed[2] == pytest.approx(4.0) and imputed[1] == 2.0


def _labeled(spark, n_pos=7, n_neg=23):
    rows = [(i, 1) for i in range(n_pos)] + [(100 + i, 0) for i in range(n_neg)]
    return spark.createDataFrame(rows, "id long, target int")


def test_parse_period_forms(spark):
    df = spark.createDataFrame([("2015 Q3",), ("2015 q1",), ("2015  Q4",), ("2015-07",), ("2015-07-01",),
                                ("2015-13",), ("junk",)], "p string")
    got = [r[0] for r in df.select(timeseries.parse_period("p")).collect()]
    assert got == [dt.date(2015, 9, 1), dt.date(2015, 3, 1), dt.date(2015, 12, 1), dt.date(2015, 7, 1),
                   dt.date(2015, 7, 1), None, None]


def test_seasonal_adjust_of_a_pure_seasonal_series(spark):
    # level 100 times a fixed monthly factor: the seasonal index recovers the
    # factor and the adjusted series is flat where the trend is defined
    factors = [0.8, 0.9, 1.0, 1.1, 1.2, 1.0, 0.9, 1.1, 1.0, 1.0, 0.95, 1.05]
    rows = []
    for i in range(48):
        d = dt.date(2010 + i // 12, i % 12 + 1, 1)
        rows.append((1, "M", d, 100.0 * factors[i % 12], 100.0 * factors[i % 12]))
    cal = spark.createDataFrame(rows, "series_id long, freq string, period date, raw double, value double")
    out = timeseries.seasonal_adjust(cal).collect()
    assert len(out) == 48
    for r in out:
        assert r["seasonal"] == pytest.approx(factors[r["period"].month - 1], rel=1e-9)
        assert r["seasadj"] == pytest.approx(100.0)
        if r["trend"] is not None:
            assert r["trend"] == pytest.approx(100.0)
    rejected = cal.unionByName(spark.createDataFrame([(2, "M", dt.date(2010, 1, 1), -1.0, None)], cal.schema))
    assert {r["series_id"] for r in timeseries.seasonal_adjust(rejected).collect()} == {1}


def test_month_index_round_trip(spark):
    df = spark.createDataFrame([(dt.date(1970, 1, 1),), (dt.date(2015, 7, 1),), (dt.date(1969, 12, 1),)], "d date")
    rows = df.select("d", interval_number("d", "M").alias("i")).select(
        "d", "i", interval_start("i", "M").alias("back")).collect()
    assert [r["i"] for r in rows] == [0, 546, -1]
    assert all(r["back"] == r["d"] for r in rows)


def test_chat_history_orders_earlier_turns(spark):
    t = dt.datetime(2023, 1, 1)
    # made-up conversation turns for the test
    rows = [
        (1, 0, "system", "be brief", t), (1, 1, "User", "hi", t), (1, 2, "assistant", "hello", t),
        (1, 2, "assistant", "hello again", t + dt.timedelta(seconds=5)), (1, 3, "user", "bye", t),
        (1, 3, "user", "bye", t),
    ]
    msgs = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, sent_ts timestamp")
    hist = {r["turn"]: r for r in prompts.chat_history(msgs).collect()}
    assert len(hist) == 4
    assert [h["text"] for h in hist[3]["history"]] == ["be brief", "hi", "hello again"]
    assert hist[1]["role"] == "user" and hist[0]["history"] == []


def test_parse_records_quarantines_malformed_lines(spark):
    # made-up model responses for the test
    resp = [
        (1, "risks", "Intro\n<risks>\n- fraud ::: payments ::: high\n- bad line : x\n- a ::: b ::: c\n</risks> {}"),
        (2, "controls", "no block here"),
        (3, "summary", "plain summary"),
    ]
    df = spark.createDataFrame(resp, "response_id long, task string, response string")
    rows = prompts.parse_records(prompts.tag_excerpts(df)).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r["response_id"], []).append(r)
    ok = sorted((r["line_no"], r["field_a"], r["field_b"], r["field_c"]) for r in by_id[1] if r["ok"])
    assert ok == [(0, "fraud", "payments", "high"), (2, "a", "b", "c")]
    assert [r["raw"] for r in by_id[1] if not r["ok"]] == ["- bad line : x"]
    assert len(by_id[2]) == 1 and by_id[2][0]["ok"] is False
    assert 3 not in by_id


def test_risk_report_stages_chain(spark, tmp_path):
    from quire.plans.prompt_jobs import risk_report_tables

    sources = spark.createDataFrame([("a1", "report one"), ("a2", "report two")], "article_uuid string, text string")
    # made-up model answers for the test
    answers = spark.createDataFrame([
        (1, "a1", "risks", "<risks>\n- fraud ::: card misuse ::: high\n- bad line\n</risks>"),
        (2, "a1", "controls", "<controls>\n- review ::: fraud ::: ops\n</controls>"),
        (3, "a1", "test_procedures", "<procedures>\n- sample 20 ::: review ::: logs\n</procedures>"),
        (4, "a2", "controls", "<controls>\n- x ::: y ::: z\n</controls>"),
    ], "response_id long, article_uuid string, task string, response string")
    rows = risk_report_tables(sources, answers, str(tmp_path / "report")).collect()
    got = sorted((r["article_uuid"], r["stage"], r["n_requests"], r["ok"], r["field_a"]) for r in rows)
    assert got == [
        ("a1", "controls", 1, True, "review"),
        ("a1", "procedures", 1, True, "sample 20"),
        ("a1", "risks", 1, False, None),
        ("a1", "risks", 1, True, "fraud"),
    ]
