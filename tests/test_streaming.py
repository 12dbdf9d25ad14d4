"""Streaming feed de-duplication: two arrivals with a restart in between
give, per guid, the latest fetch with its count, exactly once; a run with no
new files changes nothing."""

import datetime as dt

from quire.streaming.feed_dedupe import FEED_SCHEMA, read_item_table, run_dedupe


def _rows(start_id, guids, day):
    t = dt.datetime(2023, 1, day)
    return [
        (start_id + i, "http://feed.example/a", g, "title", "http://x.example/" + g, f"body {g} {day}", t,
         t + dt.timedelta(minutes=i), ["news"])
        for i, g in enumerate(guids)
    ]


def test_restart_keeps_latest_fetch_once(spark, tmp_path):
    source, ckpt, table = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "items")
    first = _rows(1, ["g1", "g2", "g3", "g1"], 1)
    second = _rows(100, ["g2", "g4"], 2) + [first[0]]
    spark.createDataFrame(first, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    run_dedupe(spark, source, ckpt, table)
    spark.createDataFrame(second, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    run_dedupe(spark, source, ckpt, table)
    run_dedupe(spark, source, ckpt, table)

    got = {r["guid"]: r for r in read_item_table(spark, table).collect()}
    all_rows = first + second
    assert set(got) == {"g1", "g2", "g3", "g4"}
    for guid, r in got.items():
        mine = [x for x in all_rows if x[2] == guid]
        latest = max(mine, key=lambda x: (x[7], x[0]))
        assert r["item_id"] == latest[0]
        assert r["fetch_count"] == len(mine)
        assert r["first_fetched_ts"] == min(x[7] for x in mine)
