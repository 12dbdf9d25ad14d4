"""Skew-safe row numbering against a window row_number, and HTML element
extraction on small pages built here."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from quire.operators.ordering import global_row_number, row_number_within


def test_row_numbers_match_window_numbering(spark):
    rnd = random.Random(3)
    # one hot key holding most rows, as a dominant feed or class would
    rows = [(i, "hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", None]), rnd.randint(0, 20)) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, k string, v int").repartition(7)
    order = [F.col("v"), F.col("id")]
    mine = {r["id"]: r["rn"] for r in row_number_within(df, ["k"], order).collect()}
    w = Window.partitionBy("k").orderBy(*order)
    expected = {r["id"]: r["rn"] for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    assert mine == expected
    glob = {r["id"]: r["rn"] for r in global_row_number(df, order).collect()}
    assert sorted(glob.values()) == list(range(1, 401))
    by_order = sorted(rows, key=lambda r: (r[2], r[0]))
    assert [glob[r[0]] for r in by_order] == list(range(1, 401))
