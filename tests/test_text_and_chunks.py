"""Text normalisation, tokenising, chunking and HTML conversion on small
texts built here (accents, tabs, double spaces, empty and null texts)."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quire.functions import stemmers
from quire.functions import text as tx
from quire.operators import chunking

TEXTS = [
    (1, "Don't  stop the Running dogs!"),
    (2, "Café\tcrème – naïve"),
    (3, ""),
    (4, None),
    (5, "The the THE"),
]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(TEXTS, "id long, text string")


def test_clean_text(texts):
    got = {r["id"]: r["c"] for r in texts.select("id", tx.clean_text("text").alias("c")).collect()}
    assert got[1] == "dont stop run dog"
    assert got[2] == "caf crme nave"
    assert got[3] == ""
    assert got[4] is None
    assert got[5] == ""


def test_porter2_known_stems():
    cases = {"running": "run", "generously": "generous", "caresses": "caress", "ponies": "poni",
             "dogs": "dog", "agreed": "agre", "happily": "happili", "national": "nation"}
    for word, stem in cases.items():
        assert stemmers.porter2(word) == stem, word


def test_word_tokens_and_analyzers(texts):
    rows = {r["id"]: r for r in texts.select(
        "id", tx.word_tokens("text").alias("w"), tx.analyze_standard("text").alias("s"),
        tx.analyze_keyword("text").alias("k"), tx.bm25_tokens("text").alias("b")).collect()}
    assert rows[1]["w"] == ["don", "stop", "the", "running", "dogs"]
    assert rows[1]["s"] == ["don", "t", "stop", "the", "running", "dogs"]
    assert rows[1]["k"] == ["Don't  stop the Running dogs!"]
    assert rows[1]["b"] == ["don't", "stop", "running", "dogs"]
    assert rows[3]["k"] == []


def test_fingerprint_ignores_order_case_and_repeats(spark):
    df = spark.createDataFrame([("b a  A",), ("A b",), ("á b",)], "t string")
    fps = [r[0] for r in df.select(tx.fingerprint("t")).collect()]
    assert fps == ["a b", "a b", "a b"]


def test_char_chunks_cover_long_texts(spark):
    long = "x" * 25 + "y" * 10
    df = spark.createDataFrame([(1, long), (2, "short")], "k long, t string")
    rows = chunking.char_chunks(df, "k", "t", size=10, cut_above=20).orderBy("k", "chunk").collect()
    assert "".join(r["text"] for r in rows if r["k"] == 1) == long
    assert [len(r["text"]) for r in rows if r["k"] == 1] == [10, 10, 10, 5]
    assert [r["text"] for r in rows if r["k"] == 2] == ["short"]


def test_token_windows_overlap(spark):
    words = [f"w{i}" for i in range(25)]
    df = spark.createDataFrame([(1, " ".join(words)), (2, "   ")], "k long, t string")
    rows = chunking.token_windows(df, "k", "t", max_length=10, stride=3).orderBy("chunk").collect()
    assert all(r["doc"] == 1 for r in rows)
    starts = [int(r["text"].split()[0][1:]) for r in rows]
    # starts advance by 10 - 3 while start < 25 - 3
    assert starts == [0, 7, 14, 21]
    toks = [r["text"].split() for r in rows]
    assert toks[0][-3:] == toks[1][:3]
    assert toks[-1][-1] == "w24"


def test_recursive_chunks_respect_size(spark):
    para = " ".join(f"word{i}" for i in range(200))
    text = para + "\n\n" + "short paragraph" + "\n" + "z" * 1300
    df = spark.createDataFrame([(1, text), (2, None)], "k long, t string")
    rows = chunking.recursive_chunks(df, "k", "t", size=512, overlap=100).collect()
    assert rows and all(len(r["text"]) <= 512 for r in rows)
    assert {r["k"] for r in rows} == {1}
    joined = " ".join(r["text"] for r in rows)
    for w in ("word0", "word199", "short paragraph"):
        assert w in joined


def test_recursive_chunks_leave_in_small_batches():
    texts = [f"made up text {i} " * 50 for i in range(1000)] + [None, ""]
    batch = pa.RecordBatch.from_arrays([pa.array(range(1002)), pa.array(texts)], ["key", "text"])
    out = list(chunking._chunk_batches([batch], 512, 100))
    assert max(len(set(b.column(0).to_pylist())) for b in out) <= chunking.TEXTS_AT_ONCE
    rows = [tuple(r.values()) for b in out for r in b.to_pylist()]
    assert rows == [(i, n, c) for i, t in enumerate(texts) if t for n, c in enumerate(chunking._recursive_split(t, 512, 100, chunking.SEPARATORS))]
