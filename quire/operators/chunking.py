"""Row-generating chunkers: fixed character chunks, overlapping token windows
and recursive separator-based packing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions import text as tx

#: Texts whose chunks a task holds at once.
TEXTS_AT_ONCE = 128
SEPARATORS = ["\n\n", "\n", " ", ""]


def char_chunks(docs: DataFrame, key: str, text_col: str, size: int = 20000,
                cut_above: int = 150000) -> DataFrame:
    """Fixed-size character chunks of texts longer than ``cut_above``.

    Shorter texts stay whole (one chunk, also for the empty text).  Chunk i
    holds code points [i*size, (i+1)*size).
    """
    n = F.length(text_col)
    n_chunks = F.when(n > cut_above, F.ceil(n / F.lit(size)).cast("int")).otherwise(F.lit(1))
    starts = F.sequence(F.lit(0), n_chunks - 1)
    exploded = docs.select(F.col(key), F.col(text_col).alias("_t"), n.alias("_n"),
                           F.explode(starts).alias("chunk"))
    piece = F.when(
        F.col("_n") > cut_above,
        F.expr(f"substring(_t, chunk * {size} + 1, {size})"),
    ).otherwise(F.col("_t"))
    return exploded.select(key, F.col("chunk").cast("int").alias("chunk"), piece.alias("text"))


def token_windows(docs: DataFrame, key: str, text_col: str, max_length: int = 200,
                  stride: int = 60) -> DataFrame:
    """Overlapping windows of ``max_length`` white-space tokens, consecutive
    windows sharing ``stride`` tokens.

    Starts are 0, step, 2*step, ... (step = max_length - stride) while
    start < max(n - stride, 1); blank texts give no window.
    """
    step = max_length - stride
    toks = tx.split_ws(F.translate(F.col(text_col), "\t", " "))
    base = docs.select(F.col(key).alias("doc"), toks.alias("_tok")).where(F.size("_tok") > 0)
    last = F.greatest(F.size("_tok") - stride, F.lit(1)) - 1
    starts = F.sequence(F.lit(0), last, F.lit(step))
    win = base.select("doc", "_tok", F.posexplode(starts).alias("chunk", "_start"))
    text = F.array_join(F.slice("_tok", F.col("_start") + 1, max_length), " ")
    keyc = F.concat_ws("_", F.col("doc"), F.col("chunk"))
    return win.select(
        "doc",
        F.col("chunk").cast("int").alias("chunk"),
        keyc.alias("key"),
        text.alias("text"),
    ).withColumn("passage", F.concat(F.col("key"), F.lit(":"), F.col("text")))


def _recursive_split(text: str, size: int, overlap: int, seps: list[str]) -> list[str]:
    """Split on the first separator present, pack pieces up to ``size``
    characters with up to ``overlap`` characters carried into the next
    chunk, and recurse with the remaining separators into pieces that are
    still too long."""
    sep = seps[-1]
    rest: list[str] = []
    for i, s in enumerate(seps):
        if s == "" or s in text:
            sep, rest = s, seps[i + 1:]
            break
    pieces = list(text) if sep == "" else [p for p in text.split(sep) if p != ""]
    out: list[str] = []
    window: list[str] = []
    total = 0
    joiner = len(sep)

    def flush():
        if window:
            chunk = sep.join(window).strip()
            if chunk:
                out.append(chunk)

    for p in pieces:
        if len(p) > size:
            flush()
            window, total = [], 0
            if rest:
                out.extend(_recursive_split(p, size, overlap, rest))
            else:
                out.append(p)
            continue
        extra = len(p) + (joiner if window else 0)
        if total + extra > size and window:
            flush()
            while window and (total > overlap or total + len(p) + (joiner if window else 0) > size):
                total -= len(window[0]) + (joiner if len(window) > 1 else 0)
                window.pop(0)
        window.append(p)
        total += len(p) + (joiner if len(window) > 1 else 0)
    flush()
    return out


def _chunk_batches(batches: Iterable[pa.RecordBatch], size: int, overlap: int) -> Iterator[pa.RecordBatch]:
    """(key, chunk, text) from (key, text), for a few texts at a time."""
    for batch in batches:
        for lo in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(lo, TEXTS_AT_ONCE)
            chunks = [[] if t is None else _recursive_split(t, size, overlap, SEPARATORS) for t in part.column(1).to_pylist()]
            rows = pa.array([i for i, c in enumerate(chunks) for _ in c], pa.int64())
            numbers = pa.array([n for c in chunks for n in range(len(c))], pa.int32())
            texts = pa.array([t for c in chunks for t in c], pa.string())
            yield pa.RecordBatch.from_arrays([part.column(0).take(rows), numbers, texts], [batch.schema.names[0], "chunk", "text"])


def recursive_chunks(docs: DataFrame, key: str, text_col: str, size: int = 512,
                     overlap: int = 100) -> DataFrame:
    """Chunks of at most ``size`` characters cut at paragraph, line, word and
    character boundaries, in that preference, with ``overlap`` characters
    shared between neighbours.  The splitter is a per-text helper on Arrow
    batches; Spark distributes the documents."""
    kind = docs.schema[key].dataType.simpleString()
    out = docs.select(key, text_col).mapInArrow(lambda batches: _chunk_batches(batches, size, overlap), f"`{key}` {kind}, chunk int, text string")
    return out.withColumn("n_chars", F.length("text"))
