"""Removes long passages that an earlier document already holds.

A window of consecutive words repeats if its words, in order, also start in a
document with a smaller id.  Counting all windows would move the corpus many
times over, so a count-min sketch picks candidates first.  Each window stands
for its anchor, the smallest hash among its shorter word runs: equal windows
have equal anchors, so an anchor's count is never below its windows'.  Tasks
sketch their own anchors; merged, the sketches count no anchor too low.  Only
windows whose anchor seems to occur twice are then grouped, exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quire.llm.tables import free_name, stored, with_fields
from quire.llm.words import WHITE, mix, split_words, text_slices, whole_windows, window_hashes

WINDOW_WORDS = 50
#: Words in the runs that anchors are taken from.
ANCHOR_WORDS = 10
#: Sketch cells for each anchor and row, and the most cells of a row as a power
#: of two: two rows of one bit a cell, 256 MB.  Past that size more windows are
#: grouped exactly, none is lost.
CELLS, MAX_BITS = 16, 30
#: Cells that are merged and sent together, as a power of two.
BLOCK_BITS = 22


def _anchors(h: np.ndarray, size: int) -> np.ndarray:
    """Smallest hash of the word runs within each window."""
    run = min(ANCHOR_WORDS, size)
    low, span, wide = window_hashes(h, run), size - run + 1, 1
    while 2 * wide <= span:
        low, wide = np.minimum(low[:-wide], low[wide:]), 2 * wide
    rest = span - wide
    return np.minimum(low[: len(low) - rest], low[rest:])


def _windows(texts: pa.Array, size: int):
    """Of each slice: first row, words, hash, anchor and document of each window."""
    for lo, _, data, at in text_slices(texts):
        words = split_words(data, at, ~WHITE)
        h = words.hashes()
        if len(h) < size:
            yield lo, words, h[:0], h[:0], np.zeros(0, np.int64), np.zeros(0, np.int64)
            continue
        start = np.flatnonzero(whole_windows(words.first, size, len(h) - size + 1))
        yield lo, words, window_hashes(h, size)[start], _anchors(h, size)[start], words.doc[start], start


def _cells(anchors: np.ndarray, row: int, bits: int) -> np.ndarray:
    return mix(anchors + np.uint64(row + 1)) >> np.uint64(64 - bits)


def _repeated_cells(anchors: DataFrame) -> tuple[int, np.ndarray]:
    """Width of the sketch's two rows, and one bit a cell: is its count two or more?"""
    bits = min(MAX_BITS, max(BLOCK_BITS, (CELLS * anchors.count()).bit_length()))

    def sketch(batches):
        own = np.concatenate([np.zeros(0, np.uint64), *(b.column(0).to_numpy().view(np.uint64) for b in batches)])
        for row in (0, 1):
            cells, n = np.unique(_cells(own, row, bits), return_counts=True)
            block, cell = (cells >> np.uint64(BLOCK_BITS)).astype(np.int64), (cells & np.uint64((1 << BLOCK_BITS) - 1)).astype("<u4")
            for b in np.unique(block):
                lo, hi = np.searchsorted(block, [b, b + 1])
                once, more = cell[lo:hi][n[lo:hi] == 1], cell[lo:hi][n[lo:hi] > 1]
                yield pa.RecordBatch.from_arrays([pa.array([(row << MAX_BITS >> BLOCK_BITS) + b], pa.int64()), *(pa.array([x.tobytes()], pa.binary()) for x in (once, more))], ["block", "once", "more"])

    def merge(table: pa.Table) -> pa.Table:
        seen, twice = np.zeros(1 << BLOCK_BITS, bool), np.zeros(1 << BLOCK_BITS, bool)
        for once, more in zip(table["once"], table["more"]):
            once = np.frombuffer(once.as_py(), "<u4")
            twice[once[seen[once]]] = True
            seen[once] = True
            twice[np.frombuffer(more.as_py(), "<u4")] = seen[np.frombuffer(more.as_py(), "<u4")] = True
        return pa.table({"block": table["block"][:1], "bits": pa.array([np.packbits(twice, bitorder="little").tobytes()], pa.binary())})

    merged = anchors.mapInArrow(sketch, "block long, once binary, more binary").groupBy("block").applyInArrow(merge, "block long, bits binary")
    out = np.zeros((2, (1 << bits) // 8), np.uint8)
    for row in merged.toLocalIterator():
        r, b = divmod(row["block"], 1 << MAX_BITS - BLOCK_BITS)
        out[r, b << BLOCK_BITS - 3 : (b + 1) << BLOCK_BITS - 3] = np.frombuffer(row["bits"], np.uint8)
    return bits, out


def repeated_windows(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(doc, window hash) of windows that start in a document with a smaller
    id too, for ``docs`` (doc long, text)."""

    def anchors(batches):
        for batch in batches:
            for *_, anchor, doc, _ in _windows(batch.column(1), size):
                new = np.ones(len(anchor), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(anchor[new].view(np.int64))], ["anchor"])

    bits, cells = _repeated_cells(stored(docs.mapInArrow(anchors, "anchor long"), "anchors"))
    held = docs.sparkSession.sparkContext.broadcast(cells)

    def candidates(batches):
        for batch in batches:
            for lo, _, window, anchor, doc, _ in _windows(batch.column(1), size):
                new = np.ones(len(anchor), bool)
                new[1:] = anchor[1:] != anchor[:-1]
                own, twice = anchor[new], True
                for row in (0, 1):
                    cell = _cells(own, row, bits)
                    twice &= held.value[row][cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1 == 1
                keep = np.asarray(twice)[np.cumsum(new) - 1] if len(own) else new
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(lo + doc[keep])), pa.array(window[keep].view(np.int64))], ["doc", "win"])

    windows = stored(docs.mapInArrow(candidates, "doc long, win long"), "windows")
    owners = windows.groupBy("win").agg(F.min("doc").alias("owner"), F.max("doc").alias("last")).where("owner < last").select("win", "owner")
    return windows.join(owners, "win").where("owner < doc").select("doc", "win")


def _cut(size: int):
    def run(texts: pa.Array, gone: pa.Array) -> pa.Array:
        out, n_words, n_removed = [], [], []
        for lo, words, window, _, doc, start in _windows(texts, size):
            first = np.searchsorted(doc, np.arange(len(words.count) + 1))
            n_words += words.count.tolist()
            for i in range(len(words.count)):
                repeated = gone[lo + i]
                a, b = words.first[i], words.first[i + 1]
                s, e = first[i], first[i + 1]
                hits = start[s:e][np.isin(window[s:e], repeated.values.to_numpy().view(np.uint64))] - a if repeated.is_valid else ()
                if not len(hits):
                    out.append(texts[lo + i].as_py())
                    n_removed.append(0)
                    continue
                edge = np.zeros(b - a + 1, np.int64)
                np.add.at(edge, hits, 1)
                np.add.at(edge, hits + size, -1)
                covered = np.concatenate([[0], np.cumsum(edge[:-1]) > 0, [0]]).astype(np.int8)
                n_removed.append(int(covered.sum()))
                step = np.diff(covered)
                # Text between the first and the last word of each covered run goes; white space around it stays.
                text, at = [], words.at[i]
                for x, y in zip(np.flatnonzero(step == 1), np.flatnonzero(step == -1)):
                    text.append(words.data[at : words.start[a + x]].tobytes())
                    at = words.end[a + y - 1]
                out.append(b"".join([*text, words.data[at : words.at[i + 1]].tobytes()]).decode())
        return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], ["text", "n_words", "n_removed"])

    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the words that repeated windows cover, and ``n_words``
    (before) and ``n_removed``.

    Words are parted by ASCII white space and compared as they are.  Null text
    stays null and has no words.  Rows that share an id are one document; rows
    without an id stay as they are.  Columns named ``n_words`` or
    ``n_removed`` are replaced, all others stay.
    """
    gone, out, key = free_name(docs, "_gone"), free_name(docs, "_out"), free_name(docs, "_doc")
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("doc is not null")
    repeated = repeated_windows(texts, size).groupBy(F.col("doc").alias(key)).agg(F.collect_set("win").alias(gone))
    joined = docs.join(repeated, docs[id_col].cast("long") == repeated[key], "left").drop(key)
    # Named nondeterministic, it runs once even if a later filter asks for its result.
    cut = joined.withColumn(out, arrow_udf(_cut(size), "struct<text:string,n_words:long,n_removed:long>").asNondeterministic()(F.col(text_col), F.col(gone))).drop(gone)
    return with_fields(cut.withColumn(text_col, F.col(out)["text"]), out, {"n_words": "n_words", "n_removed": "n_removed"})
