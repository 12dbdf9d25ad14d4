"""Removes lines that many documents repeat.

A line's key is its text without white space at both ends, A-Z lower-cased.
Of a key of enough characters that several documents hold, only the document
with the smallest id keeps its lines.

The distinct keys go into a minimal perfect hash, cut into shards of bounded
size: each key owns one slot of the shard's fingerprint, count and owner
arrays, a few bytes a key.  Documents then probe these arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quire.llm.tables import free_name, stored, with_fields
from quire.llm.words import WHITE, _LOWER, mix, span_hashes, text_slices

#: Keys in one shard of the index, on average.
SHARD_KEYS = 200_000
#: A key of more than one in so many lines is common.  There are fewer common keys than this.
COMMON_SHARE = 10_000

_INDEX = "shard int, sizes array<int>, bits binary, marks binary, counts binary, owners binary"


def split_lines(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Byte ranges of all lines, number of lines of each document, key hashes
    and key lengths in characters."""
    breaks = np.flatnonzero(data == 0x0A)
    start, end = np.sort(np.concatenate([at[:-1], breaks + 1])), np.sort(np.concatenate([breaks, at[1:]]))
    n = np.diff(np.searchsorted(breaks, at)) + 1
    solid = np.flatnonzero(~WHITE[data])
    lo, hi = np.searchsorted(solid, start), np.searchsorted(solid, end)
    some = hi > lo
    a, b = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
    a[some], b[some] = solid[lo[some]], solid[hi[some] - 1] + 1
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return start, end, n, span_hashes(_LOWER[data], a, b).view(np.int64), chars[b] - chars[a]


def _keys(min_chars: int):
    def run(batches):
        for batch in batches:
            ids = batch.column(0)
            for lo, hi, data, at in text_slices(batch.column(1)):
                _, _, n, key, chars = split_lines(data, at)
                doc = np.repeat(np.arange(lo, hi), n)[chars >= min_chars]
                key = key[chars >= min_chars]
                order = np.lexsort((key, doc))
                doc, key = doc[order], key[order]
                new = np.ones(len(key), bool)
                new[1:] = (doc[1:] != doc[:-1]) | (key[1:] != key[:-1])
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(doc[new])), pa.array(key[new])], ["doc", "line"])

    return run


def build_index(keys: np.ndarray, counts: np.ndarray, owners: np.ndarray) -> dict:
    """Minimal perfect hash of distinct 64-bit ``keys`` with its arrays.

    On each level a key takes the bit it hashes to if no other key wants it;
    the others go on to the next level.  The rank of a key's bit among all set
    bits is its slot.
    """
    left, levels = keys.view(np.uint64), []
    while len(left):
        want = _places(left, len(levels), size := 2 * len(left) + 1)
        levels.append(np.bincount(want, minlength=size) == 1)
        left = left[~levels[-1][want]]
    index = {"sizes": [len(x) for x in levels], "bits": np.packbits(np.concatenate([*levels, np.zeros(0, bool)])).tobytes()}
    slot = _slots(index, keys)
    out = [np.zeros(len(keys), t) for t in (np.uint32, np.uint32, np.int64)]
    for array, values in zip(out, (_marks(keys), np.minimum(counts, 2**32 - 1), owners)):
        array[slot] = values
    return index | dict(zip(("marks", "counts", "owners"), (x.tobytes() for x in out)))


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) % np.uint64(size)).astype(np.int64)


def _marks(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.view(np.uint64) ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype(np.uint32)


def _slots(index: dict, keys: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(index["bits"], np.uint8), count=sum(index["sizes"])).view(bool)
    rank, slot = np.cumsum(bits) - 1, np.full(len(keys), -1)
    open_, base = np.arange(len(keys)), 0
    for level, size in enumerate(index["sizes"]):
        at = base + _places(keys[open_].view(np.uint64), level, size)
        hit = bits[at]
        slot[open_[hit]] = rank[at[hit]]
        open_, base = open_[~hit], base + size
    return slot


def probe(index: dict, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count and owner of each key; count 0 where the index has no such key."""
    slot = _slots(index, keys)
    known = slot >= 0
    known[known] = np.frombuffer(index["marks"], np.uint32)[slot[known]] == _marks(keys[known])
    counts, owners = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    counts[known] = np.frombuffer(index["counts"], np.uint32)[slot[known]]
    owners[known] = np.frombuffer(index["owners"], np.int64)[slot[known]]
    return counts, owners


def _build_shard(table: pa.Table) -> pa.Table:
    line, n, owner = (table[c].to_numpy() for c in ("line", "n", "owner"))
    index = build_index(line, n, owner)
    return pa.table({"shard": pa.array([table["shard"][0].as_py()], pa.int32()), "sizes": pa.array([index["sizes"]], pa.list_(pa.int32())), **{c: pa.array([index[c]], pa.binary()) for c in ("bits", "marks", "counts", "owners")}})


def _probe_shard(lines: pa.Table, shards: pa.Table) -> pa.Table:
    if not len(lines) or not len(shards):
        return pa.table({"doc": pa.array([], pa.int64()), "line": pa.array([], pa.int64())})
    doc, line = lines["doc"].to_numpy(), lines["line"].to_numpy()
    counts, owners = probe(shards.to_pylist()[0], line)
    gone = (counts > 1) & (owners < doc)
    return pa.table({"doc": doc[gone], "line": line[gone]})


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10) -> DataFrame:
    """(doc, line): key hashes of the lines that each document has to give up."""
    spark = docs.sparkSession
    with_id = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("doc is not null")
    lines = stored(with_id.mapInArrow(_keys(min_chars), "doc long, line long"), "lines")
    keys = stored(
        lines.groupBy("line").agg(F.min("doc").alias("owner"), F.max("doc").alias("last"), F.count("*").alias("n"))
        .select("line", "owner", F.when(F.col("owner") == F.col("last"), 1).otherwise(F.col("n")).alias("n")),
        "line-keys",
    )
    n_keys, n_lines = keys.agg(F.count("*"), F.sum("n")).first()
    common = F.col("n") > (n_lines or 0) / COMMON_SHARE
    shards = max(n_keys // SHARD_KEYS + 1, min(spark.sparkContext.defaultParallelism, n_keys // 1000 + 1))

    def indexed(df: DataFrame, shard) -> DataFrame:
        return df.withColumn("shard", shard.cast("int")).groupBy("shard").applyInArrow(_build_shard, _INDEX)

    # Common keys would crowd their shard with probes; being few, they form a shard that goes to every task.
    top = indexed(keys.where(common), F.lit(0)).toArrow().to_pylist()
    held = spark.sparkContext.broadcast(top[0] if top else build_index(*[np.zeros(0, np.int64)] * 3))

    @arrow_udf("long")
    def common_owner(line: pa.Array) -> pa.Array:
        counts, owners = probe(held.value, line.to_numpy(zero_copy_only=False))
        return pa.array(owners, mask=counts == 0)

    lines = lines.withColumn("owner", common_owner("line"))
    shard = F.pmod("line", F.lit(shards)).cast("int")
    rare = (
        lines.where("owner is null").withColumn("shard", shard).groupBy("shard")
        .cogroup(indexed(keys.where(~common), shard).groupBy("shard"))
        .applyInArrow(_probe_shard, "doc long, line long")
    )
    return rare.unionByName(lines.where("owner < doc").select("doc", "line"))


def _without(texts: pa.Array, gone: pa.Array) -> pa.Array:
    out, n_lines, n_dropped = [], [], []
    for lo, hi, data, at in text_slices(texts):
        start, end, n, key, _ = split_lines(data, at)
        first = np.concatenate([[0], np.cumsum(n)])
        raw = data.tobytes()
        for i in range(hi - lo):
            a, b = first[i], first[i + 1]
            n_lines.append(b - a)
            if not gone[lo + i].is_valid:
                n_dropped.append(0)
                out.append(texts[lo + i].as_py())
                continue
            keep = ~np.isin(key[a:b], gone[lo + i].values.to_numpy())
            n_dropped.append(b - a - keep.sum())
            out.append(b"\n".join(raw[s:e] for s, e in zip(start[a:b][keep], end[a:b][keep])).decode())
    return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], ["text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10) -> DataFrame:
    """``docs`` with repeated lines removed, and ``n_lines`` (before) and ``n_dropped``.

    Null text stays null and counts as one empty line.  Rows that share an id
    are one document: none takes lines from another.  Rows without an id stay
    as they are.  Other columns pass through; only columns named ``n_lines``
    or ``n_dropped`` are replaced.
    """
    lines, out, key = free_name(docs, "_lines"), free_name(docs, "_out"), free_name(docs, "_doc")
    gone = repeated_lines(docs, id_col, text_col, min_chars).groupBy(F.col("doc").alias(key)).agg(F.collect_set("line").alias(lines))
    joined = docs.join(gone, docs[id_col].cast("long") == gone[key], "left").drop(key)
    # Named nondeterministic, it runs once even if a later filter asks for its result.
    without = arrow_udf(_without, "struct<text:string,n_lines:long,n_dropped:long>").asNondeterministic()
    cut = joined.withColumn(out, without(F.col(text_col), F.col(lines))).drop(lines)
    return with_fields(cut.withColumn(text_col, F.col(out)["text"]), out, {"n_lines": "n_lines", "n_dropped": "n_dropped"})
