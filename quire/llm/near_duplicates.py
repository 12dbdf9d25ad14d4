"""Groups documents whose word shingles overlap: an exact similarity join.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  Equal sets are one class from the start.  A class takes part only
if enough of its signature, the smallest shingle hashes, occurs in other
classes.  Those left are cut into groups of similar classes, a row each: the
token-group matrix.  A class can only link into a group whose token union
holds nearly all of its shingles; groups where no class passes that bound are
never opened.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quire.llm.tables import stored
from quire.llm.words import WHITE, mix, split_words, text_slices, window_hashes
from quire.operators.graph import connected_components

SHINGLE_WORDS = 5
#: Links need a similarity of at least this many hundredths.
MIN_PERCENT = 80
#: Smallest shingle hashes in a signature.  Of these, a pair at the threshold
#: shares four fifths on average, and fewer than SHARED of them once in 10^14 pairs.
SIGNATURE, SHARED = 48, 14
#: Shingles in one group of classes, on average at most.
GROUP_TOKENS = 50_000
#: Classes compared at once on either side.
TILE = 1024


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS):
    """(row, sorted distinct shingle hashes) of every text; shorter texts are one shingle."""
    for lo, hi, data, at in text_slices(texts):
        words = split_words(data, at, ~WHITE, lower=True)
        h, first = words.hashes(), words.first.tolist()
        shingles = window_hashes(h, size)
        for i, (a, b) in enumerate(zip(first[:-1], first[1:]), lo):
            if b - a >= size:
                yield i, np.unique(shingles[a : b - size + 1])
            else:
                yield i, window_hashes(h[a:b], b - a)[:1] if b > a else h[:0]


def _set_key(tokens: np.ndarray) -> int:
    return int(mix(tokens).sum(dtype=np.uint64).view(np.int64)) ^ len(tokens)


def _signatures(batches):
    for batch in batches:
        rows, n, keys, signatures = [], [], [], []
        for i, tokens in shingle_sets(batch.column(1)):
            rows.append(i)
            n.append(len(tokens))
            keys.append(_set_key(tokens))
            signatures.append(tokens[:SIGNATURE].view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int32())), pa.array(n, pa.int64()), pa.array(keys, pa.int64()), pa.array(signatures, pa.list_(pa.int64()))], ["doc", "n", "key", "signature"])


def _tokens(batches):
    for batch in batches:
        rows, sets = [], []
        expected = batch.column(2).to_pylist()
        for i, tokens in shingle_sets(batch.column(1)):
            if _set_key(tokens) == expected[i]:
                rows.append(i)
                sets.append(tokens.tobytes())
        rows = pa.array(rows, pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(2).take(rows), pa.array(sets, pa.binary())], ["grp", "key", "tokens"])


class _Group:
    """A row of the matrix: member sets, one after the other, and their union."""

    def __init__(self, keys, tokens):
        self.keys = keys.values.to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in tokens.as_py()]
        self.size = np.array([len(x) for x in sets])
        self.tokens = np.concatenate(sets)
        self.first = np.cumsum(self.size) - self.size
        self.union, n = np.unique(self.tokens, return_counts=True)
        self.repeated = self.union[n > 1]

    def shared(self, other: _Group) -> np.ndarray:
        """Shingles of the union that members of the other group hold, or other members of this one."""
        return self.repeated if other is self else np.intersect1d(self.union, other.union, assume_unique=True)

    def overlap_bound(self, shared: np.ndarray) -> np.ndarray:
        """No member has more shingles in common with one of the other group."""
        return np.add.reduceat(np.isin(self.tokens, shared).astype(np.int64), self.first)


def _overlaps(a: _Group, b: _Group, i: np.ndarray, j: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Common shingles of members i of a with members j of b."""
    out = np.zeros((len(i), len(j)), np.float32)

    def rows(g: _Group, members: np.ndarray, part: np.ndarray) -> np.ndarray:
        m = np.zeros((len(members), len(part)), np.float32)
        for row, k in enumerate(members):
            own = g.tokens[g.first[k] : g.first[k] + g.size[k]]
            at = np.minimum(np.searchsorted(part, own), len(part) - 1)
            m[row, at[part[at] == own]] = 1
        return m

    for lo in range(0, len(shared), 8192):
        part = shared[lo : lo + 8192]
        out += rows(a, i, part) @ rows(b, j, part).T
    return out


def _links(percent: int):
    """Links between the classes of two groups; of those, enough to join all that are linked."""

    def run(a_keys: pa.Array, a_tokens: pa.Array, b_keys: pa.Array, b_tokens: pa.Array) -> pa.Array:
        out = []
        for row in zip(a_keys, a_tokens, b_keys, b_tokens):
            a = _Group(*row[:2])
            b = a if row[0] == row[2] else _Group(*row[2:])
            shared = a.shared(b)
            i = np.flatnonzero(100 * a.overlap_bound(shared) >= percent * a.size)
            j = np.flatnonzero(100 * b.overlap_bound(shared) >= percent * b.size) if len(i) else i
            found = []
            tiles = [[x[k : k + TILE] for k in range(0, len(x), TILE)] for x in (i, j)]
            for p, q in product(*tiles):
                if a is b and p[0] > q[0]:
                    continue
                both = _overlaps(a, b, p, q, shared)
                x, y = np.nonzero(100 * both >= percent * (a.size[p][:, None] + b.size[q] - both))
                x, y = a.keys[p[x]], b.keys[q[y]]
                found += _forest(x[x != y], y[x != y])
            out.append([{"src": s, "dst": d} for s, d in found])
        return pa.array(out, pa.list_(pa.struct({"src": pa.int64(), "dst": pa.int64()})))

    return run


def _forest(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int]]:
    root: dict[int, int] = {}

    def top(v: int) -> int:
        while root.setdefault(v, v) != v:
            root[v] = v = root[root[v]]
        return v

    out = []
    for s, d in zip(x.tolist(), y.tolist()):
        if (p := top(s)) != (q := top(d)):
            root[p] = q
            out.append((s, d))
    return out


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = MIN_PERCENT) -> DataFrame:
    """(doc, n_shingles, component): the smallest id reachable over links.

    Words are parted by ASCII white space, A-Z lower-cased.  Texts without
    words link with nothing, not even each other.  Rows that share an id are
    compared like others.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    sets = stored(texts.mapInArrow(_signatures, "doc long, n long, key long, signature array<long>"), "shingle-sets")
    classes = stored(
        sets.where("n > 0").groupBy("key").agg(F.min("doc").alias("doc"), F.first("n").alias("n"), F.first("signature").alias("signature")),
        "shingle-classes",
    )
    tokens = classes.select("key", F.explode("signature").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    need = F.greatest(F.lit(1), F.floor(F.least("n", F.lit(SIGNATURE)) * SHARED / SIGNATURE)).cast("int")
    # Of its shared tokens, rarest first, a class may leave out the last ``need - 1`` and still meet every partner.
    rare = (
        tokens.join(shared, "token").groupBy("key").agg(F.array_sort(F.collect_list(F.struct("df", "token"))).alias("rare"))
        .join(classes.select("key", "doc", "n"), "key").where(F.size("rare") >= need)
        .select("key", "doc", "n", F.slice("rare.token", F.lit(1), F.size("rare") - need + 1).alias("tokens"))
        .withColumn("near", F.element_at("tokens", -1))
    )
    rare = stored(rare, "shingle-candidates")
    # Near copies mostly agree in the most frequent token left, which so gathers them in few groups.
    parts = rare.groupBy("near").agg(F.ceil(F.sum("n") / GROUP_TOKENS).alias("parts"))
    grouped = rare.join(parts, "near").withColumn("grp", F.xxhash64("near", F.pmod(F.xxhash64("key"), F.col("parts"))))
    grouped = stored(grouped.select("key", "doc", "grp", "tokens"), "shingle-groups")
    matrix = stored(
        texts.join(grouped.select("doc", "key", "grp"), "doc").select("grp", "text", "key")
        .mapInArrow(_tokens, "grp long, key long, tokens binary").dropDuplicates(["key"])
        .groupBy("grp").agg(F.collect_list(F.struct("key", "tokens")).alias("members"))
        .select("grp", "members.key", "members.tokens"),
        "token-groups",
    )
    meets = grouped.select("grp", F.explode("tokens").alias("token")).distinct()
    pairs = (
        meets.withColumnRenamed("grp", "a").join(meets.withColumnRenamed("grp", "b"), "token").where("a < b").select("a", "b").distinct()
        .unionByName(matrix.where(F.size("key") > 1).select(F.col("grp").alias("a"), F.col("grp").alias("b")))
    )
    side = lambda s: matrix.select(F.col("grp").alias(s), F.col("key").alias(f"{s}_key"), F.col("tokens").alias(f"{s}_tokens"))
    compare = arrow_udf(_links(percent), "array<struct<src:long,dst:long>>")
    links = (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .select(F.explode(compare("a_key", "a_tokens", "b_key", "b_tokens")).alias("link")).select("link.src", "link.dst")
    )
    found = connected_components(links).withColumnRenamed("vertex", "key")
    joined = found.join(classes, "key").groupBy("component").agg(F.min("doc").alias("first"))
    labels = classes.join(found, "key", "left").join(joined, "component", "left").select("key", F.coalesce("first", "doc").alias("component"))
    return sets.join(labels, "key", "left").select("doc", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc")).alias("component"))
