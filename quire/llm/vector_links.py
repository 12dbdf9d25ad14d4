"""All pairs of vectors with a cosine of at least a threshold, exactly.

On the unit sphere a cosine is a distance, so covering-radius bounds apply.
The top of the cover tree is a bounded set of cells; each cell's vectors form
subtrees of nested levels, whose radii halve from one to the next.  Two
subtrees are walked down together: a pair of nodes goes no further if their
centres are farther apart than both radii and the link distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quire.llm.linear import about
from quire.llm.tables import stored
from quire.operators.graph import connected_components

MIN_COSINE = 0.9
#: Vectors in a subtree, on average at most, and the most cells at the top.
SUBTREE, MAX_CELLS = 4096, 1024
#: Allowance for rounding in single precision; what it lets through is settled in double.
SLACK = 1e-3


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


class _Subtree:
    """Levels of (centre, radius, parent) over ``vectors``; the last level has one node for each vector."""

    def __init__(self, vectors: np.ndarray, finest: float):
        self.exact = _unit(vectors)
        self.unit = self.exact.astype(np.float32)
        apart, level = _distance(self.unit, self.unit), [np.arange(len(vectors))]
        self.levels = [(np.array([0]), apart[:1].max(1), np.array([0]))]
        reach = 1.0
        while reach > finest and len(level) < len(vectors):
            nodes, parent = [], []
            for p, members in enumerate(level):
                while len(members):
                    near = apart[members[0], members] <= reach
                    nodes.append(members[near])
                    parent.append(p)
                    members = members[~near]
            level, reach = nodes, reach / 2
            self.levels.append((np.array([x[0] for x in level]), np.array([apart[x[0], x].max() for x in level]), np.array(parent)))
        each = np.concatenate(level)
        self.levels.append((each, np.zeros(len(each)), np.repeat(np.arange(len(level)), [len(x) for x in level])))

    def level(self, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Below the last level, every node is its own only child."""
        if depth < len(self.levels):
            return self.levels[depth]
        centre = self.levels[-1][0]
        return centre, np.zeros(len(centre)), np.arange(len(centre))


def _linked(a: _Subtree, b: _Subtree, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of linked vectors of two subtrees."""
    link = np.sqrt(2 - 2 * cosine) + SLACK
    open_, rows, columns = np.ones((1, 1), bool), np.array([0]), np.array([0])
    for depth in range(max(len(a.levels), len(b.levels))):
        (ca, ra, pa_), (cb, rb, pb) = a.level(depth), b.level(depth)
        if depth:
            # Children of nodes that are still in an open pair.
            at_a, at_b = np.full(pa_.max() + 1, -1), np.full(pb.max() + 1, -1)
            at_a[rows], at_b[columns] = np.arange(len(rows)), np.arange(len(columns))
            new_rows, new_columns = np.flatnonzero(at_a[pa_] >= 0), np.flatnonzero(at_b[pb] >= 0)
            open_ = open_[np.ix_(at_a[pa_[new_rows]], at_b[pb[new_columns]])]
            rows, columns = new_rows, new_columns
        near = _distance(a.unit[ca[rows]], b.unit[cb[columns]]) <= ra[rows][:, None] + rb[columns] + link
        open_ = open_ & near
        keep_a, keep_b = open_.any(1), open_.any(0)
        rows, columns, open_ = rows[keep_a], columns[keep_b], open_[np.ix_(keep_a, keep_b)]
        if not len(rows):
            break
    x, y = np.nonzero(open_)
    x, y = a.level(depth)[0][rows[x]], b.level(depth)[0][columns[y]]
    sure = np.concatenate([np.zeros(0, bool), *(np.einsum("ij,ij->i", a.exact[x[i : i + 65536]], b.exact[y[i : i + 65536]]) >= cosine for i in range(0, len(x), 65536))])
    return x[sure], y[sure]


def _roots(n: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Smallest number that each of n nodes reaches over links x-y."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(cosine: float):
    finest = np.sqrt(2 - 2 * cosine) / 8

    def run(a_ids, a_weights, a_vectors, b_ids, b_weights, b_vectors):
        out, built = [], {}

        def subtree(ids, vectors):
            key = (ids[0].as_py(), len(ids))
            if key not in built:
                while len(built) > 1:
                    built.pop(next(iter(built)))
                built[key] = _Subtree(np.frombuffer(vectors.as_py(), "<f8").reshape(len(ids), -1), finest)
            return built[key]

        for ai, aw, av, bi, bw, bv in zip(a_ids, a_weights, a_vectors, b_ids, b_weights, b_vectors):
            same = ai == bi
            x, y = _linked(subtree(ai, av), subtree(bi, bv), cosine)
            aw, bw, ids = aw.values.to_numpy(), bw.values.to_numpy(), ai.values.to_numpy()
            if same:
                x, y = x[x != y], y[x != y]
                n, root = np.bincount(x, bw[y], len(ids)), _roots(len(ids), x, y)
            else:
                n = np.concatenate([np.bincount(x, bw[y], len(aw)), np.bincount(y, aw[x], len(bw))])
                ids, root = np.concatenate([ids, bi.values.to_numpy()]), _roots(len(n), x, y + len(aw))
            out.append([{"id": i, "n": int(c), "root": r} for i, c, r in zip(ids[n > 0].tolist(), n[n > 0], ids[root[n > 0]].tolist())])
        return pa.array(out, pa.list_(pa.struct({"id": pa.int64(), "n": pa.int64(), "root": pa.int64()})))

    return run


def vector_links(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = MIN_COSINE, subtree: int = SUBTREE) -> DataFrame:
    """(id, n_links, component) of every row: how many others have a cosine of
    at least ``cosine`` with it, and the smallest id reachable over such links.

    Equal vectors are compared once.  Vectors that are null, zero, or hold null
    or non-finite values link with nothing; so do vectors of different sizes.
    """
    spark = vectors.sparkSession
    x = F.col("x")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("x"))
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = rows.withColumn("x", F.when(whole, x)).withColumn("same", F.when(x.isNotNull(), F.xxhash64("x", F.size("x"))))
    classes = stored(rows.where("x is not null").groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("weight"), F.first("x").alias("x")), "vector-classes")
    sizes = [r[0] for r in classes.select(F.size("x")).distinct().collect()]
    total = classes.count()
    cells = {n: about(classes.where(F.size("x") == n), min(MAX_CELLS, total // subtree + 1), F.col("same")).limit(MAX_CELLS).collect() for n in sizes}
    centres = {n: _unit(np.array([r["x"] for r in c] or [np.eye(1, n)[0]])) for n, c in cells.items()}
    held = spark.sparkContext.broadcast(centres)

    def nearest(xs: pa.Array) -> pa.Array:
        size, cell, far = xs.value_lengths().to_numpy(), np.zeros(len(xs), np.int32), np.zeros(len(xs))
        for n in np.unique(size):
            at = np.flatnonzero(size == n)
            d = _distance(_unit(xs.take(pa.array(at)).flatten().to_numpy().reshape(-1, n)), held.value[n])
            cell[at], far[at] = d.argmin(1), d.min(1)
        return pa.StructArray.from_arrays([pa.array(size, pa.int32()), pa.array(cell), pa.array(far)], ["size", "cell", "far"])

    placed = stored(classes.withColumn("at", arrow_udf(nearest, "struct<size:int,cell:int,far:double>")("x")).select("same", "weight", "x", "at.*"), "vector-cells")
    extent = placed.groupBy("size", "cell").agg(F.max("far").alias("radius"), F.ceil(F.count("*") / subtree).alias("parts"))
    # At most MAX_CELLS rows for each vector size.
    found = {n: [r for r in extent.collect() if r["size"] == n] for n in sizes}
    link = np.sqrt(2 - 2 * cosine) + SLACK
    near = []
    for n, cs in found.items():
        at, radius = centres[n][[r["cell"] for r in cs]], np.array([r["radius"] for r in cs])
        close = np.triu(_distance(at, at) <= radius[:, None] + radius + link)
        near += [(n, cs[i]["cell"], cs[j]["cell"]) for i, j in zip(*np.nonzero(close | np.eye(len(cs), dtype=bool)))]
    pairs = spark.createDataFrame(near, "size int, a int, b int")

    def gather(table: pa.Table) -> pa.Table:
        x = np.stack(table["x"].to_numpy())
        one = {c: table[c][:1] for c in ("size", "cell", "part")}
        return pa.table({**one, "ids": pa.array([table["same"].to_pylist()], pa.list_(pa.int64())), "weights": pa.array([table["weight"].to_pylist()], pa.list_(pa.int64())), "vectors": pa.array([x.astype("<f8").tobytes()], pa.binary())})

    trees = stored(
        placed.join(extent, ["size", "cell"]).withColumn("part", F.pmod("same", "parts").cast("int"))
        .select("size", "cell", "part", "same", "weight", "x").groupBy("size", "cell", "part")
        .applyInArrow(gather, "size int, cell int, part int, ids array<long>, weights array<long>, vectors binary"),
        "vector-trees",
    )
    side = lambda s: trees.select("size", *[F.col(c).alias(f"{s}{n}") for c, n in (("cell", ""), ("part", "_part"), ("ids", "_ids"), ("weights", "_weights"), ("vectors", "_vectors"))])
    compare = arrow_udf(_compare(cosine), "array<struct<id:long,n:long,root:long>>")
    links = stored(
        pairs.join(side("a"), ["size", "a"]).join(side("b"), ["size", "b"]).where("a != b or a_part <= b_part")
        .select(F.explode(compare("a_ids", "a_weights", "a_vectors", "b_ids", "b_weights", "b_vectors")).alias("link")).select("link.*"),
        "vector-links",
    )
    joined = connected_components(links.select(F.col("id").alias("src"), F.col("root").alias("dst"))).withColumnRenamed("vertex", "same")
    first = joined.join(classes, "same").groupBy("component").agg(F.min("first").alias("lowest"))
    known = (
        classes.select("same", "first", "weight").join(links.groupBy(F.col("id").alias("same")).agg(F.sum("n").alias("n")), "same", "left")
        .join(joined, "same", "left").join(first, "component", "left")
        .select("same", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("lowest", "first").alias("component"))
    )
    return rows.select("id", "same").join(known, "same", "left").select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))
