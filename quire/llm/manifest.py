"""Merkle manifest of a dataset: one digest vouches for every row.

Each row's digest is a leaf.  Per group, runs of ``fanout`` consecutive nodes
become the digest of their digests until one is left; the groups' last nodes
are joined to one root in the same way.  With the digests of its siblings on
every level, any single row can be checked against the root without reading
the others.

Every level is a table of numbered nodes.  Siblings meet in an equi-join on
their computed number: a binary tree flips the last bit, wider ones shift the
slot within the run.  The node in slot zero then emits the parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.tables import stored
from quire.operators.ordering import global_row_number
from quire.session import cut_lineage


#: Levels whose paths are joined in one job on the way down.
CHAINED_LEVELS = 4
#: Nodes that one task takes.  Upper levels have few; more tasks would only cost time and driver memory.
TASK_NODES = 50_000
_NO_PATH = "cast(array() as array<struct<before:binary,after:binary>>)"


def row_digest(*values: Column | str) -> Column:
    """SHA-256 (binary) of the values: each as its UTF-8 size, a colon and its text, or ``-`` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*sized), 256))


def hex_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _joined(digests: str) -> str:
    """SQL for the digest of digests, which enter as lower-case hexadecimal text."""
    return f"unhex(sha2(lower(hex(concat({digests}))), 256))"


def fold(leaf: str, path: str) -> Column:
    """Root that follows from a leaf and its siblings, from the lowest level up."""
    return F.expr(f"aggregate({path}, {leaf}, (node, level) -> {_joined('level.before, node, level.after')})")


def _together(nodes: DataFrame, rows: int) -> DataFrame:
    """``nodes`` in as few partitions as about so many rows need.  What fits
    into one is joined there by merging, without a shuffle or a broadcast."""
    return nodes.coalesce(1).hint("merge") if rows <= TASK_NODES else nodes


def _kept(nodes: DataFrame, rows: int) -> DataFrame:
    """``nodes``, about so many, written and read back."""
    return stored(nodes.coalesce(rows // TASK_NODES + 1), "manifest-nodes")


def _height(size: int, fanout: int) -> int:
    """Levels above the leaves of a tree."""
    height = 0
    while fanout**height < size:
        height += 1
    return height


def _with_siblings(nodes: DataFrame, rows: int, fanout: int) -> DataFrame:
    """Adds the digests that stand ``before`` and ``after`` each node in its run."""
    found = _together(nodes, rows)
    for shift in range(1, fanout):
        # The number of the node whose sibling, ``shift`` slots further on, this one is.
        sibling = "at ^ 1" if fanout == 2 else f"at - at % {fanout} + pmod(at % {fanout} - {shift}, {fanout})"
        found = found.join(_together(nodes.selectExpr("tree", f"{sibling} as at", f"node as _{shift}"), rows), ["tree", "at"], "left")
    shifted = ", ".join(["node", *[f"_{k}" for k in range(1, fanout)]])
    at_slot = [f"coalesce(array({shifted})[int(pmod({k} - at, {fanout}))], x'')" for k in range(fanout)]
    before, after = (", ".join(f"if({k} {side} at % {fanout}, {x}, x'')" for k, x in enumerate(at_slot)) for side in "<>")
    return found.selectExpr(*nodes.columns, f"concat({before}) as before", f"concat({after}) as after")


def _grow(nodes: DataFrame, total: int, trees: int, largest: int, heights: set[int], fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """Levels of all trees from the leaves up, and each tree's last node with its height.

    The ``total`` nodes are numbered ``at`` from 0 in each ``tree`` of ``size``
    nodes, at most ``largest``; ``heights`` are those that the ``trees`` have.
    """
    levels, tops = [], []
    while True:
        if len(levels) in heights:
            tops.append(nodes.where("size = 1").selectExpr("tree", "node", f"{len(levels)} as height"))
        if largest <= 1:
            return levels, _kept(reduce(DataFrame.unionAll, tops), trees)
        # Each tree's last run may be short, hence up to one node more for each.
        rows = total // fanout ** len(levels) + trees
        levels.append(_kept(_with_siblings(nodes.where("size > 1"), rows, fanout), rows))
        nodes = levels[-1].where(f"at % {fanout} = 0").selectExpr("tree", f"at div {fanout} as at", f"(size + {fanout - 1}) div {fanout} as size", f"{_joined('before, node, after')} as node")
        largest = -(-largest // fanout)


def _trace(leaves: DataFrame, total: int, trees: int, levels: list[DataFrame], tops: DataFrame, heights: set[int], fanout: int) -> DataFrame:
    """Leaves with ``path``, their siblings from the lowest level up, and ``ends``.

    ``tops`` has both for each tree's last node; they are handed down level by level.
    """
    def with_tops(paths: DataFrame | None, height: int, up: int = 0) -> DataFrame:
        at_top = tops.where(f"height = {height}").selectExpr("tree", f"{up}L as up", "path", "ends")
        return at_top if paths is None else paths.unionAll(at_top) if height in heights else paths

    above = with_tops(None, len(levels), 0 if levels else -1)
    for height in range(len(levels) - 1, 0, -1):
        rows = total // fanout**height + trees
        below = levels[height].selectExpr("tree", "at", f"at div {fanout} as up", "before", "after")
        found = _together(below, rows).join(_together(above, rows), ["tree", "up"])
        above = with_tops(found.selectExpr("tree", "at as up", "concat(array(struct(before, after)), path) as path", "ends"), height)
        if height % CHAINED_LEVELS == 0:
            above = _kept(above, rows)
    # A leaf that is a tree of its own is found below number -1, which no run has.
    every = leaves.where("size = 1").selectExpr("row", "tree", "node", "-1L as up", f"{_NO_PATH} as own")
    if levels:
        every = every.unionAll(levels[0].selectExpr("row", "tree", "node", f"at div {fanout} as up", "array(struct(before, after)) as own"))
        above = with_tops(above, 0, -1)
    return every.join(above, ["tree", "up"]).selectExpr("row", "node", "concat(own, path) as path", "ends")


def merkle_manifest(rows: DataFrame, leaf: Column, group: str, order: str, keep: list[str], fanout: int = 2) -> DataFrame:
    """Every row's ``leaf`` digest with the way to the common root.

    Leaves ascend by ``order`` (null first) within each ``group``, groups by
    their value (null is the first group).  Returns, for each row, the columns
    named in ``keep``, then ``leaf``, ``subroot`` (its group's), ``root`` and
    ``path``: for each level the digests ``before`` and ``after`` the node in
    its run, for :func:`fold`.  All digests are binary.

    Rows with equal order are sorted by their leaf; equal rows are leaves of
    their own.  An empty table gives an empty manifest.  A row of the result
    grows with the logarithm of the table.
    """
    leaves = rows.select(F.struct(*keep).alias("row"), F.col(group).alias("_group"), F.col(order).alias("_order"), leaf.alias("node"))
    # Stored first: the sort below reads its input twice, and texts are hashed once.
    numbered = global_row_number(stored(leaves, "manifest-leaves"), [F.col("_group"), F.col("_order"), F.col("node")], "n")
    groups = cut_lineage(numbered.groupBy(F.col("_group").alias("_same")).agg(F.min("n").alias("tree"), F.count("*").alias("size")))
    leaves = numbered.join(groups, F.col("_group").eqNullSafe(F.col("_same"))).selectExpr("row", "tree", "n - tree as at", "size", "node")
    n_groups, total, largest = groups.agg(F.count("*"), F.sum("size"), F.max("size")).first()
    if not n_groups:
        return leaves.select(*[F.col("row")[c].alias(c) for c in keep], F.col("node").alias("leaf"), F.col("node").alias("subroot"), F.col("node").alias("root"), F.expr(_NO_PATH).alias("path"))
    # A tree of n leaves is as high as the number of powers below n.
    powers = ", ".join(f"{fanout**h}L" for h in range(_height(largest, fanout) + 1))
    heights = {h for h, in groups.selectExpr(f"size(filter(array({powers}), p -> p < size))").distinct().collect()}
    levels, tops = _grow(leaves, total, n_groups, largest, heights, fanout)

    ranked = global_row_number(tops, [F.col("tree")], "n")
    subroots = ranked.selectExpr("struct(tree, height) as row", "0L as tree", "n - 1 as at", f"{n_groups}L as size", "node")
    only = {_height(n_groups, fanout)}
    upper, top = _grow(subroots, n_groups, 1, n_groups, only, fanout)
    top = top.selectExpr("tree", "height", f"{_NO_PATH} as path", "node as ends")
    proven = _trace(subroots, n_groups, 1, upper, top, only, fanout)
    tops = _kept(proven.selectExpr("row.tree", "row.height", "path", "struct(node as subroot, ends as root) as ends"), n_groups)
    found = _trace(leaves, total, n_groups, levels, tops, heights, fanout)
    return found.select(*[F.col("row")[c].alias(c) for c in keep], F.col("node").alias("leaf"), "ends.subroot", "ends.root", "path")
