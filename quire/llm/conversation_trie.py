"""Prefix tree of conversations: which openings are shared, and by how many.

Conversations are sequences of turns, known by a key for each prefix.  The
tree is compacted: one node stands for a run of turns on which no conversation
branches or ends.  Each node is found by its handle, the prefix whose length
is the two-fattest number (the one with most trailing zero bits) within the
node's range of depths.  A conversation leaves the tree at its exit node, and
a binary search over handles finds that node in as many equi-joins as the
length has bits.

Conversations are inserted in batches.  Those that leave the tree at the same
turn in the same way wait while one of them, picked by its hash, becomes a new
leaf; then they go on from there.
"""

from __future__ import annotations

import hashlib
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quire.llm.tables import stored
from quire.session import cut_lineage

#: Ids in one piece of text before their common hash is taken: 2 to this power at most.
_ID_BITS = 12
#: Key of the empty prefix; what stands above it has the empty key.
_ROOT = bytes(16)


def _fattest(low: str, high: str) -> str:
    """SQL for the number in (low, high] with most trailing zero bits."""
    shift = f"(length(bin({low} ^ {high})) - 1)"
    return f"shiftleft(shiftright({high}, {shift}), {shift})"


def _prefixes(digests: pa.Array, sizes: pa.Array) -> pa.Array:
    """Key and text bytes of every prefix of each sequence, the empty one first."""
    keys = []
    for one in digests.to_pylist():
        keys.append([_ROOT])
        for turn in one:
            keys[-1].append(hashlib.blake2b(keys[-1][-1] + turn, digest_size=16).digest())
    sums = [list(accumulate(one, initial=0)) for one in sizes.to_pylist()]
    return pa.StructArray.from_arrays([pa.array(keys, pa.list_(pa.binary())), pa.array(sums, pa.list_(pa.int64()))], ["keys", "sizes"])


def _sequences(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """(conv, n, keys, sizes, end): the prefixes of each conversation and the key of the last."""
    role, text = "coalesce(role, '')", "coalesce(text, '')"
    digest = f"unhex(md5(concat(octet_length({role}), ':', {role}, {text})))"
    held = turns.selectExpr("conv", f"struct(turn, {role} as role, {digest} as digest, bigint(octet_length({text})) as bytes) as turn")
    held = held.groupBy("conv").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    every = ids.join(held, "conv", "left").selectExpr("conv", "coalesce(turns.digest, array()) as digests", "coalesce(turns.bytes, array()) as bytes")
    prefixes = arrow_udf(_prefixes, "struct<keys:array<binary>,sizes:array<long>>")
    found = every.select("conv", prefixes("digests", "bytes").alias("p"))
    return found.selectExpr("conv", "size(p.keys) - 1 as n", "p.keys", "p.sizes", "element_at(p.keys, -1) as end")


def _handled(nodes: DataFrame) -> DataFrame:
    """Compacted nodes with what they are found by: the key of their last depth,
    their handle, and the key of the first turn after their parent."""
    return nodes.selectExpr("lower", "upper", "keys", "sizes", "element_at(keys, -1) as node", f"keys[{_fattest('lower', 'upper')} - lower] as handle", "keys[1] as branch")


def _locate(waiting: DataFrame, nodes: DataFrame, rounds: int) -> DataFrame:
    """Moves ``at`` to the depth where each sequence leaves the tree.  ``cut``
    is the node on whose run of turns that is, if it is not at the node's end."""
    handles = nodes.selectExpr("handle", "lower", "upper", "node as last")
    found = waiting.selectExpr("end", "n", "keys", "sizes", "at as low", "n as high")
    for _ in range(rounds):
        # A finished search asks for its own end, a key that no other has, and ignores the answer.
        found = found.selectExpr("*", f"if(low < high, {_fattest('low', 'high')}, n) as f").withColumn("handle", F.expr("keys[f]"))
        found = found.join(handles, "handle", "left").selectExpr(
            "end", "n", "keys", "sizes", "low", "high", "f",
            "case when low = high then 'none' when last is null then 'miss' when upper <= n and keys[upper] = last then 'whole' else 'exit' end as hit", "lower", "upper",
        ).selectExpr(
            "end", "n", "keys", "sizes",
            "case hit when 'whole' then upper when 'exit' then lower else low end as low",
            "case hit when 'miss' then f - 1 when 'exit' then lower else high end as high",
        )
    exits = nodes.selectExpr("branch", "upper", "keys as run", "node")
    found = found.withColumn("branch", F.expr("keys[least(low + 1, n)]")).join(exits, "branch", "left")
    # Keys are equal up to the turn that differs, and the run begins with its parent's key.
    found = found.selectExpr("end", "n", "keys", "sizes", "if(low < n and node is not null, low + size(array_intersect(run, keys)) - 1, low) as at", "upper", "low", "node")
    return found.selectExpr("end", "n", "keys", "sizes", "at", "if(at > low and at < upper, node, null) as cut")


def _split(nodes: DataFrame, waiting: DataFrame) -> DataFrame:
    """Nodes cut at every depth where a sequence leaves or ends within their run."""
    cuts = waiting.where("cut is not null").groupBy(F.col("cut").alias("node")).agg(F.collect_set("at").alias("cuts"))
    ends = nodes.join(cuts, "node", "left").selectExpr("lower as base", "keys", "sizes", "array_sort(concat(array(lower, upper), coalesce(cuts, array()))) as ends")
    part = "slice({0}, ends[i - 1] - base + 1, ends[i] - ends[i - 1] + 1) as {0}"
    return ends.selectExpr(f"inline(transform(sequence(1, size(ends) - 1), i -> struct(ends[i - 1] as lower, ends[i] as upper, {part.format('keys')}, {part.format('sizes')})))")


def compacted_trie(sequences: DataFrame) -> DataFrame:
    """Compacted nodes of distinct ``sequences`` (end, n, keys, sizes).

    A node covers the depths after ``lower`` up to ``upper``; ``keys`` and
    ``sizes`` belong to the depths from ``lower`` on.
    """
    spark = sequences.sparkSession
    root = spark.createDataFrame([(-1, 0, [b"", _ROOT], [0, 0])], "lower int, upper int, keys array<binary>, sizes array<long>")
    nodes, longest = _handled(root), sequences.agg(F.max("n")).first()[0] or 0
    waiting = sequences.where("n > 0").selectExpr("end", "n", "keys", "sizes", "0 as at", "cast(null as binary) as cut")
    while not waiting.isEmpty():
        one = F.min(F.struct("end", "at", "n", "keys", "sizes")).alias("one")
        leaves = waiting.where("at < n").groupBy(F.expr("keys[at + 1]").alias("way")).agg(one).select("one.*")
        leaves = cut_lineage(leaves.selectExpr("at as lower", "n as upper", "slice(keys, at + 1, n - at + 1) as keys", "slice(sizes, at + 1, n - at + 1) as sizes"))
        nodes = cut_lineage(_handled(_split(nodes, waiting).unionAll(leaves)))
        waiting = waiting.where("at < n").join(leaves.selectExpr("element_at(keys, -1) as end"), "end", "left_anti")
        waiting = cut_lineage(_locate(waiting, nodes, longest.bit_length()))
    return nodes


def _over_subtrees(nodes: DataFrame) -> DataFrame:
    """Adds up ``convs``, ``leaves``, ``all_bytes`` and ``node_bytes`` over each node's
    subtree, and takes the smallest ``first``.

    Each round doubles the number of levels that a node has seen, and the
    distance of the ancestor ``jump`` to which it reports.
    """
    sums = ["convs", "leaves", "all_bytes", "node_bytes"]
    while not nodes.where("jump != x''").isEmpty():
        below = nodes.where("jump != x''").groupBy(F.col("jump").alias("node")).agg(F.min("first").alias("_first"), *[F.sum(c).alias(f"_{c}") for c in sums])
        # A node that has reported to the root finds itself, and so the empty jump again.
        further = nodes.selectExpr("node as via", "jump as next")
        nodes = nodes.withColumn("via", F.expr("if(jump = x'', node, jump)")).join(further, "via").join(below, "node", "left")
        nodes = cut_lineage(nodes.selectExpr("node", "next as jump", "least(first, _first) as first", *[f"{c} + coalesce(_{c}, 0) as {c}" for c in sums]))
    return nodes


def _hash_ids(batches):
    """Hash of the comma-joined pieces of each key; pieces arrive in order."""
    key, state = None, None
    for batch in batches:
        done = []
        for end, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if end == key:
                state.update(b",")
            else:
                if state:
                    done.append((key, state.hexdigest()))
                key, state = end, hashlib.sha256()
            state.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([h for _, h in done], pa.string())], ["end", "ends_sha256"])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()], pa.string())], ["end", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct opening (sequence of first turns) of the conversations.

    ``turns`` has ``conv_id`` (integer), ``turn``, ``role`` and ``text``;
    ``conversations`` may name more ids, of conversations without turns.
    Turns are ordered by ``turn`` (null first), then role; two are equal if
    role and text are, null counting as empty.  Rows without an id belong to no
    conversation.  No conversation, no row; otherwise the empty opening is the
    root, which all share.

    Columns: ``node`` and ``parent`` (keys of the opening and of that without
    its last turn), ``depth`` (turns), ``conv_id`` and ``parent_conv_id`` (the
    smallest conversation with either), ``n_convs`` (conversations with this
    opening), ``n_children``, ``n_leaves`` (openings in its subtree that none
    continues), ``saved_bytes`` (text that need not be stored twice if the
    subtree's openings are shared) and ``ends_sha256`` (hash of the ascending,
    comma-joined ids of the conversations that end here).

    A conversation's turn digests, 40 bytes a turn, are held in one row; its texts are not.
    """
    turns = turns.selectExpr("conv_id as conv", "turn", "role", "text").where("conv is not null")
    ids = turns.select("conv") if conversations is None else turns.select("conv").unionAll(conversations.selectExpr("conv_id as conv").where("conv is not null"))
    every = stored(_sequences(turns, ids.distinct()), "conversation-prefixes")
    distinct = every.groupBy("end").agg(F.count("*").alias("convs"), F.min("conv").alias("first"), F.min(F.struct("n", "keys", "sizes")).alias("one"))
    distinct = stored(distinct.select("end", "convs", "first", "one.*"), "distinct-conversations")
    part = F.shiftright("conv", _ID_BITS).alias("part")
    pieces = every.groupBy("end", part).agg(F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))
    hashes = pieces.repartition("end").sortWithinPartitions("end", "part").select("end", "ids").mapInArrow(_hash_ids, "end binary, ends_sha256 string")

    nodes = compacted_trie(distinct)
    children = nodes.groupBy(F.expr("keys[0]").alias("node")).agg(F.count("*").alias("children"))
    ends = distinct.selectExpr("end as node", "convs", "first", "convs * element_at(sizes, -1) as all_bytes")
    nodes = cut_lineage(nodes.join(children, "node", "left").join(ends, "node", "left").join(hashes.withColumnRenamed("end", "node"), "node", "left"))
    own = nodes.selectExpr("node", "keys[0] as jump", "first", "coalesce(convs, 0) as convs", "if(children is null, 1L, 0L) as leaves", "coalesce(all_bytes, 0) as all_bytes", "element_at(sizes, -1) - sizes[0] as node_bytes")
    total = _over_subtrees(own)
    runs = nodes.selectExpr("node", "keys[0] as up", "lower", "keys", "sizes", "coalesce(children, 0) as children", "ends_sha256").join(total.drop("jump"), "node")
    above = total.selectExpr("node as up", "first as up_first")
    # The text of all members below a depth, less one copy of each opening there.
    saved = "all_bytes - convs * sizes[i - 1] - (node_bytes - (sizes[i - 1] - sizes[0]))"
    last, none = "i = size(keys) - 1", hashlib.sha256().hexdigest()
    fields = {
        "node": "keys[i]", "parent": "if(lower + i = 0, null, keys[i - 1])", "depth": "bigint(lower + i)", "conv_id": "first",
        "parent_conv_id": "if(i = 1, up_first, first)", "n_convs": "convs", "n_children": f"if({last}, children, 1L)", "n_leaves": "leaves",
        "saved_bytes": saved, "ends_sha256": f"if({last}, coalesce(ends_sha256, '{none}'), '{none}')",
    }
    found = runs.join(above, "up", "left").where("convs > 0")
    return found.selectExpr(f"inline(transform(sequence(1, size(keys) - 1), i -> struct({', '.join(f'{e} as {c}' for c, e in fields.items())})))")
