"""The prefix tree of conversations against one that holds every prefix.
All chat turns here are made up for the tests."""

import hashlib
import random

from quire.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, keys string"


def _expected(conversations):
    members, below = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    for opening in members:
        if opening:
            below.setdefault(opening[:-1], []).append(opening)
    leaves, saved = {}, {}
    for k in sorted(members, key=len, reverse=True):
        leaves[k] = sum(leaves[x] for x in below.get(k, [])) or 1
        saved[k] = sum(saved[x] for x in below.get(k, [])) + (len(members[k]) - 1) * (len(k[-1][1].encode()) if k else 0)
    ends = {k: ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(k)) for k, m in members.items()}
    return sorted(repr((min(m), len(k), min(members[k[:-1]]) if k else None, len(m), len(below.get(k, [])), leaves[k], saved[k], hashlib.sha256(ends[k].encode()).hexdigest())) for k, m in members.items())


def _found(trie):
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    return sorted(repr(tuple(r)) for r in trie.select(*columns).collect())


def test_every_opening_has_its_counts(spark):
    rnd = random.Random(6)
    long = [("user", f"é{i}") for i in range(70)]
    conversations = {}
    for c in range(5000, 5090):
        kind = rnd.randrange(4)
        turns = [("user", rnd.choice("ab")) for _ in range(rnd.randrange(9))] if kind else long[: rnd.randrange(71)] + [("bot", str(rnd.randrange(3)))] * rnd.randrange(3)
        conversations[c] = tuple(turns)
    conversations[3] = conversations[5001]
    rows = [(c, i, r, t, None) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rnd.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert _found(conversation_trie(spark.createDataFrame(rows, SCHEMA), ids)) == _expected(conversations)


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(1, None, "user", "first", None), (1, 0, None, None, None), (2, 5, "user", "first", None), (2, 6, "", "", None), (2, 6, "", "", None), (None, 0, "user", "lost", None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    start = (("user", "first"), ("", ""))
    assert _found(conversation_trie(turns)) == _expected({1: start, 2: (*start, ("", ""))})
    assert conversation_trie(turns.where("false")).count() == 0
