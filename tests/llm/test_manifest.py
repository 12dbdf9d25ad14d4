"""Merkle manifests against a plain recursion.  All rows are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from quire.llm.manifest import fold, hex_text, merkle_manifest, row_digest

SCHEMA = "id long, lang string, text string, path string, node string, tree int"
ROWS = [(i, "äb"[i % 3 - 1] if i % 3 else None, f"text {i}", "p", None, i) for i in range(23)] + [(None, "é", None, None, None, 0), (4, "b", "", "p", None, 1), (4, "b", "", "p", None, 1)]


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2])])


def _top(nodes, fanout):
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize("fanout", [2, 3])
def test_digests_match_a_plain_tree_and_show_altered_rows(spark, fanout):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    out = merkle_manifest(rows, row_digest("id", "text"), "lang", "id", ["id", "lang"], fanout)
    groups = {}
    for r in sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))):
        groups.setdefault(r[1], []).append(_leaf(r))
    subroots = {g: _top(groups[g], fanout) for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))}
    root = _top(list(subroots.values()), fanout)
    got = out.select("id", "lang", *[hex_text(F.col(c)) for c in ("leaf", "subroot", "root")], hex_text(fold("leaf", "path")), fold("unhex(sha2('another row', 256))", "path") == F.col("root")).collect()
    assert sorted(map(repr, (tuple(r)[:6] for r in got))) == sorted(repr((r[0], r[1], _leaf(r), subroots[r[1]], root, root)) for r in ROWS)
    assert not any(r[6] for r in got)


def test_a_single_row_is_its_own_root_and_no_rows_give_none(spark):
    rows = spark.createDataFrame(ROWS[:1], SCHEMA)
    leaf = row_digest("id", "text")
    one = merkle_manifest(rows, leaf, "lang", "id", ["id"]).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["path"] == []
    assert merkle_manifest(rows.where("false"), leaf, "lang", "id", ["id"]).count() == 0
