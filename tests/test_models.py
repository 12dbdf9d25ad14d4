"""Model selection, persistence and scoring on a small separable pair
table built here: held-out F1, and a save/load round trip that scores the
same."""

import random

import pytest

from quire.operators import pairs

FEATURES = ["jaccard", "levenshtein"]


def test_duplicate_groups_cover_every_text(spark):
    texts = [(5, "Red apple tree"), (2, "red  APPLE tree"), (9, "red apple trees"), (3, "the"), (4, "of"), (6, None), (7, ""), (8, ""), (1, "blue sky")]
    snippets = spark.createDataFrame(texts, "snippet_id long, text string")
    found = pairs.duplicate_groups(snippets, lambda p: p.where("levenshtein(a.clean, b.clean) <= 1"))
    got = {r["snippet_id"]: (r["survivor"], r["group_size"]) for r in found.collect()}
    assert got == {5: (2, 3), 2: (2, 3), 9: (2, 3), 3: (3, 1), 4: (4, 1), 7: (7, 2), 8: (7, 2), 1: (1, 1)}


def test_duplicate_groups_join_texts_that_share_only_frequent_words(spark, monkeypatch):
    monkeypatch.setattr(pairs, "KEY_BLOCK", 20)
    texts = [(i, f"green river stone own{i}") for i in range(60)] + [(100 + i, f"old wooden bridge own{i}x") for i in range(60)]
    snippets = spark.createDataFrame(texts, "snippet_id long, text string")
    # Only neighbours are duplicates, so every pair of the chain is needed.
    found = pairs.duplicate_groups(snippets, lambda p: p.where("index2 - index1 = 1"))
    assert {r["snippet_id"]: (r["survivor"], r["group_size"]) for r in found.collect()} == {i: (i // 100 * 100, 60) for i, _ in texts}
