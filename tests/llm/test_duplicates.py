"""Line, passage and near-duplicate removal and vector links against brute force.
All texts and vectors here are made up for the tests."""

import itertools
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import keep_one_of_near_duplicates
from quire.llm.lines import build_index, drop_repeated_lines, probe
from quire.llm.near_duplicates import _links, near_duplicate_components
from quire.llm.passages import remove_repeated_passages
from quire.llm.vector_links import vector_links

SCHEMA = "doc_id long, text string, n_lines string, _lines int"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "own", i) for i, t in texts], SCHEMA)


def _components(ids, links):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_index_finds_every_key_and_no_other():
    keys = np.unique(np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 5000))
    index = build_index(keys[::2], np.arange(len(keys[::2])) + 1, keys[::2] // 3)
    counts, owners = probe(index, keys)
    assert (counts[::2] == np.arange(len(keys[::2])) + 1).all() and (owners[::2] == keys[::2] // 3).all()
    assert not counts[1::2].any()


def test_repeated_lines_stay_in_the_first_document_only(spark):
    line = "A shared line of text"
    texts = [(3, f"{line}\nshort\nthree"), (1, f"one\n  {line.upper()} \t\n{line}"), (2, f"short\r\n{line}\n"), (4, None), (5, ""), (2, f"{line}\nagain"), (None, line)]
    out = drop_repeated_lines(_docs(spark, texts))
    assert out.columns == ["doc_id", "text", "_lines", "n_lines", "n_dropped"]
    got = {(r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in out.collect()}
    assert got == {(3, "short\nthree", 3, 1), (1, texts[1][1], 3, 0), (2, "short\r\n", 3, 1), (4, None, 1, 0), (5, "", 1, 0), (2, "again", 2, 1), (None, line, 1, 0)}


def test_repeated_passages_go_from_later_documents(spark):
    rnd = random.Random(2)
    words = [f"w{i}é" for i in range(400)]
    shared = rnd.sample(words, 30)
    texts = []
    for i in range(25):
        own = rnd.choices(words, k=rnd.randrange(60))
        at = rnd.randrange(len(own) + 1)
        texts.append((i, " \n".join([*own[:at], *shared[rnd.randrange(8) :], *own[at:]])))
    texts += [(40, None), (41, ""), (42, texts[3][1]), (43, "w1é " * 30)]
    size, first = 12, {}
    for i, t in texts:
        w = (t or "").split()
        for k in range(len(w) - size + 1):
            first.setdefault(tuple(w[k : k + size]), i)
    expected = {}
    for i, t in texts:
        w = (t or "").split()
        gone = {p for k in range(len(w) - size + 1) if first[tuple(w[k : k + size])] < i for p in range(k, k + size)}
        expected[i] = ([x for p, x in enumerate(w) if p not in gone], len(w), len(gone))
    out = remove_repeated_passages(_docs(spark, texts), size=size).collect()
    assert {r["doc_id"]: ((r["text"] or "").split(), r["n_words"], r["n_removed"]) for r in out} == expected


def test_near_duplicate_groups_match_all_pairs(spark):
    rnd, texts = random.Random(3), []
    for family in range(12):
        base = [f"f{family}x{k}" for k in range(rnd.choice([4, 30, 80]))]
        for _ in range(6):
            copy = list(base)
            for _ in range(rnd.randrange(4)):
                copy[rnd.randrange(len(copy))] = f"n{rnd.random()}"
            texts.append((len(texts), " ".join(copy).upper() if rnd.random() < 0.5 else "  ".join(copy)))
    texts += [(100, None), (101, ""), (102, " \n"), (103, "one"), (104, "ONE")]
    sets = {}
    for i, t in texts:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    out = near_duplicate_components(_docs(spark, texts)).collect()
    assert {r["doc"]: (r["n_shingles"], r["component"]) for r in out} == {i: (len(sets[i]), c) for i, c in _components(sets, links).items()}


def test_a_group_of_many_short_texts_takes_little_memory():
    rng = np.random.default_rng(7)
    sets = [np.unique(rng.integers(0, 40_000, 5)).astype(np.uint64) for _ in range(10_000)]
    sets[9_000], sets[3_000] = sets[17], sets[2_999]
    keys, tokens = pa.array([list(range(len(sets)))]), pa.array([[x.tobytes() for x in sets]])
    tracemalloc.start()
    links = _links(80)(keys, tokens, keys, tokens).to_pylist()[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {frozenset(x.values()) for x in links} == {frozenset((17, 9_000)), frozenset((2_999, 3_000))}
    assert peak < 150e6


def test_one_row_of_near_duplicates_stays_with_or_without_ids(spark):
    a, b, c, d = (" ".join(f"{x}{k}" for k in range(40)) for x in "abcd")
    texts = [(None, a), (7, a + " more"), (5, a), (5, a), (None, b), (None, b), (3, c), (3, d), (None, "one")]
    kept = keep_one_of_near_duplicates(spark, _docs(spark, texts), "")
    assert kept.columns == ["doc_id", "text", "n_lines", "_lines"]
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [(0, b), (0, "one"), (3, c), (3, d), (5, a)]


@pytest.mark.parametrize("subtree", [16, 4096])
def test_vector_links_match_all_pairs(spark, subtree):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(20, 8))
    x = np.concatenate([base, base[:10] + rng.normal(size=(10, 8)) * 0.4, base[5:15] * 3, base[:5], base[:5]])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(90, None), (91, [0.0] * 8), (92, [float("nan")] + [1.0] * 7), (93, [None] + [1.0] * 7), (94, [1.0, 2.0])]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    ids = [i for i, _ in rows]
    root = _components(ids, [(a, b) for a, b in zip(*np.nonzero(near)) if a < b])
    out = vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), subtree=subtree).collect()
    assert {r["id"]: (r["n_links"], r["component"]) for r in out} == {i: (int(near[i].sum()) - 1 if i < len(x) else 0, root[i]) for i in ids}


def test_vector_links_between_cells_of_several_parts(spark):
    x = np.random.default_rng(5).normal(size=(300, 3)) * 0.3 + 1
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.99
    root = _components(range(len(x)), [(a, b) for a, b in zip(*np.nonzero(near)) if a < b])
    out = vector_links(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"), cosine=0.99, subtree=16).collect()
    assert {r["id"]: (r["n_links"], r["component"]) for r in out} == {i: (int(near[i].sum()) - 1, root[i]) for i in range(len(x))}


def test_empty_tables(spark):
    none = _docs(spark, [(1, "x")]).where("false")
    assert drop_repeated_lines(none).count() == remove_repeated_passages(none).count() == near_duplicate_components(none).count() == 0
    assert vector_links(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
