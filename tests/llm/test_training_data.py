"""Benchmark passages, packing and the trained scores.
All texts here are made up for the tests; so are the insults in them."""

import os
import random
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quire.llm import jobs
from quire.llm.benchmark import _cut, copied_passages, remove_copied_passages
from quire.llm.domain_score import score_domain
from quire.llm.packing import pack, pack_histogram, token_pieces
from quire.session import checkpoint_dir
from quire.sources.tables import read_table

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_copied_passages_match_all_windows(spark):
    rnd = random.Random(5)
    words = ["a", "b", "c", "dé", "7"]
    items = [(i, " ".join(rnd.choices(words, k=n))) for i, n in enumerate([1, 3, 4, 7, 12, 12, 20])] + [(20, None), (21, ""), (None, "b c b"), (3, "7 7 7 7")]
    items[0] = (0, "only")
    docs = [(i, "-".join(rnd.choices([*words, "x"], k=rnd.randrange(60))).upper().replace("DÉ", "Dé")) for i in range(40)] + [(50, None), (51, ""), (52, "Only")]
    windows = {}
    for i, t in items:
        w = (t or "").split()
        for k in range(len(w) - min(5, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + 5]), set()).add(i)
    expected = {}
    for i, t in docs:
        w = [x for x in (t or "").lower().split("-") if x]
        hit, found = set(), set()
        for window, who in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= who
        expected[i] = (len(w), sorted(hit), sorted(str(x) for x in found - {None}))
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for size in (1000, 10):  # all items in one automaton, and in several
        got = copied_passages(*tables, passage=5, automaton_words=size).collect()
        assert {r["doc_id"]: tuple(r["copied"]) for r in got} == expected


def test_removal_leaves_the_rest_of_the_text(spark):
    docs = spark.createDataFrame([(1, "Start. One two, THREE four! End of a long text."), (2, "one two three four"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    got = {r["doc_id"]: r["text"] for r in remove_copied_passages(docs, items).collect()}
    assert got == {1: "Start. ! End of a long text.", 3: None}
    assert remove_copied_passages(docs, items.where("false")).count() == 3


def test_histogram_places_each_piece_once():
    rnd = random.Random(6)
    counts = {n: rnd.randrange(1, 40) for n in rnd.sample(range(1, 65), 30)}
    used, placed = {}, dict.fromkeys(counts, 0)
    rows = sorted(pack_histogram(counts, 64))
    for (length, rank, sequence, copies, offset), after in zip(rows, [*rows[1:], (0, 0)]):
        assert rank == placed[length]
        for k in range((after[1] if after[0] == length else counts[length]) - rank):
            used.setdefault(sequence + k // copies, []).append((offset + k % copies * length, length))
            placed[length] += 1
    assert placed == counts
    for pieces in used.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 64


def test_cutting_passages_unpacks_only_the_texts_that_hold_some():
    texts = pa.array([None, "keep this, CUT that é."] + ["an untouched text " * 100] * 5_000)
    hits = pa.array([None, [2, 3]] + [[]] * 5_000, pa.list_(pa.int32()))
    tracemalloc.start()
    got = _cut(texts, hits)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert got[:3].to_pylist() == [None, "keep this,  é.", texts[2].as_py()] and len(got) == len(texts)
    assert peak < 1_000_000


def test_packed_ids_are_the_tokenizers(spark):
    texts = ["Hello, World! It's 42...", None, "", "® trade® mark", "a\x1cb c", "tab\tand <|endoftext|> here <|ENDOFTEXT|>", "Straße ÉCOLE é", "long words " * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer, got = Tokenizer.from_file(TOKENIZER), {}
    for r in sorted(pack(token_pieces(docs, TOKENIZER, end_id=2, size=32), 32).collect(), key=lambda r: r["start"]):
        got.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    assert got == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}


def test_language_accuracy_on_held_out_documents(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "lang")
    held = jobs.language_identification(spark, sf_dir).where("held_out").join(docs, "doc_id").where("lang is not null").collect()
    assert len(held) > 100 and np.mean([r["lang"] == r["lang_pred"] for r in held]) > 0.95


def test_scores_part_labelled_documents(spark, sf_dir):
    labels = {r["doc_id"]: r for r in read_table(spark, sf_dir, "labels").collect()}

    def ranked(rows, column, label):
        """Chance that a document with the label scores higher than one without."""
        known = [(r[column], labels[r["doc_id"]][label]) for r in rows if r["doc_id"] in labels and r[column] is not None]
        yes, no = (np.array([s for s, y in known if y == k]) for k in (1, 0))
        return (yes[:, None] > no).mean()

    assert ranked(jobs.toxicity_severity(spark, sf_dir).collect(), "severity", "toxic") > 0.95
    assert ranked(jobs.document_quality(spark, sf_dir).collect(), "quality", "quality") > 0.95
    assert ranked(jobs.target_domain_scores(spark, sf_dir).collect(), "loss_difference", "quality") < 0.1


def test_domain_scores_count_rare_words_and_pairs_of_a_large_corpus(spark):
    # Made-up texts: an ordinary vocabulary, and pairs of which each occurs in few texts.
    texts = [(i, "common words fill most of this text " * 3000, False) for i in range(40)]
    texts += [(100 + i, "rare gem", True) for i in range(3)] + [(200 + i, "odd coin", False) for i in range(3)] + [(300, None, True), (301, " ", None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, target boolean")
    got = {r["doc_id"]: r["domain"] for r in score_domain(docs, "target").collect()}
    # Counts (target, all) by the model's definition: 840,012 words in all, 6 of the target, 11 distinct.
    chance = lambda t, n: np.array([(t + 1) / (6 + 11 + 1), (n + 1) / (840_012 + 11 + 1)])
    loss = lambda seen, before, word: -np.log((seen + 50 * word) / (before + 50))
    for doc, t in ((100, 3), (200, 0)):
        seen = np.array([t, 3])
        both = loss(seen, np.array([3, 46]), chance(t, 3)) + loss(seen, seen, chance(t, 3))
        assert got[doc]["n_words"] == 2 and abs(got[doc]["difference"] - (both[0] - both[1]) / 2) < 1e-9
    assert [tuple(got[i]) for i in (300, 301)] == [(0, None)] * 2


def test_all_well_rated_documents_are_the_target(spark, tmp_path):
    docs = spark.range(60_000).withColumnRenamed("id", "doc_id")
    docs.selectExpr("doc_id", "concat('text ', doc_id % 7) AS text").write.parquet(str(tmp_path / "documents.parquet"))
    docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic").write.parquet(str(tmp_path / "labels.parquet"))
    # The target is the whole corpus, so both models are the same.
    assert jobs.target_domain_scores(spark, str(tmp_path)).where("abs(loss_difference) < 1e-12").count() == 60_000


def test_domain_scores_store_little_for_pairs_that_occur_once(spark):
    # Made-up texts in which nearly all pairs of words occur once.
    rng = np.random.default_rng(3)
    texts = [" ".join(f"word{n}" for n in rng.integers(0, 30_000, 2_000)) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, i % 5 == 0) for i, t in enumerate(texts)], "doc_id long, text string, target boolean")
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(folder.glob("*/*.parquet"))
    assert score_domain(docs, "target").where("domain.n_words = 2000").count() == 400
    written = sum(f.stat().st_size for f in set(folder.glob("*/*.parquet")) - before)
    assert 0 < written < 1.2 * sum(map(len, texts))
