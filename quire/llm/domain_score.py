"""Scores documents by cross-entropy difference: how much better a language
model of a target domain predicts them than one of the whole corpus.

Both are bigram models of the same build, counted over all documents in one
go.  All words and word pairs that occur at least twice count, so the models
grow with the corpus and are never held in one place.  The texts are stored in
compressed chunks.  Each chunk sends the sorted hashes of its words and pairs to
the tasks that count them, and gets the counts back in the same order: a pair
that occurs once costs a few bytes instead of a row.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.tables import free_name, stored
from quire.llm.words import ALNUM, split_words, text_slices

#: Least occurrences of a word or pair; rarer pairs fall back on their second
#: word, rarer words are one unknown word.
LEAST_COUNT = 2
#: Weight of the second word's own frequency, in observations of the first.
PRIOR = 50.0
#: What a key stands for: a word, a word after another, a text with words.
WORD, PAIR, TEXT = 0, 1, 2
#: Text bytes of a chunk, and those whose words and pairs are counted in one task, about.
CHUNK_BYTES, COUNTED_BYTES = 4 << 20, 16 << 20
_SENT = pa.schema({"kind": pa.int32(), "part": pa.int64(), "chunk": pa.string(), "keys": pa.binary(), "n": pa.binary(), "n_target": pa.binary()})
SENT = "kind int, part long, chunk string, keys binary, n binary, n_target binary"
COUNTS = "kind int, part long, chunk string, n binary, n_target binary, totals array<long>"


def _mixed(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash for two in order."""
    x = (before ^ before >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + word
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(27)


def _packed(values: np.ndarray) -> bytes:
    """Integers by place of their bytes and compressed: small ones take little room."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _chunks(batches):
    """A row for each chunk of texts, from (id, text)."""
    for batch in batches:
        for lo, hi, data, at in text_slices(batch.column(1), CHUNK_BYTES):
            columns = [[uuid.uuid4().hex], [len(data)], [_packed(at)], [pa.compress(data.tobytes(), "zstd", asbytes=True)]]
            ids = pa.ListArray.from_arrays(pa.array([0, hi - lo], pa.int32()), batch.column(0)[lo:hi])
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), ids], ["chunk", "bytes", "starts", "texts", "ids"])


def _grams(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text, and the keys of all words and of all pairs in order."""
    data, at = pa.decompress(chunk["texts"][0].as_py(), chunk["bytes"][0].as_py(), "zstd", asbytes=True), _unpacked(chunk["starts"][0].as_py())
    words = split_words(np.frombuffer(data, np.uint8), at.astype(np.int64), ALNUM, lower=True)
    h = words.hashes().view(np.uint64)
    before = np.concatenate([np.zeros(1, np.uint64), h])[: len(h)]
    before[words.first[:-1][words.count > 0]] = 0
    return words.count, h, _mixed(before, h)


def _sender(n_tasks: int):
    """A function that gives, for each task that counts, the keys of one chunk and their counts."""
    edges = np.array([(i << 64) // n_tasks for i in range(n_tasks)], np.uint64)

    def send(chunk: pa.Table, targets: pa.Table) -> pa.Table:
        ids, name = chunk["ids"].combine_chunks().flatten(), chunk["chunk"][0].as_py()
        is_target = pc.is_in(ids, targets["id"].combine_chunks()).to_numpy(zero_copy_only=False)
        count, *grams = _grams(chunk)
        texts = [_packed(np.array([n])) for n in (0, (count > 0).sum(), (is_target & (count > 0)).sum())]
        target, rows = np.repeat(is_target, count), [(TEXT, int(name[:8], 16) % n_tasks, name, *texts)]
        for kind, keys in zip((WORD, PAIR), grams):
            if not len(keys):
                continue
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            n, n_target = np.diff(np.append(new, len(keys))), np.add.reduceat(target[order].astype(np.int64), new)
            keys = keys[new]
            at = np.append(np.searchsorted(keys, edges), len(keys))
            for part in np.flatnonzero(np.diff(at)).tolist():
                own = slice(at[part], at[part + 1])
                rows.append((kind, part, name, _packed(np.diff(keys[own], prepend=np.uint64(0))), _packed(n[own]), _packed(n_target[own])))
        return pa.table([pa.array(x, t) for x, t in zip(zip(*rows), _SENT.types)], schema=_SENT)

    return send


def _counted(sent: pa.Table) -> pa.Table:
    """The counts over all chunks for every chunk's keys, 0 for those too rare;
    and once a part the totals: occurrences, those in the target, both without
    the rare keys, and the number of keys that are not rare."""
    lists = [np.cumsum(_unpacked(x.as_py()), dtype=np.uint64) for x in sent["keys"]]
    keys, place = np.unique(np.concatenate(lists), return_inverse=True)
    n, n_target = (np.bincount(place, np.concatenate([_unpacked(x.as_py()) for x in sent[c]]), len(keys)).astype(np.int64) for c in ("n", "n_target"))
    known = n >= LEAST_COUNT
    totals = [int(x) for x in (n.sum(), n_target.sum(), n[known].sum(), n_target[known].sum(), known.sum())]
    n[~known] = n_target[~known] = 0
    places = np.split(place, np.cumsum([len(x) for x in lists])[:-1])
    back = [pa.array([_packed(x[p]) for p in places], pa.binary()) for x in (n, n_target)]
    return pa.table([sent["kind"], sent["part"], sent["chunk"], *back, pa.array([totals] + [None] * (len(places) - 1), pa.list_(pa.int64()))], ["kind", "part", "chunk", "n", "n_target", "totals"])


def _scorer(totals: dict[int, list[int]]):
    """A function that scores the texts of one chunk from the counts of its words and pairs."""
    n, n_target, n_known, target_known, size = map(float, totals.get(WORD, [0] * 5))
    texts, target_texts = totals.get(TEXT, [0] * 5)[:2]
    every_text = np.log((target_texts + PRIOR) / (texts + PRIOR))
    unknown = np.log((n_target - target_known + 1) / (n_target + size + 1) * (n + size + 1) / (n - n_known + 1))

    def score(chunk: pa.Table, counts: pa.Table) -> pa.Table:
        count, *grams = _grams(chunk)
        counts, held = counts.sort_by([("kind", "ascending"), ("part", "ascending")]), []
        for kind, keys in zip((WORD, PAIR), grams):
            own = counts.filter(pa.array(counts["kind"].to_numpy() == kind))
            place = np.unique(keys, return_inverse=True)[1]
            held += [np.concatenate([np.zeros(0, np.uint64), *(_unpacked(x.as_py()) for x in own[c])]).astype(float)[place] for c in ("n", "n_target")]
        word, word_target, pair, pair_target = held
        chance, target_chance = (word + 1) / (n + size + 1), (word_target + 1) / (n_target + size + 1)
        context, alone = np.log((word_target + PRIOR) / (word + PRIOR)), np.log(target_chance / chance)
        after = np.log((pair_target + PRIOR * target_chance) / (pair + PRIOR * chance))
        value = np.where(word > 0, context - np.where(pair > 0, after, alone) + unknown, 0.0)
        some = count > 0
        last = np.cumsum(count)[some] - 1
        value[last] -= np.where(word[last] > 0, context[last], 0.0)
        total = np.bincount(np.repeat(np.arange(len(count)), count), value, len(count))
        difference = (total + every_text) / np.maximum(count, 1) - unknown
        return pa.table({"id": chunk["ids"].combine_chunks().flatten(), "n_words": pa.array(count, pa.int64()), "difference": pa.array(difference, pa.float64(), mask=~some)})

    return score


def domain_scores(docs: DataFrame, targets: DataFrame, id_col: str, text_col: str = "text") -> DataFrame:
    """For every row of ``docs`` its ``id_col``, ``n_words`` and ``difference``: the
    mean loss of a word under the target model less that under the corpus
    model.  Rows whose id is in ``targets`` are the target domain.  Low values
    are like the target.  Texts without words get null."""
    kind = docs.schema[id_col].dataType.simpleString()
    chunks = stored(docs.select(id_col, text_col).mapInArrow(_chunks, f"chunk string, bytes long, starts binary, texts binary, ids array<{kind}>"), "text-chunks")
    size = chunks.agg(F.sum("bytes")).first()[0] or 0
    # A column of its own: both sides come from one table.
    held = chunks.select(F.col("chunk").alias("chunk"), F.explode("ids").alias("id")).join(targets.select(F.col(id_col).alias("id")).distinct(), "id")
    sent = chunks.groupBy("chunk").cogroup(held.select("chunk", "id").groupBy("chunk")).applyInArrow(_sender(size // COUNTED_BYTES + 1), SENT)
    counts = stored(sent.groupBy("kind", "part").applyInArrow(_counted, COUNTS), "gram-counts")
    totals = counts.where("totals is not null").groupBy("kind").agg(*[F.sum(F.col("totals")[i]) for i in range(5)]).collect()
    score = _scorer({r[0]: list(r[1:]) for r in totals})
    scores = chunks.groupBy("chunk").cogroup(counts.where(F.col("kind") != TEXT).drop("totals").groupBy("chunk")).applyInArrow(score, f"id {kind}, n_words long, difference double")
    return scores.withColumnRenamed("id", id_col)


def score_domain(docs: DataFrame, target_col: str, text_col: str = "text", out: str = "domain") -> DataFrame:
    """``docs`` with a struct column ``out``: ``n_words`` and ``difference`` of
    :func:`domain_scores`.  Rows where ``target_col`` holds are the target domain."""
    row = free_name(docs, "_row")
    docs = stored(docs.withColumn(row, F.monotonically_increasing_id()), "domain-documents")
    scores = domain_scores(docs, docs.where(F.col(target_col)), row, text_col)
    return docs.join(scores.select(row, F.struct("n_words", "difference").alias(out)), row).drop(row)
