"""Packs tokenised documents into training sequences of a fixed length.

Only the histogram of piece lengths reaches the driver, at most one count for
each length.  There, lengths are placed longest first, each into the packs
that are shortest so far; packs alike are one pattern with a count.  A piece
finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import heapq
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quire.llm.tables import stored
from quire.llm.words import WHITE, span_hashes, split_words, text_slices

SEQUENCE_TOKENS = 4096
#: Text bytes encoded at once.
SLICE_BYTES = 4 << 20
#: Words whose ids a Python process remembers.
CACHE_WORDS = 800_000


class WordEncoder:
    """Token ids of texts, for tokenizers that drop white space and part
    letters from punctuation: ids of a text are those of its words in a row,
    so each distinct word is encoded once."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # A sign of its own between words shows where a word's ids end.
        self.mark, self.mark_id = next((c, i[0]) for c in "®™©•" if len(i := self._ids(c)) == 1)
        if self._ids("ab \ncd.") != [*self._ids("ab"), *self._ids("cd"), *self._ids(".")]:
            raise ValueError("the tokenizer's ids do not follow from single words")
        self.lower = self._ids("AB") == self._ids("ab")
        self._forget()

    def _forget(self) -> None:
        """Of the words known, by ascending hash: number; by number: range of ids in the pool."""
        self.hashes, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.pool, self.start, self.size = np.zeros(0, "<u4"), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        pool, sizes = [self.pool], [self.size]
        for i in range(0, len(words), 1000):
            part = words[i : i + 1000]
            if self.mark in "".join(part):
                each = [np.array(self._ids(w), "<u4") for w in part]
                pool += each
                sizes.append(np.array([len(x) for x in each]))
            else:
                ids = np.array(self._ids(f" {self.mark} ".join(part)), "<u4")
                ends = np.flatnonzero(ids == self.mark_id)
                pool.append(np.delete(ids, ends))
                sizes.append(np.diff(np.concatenate([[-1], ends, [len(ids)]])) - 1)
        place = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, place, hashes)
        self.number = np.insert(self.number, place, np.arange(len(self.size), len(self.size) + len(words)))
        self.pool, self.size = np.concatenate(pool), np.concatenate(sizes)
        self.start = np.cumsum(self.size) - self.size

    def encode(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all documents, number of ids of each) for text bytes and document offsets."""
        if len(self.hashes) > CACHE_WORDS:
            self._forget()
        words = split_words(data, at, ~WHITE, lower=self.lower and b"<|" not in data.tobytes())
        start, end, data = words.start, words.end, words.data
        # "word." is "word" and "."; this leaves fewer distinct words.
        last = np.flatnonzero((end - start > 1) & np.isin(data[end - 1], [0x2C, 0x2E]))
        last = last[(data[end[last] - 2] >= 0x61) & (data[end[last] - 2] <= 0x7A)]
        dots = end[last] - 1
        end = end.copy()
        end[last] = dots
        start, end = np.insert(start, last + 1, dots), np.insert(end, last + 1, dots + 1)
        h, one, each = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        number, place = np.full(len(h), -1), np.searchsorted(self.hashes, h)
        known = np.flatnonzero(place < len(self.hashes))
        known = known[self.hashes[place[known]] == h[known]]
        number[known] = self.number[place[known]]
        new = np.flatnonzero(number < 0)
        if len(new):
            raw, first = data.tobytes(), len(self.size)
            self._learn(h[new], [raw[a:b].decode() for a, b in zip(start[one[new]].tolist(), end[one[new]].tolist())])
            number[new] = np.arange(first, first + len(new))
        number = number[each]
        size = self.size[number]
        done = np.cumsum(size)
        ids = self.pool[np.repeat(self.start[number] - done + size, size) + np.arange(done[-1] if len(done) else 0)]
        return ids, np.diff(np.concatenate([[0], done])[np.searchsorted(start, at)])


_encoders: dict[int, WordEncoder] = {}


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, size: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of at most ``size`` tokens of every document: ``doc_id``,
    ``start``, ``length``, ``ids`` (little-endian unsigned 32-bit) and
    ``doc_tokens``.  Every document ends in ``end_id``; null text is empty.
    ``task`` and ``rank`` number the pieces of each length within their task."""
    with open(tokenizer_file, encoding="utf-8") as f:
        held = docs.sparkSession.sparkContext.broadcast(f.read())
    key, end = hash((os.path.abspath(tokenizer_file), end_id)), np.array([end_id], "<u4").tobytes()

    def run(batches):
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = WordEncoder(held.value)
        task, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            for lo, hi, data, at in text_slices(batch.column(1), SLICE_BYTES):
                every, sizes = _encoders[key].encode(data, at)
                every, ends = every.tobytes(), 4 * np.cumsum(sizes)
                row, start, length, ids, total = [], [], [], [], []
                for i, (a, b) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist()), lo):
                    x = every[a:b] + end
                    for s in range(0, len(x), 4 * size):
                        ids.append(x[s : s + 4 * size])
                        row.append(i)
                        start.append(s // 4)
                        length.append(len(ids[-1]) // 4)
                        total.append(len(x) // 4)
                rank = np.empty(len(length), np.int64)
                for i, n in enumerate(length):
                    rank[i] = seen[n]
                    seen[n] += 1
                arrays = [batch.column(0).take(pa.array(row)), *(pa.array(x, pa.int64()) for x in (start, length)), pa.array(ids, pa.binary()), pa.array(total, pa.int64()), pa.array([task] * len(row), pa.int32()), pa.array(rank)]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "length", "ids", "doc_tokens", "task", "rank"])

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, task int, rank long"
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, schema)


def pack_histogram(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Places ``counts`` pieces of each length into sequences of ``size``.

    Returns rows (length, rank, sequence, copies, offset): from that rank on,
    one sequence after the other, from that one on, takes ``copies`` pieces of
    the length, beginning at ``offset``.
    """
    # By room left: (number of packs, pattern), a pattern being (length, copies) in order.
    packs: dict[int, list[tuple[int, tuple[tuple[int, int], ...]]]] = defaultdict(list)
    rooms: list[int] = []  # as a heap, negative

    def put(room: int, number: int, pattern: tuple[tuple[int, int], ...]) -> None:
        if not packs[room]:
            heapq.heappush(rooms, -room)
        packs[room].append((number, pattern))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left and rooms and -rooms[0] >= length:
            room = -rooms[0]
            number, pattern = packs[room].pop()
            if number > left:
                packs[room].append((number - left, pattern))
            elif not packs[room]:
                heapq.heappop(rooms)
            number = min(number, left)
            copies = pattern[-1][1] if pattern[-1][0] == length else 0
            put(room - length, number, (*(pattern[:-1] if copies else pattern), (length, copies + 1)))
            left -= number
        full, rest = divmod(left, size // length)
        for number, copies in ((full, size // length), (1, rest)):
            if number and copies:
                put(size - copies * length, number, ((length, copies),))

    places, rank, sequence = [], Counter(), 0
    for number, pattern in (x for room in sorted(packs) for x in packs[room]):
        offset = 0
        for length, copies in pattern:
            places.append((length, rank[length], sequence, copies, offset))
            rank[length] += number * copies
            offset += length * copies
        sequence += number
    return places


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` of :func:`token_pieces` with ``sequence_id`` and ``offset``:
    every piece lies in one sequence, and pieces follow each other without gaps."""
    pieces = stored(pieces, "token-pieces")
    counts = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = np.array(sorted(pack_histogram(histogram, size)) or np.zeros((0, 5)), np.int64)
    held = pieces.sparkSession.sparkContext.broadcast(places)
    before = counts.select("length", "task", (F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")).alias("before"))

    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        first = held.value[:, 0] << 48 | held.value[:, 1]
        _, start, sequence, copies, offset = held.value[np.searchsorted(first, length << 48 | rank, "right") - 1].T
        return pa.StructArray.from_arrays([pa.array(sequence + (rank - start) // copies), pa.array(offset + (rank - start) % copies * length)], ["sequence_id", "offset"])

    at = arrow_udf(place, "struct<sequence_id:long,offset:long>")("length", F.col("rank") + F.col("before"))
    placed = pieces.join(before, ["length", "task"]).withColumn("at", at)
    return placed.select("doc_id", "start", "length", "ids", "doc_tokens", "at.sequence_id", "at.offset")
