"""Finds and removes passages of benchmark items in training documents.

The items' normalised words form a generalised suffix automaton: a state
stands for word sequences that occur at the same places of the items.  A
document's words run through it; the state after each word tells the longest
item passage that ends there.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quire.llm.tables import free_name, stored, with_fields
from quire.llm.words import ALNUM, split_words, text_slices, whole_windows, window_hashes

#: Consecutive item words that count as a copied passage; a shorter item counts as a whole.
PASSAGE_WORDS = 10
#: Item words in one automaton.  Larger benchmarks take several, one after the other.
AUTOMATON_WORDS = 500_000
#: A document with a larger share of copied words goes as a whole.
MAX_SHARE = 0.5


class ItemAutomaton:
    """Generalised suffix automaton over the word hashes of benchmark items."""

    def __init__(self, items: Iterable[tuple[str | None, np.ndarray]], passage: int = PASSAGE_WORDS):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: Per state: passage length -> items with such a passage.
        self.marks: dict[int, dict[int, set]] = defaultdict(lambda: defaultdict(set))
        items = [(name, hashes) for name, hashes in items if len(hashes)]
        for _, hashes in items:
            last = 0
            for word in hashes.tolist():
                last = self._extend(last, word)
        for name, hashes in items:
            state, m = 0, min(passage, len(hashes))
            for n, word in enumerate(hashes.tolist(), 1):
                state = self.next[state][word]
                if n >= m:
                    at = state
                    while self.length[self.link[at]] >= m:
                        at = self.link[at]
                    self.marks[at][m].add(name)
        self.marks = {k: {m: {*x} for m, x in v.items()} for k, v in self.marks.items()}
        #: Per state: itself or the nearest shorter suffix that has marks; 0 for none.
        self.marked = [0] * len(self.next)
        for s in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.marked[s] = s if s in self.marks else self.marked[self.link[s]]
        self.shortest = min((m for v in self.marks.values() for m in v), default=0)
        none = np.zeros(0, np.uint64)
        self.pairs = np.unique(np.concatenate([none, *(window_hashes(h, 2) for _, h in items if len(h) > 1)]))
        self.singles = np.unique(np.concatenate([none, *(h for _, h in items if len(h) == 1)]))

    def _new(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, p: int, q: int, word: int) -> int:
        """The state of the suffix that ``p`` and ``word`` make, parted from ``q`` if that is longer."""
        if self.length[q] == self.length[p] + 1:
            return q
        part = self._new(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = part
        while p != -1 and self.next[p].get(word) == q:
            self.next[p][word] = part
            p = self.link[p]
        return part

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, self.next[last][word], word)
        new, p = self._new(self.length[last] + 1, 0, {}), last
        while p != -1 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p != -1:
            self.link[new] = self._split(p, self.next[p][word], word)
        return new

    def passages(self, words: list[int]) -> Iterator[tuple[int, int, set]]:
        """(first word, last word + 1, items) of each passage in ``words``."""
        state = matched = 0
        for i, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            state = self.next[state].get(word, 0)
            matched = matched + 1 if state else 0
            at = self.marked[state]
            while at:
                for m, names in self.marks[at].items():
                    if m <= matched:
                        yield i - m, i, names
                at = self.marked[self.link[at]]

    def runs(self, h: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int]]:
        """Word ranges that can hold a passage: all neighbours in them are neighbours in an item."""
        known = np.isin(h, self.singles) if len(self.singles) else np.zeros(len(h), bool)
        if len(self.pairs) and len(h) > 1:
            pair = window_hashes(h, 2)
            table = np.zeros(1 << 20, bool)
            table[self.pairs & np.uint64((1 << 20) - 1)] = True
            maybe = np.flatnonzero(table[pair & np.uint64((1 << 20) - 1)] & whole_windows(first, 2, len(h))[:-1])
            maybe = maybe[np.isin(pair[maybe], self.pairs)]
            known[maybe] = known[maybe + 1] = True
        cut = np.zeros(len(h) + 1, bool)
        cut[first] = True
        step = np.diff(np.concatenate([[0], known.astype(np.int8), [0]]))
        start = np.flatnonzero((step == 1) | (cut & np.append(known, False)))
        end = np.flatnonzero((step == -1) | (cut & np.insert(known, 0, False)))
        for a, b in zip(start.tolist(), end.tolist()):
            if b - a >= self.shortest:
                yield a, b


def _item_blocks(items: DataFrame, id_col: str, text_col: str, size: int) -> Iterator[list[tuple[str | None, np.ndarray]]]:
    block, words = [], 0
    for row in items.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        for _, _, data, at in text_slices(pa.array([row[1]], pa.string())):
            h = split_words(data, at, ALNUM, lower=True).hashes()
            if words and words + len(h) > size:
                yield block
                block, words = [], 0
            block.append((row[0], h))
            words += len(h)
    yield block


def copied_passages(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    passage: int = PASSAGE_WORDS,
    automaton_words: int = AUTOMATON_WORDS,
    out: str = "copied",
) -> DataFrame:
    """``docs`` with a struct column ``out``: ``n_words``, ``hit`` (positions of
    the words inside copied passages, rising) and ``items`` (ids of their items,
    as strings, sorted).

    Words are runs of digits, a-z and non-ASCII characters after lower-casing
    A-Z.  Null or empty text has no words.  An item without an id takes part
    but is not listed.
    """
    spark, first_block = docs.sparkSession, True
    for block in _item_blocks(items, item_id, item_text, automaton_words):
        held = spark.sparkContext.broadcast(ItemAutomaton(block, passage))

        def find(texts: pa.Array) -> pa.Array:
            automaton, counts, hits, names = held.value, [], [], []
            for lo, hi, data, at in text_slices(texts):
                words = split_words(data, at, ALNUM, lower=True)
                counts.append(words.count)
                hit, found = defaultdict(set), defaultdict(set)
                h = words.hashes()
                for a, b in automaton.runs(h, words.first):
                    doc = int(np.searchsorted(words.first, a, "right")) - 1
                    base = a - int(words.first[doc])
                    for s, e, who in automaton.passages(h[a:b].tolist()):
                        hit[doc].update(range(base + s, base + e))
                        found[doc] |= who
                hits += [sorted(hit.get(i, ())) for i in range(hi - lo)]
                names += [sorted(found.get(i, set()) - {None}) for i in range(hi - lo)]
            n = np.concatenate(counts) if counts else np.zeros(0, np.int64)
            return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(names, pa.list_(pa.string()))], ["n_words", "hit", "items"])

        # Named nondeterministic, it runs once even if a later filter asks for its result.
        found = arrow_udf(find, "struct<n_words:long,hit:array<int>,items:array<string>>").asNondeterministic()(F.col(text_col))
        if first_block:
            docs, first_block = docs.withColumn(out, found), False
            continue
        more = free_name(docs, "_more")
        docs = stored(docs, "copied-passages").withColumn(more, found)
        both = [F.array_sort(F.array_union(F.col(out)[f], F.col(more)[f])).alias(f) for f in ("hit", "items")]
        docs = docs.withColumn(out, F.struct(F.col(out)["n_words"].alias("n_words"), *both)).drop(more)
    return docs


def _cut(texts: pa.Array, hits: pa.Array) -> pa.Array:
    # Few texts hold copied words; the others never become Python objects.
    touched, out = pc.fill_null(pc.greater(pc.list_value_length(hits), 0), False), []
    for text, hit in zip(texts.filter(touched), hits.filter(touched)):
        data = np.frombuffer(text.as_buffer(), np.uint8)
        words = split_words(data, np.array([0, len(data)]), ALNUM, lower=True)
        hit = hit.values.to_numpy()
        breaks = np.flatnonzero(np.diff(hit) > 1)
        start, end = words.start[hit[np.append(0, breaks + 1)]], words.end[hit[np.append(breaks, len(hit) - 1)]]
        keep = np.ones(len(data), bool)
        for a, b in zip(start, end):
            keep[a:b] = False
        out.append(data[keep].tobytes().decode())
    return pc.replace_with_mask(texts, touched, pa.array(out, texts.type)) if out else texts


def remove_copied_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", max_share: float = MAX_SHARE, **options) -> DataFrame:
    """``docs`` without the copied passages; documents of which more than
    ``max_share`` of the words are copied go as a whole.  All columns stay."""
    found = free_name(docs, "_copied")
    # Stored, so that finding and cutting do not hold Python workers at the same time.
    docs_found = stored(copied_passages(docs, items, text_col, out=found, **options), "copied-passages")
    share = F.size(F.col(found)["hit"]) / F.greatest(F.col(found)["n_words"], F.lit(1))
    kept = docs_found.where(share <= max_share)
    return with_fields(kept.withColumn(text_col, arrow_udf(_cut, "string")(F.col(text_col), F.col(found)["hit"])), found, {})
