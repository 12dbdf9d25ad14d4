"""Words, windows and hashes of whole text columns, as numpy arrays.

The functions work on the UTF-8 bytes of an Arrow string column, so a task
handles a batch of documents with a few array operations instead of a Python
loop per word.  Every hash depends on the text alone, never on the process,
and is therefore comparable between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_M1 = np.uint64(0xFF51AFD7ED558CCD)
_M2 = np.uint64(0xC4CEB9FE1A85EC53)
_LEFT = np.uint64(0x9E3779B97F4A7C15)
_RIGHT = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(33)
#: Text bytes handled at once; only a longer single document exceeds it.
SLICE_BYTES = 1 << 20

#: Bytes that part words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes that belong to a normalised word: digits, a-z and all of a non-ASCII character.
ALNUM = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> _SHIFT)) * _M1
    h = (h ^ (h >> _SHIFT)) * _M2
    return h ^ (h >> _SHIFT)


@dataclass
class Words:
    """Words of a slice of documents, in order.

    ``data`` holds the text bytes (lower-cased where asked for), ``start`` and
    ``end`` the byte range of each word, ``first[i]:first[i + 1]`` the words of
    the slice's i-th document, ``at`` the byte offset of each document.
    """

    data: np.ndarray
    at: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        """Index of the document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.count)

    def hashes(self, seed: int = 0) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end, seed)


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row + 1, bytes, document offsets) of successive slices; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, values = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(values, np.uint8) if values is not None else np.empty(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        yield lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        lo = hi
    # Python workers outlive their tasks; what they no longer use goes back to the system.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def split_words(data: np.ndarray, at: np.ndarray, inside: np.ndarray, lower: bool = False) -> Words:
    """Runs of bytes for which ``inside`` holds, never across documents."""
    if lower:
        data = _LOWER[data]
    w = inside[data]
    before, after = np.zeros(len(w), bool), np.zeros(len(w), bool)
    before[1:], after[:-1] = w[:-1], w[1:]
    edge = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(w))]
    before[edge], after[edge - 1] = False, False
    start, end = np.flatnonzero(w & ~before), np.flatnonzero(w & ~after) + 1
    return Words(data, at, start, end, np.searchsorted(start, at))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hash of each byte range, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(padded) - 7,), "<u8", padded, 0, (1,))
    size = end - start
    h = mix(size.astype(np.uint64) + np.uint64(seed) * _LEFT)
    live, at, left = slice(None), start, size
    while len(at):
        keep = np.minimum(left, 8).astype(np.uint64) * np.uint64(8)
        v = eights[at] & (np.uint64(2**64 - 1) >> (np.uint64(64) - np.maximum(keep, 1)))
        h[live] = mix((h[live] ^ v) * _RIGHT + _LEFT)
        more = np.flatnonzero(left > 8)
        live = more if isinstance(live, slice) else live[more]
        at, left = at[more] + 8, left[more] - 8
    return h


def window_hashes(h: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive values, by joining windows of powers of two."""
    total, size, power = None, 0, 1
    while True:
        if n & power:
            if total is None:
                total = h
            else:
                m = len(h) - size if len(h) > size else 0
                total = mix(total[:m] * _LEFT + h[size : size + m] * _RIGHT)
            size += power
        power *= 2
        if power > n:
            return total[: max(0, len(total))]
        half = power // 2
        h = mix(h[: max(0, len(h) - half)] * _LEFT + h[half:] * _RIGHT + np.uint64(power))


def whole_windows(first: np.ndarray, n: int, total: int) -> np.ndarray:
    """Which of the ``total`` windows of ``n`` words lie within one document."""
    ok = np.zeros(total, bool)
    lo, hi = first[:-1], first[1:] - n + 1
    step = np.zeros(total + 1, np.int64)
    some = hi > lo
    np.add.at(step, lo[some], 1)
    np.add.at(step, hi[some], -1)
    ok[:] = np.cumsum(step[:-1]) > 0
    return ok
