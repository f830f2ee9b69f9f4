"""Hashes of words and word shingles for whole Arrow columns of texts, in numpy.

Words are runs of characters other than ASCII white space, with A-Z lower-cased. All hashes
are functions of the words alone, so equal words have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

BLOCK_BYTES = 1 << 20       # texts are taken in blocks of about this size
BASE = 0x9E3779B97F4A7C15 | 1
U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the input over the whole 64-bit word."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


BYTE = mix(np.arange(1, 257, dtype=U) * U(BASE))
FOLDED = BYTE.copy()
FOLDED[65:91] = BYTE[97:123]
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(b: int) -> np.ndarray:
        out = np.full(n, b, U)
        out[0] = 1
        return np.cumprod(out, dtype=U)
    return powers(BASE), powers(pow(BASE, -1, 1 << 64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least n of each."""
    return _powers(1 << max(int(n).bit_length(), 21))


def text_blocks(column) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of whole texts of an Arrow string column: first row, bytes, and where each text starts (and the end)."""
    wide = np.int64 if str(column.type).startswith("large") else np.int32
    _, where, data = column.buffers()
    starts = np.frombuffer(where, wide)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + BLOCK_BYTES, "right")) - 1)
        yield row, data[starts[row]:starts[end]], starts[row:end + 1] - starts[row]
        row = end


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """Running polynomial hash; span_hash() takes the hash of any span from it."""
    out = np.zeros(len(values) + 1, U)
    np.cumsum(values * powers(len(values) + 1)[0][:len(values)], out=out[1:])
    return out


def span_hash(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((running[ends] - running[starts]) * powers(len(running))[1][starts])


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the first word of each text (and the end)."""
    if not len(data):
        return np.zeros(0, U), np.zeros(len(starts), np.int64)
    solid = ~WHITE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    opens = solid.copy()
    opens[1:] &= ~solid[:-1] | edge[1:-1]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:] | edge[1:-1]
    a, b = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return span_hash(prefix_hash(FOLDED[data]), a, b), np.searchsorted(a, starts)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the `size` words from each word on, and whether the text has that many left."""
    running = prefix_hash(words)
    at = np.arange(len(words))
    last = np.repeat(first[1:], np.diff(first))
    return span_hash(running, at, np.minimum(at + size, last)), at + size <= last


def shingle_counts(batches, size: int, counters: int) -> np.ndarray:
    """Occurrences of all shingles of the texts in `body`, by the last bits of their hash."""
    counts = np.zeros(counters, np.int64)
    for batch in batches:
        for _, data, starts in text_blocks(batch["body"]):
            hashes, whole = shingle_hashes(*word_hashes(data, starts), size)
            counts += np.bincount((hashes[whole] & U(counters - 1)).astype(np.int64), minlength=counters)
    return counts


def shingle_sets(column, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingle hashes of each text. A shorter text is one shingle, one without words none."""
    for row, data, starts in text_blocks(column):
        words, first = word_hashes(data, starts)
        hashes, whole = shingle_hashes(words, first, size)
        for k in range(len(starts) - 1):
            a, b = first[k], first[k + 1]
            found = hashes[a:b][whole[a:b]]
            yield row + k, np.unique(found) if len(found) else hashes[a:b][:1]
