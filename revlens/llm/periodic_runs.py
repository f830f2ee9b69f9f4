"""Find stretches of a text whose words repeat with a fixed period, and collapse them to one period.

A stretch with period q holds a block of 2**k words, about half of q, that occurs again q words
later. So every aligned block asks where it occurs next in its neighbourhood. The places of a
block are neighbours in a suffix array, and a wavelet tree over that array lists those within a
range of positions. A block that overlaps its own next place belongs to a progression of equal
steps, a shorter period, which is skipped as a whole. What is left are candidate periods; each is
extended in both directions as far as the words agree.

Texts are taken a few at a time, each with symbols of its own, so that no match crosses from one
to another. The work for a text of n words is in the order of n log n, also when all words are
equal.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MIN_LENGTH = 12             # words in the shortest stretch to report
BLOCK_WORDS = 200_000       # texts are indexed together up to this many words


class WordIndex:
    """Where the blocks of a sequence occur again. The last symbol must occur once."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        # ranks[k][i]: where the suffixes that share 2**k symbols with suffix i start in the suffix array
        self.ranks: list[np.ndarray] = []
        key = symbols
        while True:
            order = np.argsort(key)
            ranked = key[order]
            new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
            rank = np.empty(n, np.int64)
            rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
            self.ranks.append(rank)
            if new.all():
                break
            ahead = np.zeros(n, np.int64)
            step = 1 << (len(self.ranks) - 1)
            ahead[:-step] = rank[step:] + 1
            key = rank * (n + 1) + ahead
        self.order = order
        self.tree: list[tuple[int, np.ndarray]] = []
        values = order
        for bit in reversed(range(n.bit_length())):
            one = (values >> bit & 1).astype(bool)
            self.tree.append((bit, np.concatenate([[0], np.cumsum(~one)])))
            values = np.concatenate([values[~one], values[one]])

    def _before(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many of the suffixes order[low:high] start before `limit`."""
        found = np.zeros(len(low), np.int64)
        for bit, zeros in self.tree:
            one, a, b = (limit >> bit & 1).astype(bool), zeros[low], zeros[high]
            found += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return found

    def _nth(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The start of the n-th suffix, by position, among order[low:high]."""
        found = np.zeros(len(low), np.int64)
        for bit, zeros in self.tree:
            a, b = zeros[low], zeros[high]
            one = n >= b - a
            found |= one.astype(np.int64) << bit
            n = np.where(one, n - (b - a), n)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return found

    def same_ahead(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols from i and from j > i on are equal."""
        size = np.zeros(len(i), np.int64)
        for k in reversed(range(len(self.ranks))):
            size += (self.ranks[k][i + size] == self.ranks[k][j + size]).astype(np.int64) << k
        return size

    def same_behind(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols before i and before j > i are equal."""
        size = np.zeros(len(i), np.int64)
        for k in reversed(range(len(self.ranks))):
            a, b = i - size - (1 << k), j - size - (1 << k)
            size += ((a >= 0) & (self.ranks[k][np.maximum(a, 0)] == self.ranks[k][np.maximum(b, 0)])).astype(np.int64) << k
        return size

    def recurrences(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Aligned blocks of 2**k symbols and their later places that may be one period away."""
        size = 1 << k
        start = np.arange(0, len(self.order), size)
        low = self.ranks[k][start]
        high = np.searchsorted(self.ranks[k][self.order], low, "right")
        again = high - low > 1
        start, low, high = start[again], low[again], high[again]
        near = start + (2 * size - 1 if k > 1 else 1)
        if k > 1:  # pass over the block's own progression
            after = self._before(low, high, start + 1)
            more = after < high - low
            start, low, high, near, after = start[more], low[more], high[more], near[more], after[more]
            following = self._nth(low, high, after)
            own = following - start <= size
            reach = following[own] + self.same_ahead(start[own], following[own])
            near[own] = np.maximum(near[own], reach - size + 1)
        first = self._before(low, high, near)
        many = np.maximum(self._before(low, high, np.minimum(start + 4 * size - 1, len(self.order))) - first, 0)
        block = np.repeat(np.arange(len(start)), many)
        turn = np.arange(len(block)) - np.repeat(np.cumsum(many) - many, many)
        return start[block], self._nth(low[block], high[block], first[block] + turn)


def periodic_runs(symbols: np.ndarray, min_length: int = MIN_LENGTH) -> np.ndarray:
    """Rows (start, end, period) of every maximal stretch, by start, then period.

    A stretch keeps its smallest period q and has at least `min_length` (5 or more) and 2 * q
    symbols. The last symbol of `symbols` must occur once.
    """
    index = WordIndex(symbols)
    found = [np.zeros((0, 3), np.int64)]
    for k in range(1, len(index.ranks)):
        i, j = index.recurrences(k)
        start, end = i - index.same_behind(i, j), j + index.same_ahead(i, j)
        long = end - start >= np.maximum(min_length, 2 * (j - i))
        found.append(np.stack([start, end, j - i], 1)[long])
    rows = np.concatenate(found)
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    first = np.ones(len(rows), bool)
    first[1:] = (rows[1:, :2] != rows[:-1, :2]).any(1)  # the same stretch also repeats with multiples of its period
    rows = rows[first]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _runs_of(texts: list[list[str]], min_length: int) -> tuple[list[list[dict]], list[str]]:
    """The runs of each text (a list of words) and what is left of it when each keeps its first period only."""
    known: dict[str, int] = {}
    codes = [known.setdefault(w, len(known)) for words in texts for w in (*words, "")]  # no word is empty: ends a text
    sizes = np.array([len(words) + 1 for words in texts])
    first = np.concatenate([[0], np.cumsum(sizes)])
    rows = periodic_runs(np.repeat(np.arange(len(texts)), sizes) * len(known) + np.array(codes), min_length)
    owner = np.searchsorted(first, rows[:, 0], "right") - 1
    drop = np.zeros(first[-1] + 1, np.int64)
    np.add.at(drop, rows[:, 0] + rows[:, 2], 1)
    np.add.at(drop, rows[:, 1], -1)
    keep = np.cumsum(drop) == 0
    runs: list[list[dict]] = [[] for _ in texts]
    for k, (start, end, period) in zip(owner.tolist(), rows.tolist()):
        runs[k].append({"start": start - int(first[k]), "length": end - start, "period": period})
    left = [" ".join(w for w, k in zip(words, keep[a:].tolist()) if k) if own else " ".join(words)
            for words, own, a in zip(texts, runs, first)] if len(rows) else [" ".join(words) for words in texts]
    return runs, left


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """One row per input row: id, runs (array of start, length, period in words) and collapsed.

    Words are separated by ASCII white space. A run is a stretch with smallest period q, of at
    least `min_length` and 2 * q words, that no neighbouring word extends. `collapsed` has the
    words that no run holds beyond its first period, joined by one space. Null and empty texts
    have no runs and collapse to an empty text; repeated rows give equal results.
    """
    def search(batches):
        for batch in batches:
            bodies, at = batch["body"], 0
            while at < len(bodies):
                texts, size, row = [], 0, at
                while at < len(bodies) and size < BLOCK_WORDS:
                    texts.append(WORD.findall(bodies[at].as_py()))
                    size += len(texts[-1])
                    at += 1
                runs, left = _runs_of(texts, min_length)
                yield pa.RecordBatch.from_arrays([batch["id"].slice(row, at - row), pa.array(runs, kind), pa.array(left, pa.string())],
                                                 ["id", "runs", "collapsed"])

    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    id_kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(search, f"id {id_kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """Per document: the number of runs, its longest run, and digests of all runs and of the collapsed text.

    Among runs of equal length the one that starts first counts, then the one with the smaller period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = find_runs(docs, id_col, text_col, min_length).withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.p")
    return found.select(
        F.col("id").alias(id_col), F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.s")).alias("start"), length.alias("length"),
        period.alias("period"), F.floor(length * 1000 / period).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
