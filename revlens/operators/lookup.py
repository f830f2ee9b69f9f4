"""Constant-time lookup of values by word inside an expression.

A map literal is searched from end to end for every lookup. Here each word gets a place of its own
in plain arrays, worked out once from its hash: words that share a bucket are moved on together,
by the smallest number of strides that brings all of them to free places.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BUCKET_WORDS = 3


def _array(values: list, kind: str) -> Column:
    """A literal array; read from text, so that its size doesn't make the plan larger."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{kind}>")


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % k for k in range(2, int(n ** 0.5) + 1))


class WordPlaces:
    """A place from 0 to `size` - 1 for every word of a set. Other words get any place, so test for membership first."""

    def __init__(self, spark: SparkSession, words: list[str]):
        rows = spark.createDataFrame([(w,) for w in words], "word string").select("word", F.xxhash64("word").alias("h")).collect()
        self.buckets = len(words) // BUCKET_WORDS + 1
        self.size = len(words) * 5 // 4 + 3
        while not (_is_prime(self.size) and self._place(rows)):  # two words that always land together need another size
            self.size += 1

    def _place(self, rows: list) -> bool:
        """Give every word its place; whether that worked out."""
        self.moves, self.places = [0] * self.buckets, {}
        groups: dict[int, list] = {}
        for r in rows:
            groups.setdefault(r.h % self.buckets, []).append((r.word, (r.h >> 32) % self.size, (r.h & 0xFFFFFFFF) % (self.size - 1) + 1))
        taken: set[int] = set()
        for bucket, members in sorted(groups.items(), key=lambda g: (-len(g[1]), g[0])):
            if len({m[1:] for m in members}) < len(members):
                return False
            for move in range(self.size * self.size):
                spots = [(start + move % self.size * stride + move // self.size) % self.size for _, start, stride in members]
                if len(set(spots)) == len(spots) and taken.isdisjoint(spots):
                    break
            else:
                return False
            self.moves[bucket] = move
            taken.update(spots)
            self.places.update(zip((m[0] for m in members), spots))
        return True

    def of(self, word: Column) -> Column:
        h = F.xxhash64(word)
        move = F.get(_array(self.moves, "bigint"), F.pmod(h, F.lit(self.buckets)).cast("int"))
        start = F.pmod(F.shiftright(h, 32), F.lit(self.size))
        stride = F.pmod(h.bitwiseAND(F.lit(0xFFFFFFFF)), F.lit(self.size - 1)) + 1
        return F.pmod(start + move % self.size * stride + F.floor(move / self.size), F.lit(self.size)).cast("int")

    def values(self, known: dict[str, float], default: float | None = None) -> Column:
        """An array with the value of each word at its place."""
        out = [default] * self.size
        for word, value in known.items():
            out[self.places[word]] = value
        return _array(out, "double")
