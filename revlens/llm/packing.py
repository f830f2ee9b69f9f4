"""Pack tokenised documents into sequences of a fixed length, with as little padding as possible.

Only a histogram of lengths reaches the driver. Patterns of up to three lengths that fill a
sequence exactly are fitted to it by non-negative least squares and rounded to repeat counts;
what they leave over is packed best-fit, longest first, again by length alone. The result is a
list of slots (how many pieces of a length go where), and every piece finds its slot by its
rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revlens.llm.rows import read, saved

SEQUENCE_LENGTH = 2048
END_ID = 0
SHARDS = 64             # parts of each length that are ranked apart, so that no length is one task
FIT_ROUNDS = 400
# How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A run of white space this long may exhaust the stack of the fast encoder.
LONG_GAP = 10_000
GAP = re.compile(rf"(?<!\s)\s{{{LONG_GAP}}}")


class TextEncoder:
    """Token ids of a byte-level BPE file of the tokenizers library.

    The same vocabulary runs several times faster as merge ranks. Texts that spell out a
    special token go to the library itself, which reads it as that token, and so do texts with
    a very long run of white space.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.fast = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.full = Tokenizer.from_file(path)

    def __call__(self, text: str) -> list[int]:
        if any(s in text for s in self.special) or (len(text) >= LONG_GAP and GAP.search(text)):
            return self.full.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


def cut_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_LENGTH, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Pieces of every document: id, piece, start, length, ids_crc32.

    Each document is its token ids and an end id; a null text is empty. Those longer than
    `size` are cut into full pieces, and the first piece takes the remainder.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def pieces(batches):
        encode = TextEncoder(tokenizer)
        for batch in batches:
            out = []
            for key, text in zip(batch["id"], batch["body"]):
                ids = np.array([*encode(text), END_ID], dtype="<u4")
                first = (len(ids) - 1) % size + 1
                for k, start in enumerate([0, *range(first, len(ids), size)]):
                    end = first if k == 0 else start + size
                    out.append((key, k, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            yield pd.DataFrame(out, columns=["id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    cut = rows.mapInPandas(pieces, "id string, piece int, start long, length long, ids_crc32 long")
    return cut.withColumn("id", F.col("id").cast(kind))


def _patterns(present: np.ndarray, size: int) -> np.ndarray:
    """Rows of three lengths (0: none) that fill a sequence; few enough to fit at any corpus size."""
    have = np.zeros(size + 1, bool)
    have[present] = True
    have[0] = True
    a = np.arange(size // 3 + 1)[:, None]
    gaps = np.unique(np.round(np.geomspace(1, size / 2, 24)).astype(int))
    b = a + np.concatenate([[0], gaps])
    b = np.where(a == 0, np.nan, b)
    triples = np.stack(np.broadcast_arrays(a, b, size - a - b), -1).reshape(-1, 3)
    triples = triples[(triples[:, 2] >= triples[:, 1]) & ~np.isnan(triples[:, 1])]
    x = np.arange(size // 2 + 1)
    pairs = np.stack([np.zeros_like(x), x, size - x], -1)
    rows = np.concatenate([pairs, triples]).astype(int)
    return rows[have[rows].all(1)]


def _fit(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Repeats of each pattern, not negative, that come closest to the counts in least squares."""
    def used(x):
        total = sum(np.bincount(patterns[:, k], x, len(counts)) for k in range(3))
        total[0] = 0
        return total

    target = counts.astype(float)
    target[0] = 0
    gain = target[patterns].sum(1)
    x = np.full(len(patterns), target.sum() / max(len(patterns), 1) / 2)
    for _ in range(FIT_ROUNDS):
        x *= gain / np.maximum(used(x)[patterns].sum(1), 1e-9)
    return x


def _within(patterns: np.ndarray, repeats: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The repeats, lowered where patterns together would take more pieces than there are."""
    lengths, owner = patterns.ravel(), np.repeat(np.arange(len(patterns)), 3)
    order = np.lexsort((owner, lengths))
    lengths, owner = lengths[order], owner[order]
    take = repeats[owner]
    before = np.cumsum(take) - take
    first = np.searchsorted(lengths, lengths)
    left = np.maximum(counts[lengths] - (before - before[first]), 0)
    left[lengths == 0] = take[lengths == 0]
    out = repeats.copy()
    # a length that stands k times in a pattern is met k times, each after the ones before
    np.minimum.at(out, owner, np.minimum(take, left))
    return out


def plan_slots(counts: np.ndarray, size: int = SEQUENCE_LENGTH) -> np.ndarray:
    """Rows (length, first rank, number of pieces, first sequence, offset) that place all pieces.

    counts[l] is the number of pieces of length l. A row's pieces go to as many sequences in a row.
    """
    counts = counts.astype(np.int64).copy()
    runs: list[tuple[tuple[int, ...], int]] = []
    patterns = _patterns(np.flatnonzero(counts), size)
    if len(patterns):
        total = np.floor(np.cumsum(_fit(patterns, counts)) + 0.5).astype(np.int64)
        repeats = _within(patterns, np.diff(total, prepend=0), counts)
        for lengths, n in zip(patterns[repeats > 0], repeats[repeats > 0]):
            runs.append((tuple(int(v) for v in lengths if v)[::-1], int(n)))
            for v in runs[-1][0]:
                counts[v] -= n
    # best fit for the rest: groups of equal sequences, by the room that they still have
    room: list[int] = []
    groups: dict[int, list[list]] = {}

    def add(lengths: tuple[int, ...], n: int) -> None:
        free = size - sum(lengths)
        if free not in groups:
            insort(room, free)
            groups[free] = []
        groups[free].append([lengths, n])

    for length in range(size, 0, -1):
        n = int(counts[length])
        while n:
            at = bisect_left(room, length)
            if at == len(room):
                fits = size // length
                if n >= fits:
                    add((length,) * fits, n // fits)
                    n %= fits
                else:
                    add((length,) * n, 1)
                    n = 0
                continue
            free = room[at]
            lengths, m = groups[free].pop()
            if not groups[free]:
                del groups[free], room[at]
            k = min(m, n)
            if m > k:
                add(lengths, m - k)
            add((*lengths, length), k)
            n -= k
    runs += [(lengths, n) for same in groups.values() for lengths, n in same]
    slots, sequence, rank = [], 0, np.zeros(size + 1, np.int64)
    for lengths, n in runs:
        offset = 0
        for v in lengths:
            slots.append((v, rank[v], n, sequence, offset))
            rank[v] += n
            offset += v
        sequence += n
    return np.array(slots, dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, size: int = SEQUENCE_LENGTH, shards: int = SHARDS) -> DataFrame:
    """`pieces` (any columns, among them `length` from 1 to `size`) with `sequence_id` and `offset`.

    Every piece is placed whole; offsets run from 0 without gaps. Rows that are equal take any
    of their places. An empty input gives an empty result.
    """
    names = pieces.columns
    shard = F.pmod(F.xxhash64(*names), F.lit(shards)).cast("int")
    pieces = saved(pieces.select(F.struct("*").alias("p"), F.col("length").alias("len"), shard.alias("shard")))
    tally = pieces.groupBy("len", "shard").count().toPandas()  # at most size x shards rows
    table = np.zeros((size + 1, shards), np.int64)
    table[tally["len"], tally["shard"]] = tally["count"]
    before = np.cumsum(table, 1) - table
    slots = plan_slots(table.sum(1), size)
    slots = slots[np.lexsort((slots[:, 1], slots[:, 0]))]
    wide = 1 << 48
    keys = slots[:, 0] * wide + slots[:, 1]
    order = Window.partitionBy("len", "shard").orderBy(*(F.col(f"p.{c}") for c in names))

    def place(batches):
        for b in batches:
            length, shard, rank = (b[c].to_numpy().astype(np.int64) for c in ("len", "shard", "rank"))
            rank += before[length, shard] - 1
            at = np.searchsorted(keys, length * wide + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(b[c] for c in names), pa.array(slots[at, 3] + rank - slots[at, 1]), pa.array(slots[at, 4])],
                [*names, "sequence_id", "offset"])

    ranked = pieces.select("p.*", "len", "shard", F.row_number().over(order).alias("rank"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name not in ("len", "shard", "rank"))
    return ranked.mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_LENGTH) -> DataFrame:
    """Where each piece of each document goes: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    return pack(cut_documents(docs, tokenizer, size), size).withColumnRenamed("id", "doc_id")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """The packing of the whole corpus into training sequences."""
    return pack_documents(read(spark, folder, "documents"), default_tokenizer())
