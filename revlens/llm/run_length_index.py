"""Remove long passages that occur more than once, by a run-length index of the repetitive part.

A Burrows-Wheeler transform of repetitive text consists of few runs. Within a run, the longest
match of a position is that of the position before it, less one, so matches are worked out at
run ends only and streamed through the text from there.

One such index can't span a corpus, so the corpus is cut into independent ones. Each window of
`length` bytes chooses an anchor, a short string inside it that depends on the window's bytes
alone. Equal windows therefore share their anchor. Neighbouring windows with one anchor form a
block, and only blocks whose anchor occurs again are indexed, together with the blocks that
share it. Blocks whose anchor always stands in the same text are repeated as a whole and need
no index. Blocks of a very common anchor are cut finer, and where even the finer pieces are too
many different ones for an index, their windows are counted one by one.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.rows import read, row_key, saved, sized
from revlens.llm.shingles import BYTE, U, prefix_hash, span_hash, text_blocks

LENGTH = 200
ANCHOR = 32                 # bytes of an anchor
INDEX_BYTES = 1_500_000     # text in one index, as far as whole groups of blocks allow
CROWDED = 20_000            # occurrences of an anchor from which its blocks are cut finer, and different pieces from which windows are counted
FINE = 8                    # windows in such a finer block
SPLIT_BITS = 9
END = 256


class RunLengthIndex:
    """Run-compressed transform of a few strings, with match lengths at the ends of its runs."""

    def __init__(self, strings: list[bytes]):
        sizes = np.array([len(s) for s in strings])
        self.first = np.concatenate([[0], np.cumsum(sizes + 1)])
        n = int(self.first[-1])
        owner = np.repeat(np.arange(len(strings)), sizes + 1)
        self.text = np.full(n, END, np.uint16)
        self.text[np.arange(n) != self.first[owner + 1] - 1] = np.frombuffer(b"".join(strings), np.uint8)
        left = self.first[owner + 1] - 1 - np.arange(n)
        # order by the first five symbols; a string's end is a symbol of its own
        key = np.zeros(n, U)
        padded = np.concatenate([self.text, np.zeros(5, np.uint16)])
        for j in range(5):
            key = (key << U(SPLIT_BITS)) | np.where(j <= left, padded[j:j + n], 0).astype(U)
        key = (key << U(19)) | np.where(left < 5, owner, 0).astype(U)
        self.ranks: list[tuple[int, np.ndarray]] = []
        depth = 5
        while True:
            order = np.argsort(key)
            ranked = key[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
            self.ranks.append((depth, rank))
            if rank[order[-1]] == n - 1:
                break
            # as many ranks as fit a key, each from where the one before ends
            bits = max(int(n).bit_length(), 1)
            steps = min(3, 63 // bits)
            key = np.zeros(n, U)
            for j in range(steps):
                key = (key << U(bits)) | rank[np.minimum(np.arange(n) + j * depth, n - 1)].astype(U)
            depth *= steps
        self.order = order
        before = self.text[order - 1]
        self.ends = np.concatenate([[True], (before[1:] != before[:-1]) | (before[1:] == END), [True]])

    def _common(self, p: np.ndarray, q: np.ndarray) -> np.ndarray:
        """Length of the common start of the suffixes at p and q."""
        size, last = np.zeros(len(p), np.int64), len(self.text) - 1
        for depth, rank in reversed(self.ranks):
            for _ in range(2):
                size += depth * (rank[np.minimum(p + size, last)] == rank[np.minimum(q + size, last)])
        alive = np.ones(len(p), bool)
        for _ in range(4):
            a, b = self.text[np.minimum(p + size, last)], self.text[np.minimum(q + size, last)]
            alive &= (a == b) & (a != END)
            size += alive
        return size

    def longest_matches(self) -> np.ndarray:
        """For each position, the length of its longest match anywhere else."""
        n, order = len(self.text), self.order
        out = np.zeros(n, np.int64)
        inner = np.flatnonzero(self.ends[1:-1])
        size = self._common(order[inner], order[inner + 1])
        for at, edge in ((order[inner + 1], order[0]), (order[inner], order[-1])):
            known = np.full(n, -1, np.int64)
            known[at] = size + at
            known[edge] = edge
            source = np.maximum.accumulate(np.where(known >= 0, np.arange(n), 0))
            np.maximum(out, known[source] - np.arange(n), out=out)
        return out


def _blocks(data: np.ndarray, starts: np.ndarray, length: int):
    """Blocks of one run of texts: text, first and last window (offsets in `data`), anchor place, anchor and block hash."""
    n = len(data) - length + 1
    if n < 1:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, U),) * 2 + (None,)
    running = prefix_hash(BYTE[data])
    at = np.arange(len(data) - ANCHOR + 1)
    grams = span_hash(running, at, at + ANCHOR)
    ranked = (grams & ~U(0xFFFFFFFF)) | at.astype(U)   # leftmost of equal ones
    wide = length - ANCHOR + 1
    rows = np.concatenate([ranked, np.full(-len(ranked) % wide, ~U(0))]).reshape(-1, wide)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    chosen = (np.minimum(behind[:n], ahead[wide - 1:wide - 1 + n]) & U(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:n]
    inside = np.arange(n) + length <= starts[text + 1]
    opens = inside.copy()
    opens[1:] &= (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])
    closes = inside.copy()
    closes[:-1] &= opens[1:] | ~inside[1:]
    low, high = np.flatnonzero(opens), np.flatnonzero(closes)
    return text[low], low, high, chosen[low], grams[chosen[low]], span_hash(running, low, high + length), running


def _anchors(texts: DataFrame, length: int) -> DataFrame:
    """key, anchor, block, low, high, place: one row per block of every text; offsets in bytes."""
    def find(batches):
        for batch in batches:
            for row, data, starts in text_blocks(batch["body"]):
                text, low, high, place, anchor, block, _ = _blocks(data, starts, length)
                base = starts[text]
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].take(pa.array(row + text)), pa.array(anchor.view(np.int64)), pa.array(block.view(np.int64)),
                     *(pa.array((x - base).astype(np.int64)) for x in (low, high, place))], ["key", "anchor", "block", "low", "high", "place"])

    key = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(find, f"key {key}, anchor long, block long, low long, high long, place long")


def _cut(texts: DataFrame, blocks: DataFrame, length: int, crowded: int) -> DataFrame:
    """The blocks with their bytes; those of crowded anchors in finer pieces under anchors of their own.

    A finer anchor is what all windows of the piece have in common, so equal windows still meet.
    """
    kind = texts.schema["key"].dataType.simpleString()
    wanted = saved(blocks.groupBy("key").agg(F.collect_set(F.struct("anchor", "block", "low", "high", "place", "n")).alias("blocks")))
    texts = texts.join(sized(wanted.select("key")), "key", "left_semi")

    def cut(batches):
        for batch in batches:
            rows = []
            for key, body, own in zip(batch["key"], batch["body"], batch["blocks"]):
                data = body.as_py().encode()
                for b in own.as_py():
                    if b["n"] < crowded:
                        rows.append((key.as_py(), b["anchor"], b["block"], b["low"], b["high"], data[b["low"]:b["high"] + length]))
                        continue
                    start = b["low"]
                    while start <= b["high"]:
                        stop = min(b["high"], b["place"] - (b["place"] - start) // FINE * FINE)
                        edge = b["place"] - (b["place"] - start) // FINE * FINE
                        core, whole = data[edge:edge - FINE + 1 + length], data[start:stop + length]
                        names = [int.from_bytes(hashlib.blake2b(x, digest_size=8).digest(), "little", signed=True) for x in (core, whole)]
                        rows.append((key.as_py(), *names, start, stop, whole))
                        start = stop + 1
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (batch["key"].type, *[pa.int64()] * 4, pa.binary()))],
                                             ["key", "anchor", "block", "low", "high", "bytes"])

    return texts.join(wanted, "key").select("key", "body", "blocks").mapInArrow(
        cut, f"key {kind}, anchor long, block long, low long, high long, bytes binary")


def _matches(blocks: DataFrame, length: int) -> DataFrame:
    """anchor, block, from, to: windows of a block (counted from its start) that occur elsewhere."""
    distinct = blocks.groupBy("anchor", "block").agg(F.first("bytes").alias("bytes"), F.count("*").alias("n"))

    def index(batches):
        names = ["anchor", "block", "from", "to"]

        def run(rows):
            anchors, ids, strings, counts = zip(*rows)
            found = RunLengthIndex(list(strings))
            again = np.zeros(len(found.text) + 1, bool)
            again[:-1] = found.longest_matches() >= length
            for k, n in enumerate(counts):
                if n > 1:  # the block itself occurs again
                    again[found.first[k]:found.first[k] + len(strings[k]) - length + 1] = True
            a = np.flatnonzero(again[:-1] & ~np.concatenate([[False], again[:-2]]))
            b = np.flatnonzero(again[:-1] & ~again[1:])
            own = np.searchsorted(found.first, a, "right") - 1
            return pa.RecordBatch.from_arrays([pa.array(np.array(anchors, np.int64)[own]), pa.array(np.array(ids, np.int64)[own]),
                                               pa.array(a - found.first[own]), pa.array(b - found.first[own])], names)

        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("anchor", "block", "bytes", "n"))):
                if size >= INDEX_BYTES and row[0] != rows[-1][0]:
                    yield run(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2])
        if rows:
            yield run(rows)

    grouped = distinct.repartition("anchor").sortWithinPartitions("anchor")
    return grouped.mapInArrow(index, "anchor long, block long, from long, to long")


def _crowded_pieces(pieces: DataFrame, crowded: int) -> DataFrame:
    """Anchors of so many different pieces that one index should not hold them."""
    return sized(pieces.select("anchor", "block").distinct().groupBy("anchor").agg(F.count("*").alias("n"))
                 .filter(F.col("n") >= crowded).select("anchor"))


def _counted(blocks: DataFrame, length: int) -> DataFrame:
    """The same as `_matches`, by counting single windows: no task has to hold all blocks of an anchor."""
    hashes = F.transform(F.sequence(F.lit(1), F.length("bytes") - length + 1),
                         lambda i: F.xxhash64(F.substring(F.col("bytes"), i, F.lit(length))))
    distinct = saved(blocks.groupBy("anchor", "block").agg(F.first("bytes").alias("bytes"), F.count("*").alias("n"))
                     .select("anchor", "block", "n", hashes.alias("windows")))
    windows = distinct.select("anchor", "block", "n", F.posexplode("windows").alias("from", "window"))
    again = sized(windows.groupBy("anchor", "window").agg(F.sum("n").alias("n")).filter("n > 1").drop("n"))
    at = F.col("from").cast("long")
    return windows.join(again, ["anchor", "window"]).select("anchor", "block", at.alias("from"), at.alias("to"))


def _merged(ranges: Column) -> Column:
    """Sorted ranges with those that touch or overlap made one."""
    kind = "array<struct<low:bigint,high:bigint>>"

    def step(acc: Column, r: Column) -> Column:
        apart = r["low"] > acc["high"]
        return F.struct(F.when(apart, r["low"]).otherwise(acc["low"]).alias("low"), F.greatest(acc["high"], r["high"]).alias("high"),
                        F.when(apart, F.concat(acc["done"], F.array(F.struct(acc["low"].alias("low"), acc["high"].alias("high")))))
                        .otherwise(acc["done"]).alias("done"))

    start = F.struct(F.get(ranges, F.lit(0))["low"].alias("low"), F.get(ranges, F.lit(0))["high"].alias("high"), F.array().cast(kind).alias("done"))
    return F.aggregate(ranges, start, step, lambda acc: F.concat(acc["done"], F.array(F.struct(acc["low"].alias("low"), acc["high"].alias("high")))))


def repeated_ranges(texts: DataFrame, length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """key and ranges (low, high: bytes, end exclusive, in order and apart) to remove from `texts` (key, body)."""
    anchors = _anchors(texts, length)
    again = saved(anchors.groupBy("anchor").agg(F.count("*").alias("n"), F.min("block").alias("a"), F.max("block").alias("b"))
                  .filter("n > 1").select("anchor", "n", (F.col("a") != F.col("b")).alias("mixed")))
    found = saved(anchors.join(again, "anchor"))
    whole = found.filter("not mixed").select("key", "low", (F.col("high") + length).alias("high"))
    mixed = found.filter("mixed").drop("mixed")
    blocks = _cut(texts, mixed, length, crowded)
    # blocks left whole are known by now; only the finer ones have to be cut again
    pieces = mixed.filter(F.col("n") < crowded).select("key", "anchor", "block", "low")
    fine = mixed.filter(F.col("n") >= crowded)
    if fine.isEmpty():
        matches = saved(_matches(blocks, length))
    else:
        finer = _cut(texts, fine, length, crowded)
        pieces = pieces.union(finer.select("key", "anchor", "block", "low"))
        # where a shared passage ends, every neighbourhood makes another piece with the same anchor
        still = _crowded_pieces(finer, crowded)
        matches = saved(_matches(blocks.join(still, "anchor", "left_anti"), length))
        if not still.isEmpty():
            matches = matches.union(saved(_counted(finer.join(still, "anchor", "left_semi"), length)))
    partly = (pieces.join(matches, ["anchor", "block"])
              .select("key", (F.col("low") + F.col("from")).alias("low"), (F.col("low") + F.col("to") + length).alias("high")))
    ranges = whole.union(partly).groupBy("key").agg(F.array_sort(F.collect_set(F.struct("low", "high"))).alias("ranges"))
    return ranges.select("key", _merged(F.col("ranges")).alias("ranges"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   crowded: int = CROWDED) -> DataFrame:
    """Texts without every byte that a `length`-byte string occurring anywhere else covers.

    One row per input row: id, kept (the remaining bytes), n_bytes, n_removed and n_spans.
    Strings are judged on the input; other places in the same text count, and so do repeated
    rows. Matches never cross texts. Null and empty texts keep their zero bytes.
    """
    body = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(row_key(F.col(id_col), body).alias("key"), body.alias("body"))
    ranges = sized(repeated_ranges(texts, length, crowded), F.size("ranges"))

    def strip(batches):
        for batch in batches:
            kept, counts = [], []
            for body, own in zip(batch["body"], batch["ranges"]):
                data, out, at, spans = body.as_py().encode(), [], 0, 0
                for r in own.as_py() or ():
                    spans += 1
                    out.append(data[at:r["low"]])
                    at = r["high"]
                kept.append(b"".join([*out, data[at:]]))
                counts.append((len(data), len(data) - len(kept[-1]), spans))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in zip(*counts))],
                                             ["id", "kept", "n_bytes", "n_removed", "n_spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return texts.join(ranges, "key", "left").select("key.id", "body", "ranges").mapInArrow(
        strip, f"id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that occur elsewhere too."""
    return remove_repeats(read(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
