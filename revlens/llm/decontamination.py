"""Find benchmark items in documents.

A window as long as an item slides over each text, and every window gets a SimHash fingerprint
of its word shingles. The items' fingerprints lie in an index of small blocks: two fingerprints
within the radius agree in at least one block, so the index misses none of them. The weighted
Jaccard similarity of the shingles then decides. Windows without any shingle of an item of
their length have similarity 0 to it and are skipped before that, which loses nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.rows import read
from revlens.llm.shingles import BASE, U, mix, shingle_hashes, text_blocks, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
BITS = 256                     # of a fingerprint; with 128, one window in 500 at the least similarity lies outside the radius
BLOCKS = BITS // 4             # of 4 bits each
RADIUS = BLOCKS - 1            # differing bits at most: one block stays equal
ITEMS_AT_ONCE = 20_000         # items per pass over the documents, which bounds what tasks hold


def _signs(hashes: np.ndarray) -> np.ndarray:
    """+1 or -1 for each bit that a shingle votes on."""
    wide = np.stack([mix(hashes + U(k * BASE % (1 << 64))) for k in range(BITS // 64)], 1)
    return np.unpackbits(wide.view(np.uint8), axis=1).astype(np.int32) * 2 - 1


def _nibbles(votes: np.ndarray) -> np.ndarray:
    """Fingerprints as blocks of 4 bits, from the summed votes."""
    packed = np.packbits(votes > 0, axis=1)
    return np.stack([packed >> 4, packed & 15], 2).reshape(len(votes), BLOCKS)


DIFFERING = np.array([bin(i).count("1") for i in range(16)], np.uint8)


def weighted_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Shingles weigh as often as they occur."""
    keys, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    x = np.bincount(where[:len(a)], minlength=len(keys))
    y = np.bincount(where[len(a):], minlength=len(keys))
    return float(np.minimum(x, y).sum() / max(np.maximum(x, y).sum(), 1))


class ItemIndex:
    """Fingerprints and shingles of benchmark items that have the same shingle size."""

    def __init__(self, items: list[tuple[int, int, np.ndarray]], size: int):
        """items: number, words and shingle hashes of each."""
        self.items, self.size = items, size
        self.tokens = np.unique(np.concatenate([s for _, _, s in items]))
        self.holders: dict[int, set[int]] = {}
        for k, (_, words, hashes) in enumerate(items):
            for h in hashes.tolist():
                self.holders.setdefault(h, set()).add(words)
        self.of_length: dict[int, np.ndarray] = {}
        for k, (_, words, _) in enumerate(items):
            self.of_length.setdefault(words, []).append(k)
        self.of_length = {w: np.array(k) for w, k in self.of_length.items()}
        prints = np.concatenate([_nibbles(_signs(s).sum(0, keepdims=True)) for _, _, s in items])
        # per length: the prints, and for each block and value a bit set of the items that have it
        self.index = {}
        for words, own in self.of_length.items():
            table = np.zeros((BLOCKS, 16, -(-len(own) // 8)), np.uint8)
            bits = np.packbits(np.eye(len(own), dtype=bool), axis=1)
            for k, nibbles in enumerate(prints[own]):
                table[np.arange(BLOCKS), nibbles] |= bits[k]
            self.index[words] = (prints[own], table)

    def search(self, hashes: np.ndarray, similarity: float):
        """(item, similarity, first word, words) for every item found in one text, its best window."""
        hits = np.flatnonzero(np.isin(hashes, self.tokens))
        if not len(hits):
            return
        longest = max(self.of_length)
        best: dict[int, tuple[float, int, int]] = {}
        for part in np.split(hits, np.flatnonzero(np.diff(hits) > longest) + 1):
            lengths = set().union(*(self.holders[h] for h in hashes[part].tolist()))
            low = max(0, part[0] - longest)
            region = hashes[low:part[-1] + longest + 1]
            votes = np.concatenate([np.zeros((1, BITS), np.int32), np.cumsum(_signs(region), 0, dtype=np.int32)])
            for words in lengths:
                span = max(words - self.size + 1, 1)
                # a text's end may cut the last window short
                starts = np.arange(max(len(region) - span, 0) + 1)
                ends = np.minimum(starts + span, len(region))
                prints = _nibbles(votes[ends] - votes[starts])
                own, table = self.index[words][0], self.index[words][1]
                found = np.bitwise_or.reduce(table[np.arange(BLOCKS), prints], axis=1)
                at, k = np.nonzero(np.unpackbits(found, axis=1, count=len(own)))
                apart = DIFFERING[prints[at] ^ own[k]].sum(1)
                for s, j in zip(at[apart <= RADIUS].tolist(), k[apart <= RADIUS].tolist()):
                    item = int(self.of_length[words][j])
                    exact = weighted_jaccard(region[s:ends[s]], self.items[item][2])
                    if exact >= similarity and exact > best.get(item, (0,))[0]:
                        best[item] = (exact, low + s, words)
        for item, (exact, start, words) in best.items():
            yield self.items[item][0], exact, start, words


def _hashes(texts: list[str], size: int):
    """Words, and hashes of the whole shingles, of each text."""
    import pyarrow as pa
    for _, data, starts in text_blocks(pa.array(texts, pa.string())):
        words, first = word_hashes(data, starts)
        hashes, whole = shingle_hashes(words, first, size)
        for a, b in zip(first[:-1], first[1:]):
            yield int(b - a), hashes[a:b][whole[a:b]]


def find_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", similarity: float = SIMILARITY, size: int = SHINGLE) -> DataFrame:
    """Items found in documents, one row each: id, item_id, similarity, first_word, n_words.

    The row tells the best window. An item of fewer words than a shingle has to occur whole.
    Null and empty texts hold nothing and items without words are found nowhere. Repeated
    documents and items give repeated rows. Items are taken in blocks of bounded size.
    """
    kind, item_kind = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    schema = f"id {kind}, item_id string, similarity double, first_word long, n_words long"
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    items = benchmark.filter(F.col(item_text_col).isNotNull()).select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("body"))
    parts = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = None
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item", "body"), F.lit(parts)) == part).collect()

        def search(batches, rows=rows):
            import pyarrow as pa
            by_size: dict[int, list] = {}
            for k, (words, hashes) in enumerate(_hashes([r.body for r in rows], size)):
                if words >= size:
                    by_size.setdefault(size, []).append((k, words, hashes))
                elif words:
                    short = next(_hashes([rows[k].body], words))[1]
                    by_size.setdefault(words, []).append((k, words, short))
            indexes = [ItemIndex(own, n) for n, own in by_size.items()]
            for batch in batches:
                at, out = [], []
                for row, data, starts in text_blocks(batch["body"]):
                    words, first = word_hashes(data, starts)
                    for index in indexes:
                        hashes, whole = shingle_hashes(words, first, index.size)
                        hit = whole & np.isin(hashes, index.tokens)
                        owner = np.unique(np.searchsorted(first, np.flatnonzero(hit), "right") - 1)
                        for k in owner.tolist():
                            a, b = first[k], first[k + 1]
                            for item, exact, start, n in index.search(hashes[a:b][whole[a:b]], similarity):
                                at.append(row + k)
                                out.append((rows[item].item, exact, start, n))
                frame = pd.DataFrame(out, columns=["item_id", "similarity", "first_word", "n_words"])
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(at, pa.int64())), pa.array(frame["item_id"], pa.string()), pa.array(frame["similarity"], pa.float64()),
                     pa.array(frame["first_word"], pa.int64()), pa.array(frame["n_words"], pa.int64())],
                    ["id", *frame.columns])

        some = texts.mapInArrow(search, schema)
        found = some if found is None else found.union(some)
    return found.withColumn("item_id", F.col("item_id").cast(item_kind))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document of the corpus holds."""
    return find_items(read(spark, folder, "documents"), read(spark, folder, "benchmark")).withColumnRenamed("id", "doc_id")
