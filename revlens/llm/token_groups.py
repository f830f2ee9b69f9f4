"""Join documents whose shingle sets are nearly equal, through a matrix of tokens and groups.

Documents with equal sets are one class. Classes that resemble the hub of one of their rarest
shingles are linked first, and the components so found are the groups. The token-group matrix
says which groups hold a shingle, with the sizes and the best remaining overlap of their
members. A class is then compared with the members of a foreign group only if the matrix leaves
room for the wanted overlap. Only the rarest shingles of each set enter the matrix: two sets
similar enough always share one of those.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.components import connected
from revlens.llm.rows import read, saved, sized
from revlens.llm.shingles import U, mix, shingle_counts, shingle_sets

PERCENT = 90
SHINGLE = 3
BUCKETS = 1 << 20      # counters of shingle frequency; a fixed table of 4 MB for any corpus
CHUNK = 1 << 14
FIRST_SUMS = 1 << 10   # tasks' counters are added up in this many groups, and then those sums


def _frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """Rarity level of each counter, from the shingles of all texts. Levels are logarithmic."""
    def tally(batches):
        counts = shingle_counts(batches, size, BUCKETS).reshape(-1, CHUNK)
        part = TaskContext.get().partitionId() % FIRST_SUMS
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(np.full(len(counts), part)), pa.array([c.tobytes() for c in counts])],
                                         ["chunk", "part", "counts"])

    def add(rows):
        total = sum(np.frombuffer(c, np.int64) for c in rows["counts"])
        return rows.head(1).assign(counts=[total.tobytes()])

    row = "chunk long, part long, counts binary"
    sums = texts.select("body").mapInArrow(tally, row).groupBy("chunk", "part").applyInPandas(add, row)
    rows = sums.groupBy("chunk").applyInPandas(add, row).collect()
    out = np.zeros((BUCKETS // CHUNK, CHUNK), np.int64)
    for r in rows:
        out[r.chunk] = np.frombuffer(bytes(r.counts), np.int64)
    return np.round(16 * np.log2(out.ravel() + 1)).astype(np.uint16)


def _sketches(texts: DataFrame, size: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Per text: set size, a 128-bit digest of the set, and its rarest shingles in order."""
    kind = texts.schema["id"].dataType.simpleString()

    def sketch(batches):
        for batch in batches:
            n, one, two, rare = [], [], [], []
            for _, found in shingle_sets(batch["body"], size):
                n.append(len(found))
                one.append(int(mix(found).sum(dtype=U).astype(np.int64)))
                two.append(int(mix(found ^ U(0x5555AAAA3333CCCC)).sum(dtype=U).astype(np.int64)))
                keep = len(found) - -(-percent * len(found) // 100) + 1 if len(found) else 0
                order = (levels[found & U(BUCKETS - 1)].astype(U) << U(52)) | (found >> U(12))
                first = np.argpartition(order, keep - 1)[:keep] if 0 < keep < len(found) else np.arange(len(found))[:keep]
                rare.append(found[first[np.argsort(order[first])]].astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(rare, pa.list_(pa.int64()))],
                ["id", "size", "one", "two", "rare"])

    return texts.mapInArrow(sketch, f"id {kind}, size long, one long, two long, rare array<long>")


def _needed(a: Column, b: Column, percent: int) -> Column:
    """Shared shingles that sets of these sizes need: the least o with 100 o >= percent (a + b - o)."""
    return F.ceil(percent * (a + b) / F.lit(100 + percent)).cast("long")


def _possible(q: str, x: str, percent: int) -> Column:
    """Whether the sets still can be similar, given the places of a first shared shingle."""
    left = F.least(F.col(f"{q}.size") - F.col(f"{q}.place"), F.col(f"{x}.size") - F.col(f"{x}.place"))
    return (100 * F.col(f"{x}.size") >= percent * F.col(f"{q}.size")) & (left >= _needed(F.col(f"{q}.size"), F.col(f"{x}.size"), percent))


def _pairs(a: Column, b: Column, rows: DataFrame) -> DataFrame:
    return rows.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()


def _similar(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough, by exact count.

    The texts travel to their pairs and are hashed there, since texts compress and hashes don't.
    """
    kind = texts.schema["id"].dataType.simpleString()

    def compare(batches):
        for batch in batches:
            ok = []
            for (_, s), (_, t) in zip(shingle_sets(batch["s"], size), shingle_sets(batch["t"], size), strict=True):
                shared = len(np.intersect1d(s, t, assume_unique=True))
                ok.append(100 * shared >= percent * (len(s) + len(t) - shared))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(ok, pa.bool_()))

    pairs = sized(pairs)
    ends = sized(pairs.select("b").distinct())
    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("body").alias("s")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("body").alias("t")).join(ends, "b", "left_semi"), "b"))
    return both.select("a", "b", "s", "t").mapInArrow(compare, f"a {kind}, b {kind}")


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT, size: int = SHINGLE) -> DataFrame:
    """One row per input row: id, n_shingles and component_id, the smallest id that links reach.

    Two documents link when the Jaccard similarity of their sets of `size`-word shingles is at
    least `percent` in a hundred. A text with fewer words is one shingle; without words it is
    linked to nothing. Rows that repeat an id should repeat the text. Rows without an id belong
    to the component of equal texts, and to none (null) when no such text has an id.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    rows = saved(_sketches(texts, size, percent, _frequencies(texts, size)))
    key = ["size", "one", "two"]
    classes = saved(rows.filter("size > 0").groupBy(*key).agg(F.min("id").alias("leader")))
    leaders = sized(classes.select(F.col("leader").alias("id"), *key))
    tokens = rows.join(leaders, ["id", *key], "left_semi").select("id", "size", F.posexplode("rare").alias("place", "token"))
    # the smaller set of a pair needs only this many of its shingles in the matrix
    short = F.col("size") - _needed(F.col("size"), F.col("size"), percent) + 1
    common = saved(tokens.groupBy("token").agg(F.count("*").alias("n"), F.min(F.when(F.col("place") < short, F.struct("place", "id", "size"))).alias("hub"))
                   .filter("n > 1 and hub is not null").select("token", "hub"))
    tokens = saved(tokens.join(common, "token"))
    other = tokens.select("id", "hub", F.struct("size", "place").alias("q"), F.col("hub").alias("x"))
    near = other.filter((F.col("id") != F.col("hub.id")) & (
        _possible("q", "x", percent) | _possible("x", "q", percent)))
    near = saved(_pairs(F.col("id"), F.col("hub.id"), near))
    links = saved(_similar(near, texts, size, percent))
    groups = connected(links)

    placed = saved(tokens.drop("hub").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")))
    member = placed.filter(F.col("place") < short)
    matrix = (member.groupBy("token", F.col("component").alias("other"))
              .agg(F.min("size").alias("least"), F.max("size").alias("most"), F.max(F.col("size") - F.col("place")).alias("left")))
    asked = placed.join(matrix, "token").filter(
        (F.col("component") != F.col("other")) & (100 * F.col("most") >= percent * F.col("size")) & (F.col("least") <= F.col("size"))
        & (F.least(F.col("size") - F.col("place"), F.col("left")) >= _needed(F.col("size"), F.greatest(
            F.col("least"), F.ceil(percent * F.col("size") / 100)), percent)))
    opened = (asked.select("token", "other", F.struct("id", "size", "place").alias("q"))
              .join(member.select("token", F.col("component").alias("other"), F.struct("id", "size", "place").alias("x")), ["token", "other"])
              .filter((F.col("x.size") <= F.col("q.size")) & _possible("q", "x", percent)))
    opened = _pairs(F.col("q.id"), F.col("x.id"), opened).join(near, ["a", "b"], "left_anti")
    more = _similar(opened, texts, size, percent)
    final = connected(links.union(more))
    named = classes.join(final.withColumnRenamed("id", "leader"), "leader", "left").select(
        *key, F.coalesce("component", "leader").alias("component_id"))
    return rows.join(named, key, "left").select("id", F.col("size").alias("n_shingles"), F.when(
        F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return link_similar(read(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
