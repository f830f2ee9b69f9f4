"""Prepare a text corpus for training: the stages, in order, and how to run them.

Every stage takes (spark, docs, folder), with `docs` as the stage before left it and `folder`
for the labels and the benchmark, and returns a DataFrame. All but the last return the columns
of the documents. Empty tables pass through; columns of any other name are kept as they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import decontamination, line_dedup, packing, token_groups, toxicity
from revlens.llm.rows import read, row_key, saved, sized, stored
from revlens.session import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold. Empty and null texts are scored too."""
    model = toxicity.model_for(docs, read(spark, folder, "labels"))
    rows = docs.select(F.struct("*").alias("document"), F.coalesce("text", F.lit("")).alias("body"))
    return model.score(rows).filter(F.col("score") < toxicity.THRESHOLD).select("document.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that one with a smaller id holds already. Null texts become empty."""
    kept = line_dedup.dedup_lines(docs)
    document = F.col("document").withField("text", F.col("kept_text")).withField("n_chars", F.length("kept_text").cast("long"))
    return kept.select(document.alias("document")).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, similarity 0.8.

    The one with the smallest id stays, documents without an id last. Rows that repeat an id, or have
    none, are documents of their own, so of equal rows one stays too. Texts without words, such as
    those that lost all their lines, are copies of each other.
    """
    rows = stored(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")))
    linked = token_groups.link_similar(rows.select("row", "document.text"), id_col="row", percent=80, size=5)
    group = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(-1)
    placed = saved(linked.select(F.col("id").alias("row"), group.alias("group")).join(rows.select("row", "document.doc_id"), "row"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = placed.groupBy("group").agg(F.min(order).alias("first"))
    copies = placed.join(first, "group").filter(F.col("row") != F.col("first.row")).select("row")
    return rows.join(sized(copies), "row", "left_anti").select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    key = row_key(F.col("doc_id"), F.col("text"))
    found = decontamination.find_items(docs.select(key.alias("key"), "text"), read(spark, folder, "benchmark"), id_col="key")
    leaks = sized(found.select(F.col("id").alias("leak")).distinct())
    return docs.join(leaks, key == F.col("leak"), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where every piece of every document goes in the training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("n-gram jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents in `folder`; each result is kept in the shared folder."""
    docs = read(spark, folder, "documents")
    path = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{k}")
        docs = spark.read.parquet(f"{path}/{k}")
    return docs
