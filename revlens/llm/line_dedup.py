"""Drop lines that many documents share.

Every line is normalised (trimmed, A-Z lower-cased), exploded and hashed. One aggregation
counts the distinct documents of each hash and finds the smallest id among them. Lines
found in enough documents go everywhere but there, and each text is put together again
from its remaining lines by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.rows import WHITE, ascii_lower, read, row_key

MIN_CHARS = 10
MIN_DOCUMENTS = 2


def _line_hashes(text: Column, min_chars: int) -> Column:
    """One hash per line in order; null for lines whose key is too short to count."""
    keys = F.transform(F.split(ascii_lower(text), "\n", -1), lambda x: F.btrim(x, F.lit(WHITE)))
    return F.transform(keys, lambda x: F.when(F.length(x) >= min_chars, F.unhex(F.md5(x))))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Texts without the lines that at least `min_documents` documents hold.

    Returns one row per input row: `document` (the input row as it was, all columns),
    `kept_text`, `n_lines` and `n_dropped`. A shared line stays in the document with the
    smallest id, with all its repeats there. Lines whose key is shorter than `min_chars`
    code points always stay. A null or empty text is one empty line. Rows that repeat an id
    count as one document. Rows without an id keep their lines, which count for no one.
    """
    rows = docs.select(F.struct("*").alias("document"), F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    rows = rows.withColumn("key", row_key(F.col("id"), F.col("body")))
    lines = (rows.filter(F.col("id").isNotNull())
             .select("key", F.posexplode(_line_hashes(F.col("body"), min_chars)).alias("position", "line"))
             .filter(F.col("line").isNotNull()))
    shared = (lines.groupBy("line")
              .agg(F.min("key.id").alias("keeper"), F.count_distinct("key.id").alias("documents"))
              .filter(F.col("documents") >= min_documents).drop("documents"))
    dropped = (lines.join(shared, "line").filter(F.col("key.id") != F.col("keeper"))
               .groupBy("key").agg(F.collect_set("position").alias("dropped")))
    body = F.split("body", "\n", -1)
    out = rows.join(dropped, "key", "left").withColumn("lines", body)
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    text = F.array_join(F.transform(kept, lambda i: F.get(F.col("lines"), i)), "\n")
    return out.select("document",
                      F.when(F.col("dropped").isNull(), F.col("body")).otherwise(text).alias("kept_text"),
                      F.size("lines").cast("long").alias("n_lines"),
                      F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a digest of what stays, for every document of the corpus."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return dedup_lines(docs).select(
        "document.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
