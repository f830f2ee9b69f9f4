"""Landed input tables with their fixed schemas.

Raw review and catalogue fields arrive as text on purpose: coercion is part of the jobs.
Every reader takes the folder as an argument; nothing here names a data location.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

REVIEW_TEXT_FIELDS = [
    "author_id", "rating", "is_recommended", "submission_time", "review_text", "skin_type",
    "product_id", "product_name", "brand_name", "price_usd",
    "total_pos_feedback_count", "total_neg_feedback_count",
]

# One row per line read from a review CSV shard; all review fields are raw text.
REVIEW_ROWS = T.StructType(
    [T.StructField("review_id", T.LongType()), T.StructField("shard", T.StringType()),
     T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in REVIEW_TEXT_FIELDS]
)

PRODUCT_CATALOG = T.StructType([T.StructField(c, T.StringType()) for c in [
    "product_id", "product_name", "brand_name", "ingredients", "primary_category",
    "secondary_category", "tertiary_category", "highlights", "loves_count", "price_usd"]])

POST_DATA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()), T.StructField("author", T.StringType()),
    T.StructField("score", T.IntegerType()), T.StructField("num_comments", T.IntegerType()),
    T.StructField("created_utc", T.DoubleType()), T.StructField("over_18", T.BooleanType()),
])

LISTING_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("community", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("after_cursor", T.StringType()),
    T.StructField("children", T.ArrayType(T.StructType([
        T.StructField("kind", T.StringType()), T.StructField("data", POST_DATA)]))),
])

SENTIMENT_LEXICON = T.StructType([
    T.StructField("token", T.StringType()), T.StructField("valence", T.DoubleType()),
    T.StructField("kind", T.StringType())])

KEYWORD_TAXONOMY = T.StructType([
    T.StructField("term_id", T.LongType()), T.StructField("family", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("priority", T.IntegerType()),
    T.StructField("pattern", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("target", T.StringType())])

BRAND_REGISTRY = T.StructType([
    T.StructField("brand_id", T.LongType()), T.StructField("brand_name", T.StringType()),
    T.StructField("first_loaded_at", T.TimestampType())])

SCHEMAS = {
    "review_rows": REVIEW_ROWS,
    "product_catalog": PRODUCT_CATALOG,
    "listing_pages": LISTING_PAGES,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "keyword_taxonomy": KEYWORD_TAXONOMY,
    "brand_registry": BRAND_REGISTRY,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, projected to the declared schema when one exists."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_review_shards(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read review CSV shards into the review_rows shape, aligned by column name.

    Each path is one shard: a file, or a folder of part files. Headers may differ: columns
    missing from a shard are null, unknown ones are dropped. Fields stay text as written
    (quoted line breaks included); empty ones are null. Shards without a line_no column are
    numbered in file order. Only header lines are read up front, then all shards with the
    same header are read together."""
    def reader():
        return (spark.read.option("header", True).option("multiLine", True).option("escape", '"'))

    by_header: dict[tuple, list[str]] = {}
    for path in paths:
        by_header.setdefault(tuple(reader().csv(path).columns), []).append(path)
    parts = [_aligned_shards(reader().schema(", ".join(f"`{c}` string" for c in header)).csv(same), header)
             for header, same in by_header.items()]
    return reduce(DataFrame.unionByName, parts)


def _aligned_shards(raw: DataFrame, header: tuple) -> DataFrame:
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    shard = F.regexp_extract(path, r"([^/]+)(/part-[^/]*)?$", 1)
    if "line_no" in header:
        line_no = F.col("line_no").try_cast("long")
    else:  # a file with quoted line breaks is read by one task anyway
        line_no = F.row_number().over(Window.partitionBy("shard").orderBy("__at")).cast("long")
    named = raw.select("*", shard.alias("shard"), F.monotonically_increasing_id().alias("__at"))
    texts = [F.nullif(F.col(c), F.lit("")) if c in header else F.lit(None).cast("string") for c in REVIEW_TEXT_FIELDS]
    return named.select(F.col("review_id").try_cast("long").alias("review_id"), "shard", line_no.alias("line_no"),
                        *[t.alias(c) for t, c in zip(texts, REVIEW_TEXT_FIELDS)])


# A landed page document: the forum's own form, in which the posts lie under `data`.
LANDED_PAGE = T.StructType([
    *[f for f in LISTING_PAGES.fields if f.name in ("page_id", "community", "fetched_at")],
    T.StructField("data", T.StructType([T.StructField("after", T.StringType()), T.StructField("children", LISTING_PAGES["children"].dataType)]))])
JSON_TIME = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX"


def read_landed_listing(spark: SparkSession, path: str) -> DataFrame:
    """Listing pages from JSON files, each an array of page documents that may spread over many lines.

    A field that a document lacks is null. A file that is not JSON stops the read: skipping it would
    lose its posts without notice. A file is read by one task."""
    pages = spark.read.schema(LANDED_PAGE).option("multiLine", True).option("mode", "FAILFAST").option("timestampFormat", JSON_TIME).json(path)
    children = F.coalesce("data.children", F.array().cast(LISTING_PAGES["children"].dataType))
    return pages.select("page_id", "community", "fetched_at", F.col("data.after").alias("after_cursor"), children.alias("children"))
