"""Load and upkeep of the review warehouse.

The load writes all tables to a new snapshot, checks them there and only then lets readers see
them. It accounts for every line it read. Compaction clears the review versions that stream loads
leave behind, again by writing a new snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.operators.checks import fk_check, union_all, unique_check
from revlens.operators.snapshots import Snapshots
from revlens.plans.reviews import (clean_products_from, clean_reviews_from, is_usable_text, review_quarantine_from, score_reviews,
                                   typed_review_fields)
from revlens.plans.star import REVIEW_VERSION, star_brands_from, star_products_from, star_reviews_from
from revlens.session import output_root
from revlens.sources.tables import read_table

OUTCOMES = ["superseded", "unusable", "no_product", "loaded"]


class LoadFailed(RuntimeError):
    """A check did not pass; the tables of the load before stay in place."""


def line_account_from(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Per shard: lines_read, and how many of them were repeated, superseded, unusable, without a known product, or loaded."""
    typed = typed_review_fields(rows).select("shard", "line_no", F.struct(
        "review_id", "product_id", F.coalesce(is_usable_text(F.col("review_text")), F.lit(False)).alias("usable")).alias("line"))
    lines = typed.groupBy("shard", "line_no").agg(F.count("*").alias("copies"), F.max("line").alias("line")).select("shard", "line_no", "copies", "line.*")
    version = F.struct("shard", "line_no")
    newest = F.max(version).over(Window.partitionBy("review_id"))
    known = products.select("product_id", F.lit(True).alias("known"))
    outcome = (F.when(F.col("newest") != version, "superseded").when(~F.col("usable"), "unusable")
               .when(F.col("known").isNull(), "no_product").otherwise("loaded"))
    judged = lines.withColumn("newest", newest).join(known, "product_id", "left").withColumn("outcome", outcome)
    return judged.groupBy("shard").agg(F.sum("copies").alias("lines_read"), F.sum(F.col("copies") - 1).alias("repeated"),
                                       *(F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES))


def _carried(spark: SparkSession, before: str | None, name: str, rows: DataFrame, key: str) -> DataFrame:
    """The rows of a dimension that the last snapshot has, and those it lacks."""
    if before is None:
        return rows
    held = spark.read.parquet(f"{before}/{name}")
    return held.unionByName(rows.join(held.select(key), key, "left_anti"))


def load_warehouse(rows: DataFrame, catalog: DataFrame, registry: DataFrame, lexicon: DataFrame, store: Snapshots) -> DataFrame:
    """Clean, score and load all review lines; return the account of the lines per shard.

    The snapshot holds clean_reviews, review_quarantine, brands, products, reviews and line_account.
    Brands and products stay once they are loaded. Raises LoadFailed, and publishes nothing, if a key
    repeats, a reference leads nowhere or the account does not add up.
    """
    spark, before, path = store.spark, store.current(), store.fresh()

    def kept(df: DataFrame, name: str, partition: str | None = None) -> DataFrame:
        writer = (df.hint("rebalance", partition) if partition else df).write
        (writer.partitionBy(partition) if partition else writer).parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    clean = kept(clean_reviews_from(rows, keep_lineage=True), "clean_reviews")
    kept(review_quarantine_from(rows), "review_quarantine")
    found = clean_products_from(catalog)
    brands = kept(_carried(spark, before, "brands", star_brands_from(found, registry), "brand_key"), "brands")
    products = kept(_carried(spark, before, "products", star_products_from(found, brands), "product_id"), "products")
    reviews = kept(star_reviews_from(score_reviews(clean, lexicon), products), "reviews", "year_month")
    account = kept(line_account_from(rows, products), "line_account")

    keys = union_all([unique_check(brands, "brands", ["brand_id"]), unique_check(brands, "brands", ["brand_name"]),
                      unique_check(products, "products", ["product_id"]), unique_check(reviews, "reviews", ["review_id"])])
    references = union_all([fk_check(reviews, products, ["product_id"], "reviews->products"),
                            fk_check(products, brands, ["brand_id"], "products->brands")])
    failed = [f"{r.table_name}.{r.key_columns} repeats" for r in keys.filter("not passed").collect()]
    failed += [f"{r.relation} has {r.orphan_rows + r.null_refs} dead ends" for r in references.filter("not passed").collect()]
    parts = ["repeated", *OUTCOMES]
    sums = account.agg(F.sum("loaded").alias("loaded"), F.count_if(F.col("lines_read") != sum(F.col(c) for c in parts)).alias("off")).first()
    if sums.off or (sums.loaded or 0) != reviews.count():
        failed.append("the lines read and the reviews loaded do not add up")
    if failed:
        raise LoadFailed("; ".join(failed))
    store.publish(path)
    return account.select("shard", "lines_read", *parts)


def compact_facts(store: Snapshots) -> DataFrame:
    """Keep the newest version of every review; return year_month, versions, removed and kept.

    The published folder is a review table that stream loads append to. It is rewritten as a new
    snapshot, and loads go on from there. A review whose newest copy does not count keeps that copy
    as a mark, with `_valid` false, so that an older one arriving late can't come back; such marks are
    not versions. Compacting again removes nothing.
    """
    spark, path = store.spark, store.fresh()
    newest = F.row_number().over(Window.partitionBy("review_id").orderBy(*(F.desc(c) for c in REVIEW_VERSION))) == 1
    versions = spark.read.parquet(store.current()).withColumn("newest", newest)
    (versions.filter("newest").drop("newest").hint("rebalance", "year_month").write.partitionBy("year_month").parquet(path))
    counted = versions.filter("_valid").groupBy("year_month").agg(F.count("*").alias("versions"))
    kept = spark.read.parquet(path).filter("_valid").groupBy("year_month").agg(F.count("*").alias("kept"))
    months = counted.alias("v").join(kept.alias("k"), F.expr("v.year_month <=> k.year_month"), "left")
    rest = F.coalesce("kept", F.lit(0)).cast("long")
    rows = months.select("v.year_month", "versions", (F.col("versions") - rest).alias("removed"), rest.alias("kept")).collect()  # one row per month
    store.publish(path)
    return spark.createDataFrame(rows, "year_month string, versions bigint, removed bigint, kept bigint")


def warehouse_load_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = (read_table(spark, folder, t) for t in ("review_rows", "product_catalog", "brand_registry", "sentiment_lexicon"))
    return load_warehouse(*tables, Snapshots(spark, f"{output_root(spark, folder)}/warehouse"))
