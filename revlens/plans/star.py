"""Star schema (brands, products, reviews) and the dashboard reports on top of it.

The fact (reviews) is joined to the product dimension on product_id. The dimension
grows with the catalogue, so no broadcast is forced: Spark broadcasts it when its
measured size is under the broadcast threshold and otherwise sort-merge joins, with
AQE splitting the partition of a hot product. Aggregations keep exact integer totals
(see `revlens.functions.metrics`) and round only at the end.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions import metrics as M
from revlens.functions.numeric import D38, half_up, scaled_int
from revlens.operators.upsert import insert_if_absent, latest_versions, merge_on_key
from revlens.plans.reviews import clean_products_from, scored_facts_from
from revlens.session import output_root
from revlens.sources.tables import read_table

MAX_BRAND_ID = 0x7FFFFFFFFFFFFFFF

STAR_REVIEW_COLUMNS = ["review_id", "product_id", "author_id", "rating", "is_recommended",
                       "sentiment_score", "sentiment_label", "skin_type", "submission_time",
                       "year_month", "pos_feedback", "neg_feedback"]
REVIEW_VERSION = ["shard", "line_no"]
STAR_PRODUCT_COLUMNS = ["product_id", "brand_name", "product_name", "primary_category",
                        "secondary_category", "price_usd", "loves_count", "highlights"]


# --- dimensions and fact ---------------------------------------------------------------

def star_brands_from(products: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry brands with their ids, plus one row per other catalogue brand.

    Brands compare ignoring case; a new brand takes the smallest spelling among its
    products and a surrogate id derived from its normalised name (stable across runs
    and independent of what else is loaded; uniqueness is checked by `check_unique`)."""
    reg = registry.select("brand_id", "brand_name", F.lower(F.trim("brand_name")).alias("brand_key"))
    cat = (products.filter(F.col("brand_name").isNotNull())
           .groupBy(F.lower("brand_name").alias("brand_key"))
           .agg(F.min("brand_name").alias("brand_name")))
    new = (cat.join(reg.select("brand_key"), "brand_key", "left_anti")
           .select(F.xxhash64(F.lit("brand"), "brand_key").bitwiseAND(F.lit(MAX_BRAND_ID)).alias("brand_id"),
                   "brand_name", "brand_key"))
    return (reg.withColumn("is_new", F.lit(False))
            .unionByName(new.withColumn("is_new", F.lit(True))))


def star_products_from(products: DataFrame, brands: DataFrame) -> DataFrame:
    """Catalogue products with a brand, carrying the dimension's brand spelling and id.

    When the dimension holds several spellings of one brand (registry rows that differ
    only in case), a product takes the smallest spelling in binary order."""
    b = (brands.groupBy("brand_key").agg(F.min(F.struct("brand_name", "brand_id")).alias("b"))
         .select("brand_key", F.col("b.brand_id").alias("brand_id"), F.col("b.brand_name").alias("dim_brand_name")))
    joined = (products.filter(F.col("brand_name").isNotNull())
              .withColumn("brand_key", F.lower("brand_name"))
              .join(b, "brand_key", "inner"))
    return joined.select(
        "product_id", F.col("dim_brand_name").alias("brand_name"), "brand_id", "product_name",
        "primary_category", "secondary_category", "tertiary_category", "price_usd", "loves_count",
        "highlights", "ingredients")


def star_reviews_from(scored: DataFrame, star_products: DataFrame) -> DataFrame:
    """Scored clean reviews of dimension products (review text is not stored)."""
    facts = scored.join(star_products.select("product_id"), "product_id", "left_semi")
    return facts.select(*STAR_REVIEW_COLUMNS, *REVIEW_VERSION)


class Star:
    """The star relations of one input folder, built lazily (nothing is written)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return self._get("raw:" + name, lambda: read_table(self.spark, self.folder, name))

    @property
    def products(self) -> DataFrame:
        return self._get("products", lambda: clean_products_from(self.table("product_catalog")))

    @property
    def brands(self) -> DataFrame:
        return self._get("brands", lambda: star_brands_from(self.products, self.table("brand_registry")))

    @property
    def star_products(self) -> DataFrame:
        return self._get("star_products", lambda: star_products_from(self.products, self.brands))

    @property
    def scored_reviews(self) -> DataFrame:
        return self._get("scored", lambda: scored_facts_from(
            self.table("review_rows"), self.table("sentiment_lexicon")))

    @property
    def reviews(self) -> DataFrame:
        return self._get("reviews", lambda: star_reviews_from(self.scored_reviews, self.star_products)
                         .select(*STAR_REVIEW_COLUMNS))

    @property
    def joined(self) -> DataFrame:
        """Fact rows with the product attributes the reports group by."""
        p = self.star_products.select("product_id", "brand_name", "product_name",
                                      "secondary_category", "price_usd")
        # The inner join on the dimension's unique key already keeps exactly the fact rows
        # (the semi join that defines star_reviews would repeat the same join).
        facts = self.scored_reviews.select(*STAR_REVIEW_COLUMNS)
        return self._get("joined", lambda: facts.join(p, "product_id", "inner"))


# --- load (writes) ---------------------------------------------------------------------

def load_brands(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Insert the brands that the dimension under `root` lacks; return the dimension."""
    return insert_if_absent(spark, f"{root}/brands", Star(spark, folder).brands, ["brand_key"])


def load_products(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load the brands, then insert the products that the dimension lacks; return the products."""
    products = star_products_from(Star(spark, folder).products, load_brands(spark, folder, root))
    return insert_if_absent(spark, f"{root}/products", products, ["product_id"])


def load_star_schema(spark: SparkSession, folder: str, target: str | None = None) -> dict[str, str]:
    """Load brands and products (insert if absent) and merge reviews on review_id.

    Reviews are written partitioned by year_month; for each review_id the copy with the
    greatest (shard, line_no) wins, so reloading the same shards, or resuming after a
    stop, leaves the same table."""
    root = target or f"{output_root(spark, folder)}/star"
    products = load_products(spark, folder, root)
    facts = star_reviews_from(Star(spark, folder).scored_reviews, products)
    merge_on_key(spark, f"{root}/reviews", facts, ["review_id"], REVIEW_VERSION, "year_month")
    return {t: f"{root}/{t}" for t in ("brands", "products", "reviews")}


def loaded(spark: SparkSession, paths: dict[str, str], table: str) -> DataFrame:
    """A table of a loaded star schema; of each review, the latest version."""
    rows = spark.read.parquet(paths[table])
    return latest_versions(rows, ["review_id"], REVIEW_VERSION) if table == "reviews" else rows


# --- reports ---------------------------------------------------------------------------

def brand_health_from(joined: DataFrame) -> DataFrame:
    g = M.with_totals(joined, ["brand_name", "secondary_category"])
    return g.select(
        "brand_name", "secondary_category", F.col("n").alias("review_count"),
        M.avg_sentiment(4).alias("avg_sentiment"), M.avg_rating(3).alias("avg_rating"),
        M.rec_rate(3).alias("rec_rate"), M.neg_pct(2).alias("neg_pct"),
        M.health_score(4).alias("brand_health_score"))



def brand_health_by_month_from(joined: DataFrame) -> DataFrame:
    """Brand health per brand and calendar month (reviews without a date are left out), so the
    score's trend can be followed; the score is the same composite as in brand_health."""
    dated = joined.filter(F.col("year_month").isNotNull())
    g = M.with_totals(dated, ["brand_name", "year_month"])
    return g.select(
        "brand_name", "year_month", F.col("n").alias("review_count"),
        M.avg_sentiment(4).alias("avg_sentiment"), M.avg_rating(3).alias("avg_rating"),
        M.rec_rate(3).alias("rec_rate"), M.neg_pct(2).alias("neg_pct"),
        M.health_score(4).alias("brand_health_score"))

def price_tier_sentiment_from(joined: DataFrame) -> DataFrame:
    tiered = joined.filter(F.col("price_usd").isNotNull()).withColumn("price_tier", M.price_tier(F.col("price_usd")))
    g = M.with_totals(tiered, ["price_tier", "secondary_category"])
    return g.select(
        "price_tier", "secondary_category", F.col("n").alias("review_count"),
        M.avg_sentiment(4).alias("avg_sentiment"), M.avg_rating(3).alias("avg_rating"),
        M.rec_rate(3).alias("rec_rate"), M.neg_pct(2).alias("neg_pct"))


def _pct_from_rate(rate: str) -> F.Column:
    return M.dec(F.round(F.col(rate) * 100, 1), 1)


def brand_benchmarking_from(health: DataFrame, min_reviews: int = 200) -> DataFrame:
    return health.filter(F.col("review_count") >= min_reviews).select(
        "brand_name", "secondary_category", "review_count", "avg_sentiment", "avg_rating",
        _pct_from_rate("rec_rate").alias("rec_pct"), "neg_pct", "brand_health_score")


def brand_leaderboard_from(health: DataFrame, min_reviews: int = 1000, k: int = 20) -> DataFrame:
    return (health.filter(F.col("review_count") >= min_reviews)
            .orderBy(F.col("brand_health_score").desc_nulls_last(), F.col("brand_name").asc_nulls_last(),
                     F.col("secondary_category").asc_nulls_last())
            .limit(k)
            .select("brand_name", "secondary_category", "review_count", "avg_sentiment",
                    _pct_from_rate("rec_rate").alias("rec_pct"), "avg_rating", "brand_health_score"))


def brand_rank_in_category_from(health: DataFrame, min_reviews: int = 500, top: int = 3) -> DataFrame:
    q = health.filter(F.col("review_count") >= min_reviews)
    by_cat = Window.partitionBy("secondary_category")
    ranked = q.select(
        "*",
        F.rank().over(by_cat.orderBy(F.col("brand_health_score").desc_nulls_last())).alias("rank_in_category"),
        F.sum(scaled_int(F.col("brand_health_score"), 4)).over(by_cat).alias("__s"),
        F.count("brand_health_score").over(by_cat).alias("__c"))
    return ranked.filter(F.col("rank_in_category") <= top).select(
        "brand_name", "secondary_category", "review_count", "avg_rating",
        _pct_from_rate("rec_rate").alias("rec_pct"), "brand_health_score",
        F.col("rank_in_category").cast("int").alias("rank_in_category"),
        M.dec(half_up(F.col("__s"), F.col("__c") * 10_000, 4), 4).alias("category_avg_score"))


def hidden_risk_products_from(joined: DataFrame, min_reviews: int = 200, min_rating: float = 4.2,
                              max_sentiment: float = 0.55, max_rec_rate: float = 0.85, k: int = 15) -> DataFrame:
    # The product attributes depend on product_id alone, so grouping by them too is free.
    attrs = ["product_name", "brand_name", "secondary_category", "price_usd"]
    g = M.with_totals(joined, ["product_id", *attrs])
    m = g.filter(F.col("n") >= min_reviews).select(
        "product_id", *attrs, F.col("n").alias("review_count"), M.avg_rating(2).alias("avg_rating"),
        M.avg_sentiment(4).alias("avg_sentiment"), M.rec_rate(3).alias("rec_rate"),
        M.neg_pct(1).alias("neg_pct"))
    kept = m.filter((F.col("avg_rating") >= min_rating) & (F.col("avg_sentiment") < max_sentiment)
                    & (F.col("rec_rate") < max_rec_rate))
    top = kept.orderBy(F.col("neg_pct").desc_nulls_last(), F.col("product_id")).limit(k)
    return top.select(
        "product_id", "product_name", "brand_name", "secondary_category", "price_usd", "review_count",
        "avg_rating", "avg_sentiment", _pct_from_rate("rec_rate").alias("rec_pct"), "neg_pct")


def price_tier_gap_from(tiers: DataFrame) -> DataFrame:
    g = tiers.groupBy("price_tier").agg(
        F.sum("review_count").alias("total_reviews"),
        F.sum(scaled_int(F.col("avg_sentiment"), 4)).alias("s"), F.count("avg_sentiment").alias("cs"),
        F.sum(scaled_int(F.col("avg_rating"), 3)).alias("r"), F.count("avg_rating").alias("cr"),
        F.sum(scaled_int(F.col("rec_rate"), 3)).alias("c"), F.count("rec_rate").alias("cc"),
        F.sum(F.col("review_count").cast(D38) * scaled_int(F.col("neg_pct"), 2)).alias("w"))
    return g.select(
        "price_tier", M.tier_order(F.col("price_tier")).cast("int").alias("tier_order"),
        F.col("total_reviews").cast("long").alias("total_reviews"),
        M.dec(half_up(F.col("s"), F.col("cs") * 10_000, 4), 4).alias("avg_sentiment"),
        M.dec(half_up(F.col("r"), F.col("cr") * 1_000, 3), 3).alias("avg_rating"),
        M.dec(half_up(F.col("c") * 100, F.col("cc") * 1_000, 1), 1).alias("rec_pct"),
        M.dec(half_up(F.col("w"), F.col("total_reviews") * 100, 2), 2).alias("weighted_neg_pct"))


def price_tier_gap_weighted_from(joined: DataFrame) -> DataFrame:
    tiered = joined.filter(F.col("price_usd").isNotNull()).withColumn("price_tier", M.price_tier(F.col("price_usd")))
    g = M.with_totals(tiered, ["price_tier"])
    return g.select(
        "price_tier", M.tier_order(F.col("price_tier")).cast("int").alias("tier_order"),
        F.col("n").alias("total_reviews"), M.avg_sentiment(4).alias("avg_sentiment"),
        M.avg_rating(3).alias("avg_rating"), M.rec_pct(1).alias("rec_pct"), M.neg_pct(2).alias("neg_pct"))


def price_value_matrix_from(tiers: DataFrame) -> DataFrame:
    return tiers.select("price_tier", "secondary_category", "review_count", "avg_sentiment", "avg_rating",
                        _pct_from_rate("rec_rate").alias("rec_pct"),
                        M.dec(F.col("neg_pct"), 2).alias("weighted_neg_pct"))


def monthly_totals(reviews: DataFrame) -> DataFrame:
    return M.with_totals(reviews.filter(F.col("year_month").isNotNull()), ["year_month"])


def monthly_trend_from(reviews: DataFrame) -> DataFrame:
    return monthly_report_from(monthly_totals(reviews))


def monthly_report_from(totals: DataFrame) -> DataFrame:
    """The published monthly figures from exact totals per month."""
    return totals.select("year_month", F.col("n").alias("review_count"), M.avg_sentiment(4).alias("avg_sentiment"),
                    M.avg_rating(3).alias("avg_rating"), M.neg_pct(2).alias("neg_pct"))


def rolling_mean_of_means(sum_col: str, count_col: str, unit: int, order: list, partition: list | None,
                          rows: int, scale: int) -> F.Column:
    """Mean of the last `rows` group means (of the groups present), half-up.

    The means sum/(count*unit) are brought to one denominator in integers, so only the
    result is rounded."""
    w = (Window.partitionBy(*partition) if partition else Window).orderBy(*order)
    sums = [F.coalesce(F.lag(sum_col, k).over(w), F.lit(0)).cast(D38) for k in range(rows)]
    counts = [F.coalesce(F.lag(count_col, k).over(w), F.lit(1)).cast(D38) for k in range(rows)]
    present = sum((F.lag(count_col, k).over(w).isNotNull().cast("int") for k in range(rows)), F.lit(0))

    def product(factors: list) -> F.Column:
        out = F.lit(1).cast(D38)
        for f in factors:
            out = (out * f).cast(D38)
        return out

    total = F.lit(0).cast(D38)
    for k in range(rows):
        total = (total + product([sums[k], *counts[:k], *counts[k + 1:]])).cast(D38)
    return half_up(total, product([*counts, present.cast(D38), F.lit(unit).cast(D38)]), scale)


def monthly_trend_rolling_from(reviews: DataFrame) -> DataFrame:
    g = monthly_totals(reviews)
    return g.select(
        "year_month", F.col("n").alias("review_count"), M.avg_sentiment(4).alias("avg_sentiment"),
        M.avg_rating(3).alias("avg_rating"), M.neg_pct(2).alias("neg_pct"),
        M.dec(rolling_mean_of_means("S4", "n", 10_000, [F.col("year_month")], None, 3, 4), 4)
        .alias("rolling_3m_sentiment"))


def skin_type_breakdown_from(reviews: DataFrame, min_reviews: int = 5000) -> DataFrame:
    known = reviews.filter(F.col("skin_type").isNotNull() & (F.col("skin_type") != "Unknown"))
    g = M.with_totals(known, ["skin_type"])
    return g.filter(F.col("n") >= min_reviews).select(
        "skin_type", F.col("n").alias("review_count"), M.avg_sentiment(4).alias("avg_sentiment"),
        M.avg_rating(3).alias("avg_rating"), M.neg_pct(2).alias("neg_pct"), M.rec_pct(1).alias("rec_pct"))


def rating_rec_divergence_from(joined: DataFrame, min_reviews: int = 1000, k: int = 20) -> DataFrame:
    g = M.with_totals(joined, ["brand_name"]).filter(F.col("n") >= min_reviews)
    r = g.select("brand_name", "n", M.avg_rating(3).alias("avg_rating"), M.rec_rate(3).alias("rec_rate"))
    gap = F.round((F.col("avg_rating") - 1) / 4 - F.col("rec_rate"), 4)
    r = r.withColumn("rating_rec_gap", M.dec(gap, 4))
    # Quartiles over all qualifying brands: a window over the per-brand rows (one row per brand).
    w = Window.orderBy(F.col("rating_rec_gap").desc_nulls_last(), F.col("brand_name").asc_nulls_last())
    q = r.withColumn("risk_quartile", F.ntile(4).over(w).cast("int"))
    return (q.orderBy(F.col("rating_rec_gap").desc_nulls_last(), F.col("brand_name").asc_nulls_last()).limit(k)
            .select("brand_name", "n", "avg_rating", _pct_from_rate("rec_rate").alias("rec_pct"),
                    "rating_rec_gap", "risk_quartile"))


def kpi_summary_from(joined: DataFrame) -> DataFrame:
    """Totals per product first (one small row per product), then one merge of those rows, so the
    distinct counts run over products rather than over every review."""
    per_product = M.with_totals(joined, ["product_id", "brand_name"])
    g = per_product.agg(*M.merged_totals(), F.count_distinct("brand_name").alias("total_brands"),
                        F.count_distinct("product_id").alias("total_products"))
    return g.select(F.col("n").alias("total_reviews"), "total_brands", "total_products",
                    M.avg_sentiment(4).alias("avg_sentiment"), M.avg_rating(3).alias("avg_rating"),
                    M.rec_pct(1).alias("rec_pct"), M.neg_pct(2).alias("neg_pct"))


def product_risk_radar_from(joined: DataFrame, min_reviews: int = 100, high_rating: float = 4.2,
                            high_rec_pct: float = 85, high_sentiment: float = 0.55,
                            watch_rating: float = 4.0, watch_rec_pct: float = 80) -> DataFrame:
    keys = ["product_name", "brand_name", "secondary_category", "price_usd"]
    g = M.with_totals(joined, keys).filter(F.col("n") >= min_reviews)
    r = g.select(*keys, "n", M.avg_rating(2).alias("avg_rating"), M.avg_sentiment(4).alias("avg_sentiment"),
                 M.rec_pct(1).alias("rec_pct"), M.neg_pct(1).alias("neg_pct"),
                 M.health_score(4).alias("health_score"))
    flag = (F.when((F.col("avg_rating") >= high_rating) & (F.col("rec_pct") < high_rec_pct)
                   & (F.col("avg_sentiment") < high_sentiment), "HIGH RISK")
            .when((F.col("avg_rating") >= watch_rating) & (F.col("rec_pct") < watch_rec_pct), "WATCH")
            .otherwise("OK"))
    return r.withColumn("risk_flag", flag)


def recommendation_rates_from(joined: DataFrame) -> DataFrame:
    g = M.with_totals(joined, ["brand_name"])
    return g.select("brand_name", F.col("n").alias("review_count"), F.col("K").alias("known_count"),
                    (F.col("R") / F.col("n")).alias("rec_rate_strict"),
                    F.when(F.col("K") > 0, F.col("R") / F.col("K")).alias("rec_rate_known"))


# --- entry points: (spark, folder) -> DataFrame ---------------------------------------

def brand_health(spark: SparkSession, folder: str) -> DataFrame:
    return brand_health_from(Star(spark, folder).joined)


def brand_health_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return brand_health_by_month_from(Star(spark, folder).joined)


def price_tier_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return price_tier_sentiment_from(Star(spark, folder).joined)


def brand_benchmarking(spark: SparkSession, folder: str) -> DataFrame:
    return brand_benchmarking_from(brand_health(spark, folder))


def brand_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return brand_leaderboard_from(brand_health(spark, folder))


def brand_rank_in_category(spark: SparkSession, folder: str) -> DataFrame:
    return brand_rank_in_category_from(brand_health(spark, folder))


def hidden_risk_products(spark: SparkSession, folder: str) -> DataFrame:
    return hidden_risk_products_from(Star(spark, folder).joined)


def price_tier_gap(spark: SparkSession, folder: str) -> DataFrame:
    return price_tier_gap_from(price_tier_sentiment(spark, folder))


def price_tier_gap_weighted(spark: SparkSession, folder: str) -> DataFrame:
    return price_tier_gap_weighted_from(Star(spark, folder).joined)


def price_value_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return price_value_matrix_from(price_tier_sentiment(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_trend_from(Star(spark, folder).reviews)


def monthly_trend_rolling(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_trend_rolling_from(Star(spark, folder).reviews)


def skin_type_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return skin_type_breakdown_from(Star(spark, folder).reviews)


def rating_rec_divergence(spark: SparkSession, folder: str) -> DataFrame:
    return rating_rec_divergence_from(Star(spark, folder).joined)


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return kpi_summary_from(Star(spark, folder).joined)


def product_risk_radar(spark: SparkSession, folder: str) -> DataFrame:
    return product_risk_radar_from(Star(spark, folder).joined)


def recommendation_rates(spark: SparkSession, folder: str) -> DataFrame:
    return recommendation_rates_from(Star(spark, folder).joined)


def fresh_root(spark: SparkSession, folder: str) -> str:
    """A new folder for one load, so that a query shows this run's load only."""
    return f"{output_root(spark, folder)}/star-{uuid.uuid4().hex[:12]}"


def fresh_load(spark: SparkSession, folder: str) -> dict[str, str]:
    return load_star_schema(spark, folder, fresh_root(spark, folder))


def star_brands(spark: SparkSession, folder: str) -> DataFrame:
    """The brand dimension after a load, which reads the catalogue and the registry only."""
    return load_brands(spark, folder, fresh_root(spark, folder)).select("brand_id", "brand_name", "is_new")


def star_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension after a load of brands and products."""
    return load_products(spark, folder, fresh_root(spark, folder)).select(*STAR_PRODUCT_COLUMNS)


def star_reviews(spark: SparkSession, folder: str) -> DataFrame:
    paths = fresh_load(spark, folder)
    return loaded(spark, paths, "reviews").select(*STAR_REVIEW_COLUMNS)


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the loaded star tables."""
    paths = fresh_load(spark, folder)
    parts = [loaded(spark, paths, t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in ("brands", "products", "reviews")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
