"""Reports that lead from a figure to its causes: sentiment dips, complaint words, telling reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.metrics import dec
from revlens.functions.numeric import D38, half_up, scaled_int
from revlens.functions.text import strip_ws
from revlens.operators.dedupe import keep_first
from revlens.operators.sentiment import TOKEN_PATTERN
from revlens.plans.reviews import clean_products, clean_reviews
from revlens.plans.star import Star
from revlens.sources.tables import read_table


def product_sentiment_dips_from(reviews: DataFrame, min_month: int = 10, min_baseline: int = 50,
                                dip_at: float = -3.0) -> DataFrame:
    """Per product and month, how far mean sentiment lies from that of all earlier months.

    The window runs over one row of exact totals per product and month. z_score is null when
    all earlier scores are equal."""
    score = scaled_int(F.col("sentiment_score"), 4)
    months = (reviews.filter(F.col("year_month").isNotNull() & F.col("product_id").isNotNull())
              .groupBy("product_id", "year_month")
              .agg(F.count(F.lit(1)).alias("n"), F.sum(score).cast(D38).alias("s"),
                   F.sum((score * score).cast(D38)).cast(D38).alias("q")))
    earlier = Window.partitionBy("product_id").orderBy("year_month").rowsBetween(Window.unboundedPreceding, -1)
    m = months.select("*", *[F.sum(c).over(earlier).cast(D38).alias(f"b{c}") for c in ("n", "s", "q")])
    m = m.filter((F.col("n") >= min_month) & (F.col("bn") >= min_baseline))
    gap = (F.col("s") * F.col("bn")).cast(D38) - (F.col("bs") * F.col("n")).cast(D38)
    spread = (F.col("bn") * F.col("bq")).cast(D38) - (F.col("bs") * F.col("bs")).cast(D38)
    z = F.when(spread > 0, gap.cast("double") * F.sqrt("n") / (F.col("n") * F.sqrt(spread.cast("double"))))
    return m.select(
        "product_id", "year_month", F.col("n").alias("review_count"),
        dec(half_up(F.col("s"), F.col("n") * 10_000, 4), 4).alias("avg_sentiment"),
        F.col("bn").cast("long").alias("baseline_count"),
        dec(half_up(F.col("bs"), F.col("bn") * 10_000, 4), 4).alias("baseline_sentiment"),
        F.round(z, 4).alias("z_score"), F.coalesce(z <= dip_at, F.lit(False)).alias("is_dip"))


def complaint_terms_from(reviews: DataFrame, products: DataFrame, min_low: int = 10, k: int = 20) -> DataFrame:
    """Per category, the words most typical of low-star reviews (1, 2) against high-star ones (4, 5).

    Each review also counts once under the empty word, so one aggregation gives the category
    totals along with the words."""
    rated = (reviews.filter(F.col("rating") != 3)
             .join(products.filter(F.col("primary_category").isNotNull()).select("product_id", "primary_category"),
                   "product_id"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("review_text"), F.lit(TOKEN_PATTERN), F.lit(0)))
    counts = (rated.select("primary_category", (F.col("rating") < 3).alias("low"),
                           F.explode(F.concat(F.array(F.lit("")), words)).alias("word"))
              .groupBy("primary_category", "word")
              .agg(F.count_if("low").alias("low_reviews"), F.count_if(~F.col("low")).alias("high_reviews")))
    is_total = F.col("word") == ""
    # The totals are the same for all words of a category, so they don't change the order.
    order = [is_total.desc(), ((F.col("low_reviews") + 1) / (F.col("high_reviews") + 1)).desc(), F.col("word")]
    category = Window.partitionBy("primary_category")
    top = (counts.filter(is_total | (F.col("low_reviews") >= min_low))
           .withColumn("rn", F.row_number().over(category.orderBy(*order))).filter(F.col("rn") <= k + 1)
           .withColumn("all_low", F.max(F.when(is_total, F.col("low_reviews"))).over(category))
           .withColumn("all_high", F.max(F.when(is_total, F.col("high_reviews"))).over(category)))
    lift = half_up((F.col("low_reviews") + 1) * (F.col("all_high") + 2),
                   (F.col("high_reviews") + 1) * (F.col("all_low") + 2), 3)
    return top.filter(~is_total).select("primary_category", "word", "low_reviews", "high_reviews",
                                        lift.cast("decimal(18,3)").alias("lift"))


def helpful_critical_reviews_from(facts: DataFrame, products: DataFrame, rows: DataFrame, k: int = 3) -> DataFrame:
    """The k negative reviews of each product that most customers found helpful, with their text.

    Texts are fetched for the chosen reviews only, by the line that each one came from."""
    by_product = Window.partitionBy("product_id").orderBy(F.col("pos_feedback").desc(), F.col("review_id").desc())
    top = (facts.filter((F.col("sentiment_label") == "Negative") & (F.col("pos_feedback") >= 1))
           .withColumn("rank", F.row_number().over(by_product)).filter(F.col("rank") <= k)
           .join(products.select("product_id", "product_name"), "product_id"))
    line = ["review_id", "shard", "line_no"]
    texts = rows.select(*line, strip_ws(F.col("review_text")).alias("review_text"))
    return keep_first(top.join(texts, line), ["review_id"], [F.col("review_text")]).select(
        "product_id", "rank", "product_name", "review_id", "rating", "pos_feedback", "neg_feedback",
        "submission_time", "review_text")


def product_sentiment_dips(spark: SparkSession, folder: str) -> DataFrame:
    return product_sentiment_dips_from(Star(spark, folder).reviews)


def complaint_terms(spark: SparkSession, folder: str) -> DataFrame:
    return complaint_terms_from(clean_reviews(spark, folder), clean_products(spark, folder))


def helpful_critical_reviews(spark: SparkSession, folder: str) -> DataFrame:
    star = Star(spark, folder)
    return helpful_critical_reviews_from(star.scored_reviews, star.star_products,
                                         read_table(spark, folder, "review_rows"))
