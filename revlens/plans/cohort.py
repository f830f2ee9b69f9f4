"""Decision-signal analysis on the anti-spot cohort.

Cohort products are chosen from the cleaned catalogue by category or active ingredient;
their clean reviews form the cohort (a semi join on product_id, so a hot product costs
no more than a cold one). Five independent keyword flags per review feed four summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.numeric import half_up
from revlens.operators.taxonomy import first_category, load_family, term_hit
from revlens.plans.reviews import CLEAN_PRODUCTS_SQL, CLEAN_REVIEWS_SQL, clean_products_from, clean_reviews_from
from revlens.sources.tables import read_table

FLAGS = ["ingredient", "authority", "price", "result", "brand"]
RATE_ORDER = ["ingredient", "price", "result", "authority", "brand"]


def cohort_products_from(products: DataFrame, taxonomy: DataFrame) -> DataFrame:
    tert, active = load_family(taxonomy, "cohort_tertiary"), load_family(taxonomy, "cohort_active")
    by_category = F.col("tertiary_category").isin(tert.patterns())
    by_active = term_hit(F.col("ingredients"), list(active.terms))
    return products.filter(F.coalesce(by_category, F.lit(False)) | by_active).select("product_id")


# Reference SQL (DuckDB dialect, over the raw tables registered as views under their names):
# reviews of cohort products, for comparison in tests.
COHORT_REVIEWS_SQL = f"""
WITH products AS ({CLEAN_PRODUCTS_SQL}),
reviews AS ({CLEAN_REVIEWS_SQL}),
cohort AS (
    SELECT p.product_id FROM products p
    WHERE p.tertiary_category IN (SELECT pattern FROM keyword_taxonomy WHERE family = 'cohort_tertiary')
       OR EXISTS (SELECT 1 FROM keyword_taxonomy k
                  WHERE k.family = 'cohort_active' AND contains(lower(p.ingredients), k.pattern))
)
SELECT r.review_id, r.product_id, r.rating, r.is_recommended, r.skin_type, r.review_text, r.submission_time
FROM reviews r
WHERE r.product_id IN (SELECT product_id FROM cohort)
"""


# Reference SQL (DuckDB dialect) of the five signal flags on cohort reviews, for comparison in tests.
COHORT_SIGNALS_SQL = f"""
WITH c AS ({COHORT_REVIEWS_SQL})
SELECT c.review_id, c.rating, c.is_recommended, c.skin_type,
    CASE WHEN EXISTS (SELECT 1 FROM keyword_taxonomy k
                      WHERE k.family = 'cohort_signal' AND k.kind = 'substring' AND k.category = 'ingredient'
                        AND contains(lower(c.review_text), k.pattern)) THEN 1 ELSE 0 END AS ingredient,
    CASE WHEN EXISTS (SELECT 1 FROM keyword_taxonomy k
                      WHERE k.family = 'cohort_signal' AND k.kind = 'substring' AND k.category = 'authority'
                        AND contains(lower(c.review_text), k.pattern)) THEN 1 ELSE 0 END AS authority,
    CASE WHEN EXISTS (SELECT 1 FROM keyword_taxonomy k
                      WHERE k.family = 'cohort_signal' AND k.kind = 'substring' AND k.category = 'price'
                        AND contains(lower(c.review_text), k.pattern)) THEN 1 ELSE 0 END AS price,
    CASE WHEN EXISTS (SELECT 1 FROM keyword_taxonomy k
                      WHERE k.family = 'cohort_signal' AND k.kind = 'substring' AND k.category = 'result'
                        AND contains(lower(c.review_text), k.pattern)) THEN 1 ELSE 0 END AS result,
    CASE WHEN EXISTS (SELECT 1 FROM keyword_taxonomy k
                      WHERE k.family = 'cohort_signal' AND k.kind = 'regex' AND k.category = 'brand'
                        AND regexp_matches(lower(c.review_text), k.pattern)) THEN 1 ELSE 0 END AS brand
FROM c
"""


def cohort_reviews_from(clean: DataFrame, products: DataFrame, taxonomy: DataFrame) -> DataFrame:
    cohort = clean.join(cohort_products_from(products, taxonomy), "product_id", "left_semi")
    return cohort.select("review_id", "product_id", "rating", "is_recommended", "skin_type", "review_text",
                         "submission_time")


def cohort_signals_from(cohort: DataFrame, taxonomy: DataFrame) -> DataFrame:
    fam = load_family(taxonomy, "cohort_signal")
    low = F.lower(F.col("review_text"))
    flags = {cat: term_hit(low, fam.of(cat), low).cast("int") for cat in FLAGS}
    return cohort.select("review_id", "rating", "is_recommended", "skin_type", "review_text",
                         *[flags[c].alias(c) for c in FLAGS])


def _rates() -> list:
    return [half_up(F.sum(c), F.count(F.lit(1)), 4, "decimal(12,4)").alias(f"{c}_rate") for c in RATE_ORDER]


# Reference SQL (DuckDB dialect) of the flag rates and sums over the cohort, for comparison in tests.
# Rates are half-up to 4 decimals in integer arithmetic: floor((2 * 10^4 * hits + n) / (2n)) / 10^4.
SIGNAL_OVERALL_SQL = f"""
SELECT CAST(CAST((2 * 10000 * sum(ingredient) + count(*)) // (2 * count(*)) AS DECIMAL(18, 4)) * 0.0001 AS DECIMAL(12, 4)) AS ingredient_rate,
       CAST(CAST((2 * 10000 * sum(price) + count(*)) // (2 * count(*)) AS DECIMAL(18, 4)) * 0.0001 AS DECIMAL(12, 4)) AS price_rate,
       CAST(CAST((2 * 10000 * sum(result) + count(*)) // (2 * count(*)) AS DECIMAL(18, 4)) * 0.0001 AS DECIMAL(12, 4)) AS result_rate,
       CAST(CAST((2 * 10000 * sum(authority) + count(*)) // (2 * count(*)) AS DECIMAL(18, 4)) * 0.0001 AS DECIMAL(12, 4)) AS authority_rate,
       CAST(CAST((2 * 10000 * sum(brand) + count(*)) // (2 * count(*)) AS DECIMAL(18, 4)) * 0.0001 AS DECIMAL(12, 4)) AS brand_rate,
       count(*) AS total_reviews
FROM ({COHORT_SIGNALS_SQL})
"""

SIGNAL_BY_SKIN_TYPE_SQL = f"""
SELECT skin_type,
       CAST(CAST((2 * 10000 * sum(ingredient) + count(*)) // (2 * count(*)) AS DECIMAL(18, 4)) * 0.0001 AS DECIMAL(12, 4)) AS ingredient_rate,
       CAST(CAST((2 * 10000 * sum(price) + count(*)) // (2 * count(*)) AS DECIMAL(18, 4)) * 0.0001 AS DECIMAL(12, 4)) AS price_rate,
       CAST(CAST((2 * 10000 * sum(result) + count(*)) // (2 * count(*)) AS DECIMAL(18, 4)) * 0.0001 AS DECIMAL(12, 4)) AS result_rate,
       CAST(CAST((2 * 10000 * sum(authority) + count(*)) // (2 * count(*)) AS DECIMAL(18, 4)) * 0.0001 AS DECIMAL(12, 4)) AS authority_rate,
       CAST(CAST((2 * 10000 * sum(brand) + count(*)) // (2 * count(*)) AS DECIMAL(18, 4)) * 0.0001 AS DECIMAL(12, 4)) AS brand_rate,
       count(*) AS sample_size
FROM ({COHORT_SIGNALS_SQL})
WHERE skin_type IS NOT NULL
GROUP BY skin_type
"""

SIGNAL_TOTALS_SQL = f"""
SELECT sum(ingredient) AS ingredient, sum(authority) AS authority, sum(price) AS price,
       sum(result) AS result, sum(brand) AS brand, count(*) AS total_reviews
FROM ({COHORT_SIGNALS_SQL})
"""


# Reference SQL (DuckDB dialect) of satisfaction per primary driver, for comparison in tests.
# Means are half-up to 2 decimals in integer arithmetic: floor((2 * 100 * sum + n) / (2n)) / 100.
DRIVER_SATISFACTION_SQL = f"""
WITH d AS (
    SELECT *,
        CASE WHEN ingredient = 1 AND brand = 0 AND authority = 0 THEN 'ingredient_driven'
             WHEN brand = 1 AND ingredient = 0 AND authority = 0 THEN 'brand_driven'
             WHEN authority = 1 THEN 'authority_influenced'
             WHEN price = 1 AND ingredient = 0 THEN 'price_motivated'
             WHEN result = 1 AND ingredient = 0 THEN 'result_focused'
             ELSE 'mixed_or_none' END AS primary_driver
    FROM ({COHORT_SIGNALS_SQL})
)
SELECT primary_driver,
       CAST(CAST((2 * 100 * sum(rating) + count(rating)) // (2 * count(rating)) AS DECIMAL(18, 2)) * 0.01
            AS DECIMAL(12, 2)) AS avg_rating,
       CAST(CAST((2 * 100 * sum(CAST(is_recommended AS INTEGER)) + count(is_recommended))
                 // (2 * count(is_recommended)) AS DECIMAL(18, 2)) * 0.01 AS DECIMAL(12, 2)) AS recommend_rate,
       count(*) AS review_count
FROM d
GROUP BY primary_driver
"""


def signal_overall_from(signals: DataFrame) -> DataFrame:
    return signals.agg(*_rates(), F.count(F.lit(1)).alias("total_reviews"))


def signal_by_skin_type_from(signals: DataFrame) -> DataFrame:
    return (signals.filter(F.col("skin_type").isNotNull()).groupBy("skin_type")
            .agg(*_rates(), F.count(F.lit(1)).alias("sample_size")))


def _satisfaction() -> list:
    rec = F.col("is_recommended").cast("int")
    return [half_up(F.sum(F.col("rating").cast("long")), F.count("rating"), 2, "decimal(12,2)").alias("avg_rating"),
            half_up(F.sum(rec), F.count(rec), 2, "decimal(12,2)").alias("recommend_rate"),
            (F.sum(F.col("rating").cast("long")) / F.count("rating")).alias("__exact_rating")]


def ingredient_satisfaction_from(signals: DataFrame, taxonomy: DataFrame) -> DataFrame:
    fam = load_family(taxonomy, "first_mention")
    named = signals.withColumn("mentioned_ingredient", first_category(F.col("review_text"), fam, default=None))
    g = (named.filter(F.col("mentioned_ingredient").isNotNull()).groupBy("mentioned_ingredient")
         .agg(*_satisfaction(), F.count(F.lit(1)).alias("mention_count")))
    rank = F.rank().over(Window.orderBy(F.col("__exact_rating").desc_nulls_last()))
    return g.select("mentioned_ingredient", "avg_rating", "recommend_rate", "mention_count",
                    rank.cast("int").alias("satisfaction_rank"))


def primary_driver() -> F.Column:
    i, b, a, p, r = (F.col(c) == 1 for c in ("ingredient", "brand", "authority", "price", "result"))
    return (F.when(i & ~b & ~a, "ingredient_driven").when(b & ~i & ~a, "brand_driven")
            .when(a, "authority_influenced").when(p & ~i, "price_motivated")
            .when(r & ~i, "result_focused").otherwise("mixed_or_none"))


def driver_satisfaction_from(signals: DataFrame) -> DataFrame:
    g = signals.withColumn("primary_driver", primary_driver()).groupBy("primary_driver") \
        .agg(*_satisfaction(), F.count(F.lit(1)).alias("review_count"))
    return g.select("primary_driver", "avg_rating", "recommend_rate", "review_count")


def signal_totals_from(signals: DataFrame) -> DataFrame:
    return signals.agg(*[F.sum(c).cast("long").alias(c) for c in FLAGS], F.count(F.lit(1)).alias("total_reviews"))


def _cohort(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    tax = read_table(spark, folder, "keyword_taxonomy")
    clean = clean_reviews_from(read_table(spark, folder, "review_rows"))
    products = clean_products_from(read_table(spark, folder, "product_catalog"))
    return cohort_reviews_from(clean, products, tax), tax


def cohort_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return _cohort(spark, folder)[0]


def _signals(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    cohort, tax = _cohort(spark, folder)
    return cohort_signals_from(cohort, tax), tax


def cohort_signals(spark: SparkSession, folder: str) -> DataFrame:
    return _signals(spark, folder)[0].drop("review_text")


def signal_overall(spark: SparkSession, folder: str) -> DataFrame:
    return signal_overall_from(_signals(spark, folder)[0])


def signal_by_skin_type(spark: SparkSession, folder: str) -> DataFrame:
    return signal_by_skin_type_from(_signals(spark, folder)[0])


def ingredient_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    s, tax = _signals(spark, folder)
    return ingredient_satisfaction_from(s, tax)


def driver_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    return driver_satisfaction_from(_signals(spark, folder)[0])


def signal_totals(spark: SparkSession, folder: str) -> DataFrame:
    return signal_totals_from(_signals(spark, folder)[0])
