"""What drives recommendations, and an estimate of the answer where a review gives none."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.metrics import price_tier
from revlens.operators.logistic import fit_logistic
from revlens.plans.cohort import FLAGS, cohort_signals
from revlens.plans.reviews import clean_products_from, review_facts_from
from revlens.sources.tables import read_table

PENALTY = 0.0005
HELD_OUT = 5            # one review in so many is kept from the training, to measure the estimate
REVIEW_TERMS = ["rating", "product_rating", "feedback", "price_tier"]


def recommendation_driver_effects_from(signals: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """term, odds_ratio, review_count: how each purchase signal and skin type changes the odds of a recommendation.

    One logistic model explains the known answers by all terms at once, so an effect holds with the
    others being equal. Odds ratios are null when there are no answers or all are the same.
    """
    counts = (signals.filter(F.col("is_recommended").isNotNull()).groupBy(*FLAGS, "skin_type")
              .agg(F.count("*").alias("n"), F.count_if("is_recommended").alias("yes"))
              .orderBy(*FLAGS, "skin_type").collect())
    skins = sorted({r.skin_type for r in counts} - {None, "Unknown"})
    terms = [*FLAGS, *(f"skin_type={s}" for s in skins)]
    held = np.array([[r[f] for f in FLAGS] + [int(r.skin_type == s) for s in skins] for r in counts], dtype=np.int64).reshape(len(counts), len(terms))
    rows, yes = (np.array([r[c] for r in counts], dtype=np.int64) for c in ("n", "yes"))
    fitted = fit_logistic(held, rows, yes, penalty)
    ratios = [None] * len(terms) if fitted is None else np.exp(fitted[1:]).tolist()
    return signals.sparkSession.createDataFrame(list(zip(terms, ratios, (rows @ held).tolist())), "term string, odds_ratio double, review_count bigint")


def review_terms_from(rows: DataFrame, products: DataFrame) -> DataFrame:
    """review_id, is_recommended and, as short codes, what the estimate goes by.

    `product_rating` is the mean rating that the product has from its other reviews, to half a star.
    """
    facts = review_facts_from(rows, ["review_id", "product_id", "rating", "is_recommended", "pos_feedback", "neg_feedback"])
    rated = facts.groupBy("product_id").agg(F.sum("rating").alias("stars"), F.count("rating").alias("ratings"))
    known = products.select("product_id", "price_usd")
    joined = facts.join(rated, "product_id", "left").join(known, "product_id", "left")
    others = F.col("ratings") - F.col("rating").isNotNull().cast("int")
    mean = F.when(others > 0, (F.col("stars") - F.coalesce("rating", F.lit(0))) / others)
    votes = F.coalesce("pos_feedback", F.lit(0)) + F.coalesce("neg_feedback", F.lit(0))
    helpful = F.when(votes > 0, F.floor(F.coalesce("pos_feedback", F.lit(0)) * 3 / votes))
    codes = {"rating": F.col("rating"), "product_rating": F.round(mean * 2), "feedback": helpful, "price_tier": price_tier(F.col("price_usd"))}
    return joined.select("review_id", "is_recommended", *(F.coalesce(c.cast("string"), F.lit("unknown")).alias(n) for n, c in codes.items()))


def _probability(score: Column) -> Column:
    """The chance for a score, kept off 0 and 1 where a double would round to them."""
    return 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), score))))


def predict_recommendation_from(terms: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """review_id, recommended, is_held_out and recommend_probability for every row of `review_terms_from`.

    The model learns from the known answers outside the held-out fifth of the reviews. Without
    two different answers to learn from, all get the same probability.
    """
    held_out = F.col("is_recommended").isNotNull() & (F.col("review_id") % HELD_OUT == 0)
    counts = (terms.filter(F.col("is_recommended").isNotNull() & ~held_out).groupBy(*REVIEW_TERMS)
              .agg(F.count("*").alias("n"), F.count_if("is_recommended").alias("yes")).orderBy(*REVIEW_TERMS).collect())
    values = [(t, v) for t in REVIEW_TERMS for v in sorted({r[t] for r in counts})]
    held = np.array([[int(r[t] == v) for t, v in values] for r in counts], dtype=np.int64).reshape(len(counts), len(values))
    rows, yes = (np.array([r[c] for r in counts], dtype=np.int64) for c in ("n", "yes"))
    fitted = fit_logistic(held, rows, yes, penalty)
    if fitted is None:
        score = F.lit(float(np.log((yes.sum() + 1) / (rows.sum() - yes.sum() + 1))))
    else:
        parts = [F.when(F.col(t) == v, float(w)).otherwise(0.0) for (t, v), w in zip(values, fitted[1:])]
        score = reduce(lambda a, b: a + b, parts, F.lit(float(fitted[0])))
    return terms.select("review_id", F.col("is_recommended").alias("recommended"), held_out.alias("is_held_out"),
                        _probability(score).alias("recommend_probability"))


def recommendation_driver_effects(spark: SparkSession, folder: str) -> DataFrame:
    return recommendation_driver_effects_from(cohort_signals(spark, folder))


def predict_recommendation(spark: SparkSession, folder: str) -> DataFrame:
    products = clean_products_from(read_table(spark, folder, "product_catalog"))
    return predict_recommendation_from(review_terms_from(read_table(spark, folder, "review_rows"), products))
