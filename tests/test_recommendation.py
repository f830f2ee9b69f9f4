"""Recommendation models: the fit against plain gradient descent, and the estimate on answers it has not seen."""

import math
import os

import numpy as np
from pyspark.sql import functions as F

from revlens.operators.logistic import fit_logistic
from revlens.plans.recommendation import predict_recommendation, predict_recommendation_from, recommendation_driver_effects_from

SIGNALS = "ingredient int, authority int, price int, result int, brand int, skin_type string, is_recommended boolean"


def test_fit_is_the_minimum():
    r = np.random.default_rng(0)
    terms, rows = r.integers(0, 2, (40, 6)), r.integers(1, 50, 40)
    yes = r.binomial(rows, 0.7)
    got = fit_logistic(terms, rows, yes, 0.0005)
    design, w = np.column_stack([np.ones(40), terms]), np.zeros(7)
    for _ in range(60_000):
        chance = 1 / (1 + np.exp(-design @ w))
        w -= 0.8 * (design.T @ (rows * chance - yes) / rows.sum() + 0.001 * np.array([0, 1, 1, 1, 1, 1, 1]) * w)
    assert np.allclose(got, w, atol=1e-6)


def test_driver_effects(spark):
    # Made-up answers: the price signal doubles the odds, nothing else matters.
    rows = [(0, 0, p, 0, 0, s, y) for p, yes in ((0, 50), (1, 67)) for s in ("Dry", "Unknown") for y in [True] * yes + [False] * (100 - yes if p == 0 else 33)]
    rows += [(1, 1, 1, 1, 1, "Rare", None)]
    got = {r.term: r for r in recommendation_driver_effects_from(spark.createDataFrame(rows, SIGNALS)).collect()}
    assert set(got) == {"ingredient", "authority", "price", "result", "brand", "skin_type=Dry"}
    assert 1.9 < got["price"].odds_ratio < 2.1 and got["price"].review_count == 200
    assert got["brand"].odds_ratio == 1 and got["brand"].review_count == 0 and abs(got["skin_type=Dry"].odds_ratio - 1) < 1e-9
    same = recommendation_driver_effects_from(spark.createDataFrame([r for r in rows if r[-1]], SIGNALS)).collect()
    none = recommendation_driver_effects_from(spark.createDataFrame([], SIGNALS)).collect()
    assert len(same) == 6 and len(none) == 5 and all(r.odds_ratio is None for r in [*same, *none])


def test_estimate_on_unseen_answers(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = predict_recommendation(spark, folder).toPandas()
    train = rows[rows.recommended.notna() & ~rows.is_held_out].recommended.astype(float)
    test = rows[rows.is_held_out]
    y, p, base = test.recommended.astype(float), test.recommend_probability, train.mean()
    loss = -(y * np.log(p) + (1 - y) * np.log(1 - p)).mean()
    assert len(test) > 500 and loss < 0.8 * -(y * math.log(base) + (1 - y) * math.log(1 - base)).mean()
    assert rows.recommend_probability.between(0, 1, "neither").all() and rows.review_id.is_unique


def test_held_out_answers_change_nothing(spark):
    terms = spark.createDataFrame([(i, i % 3 > 0, str(i % 4), "1", "unknown", "x") for i in range(200)],
                                  "review_id long, is_recommended boolean, rating string, product_rating string, feedback string, price_tier string")
    turned = terms.withColumn("is_recommended", F.when(F.col("review_id") % 5 == 0, ~F.col("is_recommended")).otherwise(F.col("is_recommended")))
    a, b = ({r.review_id: r.recommend_probability for r in predict_recommendation_from(t).collect()} for t in (terms, turned))
    assert a == b and len(set(a.values())) > 1
    alone = predict_recommendation_from(terms.withColumn("is_recommended", F.lit(None).cast("boolean"))).collect()
    assert all(0 < r.recommend_probability < 1 and not r.is_held_out for r in alone)
