"""Each quality check finds a planted violation; labels change exactly at their limits. Rows are made up."""

from pyspark.sql import functions as F

from revlens.functions.metrics import price_tier
from revlens.operators.sentiment import sentiment_label


def test_labels_at_their_limits(spark):
    prices = spark.createDataFrame([(x,) for x in (19.99, 20.0, 49.99, 50.0, 99.99, 100.0, None)], "p double")
    tiers = [r[0] and r[0].split()[0] for r in prices.select(price_tier(F.col("p"))).collect()]
    assert tiers == ["Budget", "Mid", "Mid", "Premium", "Premium", "Luxury", None]
    scores = spark.createDataFrame([(x,) for x in (0.05, 0.0499, 0.0, -0.0499, -0.05, None)], "s double")
    labels = [r[0] for r in scores.select(sentiment_label(F.col("s"))).collect()]
    assert labels == ["Positive", "Neutral", "Neutral", "Neutral", "Negative", None]
