"""Review metrics shared by the dashboard reports.

Every group keeps exact integer totals (partial aggregation merges them before the
shuffle, so a hot key costs no more than a cold one). The published values are then
rounded from the exact totals:

  n      reviews               S4  sum of sentiment_score x 10^4 (scores have 4 decimals)
  T, m   sum / count of non-null ratings
  R      reviews recommending (a null recommendation counts as not recommending)
  K      reviews with a known recommendation
  NEG    reviews labelled Negative
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.numeric import D38, half_up, scaled_int

# Composite health score weights: normalised sentiment, recommendation rate, normalised rating.
W_SENTIMENT, W_RECOMMEND, W_RATING = 0.35, 0.40, 0.25


def review_totals() -> list[Column]:
    """Aggregate expressions producing the exact totals."""
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum(scaled_int(F.col("sentiment_score"), 4)).cast(D38).alias("S4"),
        F.sum(F.col("rating").cast("long")).alias("T"),
        F.count("rating").alias("m"),
        F.count_if(F.col("is_recommended") == F.lit(True)).alias("R"),
        F.count("is_recommended").alias("K"),
        F.count_if(F.col("sentiment_label") == "Negative").alias("NEG"),
    ]


def dec(c: Column, scale: int) -> Column:
    return c.cast(f"decimal(12,{scale})")


def avg_sentiment(scale: int = 4) -> Column:
    return dec(half_up(F.col("S4"), F.col("n") * 10_000, scale), scale)


def avg_rating(scale: int = 3) -> Column:
    return dec(half_up(F.col("T"), F.col("m"), scale), scale)


def rec_rate(scale: int = 3) -> Column:
    return dec(half_up(F.col("R"), F.col("n"), scale), scale)


def rec_pct(scale: int = 1) -> Column:
    return dec(half_up(F.col("R") * 100, F.col("n"), scale), scale)


def neg_pct(scale: int = 2) -> Column:
    return dec(half_up(F.col("NEG") * 100, F.col("n"), scale), scale)


def health_score(scale: int = 4) -> Column:
    """((mean sentiment + 1)/2)*0.35 + mean rec*0.40 + ((mean rating - 1)/4)*0.25, exact.

    With means S4/(10^4 n), R/n and T/m the score is N / (10^8 n m) where
    N = (1750 S4 + 4e7 R) m + 6.25e6 T n + 1.125e7 n m; null when no rating is known."""
    n, m = F.col("n").cast(D38), F.col("m").cast(D38)
    s4, r, t = F.col("S4").cast(D38), F.col("R").cast(D38), F.col("T").cast(D38)
    num = ((s4 * 1750 + r * 40_000_000) * m + t * n * 6_250_000 + n * m * 11_250_000).cast(D38)
    den = (n * m * 100_000_000).cast(D38)
    return dec(F.when(m > 0, half_up(num, den, scale)), scale)


def price_tier(price: Column) -> Column:
    """Price band labels (en dash in the ranges)."""
    return (F.when(price < 20, "Budget (<$20)").when(price < 50, "Mid ($20–50)")
            .when(price < 100, "Premium ($50–100)").when(price.isNotNull(), "Luxury ($100+)"))


TIER_ORDER = ["Budget (<$20)", "Mid ($20–50)", "Premium ($50–100)", "Luxury ($100+)"]


def tier_order(tier: Column) -> Column:
    expr = None
    for i, t in enumerate(TIER_ORDER, start=1):
        expr = F.when(tier == t, i) if expr is None else expr.when(tier == t, i)
    return expr


def with_totals(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*review_totals())


def merged_totals() -> list[Column]:
    """Aggregate expressions that merge rows of exact totals into coarser totals."""
    return [F.sum(c).cast(D38 if c == "S4" else "long").alias(c) for c in ("n", "S4", "T", "m", "R", "K", "NEG")]
