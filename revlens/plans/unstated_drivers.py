"""The likely purchase driver of reviews that name none.

Reviews with signal wording have a driver by rule. What else they say teaches a classifier: how much
more often each word stands in reviews of one driver than in all of them. The wording itself has no
say, as the reviews in question have none of it. Only counts per word and driver are kept, so the
training grows with the vocabulary, not with the reviews.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.text import contains_any
from revlens.operators.taxonomy import Family, load_family
from revlens.plans.cohort import FLAGS, cohort_reviews, cohort_signals_from, primary_driver
from revlens.session import checkpoint_dir
from revlens.sources.tables import read_table

HELD_OUT = 5            # one labelled review in so many is not learned from, but judged, to measure the accuracy
MIN_REVIEWS = 5         # labelled reviews that a word must stand in
CAUTION = 20.0          # reviews' worth of doubt: rare words hardly count for one driver or another
DRIVERS = ["ingredient_driven", "brand_driven", "authority_influenced", "price_motivated", "result_focused"]


def belongs_to(word: Column, wording: Family) -> Column:
    """Whether a word is part of the signal wording, or contains a term of it."""
    parts = {p for t in wording.terms for p in re.findall(r"[^\W\d_]+", t.pattern.lower())}
    whole = [t.pattern.lower() for t in wording.terms if t.kind != "regex" and " " not in t.pattern]
    return word.isin(sorted(parts)) | contains_any(word, whole)


def word_weights_from(learned: DataFrame, sizes: dict[str, int], wording: Family, min_reviews: int = MIN_REVIEWS,
                      caution: float = CAUTION) -> DataFrame:
    """word and `weights`, one log ratio per driver, from labelled reviews (driver, words); `sizes` counts them by driver."""
    total = sum(sizes.values())
    counts = (learned.select("driver", F.explode("words").alias("word")).groupBy("word")
              .agg(F.count("*").alias("all"), *(F.count_if(F.col("driver") == d).alias(d) for d in DRIVERS)).filter(F.col("all") >= min_reviews)
              .filter(~belongs_to(F.col("word"), wording)))
    share = F.col("all") / total
    weights = [F.log((F.col(d) + caution * share) / (sizes.get(d, 0) + caution) / share) for d in DRIVERS]
    return counts.select("word", F.array(*weights).alias("weights"))


def infer_drivers_from(signals: DataFrame, taxonomy: DataFrame, min_reviews: int = MIN_REVIEWS, caution: float = CAUTION) -> DataFrame:
    """review_id, stated_driver, likely_driver and confidence, from cohort reviews with their signal flags.

    One row per review without any signal, where `stated_driver` is null, and per held-out review that
    has one, so that the two columns tell how often the classifier is right. `confidence` is the
    estimated chance of the likely driver. Without labelled reviews both estimates are null.
    """
    stated = F.when(sum(F.col(f) for f in FLAGS) > 0, F.nullif(primary_driver(), F.lit("mixed_or_none")))
    words = F.array_distinct(F.regexp_extract_all(F.lower("review_text"), F.lit(r"\p{L}{3,}"), F.lit(0)))
    checkpoint_dir(signals.sparkSession)
    rows = signals.select("review_id", stated.alias("driver"), (sum(F.col(f) for f in FLAGS) == 0).alias("silent"), words.alias("words")).checkpoint()
    held_out = F.col("review_id") % HELD_OUT == 0
    learned = rows.filter(F.col("driver").isNotNull() & ~held_out)
    sizes = {r.driver: r.n for r in learned.groupBy("driver").agg(F.count("*").alias("n")).collect()}
    asked = rows.filter(F.col("silent") | (F.col("driver").isNotNull() & held_out))
    if not sizes:
        return asked.select("review_id", F.col("driver").alias("stated_driver"), F.lit(None).cast("string").alias("likely_driver"),
                            F.lit(None).cast("double").alias("confidence"))
    weights = word_weights_from(learned, sizes, load_family(taxonomy, "cohort_signal"), min_reviews, caution)
    sums = (asked.select("review_id", F.explode("words").alias("word")).join(weights, "word").groupBy("review_id")
            .agg(*(F.sum(F.get("weights", F.lit(k))).alias(f"w{k}") for k in range(len(DRIVERS)))))
    start = [F.log(F.lit((sizes.get(d, 0) + 1) / (sum(sizes.values()) + len(DRIVERS)))) for d in DRIVERS]
    scores = F.array(*(F.struct((s + F.coalesce(f"w{k}", F.lit(0.0))).alias("score"), F.lit(d).alias("driver")) for k, (s, d) in enumerate(zip(start, DRIVERS))))
    judged = asked.select("review_id", "driver").join(sums, "review_id", "left").select("review_id", "driver", scores.alias("scores"))
    best = F.array_max("scores")
    apart = F.aggregate("scores", F.lit(0.0), lambda a, s: a + F.exp(s["score"] - F.array_max("scores")["score"]))
    return judged.select("review_id", F.col("driver").alias("stated_driver"), best["driver"].alias("likely_driver"), (1 / apart).alias("confidence"))


def infer_unstated_driver(spark: SparkSession, folder: str) -> DataFrame:
    taxonomy = read_table(spark, folder, "keyword_taxonomy")
    return infer_drivers_from(cohort_signals_from(cohort_reviews(spark, folder), taxonomy), taxonomy)
