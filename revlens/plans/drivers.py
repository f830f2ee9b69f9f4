"""Purchase-driver analysis over all reviews: product segments, purchase-decision phrases,
driver-signal flags, segment comparison (rates, lift, chi-square), keyword counts, samples.

Base rows are the current copy of every review with typed fields (no text-length rule)
left-joined to the cleaned catalogue. All text work is regex on the row; signals are
computed only for reviews that state a decision. Review texts stay where they are read:
only the phrases found in them are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.numeric import half_even
from revlens.functions.text import count_substring, strip_ws
from revlens.operators.dedupe import dealt_by_key, keep_latest_copy
from revlens.operators.stats import chi2_upper_tail_1df, yates_chi_square
from revlens.operators.taxonomy import load_family, term_hit
from revlens.plans.reviews import CLEAN_PRODUCTS_SQL, clean_products_from, typed_review_fields
from revlens.sources.tables import read_table

SEGMENTS = ["antispot", "other_skincare", "makeup"]
TARGET, BASELINE = "antispot", "makeup"
SAMPLE_CHARS = 160


def base_rows_from(rows: DataFrame, products: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Current copy per review, typed, with its decision phrases, product facts and segment, without its text.

    Phrases are taken from every line before the copies of a review meet; superseded copies are few."""
    name_fam, hl_fam = load_family(taxonomy, "segment_name"), load_family(taxonomy, "segment_highlight")
    lines = typed_review_fields(dealt_by_key(rows, "review_id")).withColumn(
        "review_text", F.coalesce("review_text", F.lit("")))
    latest = keep_latest_copy(with_decisions(lines, taxonomy).drop("review_text"))
    prod = products.select("product_id", "primary_category", F.col("price_usd").alias("product_price_usd"),
                           "highlights")
    j = latest.join(prod, "product_id", "left")
    antispot = (F.col("primary_category") == "Skincare") & (
        term_hit(F.col("review_product_name"), list(name_fam.terms)) | term_hit(F.col("highlights"), list(hl_fam.terms)))
    segment = F.when(antispot, TARGET).when(F.col("primary_category") == "Makeup", BASELINE).otherwise("other_skincare")
    return j.withColumn("segment", segment)


# Reference SQL (DuckDB dialect, over the raw tables registered as views under their names):
# reviews per segment, for comparison in tests.
SEGMENT_COUNTS_SQL = f"""
WITH latest AS (
    SELECT * FROM review_rows
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY shard DESC, line_no DESC) = 1
), base AS (
    SELECT l.product_name AS review_product_name, p.primary_category, p.highlights
    FROM latest l
    LEFT JOIN ({CLEAN_PRODUCTS_SQL}) p
      ON p.product_id = nullif(regexp_replace(l.product_id, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'), '')
), tagged AS (
    SELECT
        CASE WHEN primary_category = 'Skincare'
                  AND (coalesce(regexp_matches(review_product_name,
                                (SELECT string_agg('(?:' || pattern || ')', '|') FROM keyword_taxonomy
                                 WHERE family = 'segment_name')), false)
                       OR coalesce(regexp_matches(highlights,
                                (SELECT string_agg('(?:' || pattern || ')', '|') FROM keyword_taxonomy
                                 WHERE family = 'segment_highlight')), false))
             THEN 'antispot'
             WHEN primary_category = 'Makeup' THEN 'makeup'
             ELSE 'other_skincare' END AS segment
    FROM base
)
SELECT segment, count(*) AS review_count FROM tagged GROUP BY segment
"""


def with_decisions(base: DataFrame, taxonomy: DataFrame) -> DataFrame:
    fam = load_family(taxonomy, "decision")
    pattern = "|".join(f"(?:{p})" for p in fam.patterns()) if len(fam.terms) > 1 else fam.terms[0].pattern
    return base.withColumn("decision_sentences", F.regexp_extract_all(F.col("review_text"), F.lit(pattern), 0))


def driver_signals_from(decided: DataFrame, taxonomy: DataFrame) -> DataFrame:
    fam = load_family(taxonomy, "driver_signal")
    rows = decided.filter(F.size("decision_sentences") > 0)
    joined = F.array_join("decision_sentences", " ")
    flags = {cat: term_hit(joined, fam.of(cat)).cast("int") for cat in fam.categories()}
    out = rows.withColumns(flags)
    return out.withColumn("any_signal", F.greatest(*[F.col(c) for c in flags]) if len(flags) > 1
                          else F.col(next(iter(flags))))


def signal_names(taxonomy: DataFrame) -> list[str]:
    return load_family(taxonomy, "driver_signal").categories()


def _long(signals: DataFrame, names: list[str]) -> DataFrame:
    """One row per (review, signal) with its flag (5 rows per decision review)."""
    arr = F.array(*[F.struct(F.lit(n).alias("signal"), F.col(n).alias("flag")) for n in names])
    return signals.select("review_id", "segment", "decision_sentences", F.inline(arr))


def segment_counts_from(base: DataFrame) -> DataFrame:
    return base.groupBy("segment").agg(F.count(F.lit(1)).alias("review_count"))


def decision_sentences_from(decided: DataFrame) -> DataFrame:
    return decided.select("review_id", "segment", F.posexplode("decision_sentences").alias("pos", "sentence")) \
        .select("review_id", "segment", (F.col("pos") + 1).cast("int").alias("sentence_no"), "sentence")


def decision_rate_by_segment_from(decided: DataFrame) -> DataFrame:
    """Per segment and for all reviews together, in one pass (a rollup on the segment)."""
    has = (F.size("decision_sentences") > 0)
    g = decided.rollup("segment").agg(F.count(F.lit(1)).alias("review_count"),
                                      F.count_if(has).alias("decision_count"),
                                      F.grouping_id().alias("__gid"))
    both = g.select(F.when(F.col("__gid") == 1, F.lit("all")).otherwise(F.col("segment")).alias("segment"),
                    "review_count", "decision_count")
    return both.withColumn("decision_rate", F.col("decision_count") / F.col("review_count"))


def signal_rates_overall_from(signals: DataFrame, names: list[str]) -> DataFrame:
    g = signals.agg(*[F.sum(n).alias(n) for n in names], F.count(F.lit(1)).alias("decision_reviews"),
                    F.count_if(F.col("any_signal") == 1).alias("with_signal"))
    arr = F.array(*[F.struct(F.lit(n).alias("signal"), (F.col(n) * 100.0 / F.col("decision_reviews")).alias("pct"))
                    for n in names])
    return g.select(F.inline(arr), "with_signal", "decision_reviews")


def signal_rates_by_segment_from(signals: DataFrame, names: list[str]) -> DataFrame:
    g = _long(signals, names).groupBy("segment", "signal").agg(
        F.sum("flag").alias("k"), F.count(F.lit(1)).alias("n"))
    order = F.when(F.col("segment") == TARGET, 1).when(F.col("segment") == "other_skincare", 2) \
        .when(F.col("segment") == BASELINE, 3)
    return g.select("segment", "signal", order.cast("int").alias("segment_order"),
                    half_even(F.col("k") * 100, F.col("n"), 1, "decimal(12,1)").alias("pct_1dp"),
                    half_even(F.col("k") * 100, F.col("n"), 2, "decimal(12,2)").alias("pct_2dp"))


def signal_lift_from(by_segment: DataFrame, names: list[str], target: str = TARGET,
                     baseline: str = BASELINE) -> DataFrame:
    spark = by_segment.sparkSession
    sig = spark.createDataFrame([(n,) for n in names], "signal string")
    p = by_segment.groupBy("signal").agg(
        F.max(F.when(F.col("segment") == target, F.col("pct_1dp"))).alias("antispot_pct"),
        F.max(F.when(F.col("segment") == baseline, F.col("pct_1dp"))).alias("makeup_pct"))
    j = sig.join(p, "signal", "left")
    lift = F.when(F.col("makeup_pct") != 0,
                  (F.col("antispot_pct").cast("double") / F.col("makeup_pct").cast("double") - 1) * 100)
    return j.select("signal", "antispot_pct", "makeup_pct", lift.alias("lift_pct"))


def keyword_counts_from(decided: DataFrame, taxonomy: DataFrame, k: int = 10) -> DataFrame:
    """Non-overlapping substring counts of listed terms in the target segment's decision phrases.

    Each review's phrases are joined with a space and counted in one pass; per-review
    counts are summed (partial aggregation), so no text is gathered in one place."""
    fam = load_family(taxonomy, "keyword_list")
    text = F.lower(F.array_join("decision_sentences", " "))
    rows = decided.filter((F.col("segment") == TARGET) & (F.size("decision_sentences") > 0))
    terms = list(fam.terms)
    sums = rows.agg(*[F.sum(count_substring(text, t.pattern.lower())).alias(f"t{i}") for i, t in enumerate(terms)])
    arr = F.array(*[F.struct(F.lit(t.category).alias("term_list"), F.lit(t.pattern).alias("term"),
                             F.lit(t.term_id).alias("term_id"),
                             F.coalesce(F.col(f"t{i}"), F.lit(0)).cast("long").alias("count"))
                    for i, t in enumerate(terms)])
    long = sums.select(F.inline(arr))
    w = Window.partitionBy("term_list").orderBy(F.col("count").desc(), F.col("term_id"))
    return long.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= k).select("term_list", "term", "count")


def signal_chi_square_from(signals: DataFrame, names: list[str]) -> DataFrame:
    two = signals.filter(F.col("segment").isin(TARGET, BASELINE))
    g = _long(two, names).groupBy("signal").agg(
        F.count_if((F.col("segment") == TARGET) & (F.col("flag") == 1)).alias("a"),
        F.count_if((F.col("segment") == TARGET) & (F.col("flag") == 0)).alias("b"),
        F.count_if((F.col("segment") == BASELINE) & (F.col("flag") == 1)).alias("c"),
        F.count_if((F.col("segment") == BASELINE) & (F.col("flag") == 0)).alias("d"))
    sig = signals.sparkSession.createDataFrame([(n,) for n in names], "signal string")
    g = sig.join(g, "signal", "left").na.fill(0, ["a", "b", "c", "d"])
    chi = g.withColumn("chi2_raw", yates_chi_square(F.col("a"), F.col("b"), F.col("c"), F.col("d")))
    chi = chi.withColumn("p_raw", chi2_upper_tail_1df(F.col("chi2_raw")))
    return chi.select(
        "signal",
        half_even(F.col("a") * 100, F.col("a") + F.col("b"), 1, "decimal(12,1)").alias("antispot_pct"),
        half_even(F.col("c") * 100, F.col("c") + F.col("d"), 1, "decimal(12,1)").alias("makeup_pct"),
        F.bround(F.col("chi2_raw"), 1).cast("decimal(12,1)").alias("chi2"),
        F.bround(F.col("p_raw"), 4).cast("decimal(12,4)").alias("p_value"),
        (F.col("p_raw") < 0.05).alias("significant"))


def signal_samples_from(signals: DataFrame, names: list[str], per_signal: int = 3) -> DataFrame:
    """The first decision phrase of the `per_signal` lowest-id target reviews per signal.

    A row_number <= k filter lets Spark keep only the top rows per signal in every map
    task before the shuffle, so a signal shared by most reviews moves k rows per task."""
    rows = _long(signals.filter(F.col("segment") == TARGET), names).filter(F.col("flag") == 1)
    w = Window.partitionBy("signal").orderBy("review_id")
    top = rows.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= per_signal)
    first = strip_ws(F.element_at("decision_sentences", 1))
    return top.select("signal", "review_id", F.substring(first, 1, SAMPLE_CHARS).alias("sentence"))


def driver_rows_from(signals: DataFrame, names: list[str]) -> DataFrame:
    return signals.select("review_id", "product_id", F.col("review_product_name").alias("product_name"),
                          F.col("review_brand_name").alias("brand_name"), "segment", "rating",
                          F.col("product_price_usd").alias("price_usd"), "skin_type", *names)


class Drivers:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.taxonomy = read_table(spark, folder, "keyword_taxonomy")
        self._cache: dict[str, DataFrame] = {}
        self.names = signal_names(self.taxonomy)

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def decided(self):
        return self._get("decided", lambda: base_rows_from(
            read_table(self.spark, self.folder, "review_rows"),
            clean_products_from(read_table(self.spark, self.folder, "product_catalog")), self.taxonomy))

    @property
    def signals(self):
        return self._get("signals", lambda: driver_signals_from(self.decided, self.taxonomy))


# --- entry points ----------------------------------------------------------------------

def segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    return segment_counts_from(Drivers(spark, folder).decided)


def decision_sentences(spark: SparkSession, folder: str) -> DataFrame:
    return decision_sentences_from(Drivers(spark, folder).decided)


def decision_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return decision_rate_by_segment_from(Drivers(spark, folder).decided)


def driver_signals(spark: SparkSession, folder: str) -> DataFrame:
    d = Drivers(spark, folder)
    return d.signals.select("review_id", "segment", *d.names, "any_signal")


def signal_rates_overall(spark: SparkSession, folder: str) -> DataFrame:
    d = Drivers(spark, folder)
    return signal_rates_overall_from(d.signals, d.names)


def signal_rates_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    d = Drivers(spark, folder)
    return signal_rates_by_segment_from(d.signals, d.names)


def signal_lift(spark: SparkSession, folder: str) -> DataFrame:
    d = Drivers(spark, folder)
    return signal_lift_from(signal_rates_by_segment_from(d.signals, d.names), d.names)


def keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    d = Drivers(spark, folder)
    return keyword_counts_from(d.decided, d.taxonomy)


def signal_chi_square(spark: SparkSession, folder: str) -> DataFrame:
    d = Drivers(spark, folder)
    return signal_chi_square_from(d.signals, d.names)


def signal_samples(spark: SparkSession, folder: str) -> DataFrame:
    d = Drivers(spark, folder)
    return signal_samples_from(d.signals, d.names)


def driver_rows(spark: SparkSession, folder: str) -> DataFrame:
    d = Drivers(spark, folder)
    return driver_rows_from(d.signals, d.names)
