"""Whole jobs: build the tables of a pipeline, write its outputs, report what was written.

Each job writes under one output folder (an argument; the (spark, folder) entry points
use `revlens.session.output_root`). Intermediate tables are written as parquet and read
back, which cuts the lineage so every report scans a stored table instead of
recomputing the text work. Reruns overwrite reports; star tables load idempotently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.upsert import overwrite, write_csv_report, write_json_records
from revlens.plans import cohort as C
from revlens.plans import drivers as D
from revlens.plans import posts as P
from revlens.plans import review_reports as RR
from revlens.plans import star as S
from revlens.plans.reviews import clean_products_from, clean_reviews_from, processed_reviews_from, score_reviews
from revlens.session import output_root
from revlens.sources.tables import read_table


def _summary(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "output string, row_count bigint")


def export_bi_tables_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    paths = S.load_star_schema(spark, folder, f"{out}/star")
    reviews = S.loaded(spark, paths, "reviews")
    products = spark.read.parquet(paths["products"]).select(
        "product_id", "brand_name", "product_name", "secondary_category", "price_usd")
    joined = reviews.join(products, "product_id", "inner")
    tiers = S.price_tier_sentiment_from(joined)
    reports = {
        "kpi_summary": S.kpi_summary_from(joined),
        "monthly_trend": S.monthly_trend_from(reviews),
        "brand_benchmarking": S.brand_benchmarking_from(S.brand_health_from(joined)),
        "price_value_matrix": S.price_value_matrix_from(tiers),
        "product_risk_radar": S.product_risk_radar_from(joined),
    }
    counts = [(name, write_csv_report(df, f"{out}/bi/{name}")) for name, df in reports.items()]
    return _summary(spark, counts)


def review_analysis_report_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    rows = read_table(spark, folder, "review_rows")
    clean = clean_reviews_from(rows)
    overwrite(clean, f"{out}/tables/clean_reviews")
    clean = spark.read.parquet(f"{out}/tables/clean_reviews")
    scored = score_reviews(clean, read_table(spark, folder, "sentiment_lexicon"))
    processed = processed_reviews_from(scored, clean_products_from(read_table(spark, folder, "product_catalog")),
                                       read_table(spark, folder, "keyword_taxonomy"))
    overwrite(processed, f"{out}/tables/processed_reviews")
    pr = spark.read.parquet(f"{out}/tables/processed_reviews")
    reports = {
        "sentiment_distribution": RR.sentiment_distribution_from(pr),
        "ingredient_stats": RR.ingredient_stats_from(pr, min_count=0),
        "skin_type_sentiment": RR.skin_type_sentiment_from(pr),
        "top_brands_by_sentiment": RR.top_brands_by_sentiment_from(pr),
        "monthly_sentiment": RR.monthly_sentiment_from(pr),
        "category_sentiment": RR.category_sentiment_from(pr),
        "summary_stats": RR.summary_stats_from(pr),
    }
    counts = [("clean_reviews", clean.count()), ("processed_reviews", pr.count())]
    counts += [(name, write_csv_report(df, f"{out}/reports/{name}")) for name, df in reports.items()]
    return _summary(spark, counts)


def posts_dashboard_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    posts = P.Posts(spark, folder)
    overwrite(posts.clean, f"{out}/tables/clean_posts")
    clean = spark.read.parquet(f"{out}/tables/clean_posts")
    tax = read_table(spark, folder, "keyword_taxonomy")
    mentions = P.ingredient_mentions_from(P.post_sentences_from(clean), tax)
    overwrite(mentions, f"{out}/tables/ingredient_mentions")
    scored = P.mention_sentiment_from(spark.read.parquet(f"{out}/tables/ingredient_mentions"),
                                      read_table(spark, folder, "sentiment_lexicon"))
    overwrite(scored, f"{out}/tables/mention_sentiment")
    ms = spark.read.parquet(f"{out}/tables/mention_sentiment")
    reports = {
        "ingredient_summary": (P.ingredient_summary_from(ms), True),
        "concern_heatmap": (P.concern_heatmap_from(ms), True),
        "worst_ingredient_trend": (P.worst_ingredient_trend_from(ms), True),
        "post_explorer": (P.post_explorer_from(ms), False),
    }
    counts = [(name, write_csv_report(df, f"{out}/dashboard/{name}", single_file=single))
              for name, (df, single) in reports.items()]
    return _summary(spark, counts)


def segment_signal_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    d = D.Drivers(spark, folder)
    overwrite(d.decided.filter(F.size("decision_sentences") > 0), f"{out}/tables/decision_reviews")
    decided = spark.read.parquet(f"{out}/tables/decision_reviews")
    signals = D.driver_signals_from(decided, d.taxonomy)
    overwrite(signals, f"{out}/tables/driver_signals")
    signals = spark.read.parquet(f"{out}/tables/driver_signals")
    by_segment = D.signal_rates_by_segment_from(signals, d.names)
    reports = {
        "signal_rates_by_segment": (by_segment, True),
        "signal_lift": (D.signal_lift_from(by_segment, d.names), True),
        "keyword_counts": (D.keyword_counts_from(decided, d.taxonomy), True),
        "signal_chi_square": (D.signal_chi_square_from(signals, d.names), True),
        "signal_samples": (D.signal_samples_from(signals, d.names), True),
        "driver_rows": (D.driver_rows_from(signals, d.names), False),
    }
    counts = [(name, write_csv_report(df, f"{out}/drivers/{name}", single_file=single))
              for name, (df, single) in reports.items()]
    return _summary(spark, counts)


def cohort_signal_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    tax = read_table(spark, folder, "keyword_taxonomy")
    cohort, _ = C._cohort(spark, folder)
    overwrite(cohort, f"{out}/tables/cohort_reviews")
    signals = C.cohort_signals_from(spark.read.parquet(f"{out}/tables/cohort_reviews"), tax)
    overwrite(signals, f"{out}/tables/cohort_signals")
    s = spark.read.parquet(f"{out}/tables/cohort_signals")
    reports = {
        "signal_overall": C.signal_overall_from(s),
        "signal_by_skin_type": C.signal_by_skin_type_from(s),
        "ingredient_satisfaction": C.ingredient_satisfaction_from(s, tax),
        "driver_satisfaction": C.driver_satisfaction_from(s),
    }
    counts = [(name, write_csv_report(df, f"{out}/cohort/{name}")) for name, df in reports.items()]
    return _summary(spark, counts)


def collect_posts(pages: DataFrame, rows: DataFrame, taxonomy: DataFrame, out: str) -> DataFrame:
    """Forum posts from listing pages and store reviews in one schema, kept as a table and handed on as JSON records.

    Returns the posts as read back from the records. A rerun replaces both."""
    posts = P.flatten_listing_from(pages, taxonomy).unionByName(P.normalise_posts_from(rows, taxonomy))
    overwrite(posts, f"{out}/tables/posts")
    return write_json_records(pages.sparkSession.read.schema(posts.schema).parquet(f"{out}/tables/posts"), f"{out}/posts")


# --- entry points ----------------------------------------------------------------------

def export_bi_tables(spark: SparkSession, folder: str) -> DataFrame:
    return export_bi_tables_job(spark, folder, f"{output_root(spark, folder)}/export_bi_tables")


def review_analysis_report(spark: SparkSession, folder: str) -> DataFrame:
    return review_analysis_report_job(spark, folder, f"{output_root(spark, folder)}/review_analysis_report")


def posts_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return posts_dashboard_job(spark, folder, f"{output_root(spark, folder)}/posts_dashboard_job")


def segment_signals(spark: SparkSession, folder: str) -> DataFrame:
    return segment_signal_job(spark, folder, f"{output_root(spark, folder)}/segment_signal_job")


def cohort_signal_report(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_signal_job(spark, folder, f"{output_root(spark, folder)}/cohort_signal_job")
