"""Queries compared with their plain-SQL statements, run by DuckDB over the same parquet tables."""

import os
from decimal import Decimal

import duckdb
import pytest

from revlens.plans import cohort, drivers, posts, reviews

FOLDERS = ["sf0.01", "odd"]


def duck_rows(folder: str, sql: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchall()


def normalised(rows) -> list[tuple]:
    def norm(v):
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, Decimal):
            return Decimal(v)
        return v
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def folder_of(name: str) -> str:
    path = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {name}")
    return path


@pytest.mark.parametrize("name", FOLDERS)
def test_clean_products_matches_sql(spark, name):
    folder = folder_of(name)
    got = spark_rows(reviews.clean_products(spark, folder))
    want = duck_rows(folder, reviews.CLEAN_PRODUCTS_SQL, ["product_catalog"])
    assert normalised(got) == normalised(want)


@pytest.mark.parametrize("name", FOLDERS)
def test_raw_field_profile_matches_sql(spark, name):
    folder = folder_of(name)
    got = spark_rows(reviews.raw_field_profile(spark, folder))
    want = duck_rows(folder, reviews.RAW_FIELD_PROFILE_SQL, ["review_rows"])
    assert normalised(got) == normalised(want)


@pytest.mark.parametrize("name", FOLDERS)
def test_clean_reviews_matches_sql(spark, name):
    folder = folder_of(name)
    got = spark_rows(reviews.clean_reviews(spark, folder))
    want = duck_rows(folder, reviews.CLEAN_REVIEWS_SQL, ["review_rows"])
    assert normalised(got) == normalised(want)


@pytest.mark.parametrize("name", FOLDERS)
def test_flatten_listing_matches_sql(spark, name):
    folder = folder_of(name)
    got = spark_rows(posts.flatten_listing(spark, folder))
    want = duck_rows(folder, posts.FLATTEN_LISTING_SQL, ["listing_pages", "keyword_taxonomy"])
    assert normalised(got) == normalised(want)


@pytest.mark.parametrize("name", FOLDERS)
def test_normalise_posts_matches_sql(spark, name):
    folder = folder_of(name)
    got = spark_rows(posts.normalise_posts(spark, folder))
    want = duck_rows(folder, posts.NORMALISE_POSTS_SQL, ["review_rows", "keyword_taxonomy"])
    assert normalised(got) == normalised(want)


@pytest.mark.parametrize("name", FOLDERS)
def test_concern_counts_matches_sql(spark, name):
    folder = folder_of(name)
    got = spark_rows(posts.concern_counts(spark, folder))
    want = duck_rows(folder, posts.CONCERN_COUNTS_SQL, ["listing_pages", "review_rows", "keyword_taxonomy"])
    assert normalised(got) == normalised(want)


@pytest.mark.parametrize("name", FOLDERS)
def test_review_quarantine_matches_sql(spark, name):
    folder = folder_of(name)
    got = spark_rows(reviews.review_quarantine(spark, folder))
    want = duck_rows(folder, reviews.REVIEW_QUARANTINE_SQL, ["review_rows"])
    assert normalised(got) == normalised(want)


@pytest.mark.parametrize("name", FOLDERS)
def test_segment_counts_matches_sql(spark, name):
    folder = folder_of(name)
    got = spark_rows(drivers.segment_counts(spark, folder))
    want = duck_rows(folder, drivers.SEGMENT_COUNTS_SQL, ["review_rows", "product_catalog", "keyword_taxonomy"])
    assert normalised(got) == normalised(want)


@pytest.mark.parametrize("name", FOLDERS)
def test_product_ingredient_hits_matches_sql(spark, name):
    folder = folder_of(name)
    got = spark_rows(reviews.product_ingredient_hits(spark, folder))
    want = duck_rows(folder, reviews.PRODUCT_INGREDIENT_HITS_SQL, ["product_catalog", "keyword_taxonomy"])
    assert normalised(got) == normalised(want)


@pytest.mark.parametrize("name", FOLDERS)
def test_cohort_reviews_matches_sql(spark, name):
    folder = folder_of(name)
    got = spark_rows(cohort.cohort_reviews(spark, folder))
    want = duck_rows(folder, cohort.COHORT_REVIEWS_SQL, ["review_rows", "product_catalog", "keyword_taxonomy"])
    assert normalised(got) == normalised(want)


@pytest.mark.parametrize("name", FOLDERS)
def test_cohort_signals_matches_sql(spark, name):
    folder = folder_of(name)
    got = spark_rows(cohort.cohort_signals(spark, folder))
    want = duck_rows(folder, cohort.COHORT_SIGNALS_SQL, ["review_rows", "product_catalog", "keyword_taxonomy"])
    assert normalised(got) == normalised(want)


@pytest.mark.parametrize("query,sql", [
    (cohort.signal_overall, cohort.SIGNAL_OVERALL_SQL),
    (cohort.signal_by_skin_type, cohort.SIGNAL_BY_SKIN_TYPE_SQL),
    (cohort.signal_totals, cohort.SIGNAL_TOTALS_SQL),
    (cohort.driver_satisfaction, cohort.DRIVER_SATISFACTION_SQL),
])
@pytest.mark.parametrize("name", FOLDERS)
def test_cohort_rates_match_sql(spark, name, query, sql):
    folder = folder_of(name)
    got = spark_rows(query(spark, folder))
    want = duck_rows(folder, sql, ["review_rows", "product_catalog", "keyword_taxonomy"])
    assert normalised(got) == normalised(want)
