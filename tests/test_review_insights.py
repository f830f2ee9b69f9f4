"""Insight reports, CSV shards and time zones on made-up reviews, with results worked out by hand."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from revlens.plans.review_insights import (complaint_terms_from, helpful_critical_reviews_from,
                                           product_sentiment_dips_from)
from revlens.plans.reviews import clean_time, scored_facts_from
from revlens.sources.tables import REVIEW_ROWS, read_review_shards


def test_dips_compare_a_month_with_all_earlier_ones(spark):
    months = [("p", "2020-01", s) for s in ("0.5", "0.3")] + [("p", "2020-02", "0.1")] * 4 + [("p", "2020-03", "0.9")]
    months += [("flat", "2020-01", "0.2")] * 2 + [("flat", "2020-05", "0.1")] * 2 + [("flat", None, "0.9")]
    rows = spark.createDataFrame(months, "product_id string, year_month string, s string").withColumn(
        "sentiment_score", F.col("s").cast("decimal(6,4)"))
    got = {r.product_id: tuple(r)[1:] for r in product_sentiment_dips_from(rows, 2, 2).collect()}
    assert got == {"p": ("2020-02", 4, D("0.1"), 2, D("0.4"), -6.0, True),
                   "flat": ("2020-05", 2, D("0.1"), 2, D("0.2"), None, False)}


def test_complaint_terms(spark):
    reviews = spark.createDataFrame(
        [("p", 1, "Broke, broke fast"), ("p", 2, "broke again"), ("p", 5, "works fast"), ("p", 3, "again again"),
         ("p", None, "again"), ("other", 1, "again")], "product_id string, rating int, review_text string")
    products = spark.createDataFrame([("p", "Care"), ("other", None)], "product_id string, primary_category string")
    got = [tuple(r) for r in complaint_terms_from(reviews, products, min_low=1, k=2).collect()]
    assert sorted(got) == [("Care", "again", 1, 0, D("1.5")), ("Care", "broke", 2, 0, D("2.25"))]


def review_rows(spark, *rows):
    names = ["review_id", "shard", "line_no", "product_id", "review_text", "total_pos_feedback_count"]
    return spark.createDataFrame([{**dict.fromkeys(REVIEW_ROWS.fieldNames()), **dict(zip(names, r))} for r in rows],
                                 REVIEW_ROWS)


def test_helpful_critical_reviews_take_the_latest_copy(spark):
    bad = "A bad cream, really bad"
    rows = review_rows(
        spark, (1, "a", 1, "p", bad, "5"), (1, "a", 1, "p", bad, "5"), (2, "a", 2, "p", " " + bad + "! ", "5"),
        (3, "a", 3, "p", bad, "9"), (3, "b", 1, "p", "too short", "9"), (4, "a", 4, "p", bad, "2"),
        (5, "a", 5, "p", bad, "0"), (6, "a", 6, "p", "A good cream, really", "7"))
    lexicon = spark.createDataFrame([("bad", -2.5, "word"), ("good", 2.5, "word")], "token string, valence double, kind string")
    products = spark.createDataFrame([("p", "Cream")], "product_id string, product_name string")
    facts = scored_facts_from(rows, lexicon)
    got = helpful_critical_reviews_from(facts, products, rows, k=2).orderBy("rank").collect()
    assert [(r["rank"], r.review_id, r.review_text) for r in got] == [(1, 2, bad + "!"), (2, 1, bad)]
    plan = facts._jdf.queryExecution().optimizedPlan().toString()
    assert "review_text" not in plan.split("Window")[0]


def test_shards_align_by_column_name(spark, tmp_path):
    (tmp_path / "one.csv").write_text('review_id,rating,review_text\n1,5,"Two\nlines, ""quoted"" \\"\n2,,n/a\n')
    (tmp_path / "two.csv").write_text('row_index,review_text,line_no,review_id\n0, padded ,7,3\n')
    rows = read_review_shards(spark, [str(tmp_path / f) for f in ("one.csv", "two.csv")])
    assert rows.columns == REVIEW_ROWS.fieldNames()
    got = sorted(tuple(r) for r in rows.select("review_id", "shard", "line_no", "rating", "review_text").collect())
    assert got == [(1, "one.csv", 1, "5", 'Two\nlines, "quoted" \\'), (2, "one.csv", 2, None, "n/a"),
                   (3, "two.csv", 7, None, " padded ")]


def test_times_are_utc_in_any_session(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.createDataFrame([("1970-01-02",), ("1970-01-01 00:00:05 ",), ("1970-02-30",)], "t string")
        assert [r[0] for r in times.select(F.unix_seconds(clean_time(F.col("t")))).collect()] == [86400, 5, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
