import math
import os
import tempfile
import uuid
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from brute_force_rules import round_half_up
from revlens.operators.stats import chi2_upper_tail_1df, yates_chi_square
from revlens.plans import drivers, posts, star
from revlens.plans.reviews import (clean_products_from, clean_reviews_from, raw_field_profile_from,
                                   review_quarantine_from)
from revlens.sources.tables import REVIEW_ROWS, read_table


def _rows(spark, rows):
    base = dict(author_id="1234567890", rating="5", is_recommended="1.0", submission_time="2023-01-05",
                review_text="a perfectly fine review text", skin_type="dry", product_id="P00000001",
                product_name="Thing", brand_name="Brand", price_usd="10", total_pos_feedback_count="0",
                total_neg_feedback_count="0")
    full = [{**base, **r} for r in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in REVIEW_ROWS.fields) for r in full], REVIEW_ROWS)


def test_clean_reviews_rules(spark):
    # made-up shard lines, one per trap
    df = _rows(spark, [
        dict(review_id=1, shard="s0", line_no=1, rating=" 4 ", is_recommended="True", skin_type="combination/oily"),
        dict(review_id=1, shard="s1", line_no=5, rating="4.0", is_recommended="0", skin_type="  "),
        dict(review_id=2, shard="s0", line_no=2, rating="five", submission_time="2021-02-31"),
        dict(review_id=3, shard="s0", line_no=3, review_text="   ok   "),
        dict(review_id=4, shard="s0", line_no=4, rating="6", submission_time="2021-03-04 05:06:07",
             is_recommended="yes", author_id="3.0", total_pos_feedback_count="2.0", product_id=" "),
        dict(review_id=5, shard="s0", line_no=6, submission_time="19/05/2023", review_text=" 12345678901 "),
        dict(review_id=6, shard="s0", line_no=7, review_text="1234567890"),
    ])
    got = {r.review_id: r for r in clean_reviews_from(df).collect()}
    assert set(got) == {1, 2, 4, 5}
    assert (got[1].rating, got[1].is_recommended, got[1].skin_type) == (4, False, "Unknown")
    assert got[2].rating is None and got[2].submission_time is None
    assert got[4].rating is None and got[4].is_recommended is None and got[4].author_id == 3
    assert got[4].pos_feedback == 2 and got[4].product_id is None and got[4].year_month == "2021-03"
    assert got[5].submission_time is None and got[5].review_text == "12345678901"


def test_quarantine_reasons_in_order(spark):
    # made-up shard lines; the second line is read twice
    df = _rows(spark, [
        dict(review_id=1, shard="s0", line_no=1, rating="five", review_text="short"),
        dict(review_id=1, shard="s1", line_no=2),
        dict(review_id=1, shard="s1", line_no=2),
        dict(review_id=2, shard="s0", line_no=3, is_recommended="yes", submission_time="unknown", product_id=None),
        dict(review_id=3, shard="s0", line_no=4, rating="", is_recommended=None, submission_time=""),
    ])
    got = {(r.shard, r.line_no): r.reasons for r in review_quarantine_from(df).collect()}
    assert got == {("s0", 1): "superseded,short_text,bad_rating", ("s0", 3): "bad_recommend,bad_time,no_product"}


def test_raw_profile_counts_add_up(spark):
    rows = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "review_rows")
    lines = rows.dropDuplicates(["shard", "line_no"]).count()
    for r in raw_field_profile_from(rows).collect():
        assert r.missing + r.unreadable + r.usable == lines


def test_products_cleaning(spark):
    # made-up catalogue rows
    cat = spark.createDataFrame([
        ("P1", " Name  ", " BRAND ", "-", "Skincare", "", None, None, "12.3K", "$38.005"),
        ("P2", "", None, "Water, Retinol", None, None, None, "['Vegan']", "812.0", "n/a"),
    ], "product_id string, product_name string, brand_name string, ingredients string, primary_category string,"
       " secondary_category string, tertiary_category string, highlights string, loves_count string, price_usd string")
    got = {r.product_id: r for r in clean_products_from(cat).collect()}
    assert (got["P1"].product_name, got["P1"].brand_name, got["P1"].ingredients) == ("Name", "BRAND", None)
    assert got["P1"].loves_count == 12300 and got["P1"].price_usd == Decimal("38.01")
    assert got["P1"].secondary_category is None
    assert got["P2"].product_name is None and got["P2"].loves_count == 812 and got["P2"].price_usd is None


def test_health_score_is_exact(spark, sf001):
    s = star.Star(spark, sf001)
    health = {(r.brand_name, r.secondary_category): r for r in star.brand_health_from(s.joined).collect()}
    rows = s.joined.select("brand_name", "secondary_category", "sentiment_score", "rating", "is_recommended").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.brand_name, r.secondary_category), []).append(r)
    for k, rs in groups.items():
        n = len(rs)
        sent = sum(Fraction(r.sentiment_score) for r in rs) / n
        ratings = [r.rating for r in rs if r.rating is not None]
        rec = Fraction(sum(1 for r in rs if r.is_recommended is True), n)
        rating = Fraction(sum(ratings), len(ratings))
        score = (sent + 1) / 2 * Fraction(35, 100) + rec * Fraction(40, 100) + (rating - 1) / 4 * Fraction(25, 100)
        h = health[k]
        assert Fraction(h.brand_health_score) == round_half_up(score, 4), k
        assert Fraction(h.avg_sentiment) == round_half_up(sent, 4), k
        assert Fraction(h.rec_rate) == round_half_up(rec, 3), k


def test_report_totals_agree(spark, sf001):
    s = star.Star(spark, sf001)
    kpi = star.kpi_summary_from(s.joined).first()
    months = star.monthly_trend_from(s.reviews).agg(F.sum("review_count")).first()[0]
    nulls = s.reviews.filter(F.col("year_month").isNull()).count()
    assert months + nulls == s.reviews.count()
    health = star.brand_health_from(s.joined)
    assert health.agg(F.sum("review_count")).first()[0] == kpi.total_reviews
    bench = star.brand_benchmarking_from(health, 100)
    keys = ["brand_name", "secondary_category"]
    assert bench.select(*keys).exceptAll(health.select(*keys)).count() == 0


def test_monthly_brand_health_adds_up(spark, sf001):
    s = star.Star(spark, sf001)
    monthly = star.brand_health_by_month_from(s.joined)
    assert monthly.groupBy("brand_name", "year_month").count().filter("count > 1").count() == 0
    per_brand = monthly.groupBy("brand_name").agg(F.sum("review_count").alias("dated"))
    dated = (s.joined.filter(F.col("year_month").isNotNull()).groupBy("brand_name")
             .agg(F.count(F.lit(1)).alias("dated")))
    assert per_brand.exceptAll(dated).count() == 0 and dated.exceptAll(per_brand).count() == 0
    one = monthly.orderBy(F.col("review_count").desc(), "brand_name", "year_month").first()
    rows = s.joined.filter((F.col("brand_name") == one.brand_name) & (F.col("year_month") == one.year_month))
    single = star.brand_health_from(rows).groupBy().agg(F.sum("review_count").alias("n")).first().n
    assert single == one.review_count

def test_result_independent_of_partitioning(spark, sf001):
    s = star.Star(spark, sf001)
    a = star.brand_health_from(s.joined.repartition(1))
    b = star.brand_health_from(s.joined.repartition(16))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_star_load_is_idempotent(spark, sf001):
    target = os.path.join(tempfile.mkdtemp(prefix="star-"), "star")
    p1 = star.load_star_schema(spark, sf001, target)
    c1 = {k: spark.read.parquet(v).count() for k, v in p1.items()}
    p2 = star.load_star_schema(spark, sf001, target)
    c2 = {k: spark.read.parquet(v).count() for k, v in p2.items()}
    assert c1 == c2
    assert c1["reviews"] == star.Star(spark, sf001).reviews.count()
    brands = spark.read.parquet(p1["brands"])
    assert brands.groupBy("brand_id").count().filter("count > 1").count() == 0


def test_chi_square_known_table(spark):
    df = spark.createDataFrame([(30, 70, 15, 85)], "a long, b long, c long, d long")
    r = df.select(yates_chi_square(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("x")).first()
    assert abs(r.x - 5.620072) < 1e-6
    p = df.select(chi2_upper_tail_1df(yates_chi_square(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).alias("p")).first().p
    assert abs(p - math.erfc(math.sqrt(r.x / 2))) < 1e-15


def test_signal_samples_keep_three_lowest_ids(spark, sf001):
    d = drivers.Drivers(spark, sf001)
    got = drivers.signal_samples_from(d.signals, d.names).collect()
    sig = d.signals.filter(F.col("segment") == "antispot").collect()
    for name in d.names:
        ids = sorted(r.review_id for r in sig if getattr(r, name) == 1)[:3]
        assert sorted(r.review_id for r in got if r.signal == name) == ids


def _stage(spark, df, order_col, landing):
    for v in [r[0] for r in df.select(order_col).distinct().orderBy(order_col).collect()]:
        df.filter(F.col(order_col) == v).coalesce(1).write.mode("append").parquet(landing)


def test_worst_ingredient_trend_brute_force(spark, sf001):
    from brute_force_rules import round_half_even

    scored = posts.Posts(spark, sf001).scored
    got = {(r.ingredient, r.month): (r.avg_sentiment, r.mentions)
           for r in posts.worst_ingredient_trend_from(scored).collect()}
    rows = scored.select("ingredient", "created_at", "sentiment_score").collect()
    totals: dict = {}
    for r in rows:
        n, s4 = totals.get(r.ingredient, (0, 0))
        totals[r.ingredient] = (n + 1, s4 + round(r.sentiment_score * 10_000))
    eligible = sorted((Fraction(s4, n), ing) for ing, (n, s4) in totals.items() if n >= 20)
    chosen = {ing for _, ing in eligible[:8]}
    monthly: dict = {}
    for r in rows:
        if r.ingredient in chosen and r.created_at is not None:
            key = (r.ingredient, r.created_at.strftime("%Y-%m"))
            n, s4 = monthly.get(key, (0, 0))
            monthly[key] = (n + 1, s4 + round(r.sentiment_score * 10_000))
    want = {k: (Decimal(str(float(round_half_even(Fraction(s4, n * 10_000), 3)))).quantize(Decimal("0.001")), n)
            for k, (n, s4) in monthly.items()}
    assert got == want


def test_decision_rate_rollup_adds_up(spark, sf001):
    d = drivers.Drivers(spark, sf001)
    got = {r.segment: r for r in drivers.decision_rate_by_segment_from(d.decided).collect()}
    assert got["all"].review_count == d.decided.count()
    assert got["all"].review_count == sum(r.review_count for s, r in got.items() if s != "all")
    assert got["all"].decision_count == d.decided.filter(F.size("decision_sentences") > 0).count()
