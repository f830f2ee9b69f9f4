"""Purchase drivers, cohort, post cleaning and the whole jobs. All review and post texts are made up for the tests."""

from decimal import Decimal

import pytest

from revlens.plans import cohort, drivers, jobs, posts, star
from revlens.session import output_root
from revlens.sources.tables import KEYWORD_TAXONOMY

TERMS = [("decision", "d", r"bought [^.]*", "regex"), ("driver_signal", "price", "cheap", "substring"), ("driver_signal", "brand", r"(?i)\bacme\b", "regex"),
         ("keyword_list", "money", "cheap", "substring"), ("keyword_list", "money", "aa", "substring"), ("keyword_list", "money", "never", "substring"),
         ("first_mention", "retinol", "retinol", "substring"), ("first_mention", "aha", "aha", "substring"), ("ingredient_phrase", "x", "tea tree", "phrase")]


@pytest.fixture
def taxonomy(spark):
    return spark.createDataFrame([(i, f, c, i, p, k, "text") for i, (f, c, p, k) in enumerate(TERMS)], KEYWORD_TAXONOMY)


def test_driver_reports(spark, taxonomy):
    rows = [(1, "antispot", "I bought it as it was CHEAP aaaa. Fine. bought from acme!"), (2, "antispot", "bought two"), (3, "makeup", "bought cheap stuff"),
            (4, "makeup", "bought Acme"), (5, "makeup", "bought one"), (6, "antispot", "cheap, but nothing else"), (7, "other_skincare", "bought cheap cheap")]
    base = spark.createDataFrame([(i, s, t, "P", "n", "b", 5, Decimal("9.50"), "Dry") for i, s, t in rows],
                                 "review_id long, segment string, review_text string, product_id string, review_product_name string, review_brand_name string, "
                                 "rating int, product_price_usd decimal(8,2), skin_type string")
    decided = drivers.with_decisions(base, taxonomy)
    names = drivers.signal_names(taxonomy)
    signals = drivers.driver_signals_from(decided, taxonomy)
    assert {(r.review_id, r.price, r.brand, r.any_signal) for r in signals.collect()} == {(1, 1, 1, 1), (2, 0, 0, 0), (3, 1, 0, 1), (4, 0, 1, 1), (5, 0, 0, 0), (7, 1, 0, 1)}
    assert {tuple(r) for r in drivers.signal_rates_overall_from(signals, names).collect()} == {("price", 50.0, 4, 6), ("brand", 100 / 3, 4, 6)}
    by_segment = drivers.signal_rates_by_segment_from(signals, names)
    assert {(r.segment, r.signal): (r.segment_order, str(r.pct_1dp), str(r.pct_2dp)) for r in by_segment.collect()} == {
        ("antispot", "price"): (1, "50.0", "50.00"), ("antispot", "brand"): (1, "50.0", "50.00"), ("other_skincare", "price"): (2, "100.0", "100.00"),
        ("other_skincare", "brand"): (2, "0.0", "0.00"), ("makeup", "price"): (3, "33.3", "33.33"), ("makeup", "brand"): (3, "33.3", "33.33")}
    lift = {r.signal: r.lift_pct for r in drivers.signal_lift_from(by_segment, names).collect()}
    assert all(abs(lift[n] - (50 / 33.3 - 1) * 100) < 1e-9 for n in names)
    assert [tuple(r) for r in drivers.keyword_counts_from(decided, taxonomy, 2).collect()] == [("money", "aa", 2), ("money", "cheap", 1)]
    first = drivers.driver_rows_from(signals, names).filter("review_id = 1").first()
    assert tuple(first) == (1, "P", "n", "b", "antispot", 5, Decimal("9.50"), "Dry", 1, 1)


def test_satisfaction_by_first_ingredient(spark, taxonomy):
    rows = [(5, True, "aha and retinol"), (4, False, "Retinol"), (3, None, "just AHA"), (None, True, "an aha"), (1, True, "water")]
    got = cohort.ingredient_satisfaction_from(spark.createDataFrame(rows, "rating int, is_recommended boolean, review_text string"), taxonomy)
    assert {tuple(r) for r in got.collect()} == {("retinol", Decimal("4.50"), Decimal("0.50"), 2, 1), ("aha", Decimal("3.00"), Decimal("1.00"), 2, 2)}


def test_posts_to_mentions(spark, taxonomy):
    body = "Tea tree is awful. I love   tea tree!\nNothing here about it, only more words."
    rows = [("c", "1", body), ("c", "2", "[removed]"), ("c", "3", "x" * 50), ("c", "4", "x" * 51)]
    clean = posts.clean_posts_from(spark.createDataFrame(rows, "community string, post_id string, body string").selectExpr("*", "'acne' as skin_concern", "timestamp'2022-01-01' as created_at"))
    assert {r.post_id for r in clean.collect()} == {"1", "4"}
    sentences = posts.post_sentences_from(clean.filter("post_id = '1'"))
    assert [r.sentence_no for r in sentences.orderBy("sentence_no").collect()] == [1, 2, 3]
    lexicon = spark.createDataFrame([("awful", -3.0, "word"), ("love", 3.0, "word")], "token string, valence double, kind string")
    scored = posts.mention_sentiment_from(posts.ingredient_mentions_from(sentences, taxonomy), lexicon)
    assert [(r.sentence_no, r.sentiment_label) for r in scored.orderBy("sentence_no").collect()] == [(1, "negative"), (2, "positive")]


def test_jobs_write_what_they_report(spark, sf0001):
    for job, outputs in ((jobs.export_bi_tables, 5), (jobs.review_analysis_report, 9), (jobs.posts_dashboard, 2), (jobs.segment_signals, 6), (jobs.cohort_signal_report, 4)):
        assert len(job(spark, sf0001).dropDuplicates(["output"]).collect()) >= outputs
    written = jobs.export_bi_tables(spark, sf0001).collect()    # a rerun replaces, never appends
    for output, n in written:
        path = f"{output_root(spark, sf0001)}/export_bi_tables/bi/{output}"
        assert spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).count() == n
    counts = {r.table_name: r.row_count for r in star.table_counts(spark, sf0001).collect()}
    assert counts["products"] == star.star_products(spark, sf0001).count() and counts["reviews"] == star.star_reviews(spark, sf0001).count() > 0
