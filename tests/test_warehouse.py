"""Warehouse load and compaction on made-up review lines, with planted faults."""

import pytest
from pyspark.sql import functions as F

from revlens.operators.snapshots import Snapshots
from revlens.plans.warehouse import LoadFailed, compact_facts, load_warehouse
from revlens.sources.tables import BRAND_REGISTRY, PRODUCT_CATALOG, REVIEW_ROWS, SENTIMENT_LEXICON

GOOD = "a perfectly fine review text"


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def line(review_id, shard, line_no, text=GOOD, product="P1"):
    return dict(review_id=review_id, shard=shard, line_no=line_no, review_text=text, product_id=product, submission_time="2023-01-05", rating="4")


LINES = [
    line(1, "s0", 1), line(1, "s0", 1), line(1, "s0", 1),      # one line read three times
    line(1, "s1", 9), line(2, "s0", 2), line(2, "s0", 3, "short"),   # a newer copy, and one that withdraws the review
    line(3, "s1", 1, product="P9"), line(4, "s1", 2, product=None), line(5, "s1", 3, None), line(6, "s1", 4),
]


@pytest.fixture
def inputs(spark):
    return {
        "rows": table(spark, REVIEW_ROWS, LINES),
        "catalog": table(spark, PRODUCT_CATALOG, [dict(product_id="P1", brand_name="New"), dict(product_id="P2", brand_name="old"), dict(product_id="P3")]),
        "registry": table(spark, BRAND_REGISTRY, [dict(brand_id=7, brand_name="Old")]),
        "lexicon": table(spark, SENTIMENT_LEXICON, [dict(token="fine", valence=1.0, kind="word")]),
    }


def test_a_failed_check_publishes_nothing(spark, tmp_path, inputs):
    store = Snapshots(spark, str(tmp_path / "w"))
    load_warehouse(**inputs, store=store)
    before = store.current()
    twice = table(spark, BRAND_REGISTRY, [dict(brand_id=7, brand_name="Old"), dict(brand_id=7, brand_name="Other")])
    with pytest.raises(LoadFailed, match="brand_id repeats"):
        load_warehouse(**{**inputs, "registry": twice}, store=Snapshots(spark, str(tmp_path / "new")))
    assert Snapshots(spark, str(tmp_path / "new")).current() is None
    double = inputs["catalog"].union(inputs["catalog"].withColumn("product_id", F.lit("P5")))
    with pytest.raises(LoadFailed, match="product_id repeats"):
        load_warehouse(**{**inputs, "catalog": double}, store=store)
    assert store.current() == before


def test_compaction_keeps_the_newest_version(spark, tmp_path):
    store = Snapshots(spark, str(tmp_path / "facts"))
    rows = [(1, "s0", 1, "2020-01", True), (1, "s1", 1, "2020-02", True), (2, "s0", 2, "2020-01", True), (2, "s2", 1, None, False),
            (3, "s0", 3, None, True), (4, "s0", 4, "2020-02", True)]
    first = store.fresh()
    spark.createDataFrame(rows, "review_id long, shard string, line_no long, year_month string, _valid boolean").write.partitionBy("year_month").parquet(first)
    store.publish(first)
    reader = spark.read.parquet(first)
    assert {tuple(r) for r in compact_facts(store).collect()} == {("2020-01", 2, 2, 0), ("2020-02", 2, 0, 2), (None, 1, 0, 1)}
    assert reader.count() == 6      # who began before the switch can finish
    assert store.clear_replaced() == [first] and not (tmp_path / "facts" / first.rsplit("/", 1)[1]).exists()
    left = spark.read.parquet(store.current()).filter("_valid").select("review_id", "shard").collect()
    assert {tuple(r) for r in left} == {(1, "s1"), (3, "s0"), (4, "s0")}
    assert all(r.removed == 0 for r in compact_facts(store).collect())
    # another run's folders are not deleted
    assert Snapshots(spark, str(tmp_path / "facts")).clear_replaced() == []
