"""Versioned merge: made-up reviews that move to another month, replayed and older batches."""

from revlens.operators.upsert import merge_on_key

SCHEMA = "id long, month string, version int, score int"


def test_merge_keeps_one_latest_row(spark, tmp_path):
    def merge(*rows):
        out = merge_on_key(spark, str(tmp_path / "facts"), spark.createDataFrame(rows, SCHEMA), ["id"], ["version"], "month")
        return sorted((r.id, r.month, r.version, r.score) for r in out.collect())

    first = [(1, "2020-01", 1, 5), (2, "2020-02", 1, 3), (2, "2020-02", 0, 9)]
    assert merge(*first) == [(1, "2020-01", 1, 5), (2, "2020-02", 1, 3)]
    moved = [(1, "2020-03", 2, 4), (2, "2020-02", 1, 3)]
    want = [(1, "2020-03", 2, 4), (2, "2020-02", 1, 3)]
    assert merge(*moved) == want       # the only review of its month moves away
    stored = spark.read.parquet(str(tmp_path / "facts")).count()
    assert merge(*moved) == want and merge(*first) == want      # a replay, and a late old batch
    assert spark.read.parquet(str(tmp_path / "facts")).count() == stored == 3


def test_a_batch_can_leave_one_version_per_shard(spark, tmp_path):
    rows = [(1, "s0", 1, "a"), (1, "s0", 2, "a"), (1, "s1", 1, "b"), (2, "s1", 2, "b")]
    batch = spark.createDataFrame(rows, "review_id long, shard string, line_no long, month string")
    for _ in range(2):  # a batch that comes again adds nothing
        latest = merge_on_key(spark, str(tmp_path / "t"), batch, ["review_id"], ["shard", "line_no"], "month", ["review_id", "shard"])
    stored = spark.read.parquet(str(tmp_path / "t")).select("review_id", "shard", "line_no").collect()
    assert sorted(map(tuple, stored)) == [(1, "s0", 2), (1, "s1", 1), (2, "s1", 2)]
    assert sorted((r.review_id, r.shard) for r in latest.collect()) == [(1, "s1"), (2, "s1")]
