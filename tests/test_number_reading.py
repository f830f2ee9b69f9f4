"""Raw numbers, correlation and rolling means at their limits, on made-up rows."""

from pyspark.sql import functions as F

from revlens.functions.numeric import to_whole_number
from revlens.plans.star import rolling_mean_of_means


def test_whole_numbers(spark):
    cases = {"4": 4, "4.0": 4, " 4 ": 4, "4d": None, "0x1p2": None, "4.5": None, "": None, "1234567890123456": 1234567890123456,
             "9223372036854775807": 9223372036854775807, "9223372036854775808": None, "3000000000": 3000000000}
    rows = spark.createDataFrame([(k,) for k in cases], "v string").select("v", to_whole_number(F.col("v")).alias("n")).collect()
    assert {r.v: r.n for r in rows} == cases


def test_rolling_mean_rounds_ties_up(spark):
    # the mean of 1/6, 1/3 and 3/3 is 1/2, so the last month is 0.00005 exactly: a tie
    months = spark.createDataFrame([("a", 1, 6), ("b", 1, 3), ("c", 3, 3)], "m string, s long, n long")
    out = months.select("m", rolling_mean_of_means("s", "n", 10_000, [F.col("m")], None, 3, 4).alias("r")).orderBy("m").collect()
    assert [int(r.r * 10_000) for r in out] == [0, 0, 1]
