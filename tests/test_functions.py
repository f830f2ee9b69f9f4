import random
import time
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from brute_force_rules import round_half_even, round_half_up
from revlens.functions.numeric import half_even, half_up, to_whole_number
from revlens.functions.text import clean_text, count_substring, strip_ws, title_case


def test_exact_rounding_matches_fractions(spark):
    rnd = random.Random(7)
    pairs = [(7, 2), (-7, 2), (5, 2), (15, 2), (25, 2), (1, 3), (2, 3), (0, 5), (123455, 100000),
             (-123455, 100000), (10 ** 17 + 5, 10 ** 13)]
    pairs += [(rnd.randint(-10 ** 9, 10 ** 9), rnd.randint(1, 10 ** 6)) for _ in range(300)]
    df = spark.createDataFrame(pairs, "n long, d long")
    rows = df.select("n", "d", half_up(F.col("n"), F.col("d"), 3).alias("u"),
                     half_even(F.col("n"), F.col("d"), 2).alias("e")).collect()
    for r in rows:
        assert Fraction(r.u) == round_half_up(Fraction(r.n, r.d), 3), r
        assert Fraction(r.e) == round_half_even(Fraction(r.n, r.d), 2), r


def test_rounding_of_zero_denominator_is_null(spark):
    r = spark.range(1).select(half_up(F.lit(3), F.lit(0), 2).alias("x")).first()
    assert r.x is None


def test_whole_number_rule(spark):
    vals = ["4", "4.0", " 5 ", "4.5", "five", "4 stars", "", None, "0", "6", "10", "n/a", "1e0"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.x for r in df.select(to_whole_number(F.col("v"), 1, 5).alias("x")).collect()]
    assert got == [4, 4, 5, None, None, None, None, None, None, None, None, None, 1]


def test_title_case_after_any_non_letter(spark):
    vals = ["combination/oily", "COMBINATION", "Dry ", "normal", "x-y z", "café au lait", "ÉTÉ"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.x for r in df.select(title_case(strip_ws(F.col("v"))).alias("x")).collect()]
    assert got == ["Combination/Oily", "Combination", "Dry", "Normal", "X-Y Z", "Café Au Lait", "Été"]


def test_clean_text_keeps_unicode_letters(spark):
    # made-up text with a link, punctuation, accents, CJK and an emoji
    raw = "Loved it!! see http://x.example/a?b=1 café 中文 50% off -- it's 😀 ok\n\tfine"
    got = spark.createDataFrame([(raw,)], "v string").select(clean_text(F.col("v")).alias("x")).first().x
    assert got == "loved it see café 中文 50% off -- it's ok fine"


def test_substring_counts_are_non_overlapping(spark):
    df = spark.createDataFrame([("derm dermatologist derm",), ("aaaa",), (None,)], "v string")
    got = [r.x for r in df.select(count_substring(F.col("v"), "derm").alias("x")).collect()]
    assert got == [3, 0, 0]
    got = [r.x for r in df.select(count_substring(F.col("v"), "aa").alias("x")).collect()]
    assert got == [0, 2, 0]


def test_decimal_outputs_are_exact(spark):
    r = spark.range(1).select(half_up(F.lit(150), F.lit(491), 3, "decimal(12,3)").alias("x")).first()
    assert r.x == Decimal("0.305")


def test_trimming_a_text_with_long_gaps_takes_no_time(spark):
    gap = " " * 300_000
    df = spark.createDataFrame([(f"　\x85 a{gap}b \t",)] * 8, "v string")
    started = time.monotonic()
    assert {r.x for r in df.select(strip_ws(F.col("v")).alias("x")).collect()} == {f"a{gap}b"}
    assert time.monotonic() - started < 20


def test_cleaning_goes_over_a_text_twice_at_most(spark):
    df = spark.createDataFrame([(" See http://a.b/c?d 　 It's 5%\n\n OFF -- café_1; ",)], "v string").select(clean_text(F.col("v")).alias("x"))
    assert df.first().x == "see it's 5% off -- café_1"
    assert df._jdf.queryExecution().analyzed().toString().count("regexp_replace") <= 2
