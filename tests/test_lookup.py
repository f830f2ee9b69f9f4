"""Every word of a set finds its own value, however large the set. The words are made up."""

from pyspark.sql import functions as F

from revlens.operators.lookup import WordPlaces


def test_words_find_their_values(spark):
    for n in (1, 2, 10, 20_000):
        words = [f"w{k * k}é" for k in range(n)]
        places = WordPlaces(spark, words)
        assert len(set(places.places.values())) == n <= places.size < 2 * n + 20
        values = places.values({w: float(k) for k, w in enumerate(words) if k % 2 == 0}, -1.0)
        rows = spark.createDataFrame(list(enumerate(words)), "k long, word string")
        wrong = rows.filter(F.get(values, places.of(F.col("word"))) != F.when(F.col("k") % 2 == 0, F.col("k")).otherwise(-1))
        assert wrong.count() == 0


def test_no_two_words_share_a_place(spark):
    for k in range(40):
        words = [f"{k}-{i}" for i in range(k)]
        assert len(set(WordPlaces(spark, words).places.values())) == k
