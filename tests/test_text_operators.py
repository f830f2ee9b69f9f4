import os

from pyspark.sql import functions as F

from brute_force_rules import greedy_mentions, vader_like
from revlens.operators.phrases import with_phrase_mentions
from revlens.plans.posts import ingredient_mentions_from
from revlens.operators.sentiment import Lexicon, load_lexicon, with_sentiment
from revlens.operators.taxonomy import category_hits, first_category, load_family
from revlens.plans.posts import Posts
from revlens.sources.tables import read_table

LEX = Lexicon(words={"good": 1.9, "bad": -2.5, "love": 3.2, "meh": -0.3, "zero": 0.0},
              boosters={"very": 0.293, "slightly": -0.293},
              negators=frozenset({"not", "never"}))

# made-up review texts, one per rule
TEXTS = [
    "good", "not good", "not not good", "never very good", "very good", "very slightly good",
    "GOOD product", "GOOD", "good but bad", "bad but good!!!", "good!!!!!!", "zero very",
    "very zero", "meh", "", None, "Good, good, GOOD!", "it is not at all bad", "x y z not good",
    "café good 中文 bad", "don't love it", "but good", "good bad", "love love love but not love",
    "not x y good", "not x y z good", "very x good", "very x y good", "not love x very x bad",
]


def test_sentiment_rules_match_plain_statement(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, t string")
    rows = with_sentiment(df, "t", LEX, out="s", raw=True).orderBy("i").collect()
    for r in rows:
        ref = vader_like(r.t, LEX.words, LEX.boosters, set(LEX.negators))
        assert abs(r.s - ref) < 1e-12, (r.t, r.s, ref)


def test_sentiment_counts_exclamation_marks_once(spark):
    df = spark.createDataFrame([("good!",)], "t string")
    plan = with_sentiment(df, "t", LEX, out="s")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("replace(t") == 1, plan


def test_sentiment_on_all_review_texts(spark, sf001):
    rows_df = read_table(spark, sf001, "review_rows").select("review_id", "shard", "line_no", "review_text")
    lex = load_lexicon(read_table(spark, sf001, "sentiment_lexicon"))
    rows = with_sentiment(rows_df, "review_text", lex, out="s", raw=True).collect()
    bad = [r for r in rows if abs(r.s - vader_like(r.review_text, lex.words, lex.boosters, set(lex.negators))) > 1e-9]
    assert not bad, bad[:3]


def test_phrase_mentions_longest_first(spark):
    phrases = ["denatured alcohol", "alcohol", "aha", "vitamin c", "c", "spf"]
    # made-up cleaned sentences
    sents = ["denatured alcohol and alcohol", "ahah aha spf50 spf", "vitamin c c vitamin", "alcohol",
             "no hits here", "aha aha aha"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(sents)], "i int, s string")
    rows = with_phrase_mentions(df, "s", phrases).orderBy("i").collect()
    for r in rows:
        got = [(m.token_pos, m.ingredient) for m in r.mentions]
        assert got == greedy_mentions(r.s, phrases), (r.s, got)


def test_phrase_mentions_on_all_sentences(spark, sf001):
    posts = Posts(spark, sf001)
    fam = load_family(read_table(spark, sf001, "keyword_taxonomy"), "ingredient_phrase")
    got = {}
    for r in posts.mentions.select("community", "post_id", "sentence_no", "token_pos", "ingredient").collect():
        got.setdefault((r.community, r.post_id, r.sentence_no), []).append((r.token_pos, r.ingredient))
    for r in posts.sentences.select("community", "post_id", "sentence_no", "sentence").collect():
        ref = greedy_mentions(r.sentence, fam.patterns())
        assert sorted(got.get((r.community, r.post_id, r.sentence_no), [])) == ref, r.sentence


def test_first_category_and_hits(spark):
    tax = spark.createDataFrame(
        [(1, "f", "acne", 1, "pimple", "substring", "text"), (2, "f", "aging", 2, "wrinkle", "substring", "text"),
         (3, "f", "acne", 1, "blemish", "substring", "text"), (4, "f", "glow", 3, r"(?i)glo+w", "regex", "text")],
        "term_id long, family string, category string, priority int, pattern string, kind string, target string")
    fam = load_family(tax, "f")
    # made-up texts
    df = spark.createDataFrame([("Wrinkle and PIMPLE",), ("glooow",), ("nothing",), (None,)], "t string")
    rows = df.select(first_category(F.col("t"), fam).alias("c"), category_hits(F.col("t"), fam).alias("h")).collect()
    assert [r.c for r in rows] == ["acne", "glow", "other", "other"]
    assert [r.h for r in rows] == [["acne", "aging"], ["glow"], [], []]


def test_test_data_dir_is_set():
    assert os.environ["TEST_DATA_DIR"]


def test_sentences_are_searched_once_for_mentions(spark, sf001):
    sentences = spark.createDataFrame([("a", "p", 1, "with vitamin c", "acne", None)],
                                      "community string, post_id string, sentence_no int, sentence string, skin_concern string, created_at timestamp")
    mentions = ingredient_mentions_from(sentences, read_table(spark, sf001, "keyword_taxonomy"))
    assert [(r.token_pos, r.ingredient) for r in mentions.collect()] == [(1, "vitamin c")]
    plan = mentions._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
