"""Score texts for toxicity with boosted trees over dense features.

A lexicon of words and word stems comes from the labelled rows: those far more frequent in
toxic texts than in others. Features are the densities of lexicon words, how often they stand
near a second-person pronoun, and the rates of capitals, punctuation and obfuscated words.
Isotonic regression on rows the trees have not seen turns their output into a probability.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.boosted import BoostedScore
from revlens.llm.rows import WHITE_CLASS, read, saved

SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton vous votre usted tú ti tus".split()
FEATURES = ["words_rate", "stems_rate", "hits", "near_person", "capitals", "punctuation", "obfuscated", "length"]
EDGE = ".,;:!?\"'()[]{}#%&*$|<>-"
STEM = 4
NEAR = 3                      # words between a lexicon word and a pronoun
MAX_TRAINING_ROWS = 20_000    # labelled rows to learn from; a sample by hash above that
MIN_TEXTS, MIN_ODDS = 5, 12.0  # texts a term must mark, and how much likelier in toxic ones
THRESHOLD = 0.7


def _words(text: Column) -> Column:
    return F.transform(F.split(F.lower(text), rf"[{WHITE_CLASS}]+"), lambda w: F.btrim(w, F.lit(EDGE)))


def learn_lexicon(labelled: DataFrame) -> list[str]:
    """Terms that mark toxic texts, from (body, label). A trailing * marks a stem.

    Copies of a text count once. The lexicon is as bounded as the labelled rows it comes from.
    """
    texts = labelled.dropDuplicates(["body"]).select("label", F.array_distinct(_words(F.col("body"))).alias("w"))
    totals = texts.agg(F.sum("label").alias("toxic"), F.count("*").alias("all")).first()
    toxic, clean = (totals.toxic or 0), totals["all"] - (totals.toxic or 0)
    stems = F.array_distinct(F.transform(F.filter("w", lambda w: F.length(w) > STEM), lambda w: F.concat(F.left(w, F.lit(STEM)), F.lit("*"))))
    seen = (texts.select("label", F.explode(F.concat("w", stems)).alias("term")).groupBy("term")
            .agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c")))
    odds = ((F.col("t") + 0.5) / (toxic + 1)) / ((F.col("c") + 0.5) / (clean + 1))
    rows = seen.filter((F.col("t") >= MIN_TEXTS) & (odds >= MIN_ODDS) & (F.length("term") > 2)).orderBy("term").collect()
    return [r.term for r in rows]


def with_features(df: DataFrame, lexicon: list[str]) -> DataFrame:
    """Adds the feature columns to `df`, which has the text as `body`."""
    words = [t for t in lexicon if not t.endswith("*")] or [""]
    stems = [t[:-1] for t in lexicon if t.endswith("*")] or [""]

    def places(test) -> Column:
        return F.filter(F.transform("w", lambda w, i: F.when((w != "") & test(w), i)), lambda i: i.isNotNull())

    df = df.select("*", _words(F.col("body")).alias("w"))
    df = df.select("*", places(lambda w: w.isin(words)).alias("in_words"),
                   places(lambda w: (F.length(w) > STEM) & F.left(w, F.lit(STEM)).isin(stems)).alias("in_stems"),
                   places(lambda w: w.isin(SECOND_PERSON)).alias("persons"),
                   F.size("w").cast("double").alias("n"), F.greatest(F.length("body"), F.lit(1)).cast("double").alias("chars"))
    around = F.flatten(F.transform("persons", lambda p: F.sequence(p - NEAR, p + NEAR)))
    hits = F.array_union("in_words", "in_stems")

    def left_out(pattern: str) -> Column:
        return F.length("body") - F.length(F.regexp_replace("body", pattern, ""))

    return df.select(
        *(c for c in df.columns if c not in ("w", "in_words", "in_stems", "persons", "n", "chars")),
        (F.size("in_words") / F.col("n")).alias("words_rate"), (F.size("in_stems") / F.col("n")).alias("stems_rate"),
        F.size(hits).cast("double").alias("hits"), (F.size(F.array_intersect(hits, around)) / F.col("n")).alias("near_person"),
        (left_out("[A-Z]+") / F.col("chars")).alias("capitals"), (left_out("[!?*#$%&@]+") / F.col("chars")).alias("punctuation"),
        (F.size(F.filter("w", lambda w: w.rlike(r"\p{L}[0-9@$*!]+\p{L}"))) / F.col("n")).alias("obfuscated"),
        F.log1p("n").alias("length"))


class ToxicityModel:
    """Lexicon, trees and calibration learnt from (id, body, label); label 1 means toxic.

    Learns from at most `max_rows` rows, a sample by hash. One row in four is kept from
    the trees and calibrates their output.
    """

    def __init__(self, labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS):
        total = labelled.count()
        share = F.pmod(F.xxhash64("id", "body"), F.lit(1_000_000))
        sample = saved(labelled.filter(share < int(1_000_000 * min(1.0, max_rows / max(total, 1)))).withColumn("fold", share % 4))
        self.lexicon = learn_lexicon(sample.filter("fold > 0"))
        rows = saved(with_features(sample, self.lexicon).drop("body"))
        self.trees = BoostedScore(rows.filter("fold > 0"), FEATURES)
        held = self.trees.score(rows.filter("fold = 0"), "raw").select("raw", F.col("label").cast("double").alias("label"))
        self.curve = None
        if self.trees.model is not None and held.select("label").distinct().count() == 2:
            self.curve = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(held)

    def score(self, texts: DataFrame) -> DataFrame:
        """`texts` (with the text as `body`) with a column `score` from 0 to 1 in place of `body`."""
        keep = [c for c in texts.columns if c != "body"]
        rows = self.trees.score(with_features(texts, self.lexicon), "raw")
        if self.curve is None:
            return rows.select(*keep, F.col("raw").alias("score"))
        # where the curve is flat, the trees' own order breaks ties
        return self.curve.transform(rows).select(
            *keep, F.least(F.lit(1.0), F.greatest(F.lit(0.0), 0.999 * F.col("score") + 0.001 * F.col("raw"))).alias("score"))


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by id, whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def model_for(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the labels (doc_id, toxic) outside the held-out third; null labels are no labels."""
    known = labels.filter(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("body"))
    return ToxicityModel(texts.join(known, "doc_id").select(F.col("doc_id").alias("id"), "body", "label"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, empty ones too."""
    docs = read(spark, folder, "documents")
    model = model_for(docs, read(spark, folder, "labels"))
    scored = model.score(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
