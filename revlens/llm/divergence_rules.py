"""Quality rules: repetition limits, and how far a text strays from its language.

Two histograms describe a text: its characters by class, and its common words. Each language
has a reference for both, the medians over its texts in the corpus. A text is kept when the Jensen-Shannon
distance of both histograms to the nearest language stays below a limit. Short texts have
histograms too coarse to judge, so each limit holds from a minimum length on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.rows import WHITE_CLASS, read, saved

# The most common words of each language, by its code.
COMMON_WORDS = {
    "en": "the of and to in is that it for was on are with as at be this from".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par au sur".split(),
    "es": "de la que el en y a los se del las un por con no una su para".split(),
}
WORDS = sorted({w for words in COMMON_WORDS.values() for w in words})
# Character classes, each taken out of what the ones before it left; the rest is the last class.
CLASSES = {"lower": r"[a-z]+", "white": rf"[{WHITE_CLASS}]+", "stops": r"[.,;:?'\"()\-]+", "letters": r"[\p{L}&&[^A-Z]]+",
           "upper": r"[A-Z]+", "digits": r"[0-9]+"}
MIN_WORDS = 50
MAX_REPEATED = 50       # percent of words inside repeated windows
WINDOW = 3
CHAR_LIMIT, CHAR_MIN = 0.20, 400       # distance, and characters from which it counts
WORD_LIMIT, WORD_MIN = 0.40, 100       # distance, and words from which it counts


def _step(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns in a projection of their own, so that what follows doesn't compute them again."""
    return df.select("*", *(c.alias(k) for k, c in columns.items()))


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add n_repeat_words: words inside a window of WINDOW `words` that occurs more than once in the text.

    Most texts repeat no window, which the number of distinct window hashes tells. In the others,
    hashes are sorted with their positions, so equal ones are neighbours: the work grows with the
    text's length, not with its square.
    """
    n, words = F.size("words"), F.col("words")
    df = _step(df, windows=F.transform(
        F.slice(F.arrays_zip(words.alias("a"), F.slice(words, 2, n + 1).alias("b"), F.slice(words, 3, n + 1).alias("c")),
                1, F.greatest(n - WINDOW + 1, F.lit(0))), lambda w: F.xxhash64(w["a"], w["b"], w["c"])))
    df = _step(df, ordered=F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    pairs = F.arrays_zip(F.col("ordered").alias("x"), F.slice("ordered", 2, n + 1).alias("y"))
    twins = F.filter(pairs, lambda p: p["x"]["h"] == p["y"]["h"])
    starts = F.array_distinct(F.flatten(F.transform(twins, lambda p: F.array(p["x"]["i"], p["y"]["i"]))))
    inside = F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))
    return _step(df, n_repeat_words=F.when(F.col("ordered").isNull(), 0).otherwise(inside).cast("long"))


def text_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts and both histograms of every row; null texts count as empty."""
    df = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    df = _step(df, words=F.filter(F.split("body", rf"[{WHITE_CLASS}]+"), lambda w: w != ""),
              lines=F.filter(F.split("body", "\n"), lambda x: x.rlike(rf"[^{WHITE_CLASS}]")))
    common = F.filter(F.transform("words", lambda w: F.lower(F.rtrim(w, F.lit(".,;:")))), lambda w: w.isin(WORDS))
    df = _step(_with_repeated_words(df), common=F.transform(common, lambda w: F.array_position(F.lit(WORDS), w).cast("int")))
    left, sizes = F.col("body"), []
    for name, pattern in CLASSES.items():
        df = _step(df, **{f"no_{name}": F.regexp_replace(left, pattern, "")})
        sizes.append(F.length(left) - F.length(f"no_{name}"))
        left = F.col(f"no_{name}")
    sizes.append(F.length(left))
    # a lambda over the words, since as many separate expressions make a method too long to be compiled
    tally = F.transform(F.sequence(F.lit(1), F.lit(len(WORDS))), lambda k: F.size("common") - F.size(F.array_remove("common", k)))
    return df.select(
        "id", "lang", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("body") - F.length(F.regexp_replace("body", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", F.length("body").alias("n_chars"), F.array(*sizes).alias("char_counts"),
        F.concat(tally, F.array(F.size("words") - F.size("common"))).alias("word_counts"))


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.transform(counts, lambda x: F.coalesce(F.try_divide(x, total), F.lit(0.0)))


def _filled(counts: Column) -> Column:
    """The bins with a count, and their shares."""
    return F.filter(F.transform(_shares(counts), lambda p, i: F.struct(p.alias("share"), i.alias("bin"))), lambda x: x["share"] > 0)


def js_distance(filled: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance of a histogram to a reference (0 equal, 1 disjoint).

    An empty bin adds just the reference's share, so only filled ones are visited.
    """
    def term(total: Column, x: Column) -> Column:
        p, q = x["share"], F.get(F.lit(reference), x["bin"])
        return total + p * F.log2(2 * p / (p + q)) + F.when(q > 0, q * F.log2(2 * q / (p + q)) - q).otherwise(0.0)

    return F.sqrt(F.greatest(F.aggregate(filled, F.lit(float(sum(reference))), term) / 2, F.lit(0.0)))


def language_references(features: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Per known language, the typical character and word shares of its texts (a few rows).

    Medians, so that the texts these references are to find don't shift them.
    """
    def middle(col: str, n: int) -> Column:
        return _shares(F.array(*(F.percentile_approx(F.get(col, F.lit(i)), 0.5, 1000) for i in range(n))))

    shares = (features.filter(F.col("lang").isin(*COMMON_WORDS) & (F.col("n_words") >= MIN_WORDS))
              .select("lang", _shares(F.col("char_counts")).alias("c"), _shares(F.col("word_counts")).alias("w")))
    rows = shares.groupBy("lang").agg(middle("c", len(CLASSES) + 1).alias("c"),
                                      middle("w", len(WORDS) + 1).alias("w")).collect()
    return {r.lang: (r.c, r.w) for r in rows}


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          char_limit: float = CHAR_LIMIT, word_limit: float = WORD_LIMIT) -> DataFrame:
    """Verdict per input row: `id`, the counts, both distances, `base_failed` and `kept`.

    The nearest language decides, so a wrong or missing language label costs no text. Texts
    below the minimum lengths, texts labelled with a language that has no reference, and corpora
    without any known language only face the repetition and length limits. Null and empty texts have no words and fail those.
    """
    features = saved(text_features(docs, id_col, text_col, lang_col))
    references = language_references(features)

    def nearest(col: str, k: int) -> Column:
        far = [js_distance(F.col(col), list(r[k])) for r in references.values()]
        return F.least(*far, F.lit(1.0)) if far else F.lit(0.0)

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    strays = ((F.col("n_chars") >= CHAR_MIN) & (F.col("char_distance") > char_limit)
              | (F.col("n_words") >= WORD_MIN) & (F.col("word_distance") > word_limit))
    strays &= F.col("lang").isNull() | F.col("lang").isin(*references)
    filled = _step(features, chars=_filled(F.col("char_counts")), common=_filled(F.col("word_counts")))
    return (_step(filled, char_distance=nearest("chars", 0), word_distance=nearest("common", 1))
            .select("id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                    (~failed & ~strays).alias("kept"), "char_distance", "word_distance"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict for every document of the corpus."""
    return judge(read(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
