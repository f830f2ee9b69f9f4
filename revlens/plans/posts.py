"""Post mining: landed forum listings and review shards -> clean posts -> sentences ->
ingredient phrase mentions -> mention sentiment -> dashboard tables.

Mentions carry their post's concern and creation time from the clean post they were
found in, so the reports need no join back to the post table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.numeric import half_even, half_up
from revlens.functions.text import clean_text
from revlens.operators.dedupe import keep_first, keep_latest_copy
from revlens.operators.phrases import phrase_mentions, split_sentences
from revlens.operators.sentiment import load_lexicon, sentiment_label, with_sentiment
from revlens.operators.taxonomy import first_category, load_family
from revlens.plans.reviews import clean_rating, clean_time
from revlens.plans.star import rolling_mean_of_means
from revlens.sources.tables import read_table

TOMBSTONES = ["[deleted]", "[removed]"]
MIN_LISTING_BODY = 50     # the collector keeps bodies of at least 50 characters
MIN_REVIEW_BODY = 30      # review bodies must be longer than 30 characters
MIN_CLEAN_BODY = 50       # the cleaner keeps bodies longer than 50 characters
POST_COLUMNS = ["community", "post_id", "title", "body", "score", "num_comments", "created_at", "skin_concern"]
MENTION_KEY = ["community", "post_id", "sentence_no", "token_pos"]


LISTING_VERSION = ["fetched_at", "page_id", "pos"]


def listing_precedence() -> list:
    """Order of post copies: latest fetch first, then larger page id, then later position."""
    return [F.col(c).desc() for c in LISTING_VERSION]


def listing_copies_from(pages: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Every usable post copy on the pages, in post schema, with its page's precedence
    columns (fetched_at, page_id, position on the page)."""
    concern = load_family(taxonomy, "concern")
    copies = pages.select("page_id", "community", "fetched_at",
                          F.posexplode("children").alias("pos", "child"))
    body = F.col("child.data.selftext")
    valid = copies.filter(body.isNotNull() & ~body.isin("", *TOMBSTONES) & (F.length(body) >= MIN_LISTING_BODY))
    title = F.coalesce(F.col("child.data.title"), F.lit(""))
    micros = F.round(F.col("child.data.created_utc") * 1_000_000).cast("long")
    return valid.select(
        "community", F.col("child.data.id").alias("post_id"), title.alias("title"), body.alias("body"),
        F.col("child.data.score").alias("score"), F.col("child.data.num_comments").alias("num_comments"),
        F.timestamp_micros(micros).alias("created_at"),
        first_category(F.concat(title, F.lit(" "), body), concern).alias("skin_concern"),
        "fetched_at", "page_id", "pos")


def flatten_listing_from(pages: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """One row per (community, post id) from landed listing pages, latest-fetched copy winning."""
    latest = keep_first(listing_copies_from(pages, taxonomy), ["community", "post_id"], listing_precedence())
    return latest.select(*POST_COLUMNS)


# Reference SQL (DuckDB dialect, over the raw tables registered as views under their names):
# the flattened listing stated as plain SQL for comparison in tests.
FLATTEN_LISTING_SQL = r"""
WITH copies AS (
    SELECT page_id, community, fetched_at, unnest(children) AS child FROM listing_pages
), kept AS (
    SELECT
        community,
        child.data.id AS post_id,
        coalesce(child.data.title, '') AS title,
        child.data.selftext AS body,
        child.data.score AS score,
        child.data.num_comments AS num_comments,
        make_timestamp(CAST(round(child.data.created_utc * 1000000) AS BIGINT)) AS created_at
    FROM copies
    WHERE child.data.selftext IS NOT NULL
      AND child.data.selftext NOT IN ('', '[deleted]', '[removed]')
      AND length(child.data.selftext) >= 50
    QUALIFY row_number() OVER (PARTITION BY community, child.data.id
                               ORDER BY fetched_at DESC, page_id DESC) = 1
), concern AS (
    SELECT category, priority, pattern FROM keyword_taxonomy WHERE family = 'concern'
), best AS (
    SELECT k.community, k.post_id, arg_min(c.category, c.priority) AS skin_concern
    FROM kept k JOIN concern c ON contains(lower(k.title || ' ' || k.body), c.pattern)
    GROUP BY k.community, k.post_id
)
SELECT k.community, k.post_id, k.title, k.body, k.score, k.num_comments, k.created_at,
       coalesce(b.skin_concern, 'other') AS skin_concern
FROM kept k LEFT JOIN best b ON k.community = b.community AND k.post_id = b.post_id
"""


def normalise_posts_from(rows: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Review shards in the shared post schema (one copy per review, bodies over 30 characters)."""
    concern = load_family(taxonomy, "concern")
    latest = keep_latest_copy(rows)
    body = F.coalesce(F.col("review_text"), F.lit(""))
    return latest.filter(F.length(body) > MIN_REVIEW_BODY).select(
        F.lit("store_reviews").alias("community"),
        F.col("review_id").cast("string").alias("post_id"),
        F.coalesce(F.col("product_name"), F.lit("")).alias("title"),
        body.alias("body"),
        F.coalesce(clean_rating(F.col("rating")), F.lit(0)).cast("int").alias("score"),
        F.lit(0).cast("int").alias("num_comments"),
        clean_time(F.col("submission_time")).alias("created_at"),
        first_category(body, concern).alias("skin_concern"))


# Reference SQL (DuckDB dialect) of the review shards in the post schema, for comparison in tests.
NORMALISE_POSTS_SQL = r"""
WITH latest AS (
    SELECT * FROM review_rows
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY shard DESC, line_no DESC) = 1
), t AS (
    SELECT
        review_id,
        coalesce(product_name, '') AS title,
        coalesce(review_text, '') AS body,
        TRY_CAST(regexp_replace(rating, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) AS rating_d,
        regexp_replace(submission_time, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS st
    FROM latest
    WHERE length(coalesce(review_text, '')) > 30
), posts AS (
    SELECT
        'store_reviews' AS community,
        CAST(review_id AS VARCHAR) AS post_id,
        title, body,
        CASE WHEN rating_d = floor(rating_d) AND rating_d BETWEEN 1 AND 5 THEN CAST(rating_d AS INTEGER)
             ELSE 0 END AS score,
        0 AS num_comments,
        CASE
            WHEN NOT regexp_full_match(st, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN NULL
            WHEN length(st) = 10 THEN try_strptime(st, '%Y-%m-%d')
            ELSE try_strptime(st, '%Y-%m-%d %H:%M:%S')
        END AS created_at
    FROM t
), best AS (
    SELECT p.post_id, arg_min(c.category, c.priority) AS skin_concern
    FROM posts p JOIN keyword_taxonomy c ON c.family = 'concern' AND contains(lower(p.body), c.pattern)
    GROUP BY p.post_id
)
SELECT p.community, p.post_id, p.title, p.body, p.score, p.num_comments, p.created_at,
       coalesce(b.skin_concern, 'other') AS skin_concern
FROM posts p LEFT JOIN best b ON p.post_id = b.post_id
"""

# Reference SQL (DuckDB dialect) of the concern shares over forum posts and review posts together.
CONCERN_COUNTS_SQL = f"""
WITH all_posts AS (
    SELECT community, skin_concern FROM ({FLATTEN_LISTING_SQL})
    UNION ALL
    SELECT community, skin_concern FROM ({NORMALISE_POSTS_SQL})
), g AS (
    SELECT community, skin_concern, count(*) AS post_count FROM all_posts GROUP BY community, skin_concern
)
SELECT community, skin_concern, post_count,
       100.0 * post_count / sum(post_count) OVER (PARTITION BY community) AS pct
FROM g
"""


def clean_posts_from(posts: DataFrame) -> DataFrame:
    kept = posts.filter(~F.col("body").isin(*TOMBSTONES) & (F.length("body") > MIN_CLEAN_BODY))
    return kept.withColumn("body_clean", clean_text(F.col("body")))


def post_sentences_from(clean: DataFrame) -> DataFrame:
    s = clean.select("community", "post_id", "skin_concern", "created_at",
                     F.posexplode(split_sentences(F.col("body"), clean_text)).alias("pos", "sentence"))
    return s.select("community", "post_id", (F.col("pos") + 1).cast("int").alias("sentence_no"),
                    "sentence", "skin_concern", "created_at")


def ingredient_mentions_from(sentences: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """One row per phrase occurrence, with the post's concern and time carried along.

    The mentions are unfolded where they are found: of a column of its own Spark would first test
    whether it is empty, and so search every sentence twice."""
    fam = load_family(taxonomy, "ingredient_phrase")
    return sentences.select("community", "post_id", "sentence_no", F.inline(phrase_mentions(F.col("sentence"), fam.patterns())),
                            "sentence", "skin_concern", "created_at")


def mention_sentiment_from(mentions: DataFrame, lexicon: DataFrame) -> DataFrame:
    scored = with_sentiment(mentions, "sentence", load_lexicon(lexicon), out="sentiment_score")
    return scored.select(
        *MENTION_KEY, "ingredient", "sentence",
        F.col("sentiment_score").cast("double").alias("sentiment_score"),
        sentiment_label(F.col("sentiment_score"), "positive", "negative", "neutral").alias("sentiment_label"),
        "skin_concern", "created_at")


# --- mention reports -------------------------------------------------------------------

def _mention_totals(df, keys: list | None, *extra: F.Column) -> DataFrame:
    """Exact mention totals; `df` is a DataFrame grouped by `keys`, or an already grouped
    frame (a rollup) when keys is None."""
    grouped = df if keys is None else df.groupBy(*keys)
    return grouped.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.round(F.col("sentiment_score") * 10_000).cast("long")).alias("S4"),
        F.count_if(F.col("sentiment_label") == "negative").alias("NEG"),
        F.count_if(F.col("sentiment_label") == "positive").alias("POS"),
        *extra)


def _avg(rounding, scale: int):
    return rounding(F.col("S4"), F.col("n") * 10_000, scale, f"decimal(12,{scale})")


def _exact_avg() -> F.Column:
    return F.col("S4") / F.col("n")


def top_mentions_from(mentions: DataFrame, k: int = 15) -> DataFrame:
    g = mentions.groupBy("ingredient").agg(F.count(F.lit(1)).alias("mention_count"))
    return g.orderBy(F.col("mention_count").desc(), F.col("ingredient")).limit(k)


def mention_summary_from(ms: DataFrame, min_count: int = 10, k: int = 15) -> DataFrame:
    g = _mention_totals(ms, ["ingredient"]).filter(F.col("n") >= min_count)
    return (g.orderBy(_exact_avg(), F.col("ingredient")).limit(k)
            .select("ingredient", F.col("n").alias("mention_count"), _avg(half_even, 3).alias("avg_sentiment"),
                    half_even(F.col("NEG") * 100, F.col("n"), 3, "decimal(12,3)").alias("negative_pct")))


def top_negative_ingredients_from(ms: DataFrame, min_count: int = 50, k: int = 10) -> DataFrame:
    g = _mention_totals(ms, ["ingredient"]).filter(F.col("n") >= min_count)
    return (g.orderBy(_exact_avg(), F.col("ingredient")).limit(k)
            .select("ingredient", F.col("n").alias("mention_count"), _avg(half_up, 3).alias("avg_sentiment"),
                    half_up(F.col("NEG") * 100, F.col("n"), 1, "decimal(12,1)").alias("negative_pct"),
                    half_up(F.col("POS") * 100, F.col("n"), 1, "decimal(12,1)").alias("positive_pct")))


def sentiment_by_concern_from(ms: DataFrame, min_count: int = 20) -> DataFrame:
    g = _mention_totals(ms, ["ingredient", "skin_concern"]).filter(F.col("n") >= min_count)
    return g.select("ingredient", "skin_concern", F.col("n").alias("mention_count"),
                    _avg(half_up, 3).alias("avg_sentiment"),
                    half_up(F.col("NEG") * 100, F.col("n"), 1, "decimal(12,1)").alias("negative_pct"))


def ingredient_monthly_rolling_from(ms: DataFrame) -> DataFrame:
    monthly = ms.withColumn("month", F.date_trunc("month", F.col("created_at")))
    g = _mention_totals(monthly, ["ingredient", "month"])
    return g.select(
        "ingredient", "month", F.col("n").alias("mention_count"), _avg(half_up, 3).alias("avg_sentiment"),
        rolling_mean_of_means("S4", "n", 10_000, [F.col("month").asc_nulls_first()], ["ingredient"], 3, 3)
        .cast("decimal(12,3)").alias("rolling_3mo_avg"))


def ingredient_summary_from(ms: DataFrame, min_count: int = 20) -> DataFrame:
    g = _mention_totals(ms, ["ingredient"]).filter(F.col("n") >= min_count)
    return g.select("ingredient", F.col("n").alias("mention_count"), _avg(half_even, 3).alias("avg_sentiment"),
                    F.col("NEG").alias("negative_count"), F.col("POS").alias("positive_count"),
                    half_even(F.col("NEG") * 100, F.col("n"), 1, "decimal(12,1)").alias("negative_pct"))


def concern_heatmap_from(ms: DataFrame, min_count: int = 10) -> DataFrame:
    g = _mention_totals(ms.withColumn("skin_concern", F.coalesce("skin_concern", F.lit("other"))),
                        ["ingredient", "skin_concern"]).filter(F.col("n") >= min_count)
    return g.select("ingredient", "skin_concern", F.col("n").alias("mentions"), F.col("NEG").alias("negative_count"),
                    _avg(half_even, 3).alias("avg_sentiment"),
                    half_even(F.col("NEG") * 100, F.col("n"), 1, "decimal(12,1)").alias("negative_pct"))


def worst_ingredient_trend_from(ms: DataFrame, k: int = 8, min_count: int = 20) -> DataFrame:
    """Monthly series of the k ingredients with the lowest mean over all their mentions.

    One pass over the mentions: a rollup gives totals per (ingredient, month) and per
    ingredient together; the choice is a ranking over the per-ingredient rows, which number
    no more than the phrase dictionary, so the unpartitioned window stays small."""
    monthly = ms.withColumn("month", F.date_format("created_at", "yyyy-MM"))
    g = (_mention_totals(monthly.rollup("ingredient", "month"), None, F.grouping_id().alias("gid"))
         .filter(F.col("gid") < 3))
    whole = (F.col("gid") == 1) & (F.col("n") >= min_count)
    order = Window.orderBy(F.when(whole, _exact_avg()).asc_nulls_last(),
                           F.when(whole, F.col("ingredient")).asc_nulls_last())
    ranked = g.withColumn("__rank", F.when(whole, F.row_number().over(order)))
    chosen = ranked.withColumn("__rank", F.max("__rank").over(Window.partitionBy("ingredient")))
    rows = chosen.filter((F.col("gid") == 0) & F.col("month").isNotNull() & (F.col("__rank") <= k))
    return rows.select("ingredient", "month", _avg(half_even, 3).alias("avg_sentiment"),
                       F.col("n").alias("mentions"))


def post_explorer_from(ms: DataFrame) -> DataFrame:
    return ms.select(*MENTION_KEY, "ingredient", "sentence",
                     F.bround(F.col("sentiment_score").cast("decimal(12,4)"), 3).cast("decimal(12,3)")
                     .alias("sentiment_score"),
                     "sentiment_label", F.coalesce("skin_concern", F.lit("other")).alias("skin_concern"))


def concern_counts_from(posts: DataFrame) -> DataFrame:
    g = posts.groupBy("community", "skin_concern").agg(F.count(F.lit(1)).alias("post_count"))
    return g.withColumn("pct", F.col("post_count") * 100.0 / F.sum("post_count").over(Window.partitionBy("community")))


class Posts:
    """The post-mining relations of one input folder, built lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def table(self, name):
        return self._get("raw:" + name, lambda: read_table(self.spark, self.folder, name))

    @property
    def listing(self):
        return self._get("listing", lambda: flatten_listing_from(self.table("listing_pages"), self.table("keyword_taxonomy")))

    @property
    def review_posts(self):
        return self._get("review_posts", lambda: normalise_posts_from(self.table("review_rows"), self.table("keyword_taxonomy")))

    @property
    def all_posts(self):
        return self._get("all_posts", lambda: self.listing.unionByName(self.review_posts))

    @property
    def clean(self):
        return self._get("clean", lambda: clean_posts_from(self.all_posts))

    @property
    def sentences(self):
        return self._get("sentences", lambda: post_sentences_from(self.clean))

    @property
    def mentions(self):
        return self._get("mentions", lambda: ingredient_mentions_from(self.sentences, self.table("keyword_taxonomy")))

    @property
    def scored(self):
        return self._get("scored", lambda: mention_sentiment_from(self.mentions, self.table("sentiment_lexicon")))


# --- entry points ----------------------------------------------------------------------

def flatten_listing(spark: SparkSession, folder: str) -> DataFrame:
    return Posts(spark, folder).listing


def normalise_posts(spark: SparkSession, folder: str) -> DataFrame:
    return Posts(spark, folder).review_posts


def concern_counts(spark: SparkSession, folder: str) -> DataFrame:
    return concern_counts_from(Posts(spark, folder).all_posts)


def clean_posts(spark: SparkSession, folder: str) -> DataFrame:
    return Posts(spark, folder).clean.select(*POST_COLUMNS, "body_clean")


def post_sentences(spark: SparkSession, folder: str) -> DataFrame:
    return Posts(spark, folder).sentences.select("community", "post_id", "sentence_no", "sentence")


def ingredient_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return Posts(spark, folder).mentions.select(*MENTION_KEY, "ingredient", "sentence")


def mention_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return Posts(spark, folder).scored.select(*MENTION_KEY, "ingredient", "sentence", "sentiment_score",
                                               "sentiment_label")


def top_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return top_mentions_from(Posts(spark, folder).mentions)


def mention_summary(spark: SparkSession, folder: str) -> DataFrame:
    return mention_summary_from(Posts(spark, folder).scored)


def top_negative_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    return top_negative_ingredients_from(Posts(spark, folder).scored)


def sentiment_by_concern(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment_by_concern_from(Posts(spark, folder).scored)


def ingredient_monthly_rolling(spark: SparkSession, folder: str) -> DataFrame:
    return ingredient_monthly_rolling_from(Posts(spark, folder).scored)


def ingredient_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ingredient_summary_from(Posts(spark, folder).scored)


def concern_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return concern_heatmap_from(Posts(spark, folder).scored)


def worst_ingredient_trend(spark: SparkSession, folder: str) -> DataFrame:
    return worst_ingredient_trend_from(Posts(spark, folder).scored)


def post_explorer(spark: SparkSession, folder: str) -> DataFrame:
    return post_explorer_from(Posts(spark, folder).scored)
