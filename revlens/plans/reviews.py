"""Review intake: raw shard lines -> clean typed reviews, quarantine, profile, enrichment.

Inputs are the landed tables (see `revlens.sources.tables`). Every function returns a
lazy DataFrame; the (spark, folder) entry points at the bottom read the tables of one
input folder and are what the job runner and the query registry call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.numeric import to_double, to_whole_number
from revlens.functions.text import empty_to_null, strip_ws, title_case
from revlens.operators.dedupe import dealt_by_key, keep_latest_copy
from revlens.operators.sentiment import load_lexicon, sentiment_label, with_sentiment
from revlens.operators.taxonomy import category_hits, load_family
from revlens.sources.tables import read_table

MIN_TEXT_CHARS = 10  # a review text must be longer than this after trimming

TRUE_WORDS = ["1", "1.0", "true"]
FALSE_WORDS = ["0", "0.0", "false"]
TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"


# --- field rules ---------------------------------------------------------------------

def clean_rating(raw: Column) -> Column:
    return to_whole_number(raw, 1, 5).cast("int")


def clean_recommend(raw: Column) -> Column:
    v = F.lower(strip_ws(raw))
    return F.when(v.isin(TRUE_WORDS), F.lit(True)).when(v.isin(FALSE_WORDS), F.lit(False))


def clean_time(raw: Column) -> Column:
    """UTC timestamp from 'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS' (real calendar dates only).

    The zone is part of the parsed text, so the session's time zone has no say."""
    v = strip_ws(raw)
    full = F.when(F.length(v) == 10, F.concat(v, F.lit(" 00:00:00Z"))).otherwise(F.concat(v, F.lit("Z")))
    return F.when(v.rlike(TIME_SHAPE), F.try_to_timestamp(full, F.lit("yyyy-MM-dd HH:mm:ssX")))


def clean_skin_type(raw: Column) -> Column:
    v = strip_ws(raw)
    return F.when(v.isNull() | (v == ""), F.lit("Unknown")).otherwise(title_case(v))


def is_missing(raw: Column) -> Column:
    return raw.isNull() | (strip_ws(raw) == "")


def is_usable_text(text: Column) -> Column:
    return text.isNotNull() & (F.length(text) > MIN_TEXT_CHARS)


def typed_review_fields(rows: DataFrame) -> DataFrame:
    """Review lines with every raw field coerced to its type (no rows dropped)."""
    ts = clean_time(F.col("submission_time"))
    return rows.select(
        "review_id", "shard", "line_no",
        to_whole_number(F.col("author_id")).alias("author_id"),
        empty_to_null(F.col("product_id")).alias("product_id"),
        clean_rating(F.col("rating")).alias("rating"),
        clean_recommend(F.col("is_recommended")).alias("is_recommended"),
        ts.alias("submission_time"),
        F.when(ts.isNotNull(), F.left(strip_ws(F.col("submission_time")), F.lit(7))).alias("year_month"),
        strip_ws(F.col("review_text")).alias("review_text"),
        clean_skin_type(F.col("skin_type")).alias("skin_type"),
        to_whole_number(F.col("total_pos_feedback_count")).try_cast("int").alias("pos_feedback"),
        to_whole_number(F.col("total_neg_feedback_count")).try_cast("int").alias("neg_feedback"),
        F.col("product_name").alias("review_product_name"),
        F.col("brand_name").alias("review_brand_name"),
    )


CLEAN_REVIEW_COLUMNS = ["review_id", "author_id", "product_id", "rating", "is_recommended",
                        "submission_time", "year_month", "review_text", "skin_type",
                        "pos_feedback", "neg_feedback"]


def clean_reviews_from(rows: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """One current, typed row per review; reviews with unusable text are dropped.

    The current copy is the one with the greatest (shard, line_no), so repeated lines
    and redeliveries collapse and a later edited copy replaces the earlier one."""
    typed = typed_review_fields(keep_latest_copy(rows))
    kept = typed.filter(is_usable_text(F.col("review_text")))
    extra = ["shard", "line_no"] if keep_lineage else []
    return kept.select(*CLEAN_REVIEW_COLUMNS, *extra)


# Reference SQL (DuckDB dialect, over the raw table registered as a view under its name):
# the clean review table stated as plain SQL for comparison in tests.
CLEAN_REVIEWS_SQL = r"""
WITH latest AS (
    SELECT * FROM review_rows
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY shard DESC, line_no DESC) = 1
), t AS (
    SELECT
        review_id,
        TRY_CAST(regexp_replace(author_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) AS author_d,
        nullif(regexp_replace(product_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS product_id,
        TRY_CAST(regexp_replace(rating, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) AS rating_d,
        lower(regexp_replace(is_recommended, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS rec,
        regexp_replace(submission_time, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS st,
        regexp_replace(review_text, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS review_text,
        regexp_replace(skin_type, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS skin,
        TRY_CAST(regexp_replace(total_pos_feedback_count, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) AS pos_d,
        TRY_CAST(regexp_replace(total_neg_feedback_count, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) AS neg_d
    FROM latest
), typed AS (
    SELECT *,
        CASE
            WHEN NOT regexp_full_match(st, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN NULL
            WHEN length(st) = 10 THEN try_strptime(st, '%Y-%m-%d')
            ELSE try_strptime(st, '%Y-%m-%d %H:%M:%S')
        END AS ts
    FROM t
)
SELECT
    review_id,
    CASE WHEN isfinite(author_d) AND abs(author_d) < 1e15 AND author_d = floor(author_d)
         THEN CAST(author_d AS BIGINT) END AS author_id,
    product_id,
    CASE WHEN rating_d = floor(rating_d) AND rating_d BETWEEN 1 AND 5 THEN CAST(rating_d AS INTEGER) END AS rating,
    CASE WHEN rec IN ('1', '1.0', 'true') THEN true WHEN rec IN ('0', '0.0', 'false') THEN false END
        AS is_recommended,
    ts AS submission_time,
    strftime(ts, '%Y-%m') AS year_month,
    review_text,
    CASE WHEN coalesce(skin, '') = '' THEN 'Unknown'
         ELSE array_to_string(list_transform(regexp_extract_all(lower(skin), '\p{L}+|[^\p{L}]+'),
                                             lambda w: upper(w[1:1]) || w[2:]), '') END AS skin_type,
    CASE WHEN isfinite(pos_d) AND abs(pos_d) < 1e15 AND pos_d = floor(pos_d)
         THEN CAST(pos_d AS INTEGER) END AS pos_feedback,
    CASE WHEN isfinite(neg_d) AND abs(neg_d) < 1e15 AND neg_d = floor(neg_d)
         THEN CAST(neg_d AS INTEGER) END AS neg_feedback
FROM typed
WHERE review_text IS NOT NULL AND length(review_text) > 10
"""


def review_quarantine_from(rows: DataFrame) -> DataFrame:
    """Lines that do not become clean reviews or carry an unreadable field, with reasons.

    The fields are judged before the copies of a review meet, so their text is not shuffled."""
    text = strip_ws(F.col("review_text"))
    faults = F.concat_ws(",", F.array(
        F.when(text.isNull() | (F.length(text) <= MIN_TEXT_CHARS), F.lit("short_text")),
        F.when(~is_missing(F.col("rating")) & clean_rating(F.col("rating")).isNull(), F.lit("bad_rating")),
        F.when(~is_missing(F.col("is_recommended")) & clean_recommend(F.col("is_recommended")).isNull(),
               F.lit("bad_recommend")),
        F.when(~is_missing(F.col("submission_time")) & clean_time(F.col("submission_time")).isNull(),
               F.lit("bad_time")),
        F.when(empty_to_null(F.col("product_id")).isNull(), F.lit("no_product")),
    ))
    by_review = Window.partitionBy("review_id").orderBy(F.col("shard").desc(), F.col("line_no").desc())
    ranked = rows.select("shard", "line_no", "review_id", faults.alias("__faults")).select(
        "*",
        F.lag("shard").over(by_review).alias("__prev_shard"),
        F.lag("line_no").over(by_review).alias("__prev_line"),
        F.first(F.struct("shard", "line_no")).over(by_review).alias("__latest"),
    )
    lines = ranked.filter(~((F.col("__prev_shard") == F.col("shard"))
                            & (F.col("__prev_line") == F.col("line_no"))).eqNullSafe(True))
    superseded = (F.col("__latest.shard") != F.col("shard")) | (F.col("__latest.line_no") != F.col("line_no"))
    reasons = F.concat_ws(",", F.when(superseded, F.lit("superseded")), F.nullif(F.col("__faults"), F.lit("")))
    return (lines.select("shard", "line_no", "review_id", reasons.alias("reasons"))
            .filter(F.col("reasons") != ""))


# Reference SQL (DuckDB dialect, over the raw table registered as a view under its name):
# quarantined lines and their reasons, for comparison in tests.
REVIEW_QUARANTINE_SQL = r"""
WITH lines AS (
    SELECT * FROM review_rows
    QUALIFY row_number() OVER (PARTITION BY shard, line_no ORDER BY review_id) = 1
), t AS (
    SELECT
        shard, line_no, review_id,
        row_number() OVER (PARTITION BY review_id ORDER BY shard DESC, line_no DESC) > 1 AS superseded,
        regexp_replace(review_text, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS txt,
        regexp_replace(rating, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS rating,
        lower(regexp_replace(is_recommended, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS rec,
        regexp_replace(submission_time, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS st,
        regexp_replace(product_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS pid
    FROM lines
), r AS (
    SELECT *,
        TRY_CAST(rating AS DOUBLE) AS rating_d,
        CASE
            WHEN NOT regexp_full_match(st, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN NULL
            WHEN length(st) = 10 THEN try_strptime(st, '%Y-%m-%d')
            ELSE try_strptime(st, '%Y-%m-%d %H:%M:%S')
        END AS ts
    FROM t
), reasons AS (
    SELECT shard, line_no, review_id, concat_ws(',',
        CASE WHEN superseded THEN 'superseded' END,
        CASE WHEN txt IS NULL OR length(txt) <= 10 THEN 'short_text' END,
        CASE WHEN coalesce(rating, '') <> ''
              AND NOT coalesce(rating_d = floor(rating_d) AND rating_d BETWEEN 1 AND 5, false)
             THEN 'bad_rating' END,
        CASE WHEN coalesce(rec, '') <> '' AND rec NOT IN ('1', '1.0', '0', '0.0', 'true', 'false')
             THEN 'bad_recommend' END,
        CASE WHEN coalesce(st, '') <> '' AND ts IS NULL THEN 'bad_time' END,
        CASE WHEN coalesce(pid, '') = '' THEN 'no_product' END) AS reasons
    FROM r
)
SELECT shard, line_no, review_id, reasons FROM reasons WHERE reasons <> ''
"""


PROFILED_FIELDS = {
    "rating": lambda c: clean_rating(c),
    "is_recommended": lambda c: clean_recommend(c),
    "submission_time": lambda c: clean_time(c),
    "author_id": lambda c: to_whole_number(c),
    "total_pos_feedback_count": lambda c: to_whole_number(c),
    "total_neg_feedback_count": lambda c: to_whole_number(c),
}


def raw_field_profile_from(rows: DataFrame) -> DataFrame:
    """Missing / unreadable / usable counts per raw field over distinct lines."""
    lines = rows.dropDuplicates(["shard", "line_no"])
    aggs = []
    for name, rule in PROFILED_FIELDS.items():
        c = F.col(name)
        miss = is_missing(c)
        aggs += [F.count_if(miss).alias(f"{name}__m"),
                 F.count_if(~miss & rule(c).isNull()).alias(f"{name}__u"),
                 F.count_if(~miss & rule(c).isNotNull()).alias(f"{name}__ok")]
    one = lines.agg(*aggs)
    rows_out = F.array(*[F.struct(F.lit(n).alias("field"), F.col(f"{n}__m").alias("missing"),
                                  F.col(f"{n}__u").alias("unreadable"), F.col(f"{n}__ok").alias("usable"))
                         for n in PROFILED_FIELDS])
    return one.select(F.inline(rows_out))


# Reference SQL (DuckDB dialect, over the raw table registered as a view under its name):
# the same per-field profile, stated as plain SQL for comparison in tests.
RAW_FIELD_PROFILE_SQL = r"""
WITH lines AS (
    SELECT * FROM review_rows
    QUALIFY row_number() OVER (PARTITION BY shard, line_no ORDER BY review_id) = 1
), t AS (
    SELECT
        regexp_replace(rating, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS rating,
        regexp_replace(is_recommended, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS is_recommended,
        regexp_replace(submission_time, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS submission_time,
        regexp_replace(author_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS author_id,
        regexp_replace(total_pos_feedback_count, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS pos,
        regexp_replace(total_neg_feedback_count, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS neg
    FROM lines
), r AS (
    SELECT
        rating, is_recommended, submission_time, author_id, pos, neg,
        TRY_CAST(rating AS DOUBLE) AS rating_d,
        TRY_CAST(author_id AS DOUBLE) AS author_d,
        TRY_CAST(pos AS DOUBLE) AS pos_d,
        TRY_CAST(neg AS DOUBLE) AS neg_d,
        CASE
            WHEN NOT regexp_full_match(submission_time, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN NULL
            WHEN length(submission_time) = 10 THEN try_strptime(submission_time, '%Y-%m-%d')
            ELSE try_strptime(submission_time, '%Y-%m-%d %H:%M:%S')
        END AS ts
    FROM t
), ok AS (
    SELECT
        coalesce(rating, '') = '' AS rating_m,
        rating_d IS NOT NULL AND isfinite(rating_d) AND rating_d = floor(rating_d)
            AND rating_d BETWEEN 1 AND 5 AS rating_ok,
        coalesce(is_recommended, '') = '' AS rec_m,
        lower(is_recommended) IN ('1', '1.0', 'true', '0', '0.0', 'false') AS rec_ok,
        coalesce(submission_time, '') = '' AS time_m,
        ts IS NOT NULL AS time_ok,
        coalesce(author_id, '') = '' AS author_m,
        author_d IS NOT NULL AND isfinite(author_d) AND abs(author_d) < 1e15
            AND author_d = floor(author_d) AS author_ok,
        coalesce(pos, '') = '' AS pos_m,
        pos_d IS NOT NULL AND isfinite(pos_d) AND abs(pos_d) < 1e15 AND pos_d = floor(pos_d) AS pos_ok,
        coalesce(neg, '') = '' AS neg_m,
        neg_d IS NOT NULL AND isfinite(neg_d) AND abs(neg_d) < 1e15 AND neg_d = floor(neg_d) AS neg_ok
    FROM r
)
SELECT 'rating' AS field, count(*) FILTER (WHERE rating_m) AS missing,
       count(*) FILTER (WHERE NOT rating_m AND NOT coalesce(rating_ok, false)) AS unreadable,
       count(*) FILTER (WHERE NOT rating_m AND coalesce(rating_ok, false)) AS usable FROM ok
UNION ALL
SELECT 'is_recommended', count(*) FILTER (WHERE rec_m),
       count(*) FILTER (WHERE NOT rec_m AND NOT coalesce(rec_ok, false)),
       count(*) FILTER (WHERE NOT rec_m AND coalesce(rec_ok, false)) FROM ok
UNION ALL
SELECT 'submission_time', count(*) FILTER (WHERE time_m),
       count(*) FILTER (WHERE NOT time_m AND NOT time_ok),
       count(*) FILTER (WHERE NOT time_m AND time_ok) FROM ok
UNION ALL
SELECT 'author_id', count(*) FILTER (WHERE author_m),
       count(*) FILTER (WHERE NOT author_m AND NOT coalesce(author_ok, false)),
       count(*) FILTER (WHERE NOT author_m AND coalesce(author_ok, false)) FROM ok
UNION ALL
SELECT 'total_pos_feedback_count', count(*) FILTER (WHERE pos_m),
       count(*) FILTER (WHERE NOT pos_m AND NOT coalesce(pos_ok, false)),
       count(*) FILTER (WHERE NOT pos_m AND coalesce(pos_ok, false)) FROM ok
UNION ALL
SELECT 'total_neg_feedback_count', count(*) FILTER (WHERE neg_m),
       count(*) FILTER (WHERE NOT neg_m AND NOT coalesce(neg_ok, false)),
       count(*) FILTER (WHERE NOT neg_m AND coalesce(neg_ok, false)) FROM ok
"""


# --- products ------------------------------------------------------------------------

def clean_price(raw: Column) -> Column:
    """'38.00', '38', '$38.00' -> 38.00 (half-up to cents); anything else -> null."""
    v = F.regexp_replace(strip_ws(raw), r"^\$", "")
    return F.round(v.try_cast("decimal(38,10)"), 2).try_cast("decimal(8,2)")


def clean_loves(raw: Column) -> Column:
    """'812', '812.0' -> 812; '12.3K' -> 12300; else null."""
    v = strip_ws(raw)
    thousands = v.rlike(r"^[0-9.]+[Kk]$")
    num = F.when(thousands, F.regexp_replace(v, r"[Kk]$", "")).otherwise(v).try_cast("decimal(38,10)")
    val = F.when(thousands, num * 1000).otherwise(num)
    return F.when(val == F.floor(val), val.try_cast("int"))


def clean_products_from(catalog: DataFrame) -> DataFrame:
    """One typed, tidied row per catalogue product."""
    ing = strip_ws(F.col("ingredients"))
    return catalog.select(
        "product_id",
        empty_to_null(F.col("product_name")).alias("product_name"),
        empty_to_null(F.col("brand_name")).alias("brand_name"),
        empty_to_null(F.col("primary_category")).alias("primary_category"),
        empty_to_null(F.col("secondary_category")).alias("secondary_category"),
        empty_to_null(F.col("tertiary_category")).alias("tertiary_category"),
        clean_price(F.col("price_usd")).alias("price_usd"),
        clean_loves(F.col("loves_count")).alias("loves_count"),
        F.when(ing.isNull() | ing.isin("", "-"), F.lit(None).cast("string"))
         .otherwise(F.col("ingredients")).alias("ingredients"),
        F.col("highlights"),
    )


# Reference SQL (DuckDB dialect) for the tidied catalogue, for comparison in tests.
CLEAN_PRODUCTS_SQL = r"""
WITH t AS (
    SELECT
        product_id,
        nullif(regexp_replace(product_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS product_name,
        nullif(regexp_replace(brand_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS brand_name,
        nullif(regexp_replace(primary_category, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS primary_category,
        nullif(regexp_replace(secondary_category, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS secondary_category,
        nullif(regexp_replace(tertiary_category, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS tertiary_category,
        regexp_replace(regexp_replace(price_usd, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^\$', '') AS price,
        regexp_replace(loves_count, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS loves,
        ingredients,
        regexp_replace(ingredients, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS ingredients_trimmed,
        highlights
    FROM product_catalog
), n AS (
    SELECT *,
        CASE WHEN regexp_full_match(loves, '[0-9.]+[Kk]')
             THEN TRY_CAST(left(loves, length(loves) - 1) AS DECIMAL(38, 10)) * 1000
             ELSE TRY_CAST(loves AS DECIMAL(38, 10)) END AS loves_num
    FROM t
)
SELECT
    product_id, product_name, brand_name, primary_category, secondary_category, tertiary_category,
    TRY_CAST(round(TRY_CAST(price AS DECIMAL(38, 10)), 2) AS DECIMAL(8, 2)) AS price_usd,
    CASE WHEN loves_num = floor(loves_num) THEN TRY_CAST(loves_num AS INTEGER) END AS loves_count,
    CASE WHEN ingredients_trimmed IS NULL OR ingredients_trimmed IN ('', '-') THEN NULL
         ELSE ingredients END AS ingredients,
    highlights
FROM n
"""


def product_ingredient_hits_from(products: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Dictionary ingredients (substring, dictionary order) in each product's ingredient list."""
    fam = load_family(taxonomy, "ingredient_dict")
    return products.select("product_id", category_hits(F.col("ingredients"), fam).alias("found_ingredients"))


# Reference SQL (DuckDB dialect) of the dictionary hits per product, for comparison in tests.
PRODUCT_INGREDIENT_HITS_SQL = f"""
WITH p AS ({CLEAN_PRODUCTS_SQL}),
hits AS (
    SELECT p.product_id, k.category, min(k.priority) AS priority
    FROM p JOIN keyword_taxonomy k
      ON k.family = 'ingredient_dict' AND contains(lower(p.ingredients), k.pattern)
    GROUP BY p.product_id, k.category
)
SELECT p.product_id,
       coalesce((SELECT list(h.category ORDER BY h.priority, h.category) FROM hits h
                 WHERE h.product_id = p.product_id), CAST([] AS VARCHAR[])) AS found_ingredients
FROM p
"""


# --- sentiment and enrichment --------------------------------------------------------

def score_reviews(clean: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Clean reviews with sentiment_score decimal(6,4) and sentiment_label."""
    scored = with_sentiment(clean, "review_text", load_lexicon(lexicon))
    return scored.withColumn("sentiment_label", sentiment_label(F.col("sentiment_score")))


def review_facts_from(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Some columns of the clean reviews. Only these are shuffled: whether a text is usable is
    settled before the copies of a review meet."""
    typed = typed_review_fields(rows).withColumn("__usable", is_usable_text(F.col("review_text")))
    keys = ["review_id", "shard", "line_no"]
    latest = keep_latest_copy(typed.select(*dict.fromkeys([*keys, *columns]), "__usable"))
    return latest.filter("__usable").select(*columns)


def scored_facts_from(rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Scored clean reviews without their text, with the shard and line they come from.

    Lines are scored before the copies of a review meet, so the text of a large input is never
    shuffled; the price is that the few superseded copies are scored too."""
    typed = typed_review_fields(dealt_by_key(rows, "review_id")).withColumn("__usable", is_usable_text(F.col("review_text")))
    scored = score_reviews(typed, lexicon).drop("review_text", "review_product_name", "review_brand_name")
    return keep_latest_copy(scored).filter("__usable").drop("__usable")


def processed_reviews_from(scored: DataFrame, products: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Clean, scored reviews left-joined to product attributes and product ingredients."""
    fam = load_family(taxonomy, "ingredient_dict")
    prod = products.select(
        "product_id", "brand_name", "product_name", "primary_category", "secondary_category",
        "price_usd", category_hits(F.col("ingredients"), fam).alias("found_ingredients"))
    joined = scored.join(prod, "product_id", "left")
    return joined.select(
        "review_id", "product_id", "author_id", "rating", "is_recommended", "submission_time",
        "year_month", "review_text", "skin_type",
        F.col("sentiment_score").cast("double").alias("sentiment_score"), "sentiment_label",
        "brand_name", "product_name", "primary_category", "secondary_category", "price_usd",
        F.coalesce("found_ingredients", F.array().cast("array<string>")).alias("found_ingredients"),
    )


# --- entry points: (spark, folder) -> DataFrame ---------------------------------------

def clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return clean_reviews_from(read_table(spark, folder, "review_rows"))


def review_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return review_quarantine_from(read_table(spark, folder, "review_rows"))


def raw_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    return raw_field_profile_from(read_table(spark, folder, "review_rows"))


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    return clean_products_from(read_table(spark, folder, "product_catalog"))


def review_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    scored = score_reviews(clean_reviews(spark, folder), read_table(spark, folder, "sentiment_lexicon"))
    return scored.select("review_id", "sentiment_score", "sentiment_label")


def product_ingredient_hits(spark: SparkSession, folder: str) -> DataFrame:
    return product_ingredient_hits_from(clean_products(spark, folder), read_table(spark, folder, "keyword_taxonomy"))


def processed_reviews(spark: SparkSession, folder: str) -> DataFrame:
    scored = score_reviews(clean_reviews(spark, folder), read_table(spark, folder, "sentiment_lexicon"))
    return processed_reviews_from(scored, clean_products(spark, folder), read_table(spark, folder, "keyword_taxonomy"))


__all__ = [
    "clean_reviews", "review_quarantine", "raw_field_profile", "clean_products", "review_sentiment",
    "product_ingredient_hits", "processed_reviews", "clean_reviews_from", "score_reviews",
    "processed_reviews_from", "clean_products_from", "typed_review_fields", "to_double",
]
