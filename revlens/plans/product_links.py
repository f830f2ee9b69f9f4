"""Products that belong together: bought by the same people, or made of the same ingredients."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.numeric import half_up
from revlens.functions.text import strip_ws
from revlens.plans.reviews import clean_products_from, review_facts_from
from revlens.session import checkpoint_dir
from revlens.sources.tables import read_table

AUTHOR_BLOCK = 100      # products of one author that are paired in one go
RECIPE_BLOCK = 2000     # products whose ingredients are compared in one go
ITEM_SLICE = 4096       # ingredients that are counted in one go
FOUND = ["product_id", "price", "alternative_id", "lower_price", "common", "both", "overlap"]


def also_reviewed_products_from(facts: DataFrame, min_shared: int = 5, top: int = 5, block: int = AUTHOR_BLOCK) -> DataFrame:
    """product_id, rank, other_product_id, shared_authors, similarity from reviews (author_id, product_id).

    An author of very many products would make a huge group of pairs. So their products are dealt to
    groups of about `block`, and each two groups meet under a key of their own: all pairs are made,
    in many tasks. Pairs are counted where they arise, before anything is shuffled.
    """
    pairs = facts.select("author_id", "product_id").dropna().distinct()
    sizes = pairs.groupBy("product_id").agg(F.count("*").alias("authors")).filter(F.col("authors") >= min_shared)
    pairs = pairs.join(sizes.select("product_id"), "product_id", "left_semi")
    groups = pairs.groupBy("author_id").agg(F.ceil(F.count("*") / block).cast("int").alias("groups")).filter("groups > 0")
    dealt = pairs.join(groups, "author_id").withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("groups")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
    left = dealt.select("author_id", F.col("own").alias("a"), other.alias("b"), F.col("product_id").alias("x"))
    right = dealt.select("author_id", other.alias("a"), F.col("own").alias("b"), F.col("product_id").alias("y"))
    shared = (left.join(right, ["author_id", "a", "b"]).filter("x < y").groupBy("x", "y")
              .agg(F.count("*").alias("shared_authors")).filter(F.col("shared_authors") >= min_shared))
    both = shared.select("shared_authors", F.inline(F.array(*(
        F.struct(F.col(p).alias("product_id"), F.col(q).alias("other_product_id")) for p, q in ("xy", "yx")))))
    sized = (both.join(sizes, "product_id")
             .join(sizes.select(F.col("product_id").alias("other_product_id"), F.col("authors").alias("others")), "other_product_id")
             .withColumn("either", F.col("authors") + F.col("others") - F.col("shared_authors")))
    best = Window.partitionBy("product_id").orderBy((F.col("shared_authors") / F.col("either")).desc(), "other_product_id")
    return sized.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top).select(
        "product_id", "rank", "other_product_id", "shared_authors",
        half_up(F.col("shared_authors"), F.col("either"), 4, "decimal(12,4)").alias("similarity"))


def ingredient_sets_from(products: DataFrame) -> DataFrame:
    """Products with a category, a price and ingredients: product_id, category, price, and their distinct ingredients as `items`."""
    pieces = F.transform(F.split(F.lower("ingredients"), ","), lambda p: F.regexp_replace(strip_ws(p), r"[\s\p{Z}]+", " "))
    items = F.array_distinct(F.filter(pieces, lambda p: p != ""))
    return (products.filter("secondary_category is not null and price_usd is not null and ingredients is not null")
            .select("product_id", F.col("secondary_category").alias("category"), F.col("price_usd").alias("price"), items.alias("items")))


def _closest(seekers: pd.DataFrame, offers: pd.DataFrame, top: int) -> pd.DataFrame:
    """For each seeker the `top` cheaper offers with the greatest overlap, ties by price and id."""
    offers = offers.sort_values(["price", "product_id"])  # so the first of equal overlaps is the right one
    sizes = np.array([len(x) for x in (*seekers["items"], *offers["items"])], dtype=int)
    item, names = pd.factorize(np.concatenate([*seekers["items"], *offers["items"]]))
    owner, n = np.repeat(np.arange(len(sizes)), sizes), len(seekers)
    common = np.zeros((n, len(offers)), dtype="float32")
    for low in range(0, len(names), ITEM_SLICE):
        inside = (item >= low) & (item < low + ITEM_SLICE)
        holds = np.zeros((len(sizes), min(ITEM_SLICE, len(names) - low)), dtype="float32")
        holds[owner[inside], item[inside] - low] = 1
        common += holds[:n] @ holds[n:].T
    overlap = common / (sizes[:n, None] + sizes[n:] - common.astype(float))
    overlap[offers["price"].to_numpy(float) >= seekers["price"].to_numpy(float)[:, None]] = 0
    every, best = np.arange(n), []
    for _ in range(min(top, len(offers))):
        at = overlap.argmax(axis=1)
        found = overlap[every, at] > 0
        row, at = every[found], at[found]
        best.append(pd.DataFrame({
            "product_id": seekers["product_id"].to_numpy()[row], "price": seekers["price"].to_numpy()[row],
            "alternative_id": offers["product_id"].to_numpy()[at], "lower_price": offers["price"].to_numpy()[at],
            "common": common[row, at].astype(int), "both": sizes[row] + sizes[n + at], "overlap": overlap[row, at]}))
        overlap[row, at] = 0
    return pd.concat(best)


def cheaper_alternatives_from(products: DataFrame, top: int = 3, first: int = 4, block: int = RECIPE_BLOCK) -> DataFrame:
    """product_id, rank, alternative_id, common_ingredients, overlap, saving_usd.

    Products of a category are indexed by the number of their ingredients, in spans of `first` numbers.
    Two lists of m and n ingredients overlap by m / n at most (m < n). So a product first looks at its
    own span, and then only at spans that can still beat its last place. Spans are dealt to blocks of
    about `block` products; each two blocks that meet are a group of their own, whose memory is bounded.
    Of products with the same ingredients only the `top` cheapest can ever be an answer.
    """
    checkpoint_dir(products.sparkSession)
    sets = (ingredient_sets_from(products).withColumn("items", F.array_sort("items")).distinct().withColumn("m", F.size("items"))
            .filter("m > 0").withColumn("span", F.floor(F.col("m") / first).cast("int")))
    spans = sets.groupBy("category", "span").agg(F.min("m").alias("low"), F.max("m").alias("high"), F.min("price").alias("cheapest"),
                                                 F.ceil(F.count("*") / block).cast("int").alias("parts")).checkpoint()
    sets = (sets.join(spans.select("category", "span", "parts"), ["category", "span"])
            .withColumn("part", F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int")).drop("parts").checkpoint())
    cheapest = Window.partitionBy("category", "items").orderBy("price", "product_id")
    offers = (sets.withColumn("place", F.row_number().over(cheapest)).filter(F.col("place") <= top)
              .select("category", F.col("span").alias("other_span"), F.col("part").alias("other_part"), "product_id", "price", "items").checkpoint())
    others = spans.select("category", F.col("span").alias("other_span"), "low", "high", "cheapest",
                          F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other_part"))
    meeting = ["category", "span", "part", "other_span", "other_part"]
    price = sets.schema["price"].dataType.simpleString()

    def look(seekers: DataFrame) -> DataFrame:
        asked = seekers.select(*meeting, "product_id", "price", "items")
        # ingredient lists are long, so they are never sent to all machines
        shown = offers.hint("merge").join(asked.select(*meeting).distinct(), ["category", "other_span", "other_part"])
        shown = shown.select(*(F.col(c).alias(c) for c in shown.columns))  # columns of its own, apart from those of the seekers
        return asked.groupBy(*meeting).cogroup(shown.groupBy(*meeting)).applyInPandas(
            lambda s, o: _closest(s, o, top) if len(s) and len(o) else pd.DataFrame(columns=FOUND),
            f"product_id string, price {price}, alternative_id string, lower_price {price}, common int, both int, overlap double")

    order = Window.partitionBy("product_id").orderBy(F.col("overlap").desc(), "lower_price", "alternative_id")

    def ranked(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)

    near = ranked(look(sets.join(others, "category").filter("span = other_span and cheapest < price"))).checkpoint()
    last = near.filter(F.col("rank") == top).select("product_id", F.col("overlap").alias("last"))
    reach = F.least("m", "high") / F.greatest("m", "low")
    rest = (sets.join(last, "product_id", "left").join(others, "category")
            .filter((F.col("span") != F.col("other_span")) & (F.col("cheapest") < F.col("price")) & (reach >= F.coalesce("last", F.lit(0.0)))))
    found = ranked(near.drop("rank").union(look(rest)))
    return found.select("product_id", "rank", "alternative_id", F.col("common").alias("common_ingredients"),
                        half_up(F.col("common"), F.col("both") - F.col("common"), 4, "decimal(12,4)").alias("overlap"),
                        (F.col("price") - F.col("lower_price")).cast("decimal(12,2)").alias("saving_usd"))


def also_reviewed_products(spark: SparkSession, folder: str) -> DataFrame:
    return also_reviewed_products_from(review_facts_from(read_table(spark, folder, "review_rows"), ["author_id", "product_id"]))


def cheaper_alternatives(spark: SparkSession, folder: str) -> DataFrame:
    return cheaper_alternatives_from(clean_products_from(read_table(spark, folder, "product_catalog")))
