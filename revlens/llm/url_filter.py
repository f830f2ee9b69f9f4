"""Allow or block URLs: host and path rules first, boosted trees for the rest.

The trees see lexical features only: lengths, depth, digit ratio, character entropy, parameter
counts, and how often the URL's host suffix was blocked among the labelled URLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.boosted import BoostedScore
from revlens.llm.rows import ascii_lower, read, saved, sized

# (rule, verdict). A rule is a host and the start of a path; it covers all subdomains.
RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
SUFFIXES = {"top_suffix": 1, "site_suffix": 3}   # host labels, from the right, that each statistic is kept for
FEATURES = ["url_length", "host_length", "path_length", "labels", "depth", "digits", "entropy", "parameters", "hyphens", *SUFFIXES]
MAX_TRAINING_ROWS = 50_000   # labelled URLs to learn from; a sample by hash above that
PRIOR = 5.0                  # labelled URLs that a suffix's block rate is smoothed with


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without `://`."""
    def part(k: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return ascii_lower(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that covers host and path, as struct(size, rule, verdict); null without one."""
    found = []
    for rule, verdict in rules:
        cut = rule.index("/")
        covers = ((host == rule[:cut]) | host.endswith("." + rule[:cut])) & path.startswith(rule[cut:])
        found.append(F.when(covers, F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.greatest(*found) if len(found) > 1 else (found or [F.lit(None).cast("struct<size:int,rule:string,verdict:string>")])[0]


def _suffix(host: Column, labels: int) -> Column:
    return F.substring_index(host, ".", -labels)


def _entropy(text: Column) -> Column:
    """Bits per character of the characters' distribution."""
    chars = F.split(text, "")
    n = F.greatest(F.size(chars), F.lit(1))
    shares = F.transform(F.array_distinct(chars), lambda c: (F.size(chars) - F.size(F.array_remove(chars, c))) / n)
    return F.aggregate(shares, F.lit(0.0), lambda a, p: a - p * F.log2(p))


class UrlModel:
    """Suffix statistics and trees learnt from rows with url, host, path and a 0/1 label (1: block).

    Every suffix of the labelled URLs has its block rate, counted over all of them. The trees learn
    from at most `max_rows` URLs.
    """

    def __init__(self, labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS):
        totals = labelled.agg(F.count("*").alias("n"), F.avg("label").alias("rate")).first()
        self.rate = totals.rate or 0.0
        share = F.pmod(F.xxhash64("url"), F.lit(1_000_000))
        sample = saved(labelled.select("url", "host", "path", "label").filter(share < int(1_000_000 * min(1.0, max_rows / max(totals.n, 1)))))
        rate = (F.sum("label") + PRIOR * self.rate) / (F.count("*") + PRIOR)
        # a long name weighs as several rows, since what is broadcast has to be small in bytes
        self.suffixes = {name: sized(labelled.groupBy(_suffix(F.col("host"), labels).alias(f"_{name}")).agg(rate.alias(name)),
                                     1 + F.length(f"_{name}") / 64) for name, labels in SUFFIXES.items()}
        self.trees = BoostedScore(saved(self.features(sample)), FEATURES)

    def features(self, df: DataFrame) -> DataFrame:
        """`df` (url, host, path) with the feature columns."""
        url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")

        def count(c: Column, mark: str) -> Column:
            return (F.length(c) - F.length(F.replace(c, F.lit(mark), F.lit("")))).cast("double")

        digits = F.length(F.regexp_replace(url, "[^0-9]", ""))
        df = df.select("*", F.length(url).cast("double").alias("url_length"), F.length(host).cast("double").alias("host_length"),
                       F.length(path).cast("double").alias("path_length"), count(host, ".").alias("labels"),
                       count(path, "/").alias("depth"), (digits / F.greatest(F.length(url), F.lit(1))).alias("digits"),
                       _entropy(url).alias("entropy"), count(url, "=").alias("parameters"), count(url, "-").alias("hyphens"))
        for name, labels in SUFFIXES.items():
            df = (df.join(self.suffixes[name], _suffix(host, labels) == F.col(f"_{name}"), "left").drop(f"_{name}")
                  .fillna({name: float(self.rate)}))
        return df

    def score(self, df: DataFrame) -> DataFrame:
        """`df` with `block_score`, the probability that the URL is one to block."""
        return self.trees.score(self.features(df), "block_score").drop(*FEATURES)


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]], labelled: DataFrame | None = None, id_col: str = "page_id",
                url_col: str = "url", threshold: float = 0.5) -> DataFrame:
    """Verdict on every URL: id, url, host, path, rule, block_score and verdict.

    `labelled` has url and label (1: block). Without it, the URLs on which a rule decides are
    the labelled ones. Null and malformed URLs have an empty host and path and face the trees
    like any other; repeated rows get equal verdicts.
    """
    def parsed(df: DataFrame, *keep: Column) -> DataFrame:
        host, path = url_parts(F.col("url"))
        return df.select(*keep, "url", host.alias("host"), path.alias("path")).select("*", matching_rule(F.col("host"), F.col("path"), rules).alias("match"))

    rows = parsed(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")), F.col("id"))
    if labelled is None:
        known = rows.filter(F.col("match").isNotNull()).withColumn("label", (F.col("match.verdict") == "block").cast("int"))
    else:
        known = parsed(labelled, F.col("label"))
    scored = UrlModel(known).score(rows)
    by_trees = F.when(F.col("block_score") >= threshold, "block").otherwise("allow")
    return scored.select("id", "url", "host", "path", F.col("match.rule").alias("rule"), "block_score",
                         F.coalesce("match.verdict", by_trees).alias("verdict"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every crawled page's URL."""
    return filter_urls(read(spark, folder, "pages"), RULES).select(
        F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "block_score")
