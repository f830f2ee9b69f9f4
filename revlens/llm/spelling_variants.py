"""Group spelling variants: words of a corpus that differ by one letter, and the common form of each.

The vocabulary is a trie, kept as a table of edges (node, letter, child). All words walk it at the
same time, one letter a step: a state is a word, how much of it has been read, the node it stands
on and whether it has been edited. Each step joins the states with the edges. A state without an
edit may follow its own letter, take another one instead, or skip one of its own; an edited one has
to follow its letters. An edge below which only one word is left names that word, so a state ends
there with a comparison.

Near the root, one node has very many words and children, and every word could take every other
letter there. So edits are allowed in the second half of a word only. The first half is read in one
step, and a second trie over the reversed words finds the edits in it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.rows import ascii_lower, stored

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
RATIO = 10          # how many times as common as the word its form must be
DEPTH = 40          # letters from which on words are compared whole instead of letter by letter


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """word, n: how often each word of at least `min_length` letters occurs, if at least `min_count` times."""
    words = F.regexp_extract_all(ascii_lower(F.col(text_col)), F.lit(f"[{LETTERS}]{{{min_length},}}+"), F.lit(0))
    return (docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
            .filter(F.col("n") >= min_count))


def _node(word: Column, depth: Column) -> Column:
    return F.xxhash64("backwards", F.left(word, depth))


def _letter(word: Column, at: Column) -> Column:
    """The letter after the first `at`; empty at the end of the word."""
    return F.substr(word, at + 1, F.lit(1))


def _walkers(words: DataFrame, lowest: int) -> DataFrame:
    """word (as read), backwards, start (letters read at once) and alone (depth from which no other word goes along)."""
    half = F.floor(F.length("word") / 2)
    both = (words.select("word", F.lit(False).alias("backwards"), half.alias("start"))
            .union(words.select(F.reverse("word"), F.lit(True), F.length("word") - half)))
    order = Window.partitionBy("backwards", F.left("word", F.lit(lowest))).orderBy("word")

    def common(other: Column) -> Column:
        most = F.least(F.length("word"), F.length(other), F.lit(DEPTH))
        return F.coalesce(F.size(F.filter(F.sequence(F.lit(1), most), lambda i: F.left("word", i) == F.left(other, i))), F.lit(0))

    beside = both.withColumns({"before": F.lag("word").over(order), "after": F.lead("word").over(order)})
    alone = F.greatest(common(F.col("before")), common(F.col("after")), F.lit(lowest))
    return beside.select("word", "backwards", F.least("start", F.lit(DEPTH)).cast("int").alias("start"), alone.alias("alone"))


def _edges(walkers: DataFrame, lowest: int) -> DataFrame:
    """node, letter, child, other: `other` is the only word below the edge, where there is but one."""
    depth = F.col("depth")
    steps = walkers.select("word", "backwards", "alone", F.explode(F.sequence(F.lit(lowest), F.col("alone"))).alias("depth"))
    shared = steps.filter("depth < alone").select(
        _node(F.col("word"), depth).alias("node"), _letter(F.col("word"), depth).alias("letter"),
        _node(F.col("word"), depth + 1).alias("child"), F.lit(None).cast("string").alias("other")).distinct()
    last = steps.filter("depth = alone").select(
        _node(F.col("word"), depth), _letter(F.col("word"), depth), F.lit(None).cast("long"), "word")
    return shared.union(last)


def _step(states: DataFrame, edges: DataFrame) -> DataFrame:
    """All states move one edge on; those that reach an edge with one word below end there as neighbours, or not."""
    own, second = _letter(F.col("word"), F.col("at")), _letter(F.col("word"), F.col("at") + 1)
    letter, ends = F.col("letter"), F.col("other").isNotNull()
    skips = (own != "") & (letter == second)
    moves = states.join(edges, "node").filter(
        F.when(F.col("edited"), letter == own).otherwise((letter >= own) | skips)
        & F.when(ends, F.levenshtein("word", "other", 1) == 1).otherwise(own != ""))

    def state(possible: Column, read: int, edited: Column) -> Column:
        return F.when(possible, F.struct((F.col("at") + read).alias("at"), edited.alias("edited")))

    ways = F.when(ends, F.array(state(F.lit(True), 0, F.col("edited")))).otherwise(F.array_compact(F.array(
        state(letter == own, 1, F.col("edited")), state(~F.col("edited") & (letter > own), 1, F.lit(True)),
        state(~F.col("edited") & skips, 2, F.lit(True)))))
    return moves.select("word", "backwards", F.col("child").alias("node"), "other", F.inline(ways))


def neighbours(words: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """word, near: every ordered pair of `words` (distinct, of `min_length` letters or more) that are one edit apart."""
    lowest = min_length // 2
    walkers = stored(_walkers(words, lowest))
    edges = stored(_edges(walkers, lowest))
    # where no other word shares the first half, none is found from there
    states = walkers.filter("start <= alone").select("word", "backwards", _node(F.col("word"), F.col("start")).alias("node"),
                                                     F.col("start").alias("at"), F.lit(False).alias("edited"))
    found = []
    while True:
        moved = stored(_step(states, edges))
        found.append(moved.filter("other is not null").select("word", "other", "backwards"))
        states = moved.filter("other is null").drop("other")
        if states.isEmpty():
            break
    a, b = (F.when(F.col("backwards"), F.reverse(c)).otherwise(F.col(c)) for c in ("word", "other"))
    pairs = reduce(DataFrame.union, found).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
    return pairs.select(F.inline(F.array(*(F.struct(F.col(x).alias("word"), F.col(y).alias("near")) for x, y in ("ab", "ba")))))


def _roots(forms: DataFrame) -> DataFrame:
    """word, root: where the chain of forms from each word ends. Every round doubles the links followed."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return roots


def group_variants(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                   ratio: int = RATIO) -> DataFrame:
    """word, form, root, n, n_near, form_n: one row per word of the texts that is long and common enough.

    Words are runs of Latin letters, with A-Z lower-cased. `form` is the most common word one edit
    away (of equal ones the first in code-point order), if it occurs at least `ratio` times as
    often, and `root` is where the forms lead in the end. Null and empty texts have no words.
    """
    counts = stored(count_words(docs, text_col, min_length, min_count))
    near = neighbours(counts.select("word"), min_length).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form")))
    known = stored(counts.join(near.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")), "word", "left")
                   .withColumn("best", F.when(-F.col("best.n") >= ratio * F.col("n"), F.col("best"))))
    roots = _roots(known.filter("best is not null").select("word", "best.form"))
    return known.join(roots, "word", "left").select(
        "word", "best.form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        (-F.col("best.n")).alias("form_n"))
