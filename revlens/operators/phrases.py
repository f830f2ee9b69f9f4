"""Dictionary phrase mentions with token boundaries, longest match first.

A sentence (single-space separated tokens) is padded so that every token reads
" tok " and neighbours are two spaces apart, which makes phrases match at token
boundaries only. A first search tells whether a sentence mentions anything; most do not.
Its pattern is a tree over the letters of the phrases, so a token that starts no phrase costs
a look at its first letters, however many phrases there are. The other sentences are split
into elements: each is either a dictionary phrase (the longest one starting at a token wins)
or a single token, scanning left to right without overlap. Elements that are phrases are the
mentions; the token position of a mention is its element index plus the extra tokens of
earlier mentions.
All of it is one row-level expression: no per-token rows and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import quote_regex


def _padded(term: str) -> str:
    return " " + "  ".join(term.split()) + " "


def _any_of(words: list[str]) -> str:
    """A regex for the longest of some words that starts where it is tried."""
    rest: dict[str, list[str]] = {}
    for w in words:
        rest.setdefault(w[:1], []).append(w[1:])
    longer = "|".join(quote_regex(first) + _any_of(rest[first]) for first in sorted(rest) if first)
    if "" in rest:
        return f"(?:{longer})?" if longer else ""
    return f"(?:{longer})" if len(rest) > 1 else longer


def phrase_mentions(sentence: Column, phrases: list[str]) -> Column:
    """array<struct<token_pos:int, ingredient:string>> of the phrase occurrences in a sentence."""
    none = F.array().cast("array<struct<token_pos:int,ingredient:string>>")
    phrases = sorted({" ".join(p.split()) for p in phrases if p and p.strip()})
    if not phrases:
        return none
    padded = F.concat(F.lit(" "), F.replace(sentence, F.lit(" "), F.lit("  ")), F.lit(" "))
    phrase, phrase_set = _any_of([_padded(p) for p in phrases]), [_padded(p) for p in phrases]
    elements = F.transform(F.regexp_extract_all(padded, F.lit(f"{phrase}| [^ ]+ "), F.lit(0)), lambda e, i: F.struct(
        i.alias("i"), e.alias("e"), F.size(F.split(F.trim(e), "  ")).alias("n")))

    def placed(hits: Column) -> Column:
        return F.transform(hits, lambda h, j: F.struct(
            (h["i"] + F.aggregate(F.slice(hits, 1, j), F.lit(0), lambda acc, x: acc + x["n"] - 1)).cast("int").alias("token_pos"),
            F.replace(F.trim(h["e"]), F.lit("  "), F.lit(" ")).alias("ingredient")))

    # an array of one, so that the hits are worked out once and used several times
    hits_once = F.array(F.filter(elements, lambda h: h["e"].isin(phrase_set)))
    return F.when(padded.rlike(phrase), F.flatten(F.transform(hits_once, placed))).otherwise(none)


def with_phrase_mentions(df: DataFrame, sentence_col: str, phrases: list[str], out: str = "mentions") -> DataFrame:
    """Add `out`: array<struct<token_pos:int, ingredient:string>> of phrase occurrences."""
    return df.withColumn(out, phrase_mentions(F.col(sentence_col), phrases))


def split_sentences(body: Column, clean) -> Column:
    """Pieces of `body` cut after every run of '.', '!', '?' and at every line break,
    each cleaned by `clean`; empty pieces dropped."""
    pieces = F.split(body, r"[.!?\r\n]+")  # a line break beside a stop only makes an empty piece
    return F.filter(F.transform(pieces, clean), lambda s: s != "")
