"""Lexicon sentiment (rule-based compound score in [-1, 1]).

Rules, after the VADER paper (Hutto & Gilbert, ICWSM 2014), with the lexicon as a table:
  * tokens are maximal runs of Unicode letters, digits and apostrophes;
  * a token scores when its lower case is a lexicon 'word'; v = its valence;
  * each 'booster' among the 2 preceding tokens moves v away from 0 by its scalar
    (x0.95 at distance 2); a zero v does not move;
  * a scoring token in all capitals (2+ letters), in a text that also has lower case,
    moves v away from 0 by 0.733;
  * each 'negator' among the 3 preceding tokens multiplies v by -0.74;
  * if the token 'but' occurs, values before its first occurrence count x0.5, after x1.5;
  * s = sum of v; a non-zero s moves away from 0 by 0.292 per '!' (at most 4);
  * score = s / sqrt(s^2 + 15), half-up to 4 decimals (0 when nothing scores).

Execution: the whole computation is one row-level expression. Tokens are extracted
with a regex, reduced in place to the lexicon tokens (hash-set membership), and the
context rules read the previous lexicon tokens of the same array. No per-token rows,
no shuffle and no sort, so the cost is linear in the text and independent of skew.
The values of a token lie at a place of its own in literal arrays, so a lookup takes the
same time however large the lexicon is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import count_char
from revlens.operators.lookup import WordPlaces

BOOSTER_DISTANCE2_DAMP = 0.95
CAPS_INCREMENT = 0.733
NEGATION_SCALAR = -0.74
BUT_BEFORE, BUT_AFTER = 0.5, 1.5
EXCLAMATION_INCREMENT, EXCLAMATION_MAX = 0.292, 4
NORMALISATION_ALPHA = 15

ZERO_TOLERANCE = 1e-9

TOKEN_PATTERN = r"[\p{L}\p{N}']+"


@dataclass(frozen=True)
class Lexicon:
    words: dict[str, float]
    boosters: dict[str, float]
    negators: frozenset[str]


def load_lexicon(lexicon: DataFrame) -> Lexicon:
    """Read the lexicon table (token, valence, kind)."""
    rows = lexicon.select("token", "valence", "kind").collect()
    words, boosters, negators = {}, {}, set()
    for r in rows:
        tok = (r.token or "").lower()
        if not tok:
            continue
        if r.kind == "word" and r.valence is not None:
            words[tok] = float(r.valence)
        elif r.kind == "booster" and r.valence is not None:
            boosters[tok] = float(r.valence)
        elif r.kind == "negator":
            negators.add(tok)
    return Lexicon(words, boosters, frozenset(negators))


def with_sentiment(df: DataFrame, text_col: str, lex: Lexicon, out: str = "sentiment_score",
                   raw: bool = False) -> DataFrame:
    """Add the compound score of `text_col` as `out`.

    decimal(6,4) rounded half-up, or the unrounded double when `raw` is set.
    The work is staged through helper columns so that each large sub-expression
    (token scan, lexicon lookups) appears once in the plan and runs once per row."""
    tmp = {k: f"__{out}_{k}" for k in ("cands", "lower", "but", "ctx", "total", "sum")}
    text = F.col(text_col)
    vocabulary = sorted(set(lex.words) | set(lex.boosters) | lex.negators | {"but"})
    toks = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)
    places = WordPlaces(df.sparkSession, vocabulary)
    # Lexicon tokens only, with their position in the token list (hash-set membership).
    cands = F.transform(
        F.filter(F.transform(toks, lambda t, i: F.struct(i.alias("i"), t.alias("t"))), lambda c: F.lower(c["t"]).isin(vocabulary)),
        lambda c: F.struct(c["i"].alias("i"), places.of(F.lower(c["t"])).alias("w"),
                           ((c["t"] == F.upper(c["t"])) & (F.length(c["t"]) >= 2)).alias("caps")))
    c_col = F.col(tmp["cands"])
    staged = df.withColumns({
        tmp["cands"]: cands,
        tmp["lower"]: F.coalesce(text.rlike(r"\p{Ll}"), F.lit(False)),
    }).withColumn(tmp["but"], F.array_min(F.transform(F.filter(c_col, lambda c: c["w"] == places.places["but"]),
                                                      lambda c: c["i"])))
    staged = staged.withColumn(tmp["ctx"], _context(c_col, lex, places))
    staged = staged.withColumn(tmp["total"], _total(F.col(tmp["ctx"]), F.col(tmp["lower"]), F.col(tmp["but"])))
    staged = staged.withColumn(tmp["sum"], _with_exclamations(F.col(tmp["total"]), text))
    score = _compound(F.col(tmp["sum"]))
    if not raw:
        score = F.round(score, 4).cast("decimal(6,4)")
    return staged.withColumn(out, score).drop(*tmp.values())


def _context(cands: Column, lex: Lexicon, places: WordPlaces) -> Column:
    """Per lexicon token: position, valence (words only), caps flag, booster shift, negation factor.

    Most lexicon tokens have no other one close before them, so the rules on neighbours are left out there."""
    words, boosters = places.values(lex.words), places.values(lex.boosters, 0.0)
    negations = places.values(dict.fromkeys(lex.negators, NEGATION_SCALAR), 1.0)

    def one(c: Column, k: Column) -> Column:
        prev = [F.get(cands, k - j) for j in (1, 2, 3)]
        boost = F.lit(0.0)
        for p in prev[:2]:
            d = c["i"] - p["i"]
            scalar = F.get(boosters, p["w"])
            boost = boost + (F.when(p.isNull(), 0.0).when(d == 1, scalar)
                             .when(d == 2, scalar * BOOSTER_DISTANCE2_DAMP).otherwise(0.0))
        neg = F.lit(1.0)
        for p in prev:
            neg = neg * F.when(p.isNotNull() & (c["i"] - p["i"] <= 3), F.get(negations, p["w"])).otherwise(1.0)
        near = c["i"] - prev[0]["i"] <= 3  # null for the first one
        return F.struct(c["i"].alias("i"), F.get(words, c["w"]).alias("v0"), c["caps"].alias("caps"),
                        F.when(near, boost).otherwise(0.0).alias("boost"), F.when(near, neg).otherwise(1.0).alias("neg"))

    return F.transform(cands, one)


def _total(ctx: Column, has_lower: Column, first_but: Column) -> Column:
    """Sum of the token values after booster, capitals, negation and 'but' rules."""
    def value(x: Column) -> Column:
        v1 = x["v0"] + F.signum(x["v0"]) * x["boost"]
        v2 = F.when(x["caps"] & has_lower, v1 + F.signum(v1) * CAPS_INCREMENT).otherwise(v1)
        but_factor = (F.when(first_but.isNull(), 1.0)
                      .when(x["i"] < first_but, BUT_BEFORE)
                      .when(x["i"] > first_but, BUT_AFTER).otherwise(1.0))
        return F.coalesce(v2 * x["neg"] * but_factor, F.lit(0.0))

    return F.aggregate(F.transform(ctx, value), F.lit(0.0), lambda acc, v: acc + v)


def _with_exclamations(total: Column, text: Column) -> Column:
    # Contributions that cancel exactly leave a rounding residue; exact arithmetic says 0.
    s = F.when(F.abs(total) < ZERO_TOLERANCE, F.lit(0.0)).otherwise(total)
    excl = F.least(F.coalesce(count_char(text, "!"), F.lit(0)), F.lit(EXCLAMATION_MAX))
    return s + F.signum(s) * EXCLAMATION_INCREMENT * excl


def _compound(s: Column) -> Column:
    return F.when(s == 0, F.lit(0.0)).otherwise(s / F.sqrt(s * s + NORMALISATION_ALPHA))


def sentiment_label(score: Column, positive: str = "Positive", negative: str = "Negative",
                    neutral: str = "Neutral") -> Column:
    """'Positive' at >= 0.05, 'Negative' at <= -0.05, else 'Neutral' (score as rounded)."""
    return (F.when(score >= 0.05, positive).when(score <= -0.05, negative)
            .when(score.isNotNull(), neutral))
