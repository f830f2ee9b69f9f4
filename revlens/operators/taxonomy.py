"""Keyword taxonomies compiled into Column expressions.

A taxonomy is a small configuration table (family, category, priority, pattern, kind).
Its rows for one family are read once on the driver and compiled into native
expressions (substring tests, regex tests, ordered CASE chains), so the matching runs
inside whole-stage code over the data. The table is configuration and grows with what people
write down, not with the data.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import contains_any, rlike_any


@dataclass(frozen=True)
class Term:
    term_id: int
    category: str
    priority: int
    pattern: str
    kind: str


@dataclass(frozen=True)
class Family:
    name: str
    terms: tuple[Term, ...]

    def categories(self) -> list[str]:
        """Categories in taxonomy order: by priority, then by first term id."""
        seen: dict[str, tuple[int, int]] = {}
        for t in self.terms:
            key = (t.priority, t.term_id)
            if t.category not in seen or key < seen[t.category]:
                seen[t.category] = key
        return sorted(seen, key=lambda c: seen[c])

    def of(self, category: str) -> list[Term]:
        return [t for t in self.terms if t.category == category]

    def patterns(self, kind: str | None = None) -> list[str]:
        return [t.pattern for t in self.terms if kind is None or t.kind == kind]


def load_family(taxonomy: DataFrame, family: str) -> Family:
    """Read one family of the taxonomy table, ordered by (priority, term_id)."""
    rows = (taxonomy.filter(F.col("family") == family)
            .select("term_id", "category", "priority", "pattern", "kind")
            .collect())
    terms = sorted((Term(int(r.term_id), r.category, int(r.priority), r.pattern, r.kind) for r in rows),
                   key=lambda t: (t.priority, t.term_id))
    return Family(family, tuple(terms))


def term_hit(text: Column, terms: list[Term], lowered: Column | None = None) -> Column:
    """True when any term matches.

    substring/phrase terms: literal test on the lower-cased text (inside words too);
    regex terms: Java regex on the text as given; exact terms: equality."""
    low = lowered if lowered is not None else F.lower(text)
    subs = [t.pattern.lower() for t in terms if t.kind in ("substring", "phrase")]
    regs = [t.pattern for t in terms if t.kind == "regex"]
    exact = [t.pattern for t in terms if t.kind == "exact"]
    parts = []
    if subs:
        parts.append(contains_any(low, subs))
    if regs:
        parts.append(rlike_any(text, regs))
    if exact:
        parts.append(text.isin(exact))
    if not parts:
        return F.lit(False)
    return F.coalesce(reduce(lambda a, b: a | b, parts), F.lit(False))


def first_category(text: Column, fam: Family, default: str | None = "other") -> Column:
    """The first category (taxonomy order) with any hit, else `default`."""
    low = F.lower(text)
    expr = None
    for cat in fam.categories():
        cond = term_hit(text, fam.of(cat), low)
        expr = F.when(cond, F.lit(cat)) if expr is None else expr.when(cond, F.lit(cat))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def category_flags(text: Column, fam: Family) -> dict[str, Column]:
    """One 0/1 flag per category, independent of each other."""
    low = F.lower(text)
    return {cat: term_hit(text, fam.of(cat), low).cast("int") for cat in fam.categories()}


def category_hits(text: Column, fam: Family) -> Column:
    """Distinct categories with a hit, in taxonomy order; empty array for null text."""
    low = F.lower(text)
    hits = [F.when(term_hit(text, fam.of(cat), low), F.lit(cat)) for cat in fam.categories()]
    if not hits:
        return F.array().cast("array<string>")
    return F.when(text.isNull(), F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.array_compact(F.array(*hits))))
