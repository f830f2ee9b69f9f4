"""Text normalisation expressions (Unicode-aware, all native Spark regex functions)."""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex classes are ASCII-only unless UNICODE_CHARACTER_CLASS is on, so every
# pattern over free text starts with (?U).

# All characters that `\s` stands for in such a pattern.
_WHITE_SPACE = "\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (plain `trim` strips spaces only).

    Only the ends are looked at; a pattern would try every gap between two words of a long text."""
    return F.btrim(c, F.lit(_WHITE_SPACE))


def empty_to_null(c: Column) -> Column:
    """Trimmed text, with empty results as null."""
    s = strip_ws(c)
    return F.when(s != "", s)


def title_case(c: Column) -> Column:
    """Lower-case, then upper-case every letter at the start or after a non-letter.

    'combination/oily' -> 'Combination/Oily' (unlike `initcap`, which only looks at spaces)."""
    runs = F.regexp_extract_all(F.lower(c), F.lit(r"\p{L}+|[^\p{L}]+"), 0)
    return F.array_join(F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.substring(r, 2, 1 << 30))), "")


def clean_text(c: Column) -> Column:
    """Normalised text for mining.

    Drops every 'http' with the non-space characters after it; replaces anything but
    letters, digits, '_', white space, '-', apostrophe and '%' by a space; collapses
    white space to one space; trims; lower-cases."""
    s = F.regexp_replace(c, r"(?U)http\S*", "")
    s = F.regexp_replace(s, r"(?U)[^\p{L}\p{N}_\-'%]+", " ")  # white space and what becomes it, in one go
    return F.lower(F.trim(s))


def quote_regex(term: str) -> str:
    """Escape a literal for Java regex (backslash before every non-alphanumeric character)."""
    return "".join(ch if ch.isalnum() or ch == " " else "\\" + ch for ch in term)


def contains_any(text: Column, terms: list[str]) -> Column:
    """True when `text` contains any of the literal terms (inside words too)."""
    return any_of([F.instr(text, t) > 0 for t in terms])


def any_of(tests: list[Column]) -> Column:
    """True when any test is. Halves are joined, so that thousands of tests make no deep expression."""
    if not tests:
        return F.lit(False)
    half = len(tests) // 2
    return any_of(tests[:half]) | any_of(tests[half:]) if half else tests[0]


def rlike_any(text: Column, patterns: list[str]) -> Column:
    """True when any of the Java regex patterns finds a match in `text`."""
    return any_of([text.rlike(p) for p in patterns])


def count_char(text: Column, ch: str) -> Column:
    """Occurrences of one character."""
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def count_substring(text: Column, term: str) -> Column:
    """Non-overlapping occurrences of a literal term, left to right."""
    if not term:
        return F.lit(0)
    return F.coalesce(
        ((F.length(text) - F.length(F.replace(text, F.lit(term), F.lit("")))) / len(term)).cast("long"),
        F.lit(0).cast("long"))
