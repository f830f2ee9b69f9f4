"""Brute-force Python statements of the text and rounding rules, used as test oracles."""

from __future__ import annotations

import math
import re
from fractions import Fraction

TOKEN = re.compile(r"(?:[^\W_]|')+")


def vader_like(text: str | None, words: dict, boosters: dict, negators: set) -> float:
    """The compound score rules stated plainly, one token at a time."""
    if not text:
        return 0.0
    toks = TOKEN.findall(text)
    low = [t.lower() for t in toks]
    has_lower = any(ch.islower() for ch in text)
    but = low.index("but") if "but" in low else -1

    def sgn(x):
        return (x > 0) - (x < 0)

    vals = []
    for i, w in enumerate(low):
        if w not in words:
            continue
        v = words[w]
        v0 = v
        for dist in (1, 2):
            j = i - dist
            if j >= 0 and low[j] in boosters:
                v = v + sgn(v0) * boosters[low[j]] * (0.95 if dist == 2 else 1)
        if has_lower and toks[i].isupper() and len(toks[i]) >= 2:
            v = v + sgn(v) * 0.733
        for dist in (1, 2, 3):
            if i - dist >= 0 and low[i - dist] in negators:
                v = v * -0.74
        if but >= 0:
            v = v * (0.5 if i < but else 1.5 if i > but else 1.0)
        vals.append(v)
    s = 0.0
    for v in vals:
        s += v
    if abs(s) < 1e-9:
        return 0.0
    s = s + sgn(s) * 0.292 * min(text.count("!"), 4)
    return s / math.sqrt(s * s + 15)


def greedy_mentions(sentence: str, phrases: list[str]) -> list[tuple[int, str]]:
    """Left-to-right scan taking the longest phrase at each token; non-overlapping."""
    toks = sentence.split(" ")
    pats = sorted({tuple(p.split()) for p in phrases}, key=len, reverse=True)
    out, i = [], 0
    while i < len(toks):
        hit = next((p for p in pats if tuple(toks[i:i + len(p)]) == p), None)
        if hit:
            out.append((i, " ".join(hit)))
            i += len(hit)
        else:
            i += 1
    return out


def round_half_up(fr: Fraction, k: int) -> Fraction:
    q = fr * 10 ** k
    sign = -1 if q < 0 else 1
    n = abs(q)
    whole = n.numerator // n.denominator
    if n - whole >= Fraction(1, 2):
        whole += 1
    return Fraction(sign * whole, 10 ** k)


def round_half_even(fr: Fraction, k: int) -> Fraction:
    q = fr * 10 ** k
    sign = -1 if q < 0 else 1
    n = abs(q)
    whole = n.numerator // n.denominator
    rest = n - whole
    if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and whole % 2 == 1):
        whole += 1
    return Fraction(sign * whole, 10 ** k)
