"""Exact rounding and text-to-number coercion.

Published averages and percentages are rounded from exact values: the numerator is kept
as an integer (a count, a sum of whole ratings, or a sum of 4-decimal scores times 10^4)
and the quotient is rounded in integer arithmetic on decimal(38,0). Rounding a double or
a limited-scale decimal average first would round twice and move ties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions.text import strip_ws

D38 = "decimal(38,0)"


def _int(c: Column | int) -> Column:
    return (c if isinstance(c, Column) else F.lit(c)).cast(D38)


def _lit(v: int) -> Column:
    return F.lit(v).cast(D38)


def _idiv(a: Column, b: Column) -> Column:
    """Integral quotient of two non-negative decimal(38,0) columns.

    `div` on decimals divides exactly to the integral value; it returns a bigint, so it
    is only used where the quotient (a rounded value times 10^scale) is small."""
    return F.call_function("div", a, b).cast(D38)


def half_up(num: Column, den: Column, scale: int, out_type: str | None = None) -> Column:
    """num/den rounded half away from zero to `scale` decimals; null when den is 0 or null.

    num and den must be integral (counts or integer sums)."""
    n, d = _int(num), _int(den)
    q = _idiv((F.abs(n) * _lit(2 * 10 ** scale) + d).cast(D38), (d * _lit(2)).cast(D38))
    value = (F.signum(n).cast("int") * q).cast(D38)
    res = F.when(d != 0, value / _lit(10 ** scale))
    return res.cast(out_type or f"decimal(38,{scale})")


def half_even(num: Column, den: Column, scale: int, out_type: str | None = None) -> Column:
    """num/den rounded half to even to `scale` decimals; null when den is 0 or null."""
    n, d = _int(num), _int(den)
    a = (F.abs(n) * _lit(10 ** scale)).cast(D38)
    q = _idiv(a, d)
    r2 = ((a - q * d) * _lit(2)).cast(D38)
    up = (r2 > d) | ((r2 == d) & (F.pmod(q, _lit(2)) == 1))
    qq = F.when(up, q + 1).otherwise(q).cast(D38)
    value = (F.signum(n).cast("int") * qq).cast(D38)
    res = F.when(d != 0, value / _lit(10 ** scale))
    return res.cast(out_type or f"decimal(38,{scale})")


def scaled_int(x: Column, scale: int) -> Column:
    """An exact decimal with at most `scale` decimals as the integer x * 10^scale."""
    return (x.cast("decimal(38,8)") * _lit(10 ** scale)).cast(D38)


def round_half_up(x: Column, scale: int, out_type: str | None = None) -> Column:
    """Half-up rounding of an exact decimal column (decimal arithmetic, not double)."""
    return F.round(x, scale).cast(out_type or f"decimal(38,{scale})")


NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,3})?$"


def to_double(text: Column) -> Column:
    """Trimmed text read as a finite number, else null. Suffixes such as in '4d' are no numbers."""
    v = strip_ws(text)
    d = F.when(v.rlike(NUMBER), v.try_cast("double"))
    return F.when(F.abs(d) < float("inf"), d)


def to_whole_number(text: Column, low: int | None = None, high: int | None = None) -> Column:
    """Trimmed text read as a number, kept only when it is a whole number (within bounds).

    '4', '4.0', ' 4 ' -> 4; '4.5', 'five', '4 stars', '' -> null. All 64-bit numbers are exact;
    larger ones are null."""
    v = strip_ws(text)
    d = F.when(v.rlike(NUMBER), v.try_cast("decimal(38,18)"))
    ok = d == F.floor(d)
    if low is not None:
        ok = ok & (d >= low)
    if high is not None:
        ok = ok & (d <= high)
    return F.when(ok, d.try_cast("long"))
