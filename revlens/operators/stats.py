"""Statistical tests over aggregated counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CHI2_CRITICAL_1DF_5PCT = 3.841458820694124


def yates_chi_square(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Pearson chi-square of the 2x2 table [[a, b], [c, d]] with Yates' continuity correction.

    Every cell has the same |observed - expected| = |ad - bc| / n; each is reduced by 0.5
    (not below 0). Null when a row or column total is 0 (an expected count would be 0)."""
    a, b, c, d = (x.cast("double") for x in (a, b, c, d))
    n = a + b + c + d
    margins = (a + b) * (c + d) * (a + c) * (b + d)
    dev = F.greatest(F.abs(a * d - b * c) / n - 0.5, F.lit(0.0))
    return F.when(margins > 0, n * n * n * dev * dev / margins)


# Spark ships Apache Commons Math; its complementary error function runs inside the JVM task,
# so the p-value needs no Python worker.
ERFC_CLASS, ERFC_METHOD = "org.apache.commons.math3.special.Erf", "erfc"


def chi2_upper_tail_1df(chi2: Column) -> Column:
    """P(X > chi2) for X ~ chi-square with 1 degree of freedom: erfc(sqrt(chi2 / 2))."""
    z = F.sqrt(chi2.cast("double") / 2.0)
    return F.when(z.isNotNull() & ~F.isnan(z),
                  F.call_function("java_method", F.lit(ERFC_CLASS), F.lit(ERFC_METHOD), z).cast("double"))
