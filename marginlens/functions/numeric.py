"""Column expressions for rounding, safe ratios, exact sums and statistics.

All helpers return ``Column`` expressions so they stay inside whole-stage code
generation; none of them is a Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, places: int) -> Column:
    """Round a value to ``places`` decimals, ties to even, as a double.

    The value is scaled, rounded with ``rint`` (IEEE half-even) and scaled
    back, which matches NumPy and DuckDB's ``round_even``. Spark's ``round``
    and ``bround`` work on the decimal text of the double and disagree on
    values such as 1.015. Adding 0.0 turns a negative zero into zero.
    """
    scale = float(10**places)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, NULL when the denominator is zero or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def exact_sum(c: Column | str) -> Column:
    """Sum of a decimal column, exact regardless of partitioning, as a double."""
    return F.sum(_col(c)).cast("double")


def exact_mean(c: Column | str) -> Column:
    """Unweighted mean of a decimal column: exact sum over count, as a double."""
    return ratio(F.sum(_col(c)), F.count(_col(c)))


def count_true(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as a bigint."""
    return F.count_if(cond).cast("long")


def cents(c: Column | str) -> Column:
    """A decimal(18,2) money value as an integer number of cents."""
    return (_col(c) * F.lit(100)).cast("long")


def cents_variance_parts(c: Column | str) -> tuple[Column, Column, Column]:
    """Aggregates for an exact sample variance in cents.

    Returns ``(n, sum_x, sum_x2)`` over integer cents. The sample variance in
    cents squared is ``(n * sum_x2 - sum_x ** 2) / (n * (n - 1))``; comparing
    numerator and denominator as integers decides thresholds such as a
    standard deviation of exactly one cent without floating-point error.
    """
    x = cents(c).cast("decimal(38,0)")
    return F.count(x), F.sum(x), F.sum(x * x)


def std_from_cent_parts(n: Column, sx: Column, sxx: Column) -> Column:
    """Sample standard deviation in money units from :func:`cents_variance_parts`."""
    num = (n * sxx - sx * sx).cast("double")
    den = (n * (n - F.lit(1))).cast("double")
    return F.sqrt(F.try_divide(num, den)) / F.lit(100.0)


def std_below(n: Column, sx: Column, sxx: Column, limit_cents: int) -> Column:
    """True when the exact sample std in cents is strictly below ``limit_cents``."""
    limit2 = limit_cents * limit_cents
    return (n * sxx - sx * sx) < (n * (n - F.lit(1)) * F.lit(limit2))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation aggregate; NULL when either series is constant."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def correlation_p_value(r: Column, n: Column) -> Column:
    """Two-sided p-value of a Pearson correlation ``r`` over ``n`` pairs.

    The t-test with ``v = n - 2`` degrees of freedom, in closed form
    (Abramowitz and Stegun 26.7.3 and 26.7.4): with ``a = |r|`` and
    ``t(0) = 1, t(k) = t(k-1) (1 - a^2) (2k - 1 + o) / (2k + o)``, ``o = v mod 2``
    and ``S`` the sum of ``t(k)`` for ``0 <= k < floor(v / 2)``:
    ``p = 1 - a S`` for even ``v`` and
    ``p = 1 - (2 / pi)(asin(a) + a sqrt(1 - a^2) S)`` for odd ``v``.
    NULL when ``r`` is NULL or ``v < 1``.
    """
    a = F.least(F.abs(r), F.lit(1.0))
    v = n - F.lit(2)
    o = F.pmod(v, F.lit(2))
    m = F.floor(v / F.lit(2)).cast("int")
    one_minus = F.lit(1.0) - a * a
    ks = F.filter(F.sequence(F.lit(0), F.greatest(m, F.lit(0))), lambda k: (k >= 1) & (k < m))
    acc = F.aggregate(
        ks,
        F.struct(F.lit(1.0).alias("t"), F.lit(1.0).alias("s")),
        lambda acc, k: F.struct(
            (acc["t"] * one_minus * (F.lit(2) * k - F.lit(1) + o) / (F.lit(2) * k + o)).alias("t"),
            (acc["s"] + acc["t"] * one_minus * (F.lit(2) * k - F.lit(1) + o) / (F.lit(2) * k + o)).alias("s"),
        ),
    )
    s = F.when(m <= 0, F.lit(0.0)).otherwise(acc["s"])
    even = F.lit(1.0) - a * s
    odd = F.lit(1.0) - F.lit(2.0 / math.pi) * (F.asin(a) + a * F.sqrt(one_minus) * s)
    p = F.when(o == 0, even).otherwise(odd)
    return F.when(r.isNull() | (v < 1), F.lit(None).cast("double")).otherwise(
        F.greatest(F.least(p, F.lit(1.0)), F.lit(0.0))
    )
