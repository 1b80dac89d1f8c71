"""Column expressions with the exact semantics the marts need.

All are built from Spark SQL built-ins, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int) -> Column:
    """Scale, round to the nearest integer with ties to even, unscale.

    This is how array libraries round floats: 1.015 becomes 1.01 because
    1.015 * 100 is 101.49999... in binary, while ``round``/``bround`` on a
    double would give 1.02.
    """
    scale = float(10**digits)
    return F.rint(col_(c).cast("double") * F.lit(scale)) / F.lit(scale)


def nan_to_null(c: str | Column) -> Column:
    """Turn NaN into NULL so it is skipped like a missing value."""
    x = col_(c)
    return F.when(~F.isnan(x), x)


def to_number(c: str | Column) -> Column:
    """Coerce a measure to double: unparsable text and NaN become NULL."""
    return nan_to_null(col_(c).try_cast("double"))


def is_active(oil: str | Column = "oil_ton") -> Column:
    """A production day is active when oil output is positive; NULL is not.

    Never NULL, so it is safe to negate or combine.
    """
    return F.coalesce(col_(oil) > 0, F.lit(False))


def active_rows(oil: str | Column = "oil_ton") -> Column:
    """Row filter for active days: a plain comparison, which drops NULLs the
    same way and can be pushed down into the Parquet scan."""
    return col_(oil) > 0


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi]; NULL stays NULL."""
    x = col_(c)
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def clipped_downtime_ratio(hours: str | Column = "downtime_hours") -> Column:
    """coalesce(downtime_hours, 0) / 24 clipped to [0, 1], as a double."""
    h = F.coalesce(col_(hours).cast("double"), F.lit(0.0))
    return F.least(F.greatest(h / F.lit(24.0), F.lit(0.0)), F.lit(1.0))


def decimal_ratio(num: str | Column, den: str | Column, digits: int) -> Column:
    """num / den in exact decimal arithmetic, rounded half away from zero.

    NULL when the divisor is 0 or either side is NULL. The decimal quotient
    carries at least 6 more digits than the result, which is enough for the
    final rounding to be exact for two-decimal inputs.
    """
    n, d = col_(num), col_(den)
    return F.when(d != 0, F.round(n / d, digits)).cast("double")


def cost_per_km(cost: str | Column = "cost_usd", km: str | Column = "distance_km") -> Column:
    """Delivery cost per kilometre, rounded to cents; NULL at zero distance."""
    return decimal_ratio(cost, km, 2)


def mean_of(c: str | Column) -> Column:
    """Mean of non-NULL values as a double; NULL when there are none.

    Decimal inputs are summed exactly and divided once, so the result does not
    depend on row order or partitioning.
    """
    x = col_(c)
    return F.try_divide(F.sum(x).cast("double"), F.count(x).cast("double"))


def varies(x: Column) -> Column:
    """Aggregate: whether a column has two different values.

    A computed deviation does not tell: merged over partitions, that of a
    constant column can end up slightly above zero.
    """
    return F.coalesce(F.min(x) < F.max(x), F.lit(False))


def guarded_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over pairwise-complete rows.

    NULL when fewer than two pairs remain or either side has zero variance,
    instead of the division error ANSI mode would raise.
    """
    xd, yd = col_(x).cast("double"), col_(y).cast("double")
    sxx = F.regr_sxx(yd, xd)
    syy = F.regr_syy(yd, xd)
    sxy = F.regr_sxy(yd, xd)
    return F.when(
        varies(F.when(yd.isNotNull(), xd)) & varies(F.when(xd.isNotNull(), yd)) & (sxx > 0) & (syy > 0),
        sxy / F.sqrt(sxx * syy),
    )


def equal_width_bin(x: str | Column, lo: str | Column, hi: str | Column, n: int) -> Column:
    """Right-closed equal-width bin of x between lo and hi, 0..n-1.

    bin = number of inner edges lo + i*w (i = 1..n-1) strictly below x, so
    the lowest bin includes lo. When lo == hi every value lands in the middle
    bin n // 2. NULL x gives NULL.
    """
    xv, lov, hiv = col_(x).cast("double"), col_(lo).cast("double"), col_(hi).cast("double")
    width = (hiv - lov) / F.lit(float(n))
    above = [F.when(xv > lov + F.lit(float(i)) * width, 1).otherwise(0) for i in range(1, n)]
    total = above[0]
    for term in above[1:]:
        total = total + term
    return (
        F.when(xv.isNull(), F.lit(None).cast("int"))
        .when(lov == hiv, F.lit(n // 2))
        .otherwise(total)
        .cast("int")
    )


def day_number(ts: str | Column) -> Column:
    """Days since 1970-01-01 of a wall-clock timestamp, zone independent."""
    return F.datediff(F.to_date(col_(ts)), F.lit("1970-01-01").cast("date"))
