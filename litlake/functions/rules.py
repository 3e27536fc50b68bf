"""Scalar rules of the indicator, as native Spark column expressions.

Everything here stays inside whole-stage code generation: no Python runs
per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from litlake import config


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_score(c: Column | str) -> Column:
    """The score with NaN turned into NULL.

    Spark orders NaN above every number and lets it poison ``avg``; a NaN
    score means "no score", so it is nulled before any comparison or mean.
    """
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def mean_score(score: Column | str) -> Column:
    """Aggregate: the mean of scores, the same for every order of the rows.

    A sum of doubles carries noise that can move a mean across the cutoff or
    off a rounding tie.  So the scores' distances from the cutoff are added as
    whole billionths, which is exact for scores of up to nine decimals.  Groups
    with huge values, or whose sum has no room, get the plain mean.
    """
    s, cutoff = _col(score), F.lit(config.CUTOFF)
    near = F.abs(s) < F.lit(1e6)
    distance = F.try_sum(F.when(near, F.rint((s - cutoff) * F.lit(1e9)).cast("bigint")))
    mean = cutoff + distance / F.count(s) / F.lit(1e9)
    below = F.least(mean, F.lit(math.nextafter(config.CUTOFF, 0)))  # a tiny distance can vanish in the sum above
    return F.when(F.bool_and(near) & distance.isNotNull(), F.when(distance < 0, below).otherwise(mean)).otherwise(F.avg(s))


def mean_rate(rate: Column | str) -> Column:
    """Aggregate: the mean of rates of up to six decimals, the same for every order of the rows."""
    r = _col(rate)
    return F.sum(F.rint(r * F.lit(1e6)).cast("bigint")) / F.count(r) / F.lit(1e6)


def classify_three_way(
    value: Column | str,
    cutoff: float = config.CUTOFF,
    met: str = config.MET,
    below: str = config.BELOW,
    no_data: str = config.NO_DATA,
) -> Column:
    """Met at or above the cutoff, below under it, no data when missing or NaN."""
    v = _col(value)
    return (
        F.when(v.isNull() | F.isnan(v), F.lit(no_data))
        .when(v >= F.lit(cutoff), F.lit(met))
        .otherwise(F.lit(below))
    )


def classify_two_way(
    value: Column | str,
    cutoff: float = config.CUTOFF,
    met: str = config.MET_OFFICIAL,
    below: str = config.BELOW_OFFICIAL,
) -> Column:
    """Met at or above the cutoff; anything else, a missing value included, is below."""
    v = _col(value)
    return F.when((v >= F.lit(cutoff)) & ~F.isnan(v), F.lit(met)).otherwise(F.lit(below))


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` decimals the way NumPy and pandas do.

    The value is scaled by 10**digits, rounded to the nearest integer with
    ties to even (``rint``) and scaled back.  Spark's ``round`` rounds ties
    away from zero and ``bround`` rounds the decimal text, so neither gives
    742.995 -> 742.99 and 0.125 -> 0.12 as the indicator requires.
    """
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def exact_mean_half_even(total_scaled: Column | str, count: Column | str, digits: int) -> Column:
    """Mean of values held as exact integers of 10**-digits units, rounded half to even.

    ``total_scaled`` is the exact integer sum of the values times 10**digits
    and ``count`` the number of values.  The quotient is rounded with integer
    arithmetic, so an exact tie goes to the even last digit whatever order
    the sum was taken in.  NULL when the count is 0.
    """
    s = _col(total_scaled).cast("decimal(38,0)")
    n = _col(count).cast("decimal(38,0)")
    q = F.floor(s / n)
    r = s - q * n
    twice = r * F.lit(2)
    rounded = (
        F.when(twice > n, q + F.lit(1))
        .when((twice == n) & (F.pmod(q, F.lit(2)) == F.lit(1)), q + F.lit(1))
        .otherwise(q)
    )
    return F.when(n > 0, rounded.cast("double") / F.lit(float(10**digits)))
