"""Scalar column helpers. All are Catalyst expressions, so they stay inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(16,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def apply_discount(price: Column | str, rate: Column | str) -> Column:
    """``price * (1 - rate)`` computed exactly in decimals, rounded to cents per row.

    The cast to decimal(16,2) rounds halves away from zero (10.10 at 0.05 gives 9.60).
    NULL when either input is NULL.
    """
    p = _col(price).cast(MONEY)
    r = _col(rate).cast("decimal(5,4)")
    return (p * (F.lit(1).cast("decimal(1,0)") - r)).cast(MONEY)


def cents_to_dollars(cents: Column | str) -> Column:
    """Whole cents to currency units with two decimals, exact (-250 gives -2.50)."""
    return (_col(cents).cast("decimal(19,0)") / F.lit(100).cast("decimal(3,0)")).cast(MONEY)


def classify_rating(stars: Column | str) -> Column:
    """'high' from 4 stars, 'medium' from 3, otherwise 'low' (NULL ratings included)."""
    s = _col(stars)
    return F.when(s >= 4, "high").when(s >= 3, "medium").otherwise("low")


def full_name(first: Column | str, last: Column | str) -> Column:
    """Display name, last name first, joined by one space; NULL if either part is NULL."""
    return F.concat(_col(last), F.lit(" "), _col(first))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """True division as a double; NULL when either side is NULL or the divisor is 0."""
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return F.when(d != 0, n / d)


def rounded_mean_rating(stars: Column | str) -> Column:
    """Mean of non-NULL ratings rounded to 2 decimals, halves away from zero.

    Ratings are widened before averaging so the mean keeps enough places for
    the final rounding to be exact.
    """
    return F.round(F.avg(_col(stars).cast("decimal(20,10)")), 2).cast("decimal(3,2)")
