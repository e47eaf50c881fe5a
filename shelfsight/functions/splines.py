"""B-spline basis as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def spline_interval(x: Column, low: float, high: float, intervals: int) -> Column:
    """Number, from 0, of the equal interval of [low, high] that holds x; high belongs to the last one."""
    return F.least(F.floor((x - low) / (high - low) * intervals), F.lit(intervals - 1)).cast("int")


def bspline_basis(x: Column, low: float, high: float, intervals: int, degree: int = 3) -> Column:
    """Array of the ``intervals`` + ``degree`` basis splines at x, for equal intervals from low to high.

    Their weighted sums are all splines of that degree; together they add up to 1. Splines of degree p
    are blends of two neighbours of degree p - 1, from steps that are 1 within one interval.
    """
    u = (x - low) / (high - low) * intervals  # x in units of intervals
    basis = F.transform(F.sequence(F.lit(-degree), F.lit(intervals + degree - 1)), lambda i: F.when(i == spline_interval(x, low, high, intervals), 1.0).otherwise(0.0))
    for p in range(1, degree + 1):
        basis = _blend(basis, u + degree, p, intervals + 2 * degree - p)
    return basis


def _blend(basis: Column, u: Column, p: int, count: int) -> Column:
    """Splines of degree ``p``: one less than of degree p - 1, each rising over the first and falling over the second of two."""
    rising = F.transform(basis, lambda b, i: b * (u - i) / p)
    falling = F.transform(basis, lambda b, i: b * (i + p - u) / p)
    return F.zip_with(F.slice(rising, 1, count), F.slice(falling, 2, count), lambda a, b: a + b)
