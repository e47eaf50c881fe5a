"""Comparison of two tables as sets of rows in which repeats count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.operators.spread import spread


def unlike_columns(original: DataFrame, copy: DataFrame) -> list[str]:
    """Names that only one side has, or that have another type there."""
    a, b = dict(original.dtypes), dict(copy.dtypes)
    return sorted(c for c in a.keys() | b.keys() if a.get(c) != b.get(c))


def row_counts(original: DataFrame, copy: DataFrame, digits: int = 4) -> DataFrame:
    """Every distinct row with n_original and n_copy, how often each side has it.

    Floating numbers are equal when they are after rounding to ``digits``; null equals null and NaN equals NaN.
    Both sides are counted in one shuffle, without a join. Few rows repeat, so they are not counted before it:
    each reading task would hold all its rows in memory for next to nothing.
    """
    if unlike := unlike_columns(original, copy):
        raise ValueError(f"the tables differ in columns: {', '.join(unlike)}")
    rounded = [F.round(c, digits).alias(c) if kind in ("double", "float") else F.col(c) for c, kind in original.dtypes]
    sides = [df.select(*rounded, F.lit(a).alias("_a"), F.lit(b).alias("_b")) for df, a, b in ((original, 1, 0), (copy, 0, 1))]
    both = spread(sides[0].unionByName(sides[1]).withColumn("_hash", F.xxhash64(*original.columns)), "_hash")
    return both.groupBy("_hash", *original.columns).agg(F.sum("_a").alias("n_original"), F.sum("_b").alias("n_copy")).drop("_hash")
