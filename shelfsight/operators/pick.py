"""One row per key by an explicit ordering, as a hash aggregate.

Every column is an aggregate of its own (``min_by(column, order)``), so columns
that a job does not use drop out of the plan down to the scan. Spark combines
rows of a key before the shuffle unless the input is already partitioned by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_one(df: DataFrame, keys: list[str], order: list[Column], counts: dict[str, Column] | None = None) -> DataFrame:
    """Keep, per ``keys``, the row whose ``order`` tuple is smallest.

    ``order`` must end in a tie-break that makes the choice unique (or only
    tie exact copies). ``counts`` adds aggregate columns over the whole group.
    """
    counts = counts or {}
    others = [c for c in df.columns if c not in keys and c not in counts]
    first = F.struct(*order)
    aggs = [F.min_by(c, first).alias(c) for c in others] + [expr.alias(name) for name, expr in counts.items()]
    return df.groupBy(*keys).agg(*aggs)


def desc_nulls_last(c: Column) -> list[Column]:
    """Order parts for 'largest first, nulls last' inside an ascending tuple."""
    return [c.isNull(), -c]
