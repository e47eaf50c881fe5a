"""Daily series operators: densify, gap fills, trailing runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsight.functions.dates import day_number


def densify_days(df: DataFrame, keys: list[str], date_col: str = "sales_dt", fill_flag: str | None = "is_filled") -> DataFrame:
    """One row per key and day between the key's first and last date (inclusive).

    Days without a row get nulls in the value columns and ``fill_flag`` = 1.
    Each row is followed by the missing days up to the key's next row, so the grid takes
    no join and its size is the calendar span of each series, never a product of keys and dates.
    """
    following = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    upto = F.greatest(F.date_sub(following, 1), date_col)  # the row's own day if it is the last or comes again
    days = df.where(F.col(date_col).isNotNull()).withColumn("_upto", upto).withColumn("_day", F.explode(F.sequence(date_col, "_upto")))
    known = F.col("_day") == F.col(date_col)
    values = [F.when(known, F.col(c)).alias(c) for c in df.columns if c not in (*keys, date_col)]
    flag = [F.when(known, 0).otherwise(1).alias(fill_flag)] if fill_flag else []
    return days.select(*keys, F.col("_day").alias(date_col), *values, *flag)


def series_window(keys: list[str], date_col: str = "sales_dt") -> Window:
    """Window over one series in date order (shared so windows reuse one shuffle)."""
    return Window.partitionBy(*keys).orderBy(day_number(date_col))


def days_range(keys: list[str], lo: int, hi: int, date_col: str = "sales_dt") -> Window:
    """Frame of calendar days [d+lo, d+hi] within the series."""
    return series_window(keys, date_col).rangeBetween(lo, hi)


def over_days(aggregate: str, keys: list[str], lo: int, hi: int, date_col: str = "sales_dt") -> Column:
    """``aggregate``, written in SQL, over the calendar days [d+lo, d+hi] of the series, for lo <= hi <= 0.

    Only SQL lets a range of days be ordered by the date itself. Windows of a series then share one
    sort; ordered by a number made from the date, each would sort all rows again.
    """
    upto = f"{-hi} preceding" if hi else "current row"
    return F.expr(f"{aggregate} over (partition by {', '.join(keys)} order by {date_col} range between {-lo} preceding and {upto})")


def last_known(c: Column, keys: list[str], rows_back: int | None = None, date_col: str = "sales_dt",
               include_current: bool = True) -> Column:
    """Latest non-null value at or before the row (optionally within ``rows_back`` rows)."""
    w = Window.partitionBy(*keys).orderBy(date_col)
    start = Window.unboundedPreceding if rows_back is None else -rows_back
    end = Window.currentRow if include_current else -1
    return F.last(c, ignorenulls=True).over(w.rowsBetween(start, end))


def next_known(c: Column, keys: list[str], date_col: str = "sales_dt", include_current: bool = True) -> Column:
    """Earliest non-null value at or after the row; runs back from the last date, so that each row is looked at once."""
    w = Window.partitionBy(*keys).orderBy(F.desc(date_col))
    return F.last(c, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow if include_current else -1))
