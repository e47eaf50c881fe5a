"""Forecast error measures per store-item: sizes, medians, percentages, and skill against repeating the last sale.

Every function takes current sales rows with their baseline; only rows with both
an actual and a forecast count. Measures are null where their divisor is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsight.plans.baseline import with_baseline
from shelfsight.plans.common import SERIES, SERIES_DAY, Tables, current_pos

TINY = 1e-10  # keeps ratios finite on days without sales


def _pairs(with_base: DataFrame) -> DataFrame:
    known = with_base.where("pos_item_qty is not null and baseline_qty is not null")
    return known.select(*SERIES_DAY, F.col("pos_item_qty").alias("a"), F.col("baseline_qty").cast("double").alias("f")).withColumn("e", F.expr("a - f"))


def _geometric_mean(size: Column) -> Column:
    """0 if any value is 0."""
    return F.when(F.min(size) == 0, 0.0).otherwise(F.exp(F.avg(F.log(size))))


def _spread_around(c: str, centre: Column) -> Column:
    """Root of the summed squares of ``c`` less ``centre`` over n - 1."""
    n = F.count(c)
    return F.when(n > 1, F.sqrt(F.var_samp(c) + n / F.nullif(n - 1, F.lit(0)) * F.pow(F.avg(c) - centre, 2)))


def error_family_frame(with_base: DataFrame) -> DataFrame:
    df = _pairs(with_base).withColumn("p", F.expr(f"e / (a + {TINY}D)")).withColumn("mean_a", F.avg("a").over(Window.partitionBy(*SERIES)))
    size, share = F.abs("e"), F.abs("p")
    squares = F.avg(F.pow("e", F.lit(2)))
    varies = F.max("a") > F.min("a")
    return df.groupBy(*SERIES).agg(
        F.count("e").alias("n"), squares.alias("mse"), F.when(varies, F.try_divide(F.sqrt(squares), F.max("a") - F.min("a"))).alias("nrmse"),
        F.median(size).alias("mdae"), _geometric_mean(size).alias("gmae"), F.avg("p").alias("mpe"), F.median(share).alias("mdape"),
        F.sqrt(F.avg(F.pow("p", F.lit(2)))).alias("rmspe"), F.avg(F.atan(share)).alias("maape"),
        F.median(2 * size / (F.abs("a") + F.abs("f") + TINY)).alias("smdape"),
        F.when(varies, F.sqrt(F.try_divide(squares, F.var_pop("a")))).alias("rrse"),
        (F.sum(size) / (F.sum(F.abs(F.col("a") - F.col("mean_a"))) + TINY)).alias("rae"),
        _spread_around("e", F.avg(size)).alias("std_ae"), _spread_around("p", F.avg(share)).alias("std_ape"))


def skill_frame(with_base: DataFrame) -> DataFrame:
    """Series with at least two pairs; changes are taken from one pair to the next, however many days lie between."""
    days = Window.partitionBy(*SERIES).orderBy("sales_dt")
    df = _pairs(with_base).withColumns({"d": F.col("a") - F.lag("a").over(days), "df": F.col("f") - F.lag("f").over(days)})
    df = df.withColumns({"r": F.expr(f"e / (d + {TINY}D)"), "u": F.expr(f"abs(e) / (abs(e) + abs(d) + {TINY}D)")})
    step = F.avg(F.abs("d"))
    sums = df.groupBy(*SERIES).agg(
        F.count("e").alias("n"), F.try_divide(F.avg(F.abs("e")), step).alias("mase"), F.try_divide(F.sqrt(F.avg(F.pow("e", F.lit(2)))), step).alias("rmsse"),
        F.avg("r").alias("mre"), F.avg(F.abs("r")).alias("mrae"), F.median(F.abs("r")).alias("mdrae"), _geometric_mean(F.abs("r")).alias("gmrae"),
        F.avg("u").alias("mbrae"), F.avg((F.signum("d") == F.signum("df")).cast("int")).alias("mda")).where("n >= 2")
    scaled = F.when(F.col("mbrae") <= 0.999999, F.try_divide("mbrae", 1 - F.col("mbrae")))
    return sums.select(*SERIES, "n", "mase", "rmsse", "mre", "mrae", "mdrae", "gmrae", "mbrae", scaled.alias("umbrae"), "mda")


def forecast_error_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, geometric, percentage and normalised errors of the baseline."""
    t = Tables(spark, data_dir)
    return error_family_frame(with_baseline(current_pos(t.pos_daily, t.store_master, weekdays=True)))


def forecast_skill_vs_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is the baseline better than repeating the last sale?"""
    t = Tables(spark, data_dir)
    return skill_frame(with_baseline(current_pos(t.pos_daily, t.store_master, weekdays=True)))
