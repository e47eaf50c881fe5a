"""Demand over the year and one week ahead: spline curves per category and one tuned model for all store-items."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsight.functions.dates import week_start_sunday
from shelfsight.functions.keys import canonical_item_id
from shelfsight.functions.splines import bspline_basis, spline_interval
from shelfsight.plans.common import SERIES, Tables, current_pos
from shelfsight.plans.forecast import dot, solve_grouped
from shelfsight.session import cut_lineage, run_path, table_path

log = logging.getLogger(__name__)
YEAR = (1, 366)
INTERVALS = 17


def season_frame(daily: DataFrame, intervals: int = INTERVALS) -> DataFrame:
    """Smooth yearly demand per category from its units per date (category, sales_dt, units).

    The curve is the least-squares cubic spline over the day of year. It is null where an interval has points on
    fewer than four different days, as they can't fix a cubic. season_index is the curve over the mean of all points.
    """
    points = cut_lineage(daily.select("category", F.dayofyear("sales_dt").alias("day_of_year"), F.col("units").alias("y")))
    day = F.col("day_of_year").cast("double")
    basis = bspline_basis(day, *YEAR, intervals)
    fits = solve_grouped(points.select("category", basis.alias("x"), "y"), ["category"], intervals + 3, ridge=0.0).select("category", "beta")
    days = points.groupBy("category", "day_of_year").agg(F.count(F.lit(1)).alias("n_points"))
    held = days.groupBy("category", spline_interval(day, *YEAR, intervals).alias("part")).agg(F.count(F.lit(1)).alias("days"))
    fixed = held.where("days >= 4").groupBy("category").agg((F.count(F.lit(1)) == intervals).alias("fixed"))
    grid = points.groupBy("category").agg(F.avg("y").alias("mean")).join(fixed, "category", "left").join(fits, "category").withColumn("day_of_year", F.explode(F.sequence(*map(F.lit, YEAR))))
    units = F.when(F.col("fixed"), dot(basis, "beta"))
    return grid.join(days, ["category", "day_of_year"], "left").select("category", "day_of_year", F.coalesce("n_points", F.lit(0)).alias("n_points"), units.alias("season_units"),
                                                                       F.when(F.col("mean") != 0, units / F.col("mean")).alias("season_index"))


def category_season_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly demand curve per item category, to plan stock for the time of year."""
    t = Tables(spark, data_dir)
    items = t.item_master.select(canonical_item_id("retailer_item_id").alias("retailer_item_id"), "category").where("category is not null").dropDuplicates(["retailer_item_id"])
    sold = current_pos(t.pos_daily, t.store_master).join(items, "retailer_item_id")
    return season_frame(sold.groupBy("category", "sales_dt").agg(F.coalesce(F.sum("pos_item_qty"), F.lit(0.0)).alias("units")))


NUMBERS = ["last_week", "last_4_weeks", "last_13_weeks", "week_a_year_ago", "weeks_since_first", "week_of_year", "base_price", "case_pack", "sq_ft", "is_approved"]
NAMES = ["category", "retailer", "country_code"]


def demand_rows(current: DataFrame, items: DataFrame, stores: DataFrame, test_days: int = 56) -> DataFrame:
    """Units per store, item and week (from Sunday) with what was known before that week; the first week of each series is left out.

    Weeks without sales count as 0. Missing numbers become -1, missing names 'unknown'.
    """
    weekly = current.groupBy(*SERIES, week_start_sunday("sales_dt").alias("week_start")).agg(F.coalesce(F.sum("pos_item_qty"), F.lit(0.0)).alias("units"))
    series = Window.partitionBy(*SERIES).orderBy(F.unix_date("week_start"))
    past = lambda first, last: F.coalesce(F.sum("units").over(series.rangeBetween(-7 * first, -7 * last)), F.lit(0.0)) / (first - last + 1)
    known = {"last_week": past(1, 1), "last_4_weeks": past(4, 1), "last_13_weeks": past(13, 1), "week_a_year_ago": past(53, 51), "week_of_year": F.weekofyear("week_start"),
             "weeks_since_first": F.datediff("week_start", F.min("week_start").over(Window.partitionBy(*SERIES))) / 7}
    rows = weekly.withColumns(known).where("weeks_since_first > 0")
    item = items.select(canonical_item_id("retailer_item_id").alias("retailer_item_id"), "category", "base_price", "case_pack", F.col("approved").cast("int").alias("is_approved")).dropDuplicates(["retailer_item_id"])
    store = stores.select("organization_unit_num", "retailer", "country_code", "sq_ft").dropDuplicates(["organization_unit_num"])
    latest = weekly.agg(F.max("week_start")).first()[0]
    rows = rows.join(item, "retailer_item_id", "left").join(store, "organization_unit_num", "left")
    rows = rows.withColumns({c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(-1.0)) for c in NUMBERS} | {c: F.coalesce(c, F.lit("unknown")) for c in NAMES})
    return rows.withColumn("part", F.when(F.datediff(F.lit(latest), "week_start") < test_days, "test").otherwise("train"))


def fit_demand(train: DataFrame, seed: int = 7) -> tuple[Pipeline, list[tuple[int, float]]]:
    """A random forest for all series, and the error (RMSE) of every tried depth on held-out training rows.

    The forest learns log units, as a few large stores would otherwise outweigh all others.
    """
    forest = RandomForestRegressor(labelCol="log_units", numTrees=20, seed=seed, maxBins=64)
    stages = [StringIndexer(inputCols=NAMES, outputCols=[f"{c}_no" for c in NAMES], handleInvalid="keep"), VectorAssembler(inputCols=NUMBERS + [f"{c}_no" for c in NAMES], outputCol="features"), forest]
    depths = [4, 8]
    search = TrainValidationSplit(estimator=Pipeline(stages=stages), estimatorParamMaps=ParamGridBuilder().addGrid(forest.maxDepth, depths).build(),
                                  evaluator=RegressionEvaluator(labelCol="log_units"), trainRatio=0.8, seed=seed)
    found = search.fit(train.withColumn("log_units", F.log1p(F.greatest("units", F.lit(0.0)))))
    return found.bestModel, list(zip(depths, found.validationMetrics, strict=True))


def weekly_demand_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast each store-item's units one week ahead with one tuned model; the model and the tried settings are stored.

    Only the last eight weeks are scored unseen; their error is logged and kept with the settings.
    """
    t = Tables(spark, data_dir)
    rows = cut_lineage(demand_rows(current_pos(t.pos_daily, t.store_master), t.item_master, t.store_master))
    columns = [*SERIES, "week_start", "part", "units"]
    train = rows.where("part = 'train'")
    if train.isEmpty():
        return rows.select(*columns, F.col("last_4_weeks").alias("predicted"))
    model, tried = fit_demand(train)
    # what the logarithm takes off the mean is put back by one factor, from training rows
    raw = model.transform(rows).withColumn("predicted", F.greatest(F.expm1("prediction"), F.lit(0.0)))
    factor = raw.where("part = 'train'").agg(F.try_divide(F.sum(F.greatest("units", F.lit(0.0))), F.sum("predicted"))).first()[0] or 1.0
    scored = raw.select(*columns, (F.col("predicted") * factor).alias("predicted"))
    error = scored.where("part = 'test'").agg(F.sqrt(F.avg(F.pow(F.col("units") - F.col("predicted"), 2)))).first()[0]
    log.info("error on the test weeks: %s", error)
    where = run_path(spark, "demand-model")
    model.save(where)
    report = spark.createDataFrame([(where, depth, e, error) for depth, e in tried], "model string, max_depth int, held_out_error double, test_error double")
    report.coalesce(1).write.mode("append").parquet(table_path(spark, "demand_models", out_dir, data_dir))
    return scored
