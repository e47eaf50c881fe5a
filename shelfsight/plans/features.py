"""Daily series features on the dense store-item-day grid: gap fills, unit
price, the model-input table, time splits, regular price and seasonality."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsight.functions.keys import nan_to_null
from shelfsight.operators.series import last_known, next_known
from shelfsight.operators.tables import write_partitioned
from shelfsight.plans.catalog import calendar_frame, pay_cycle_frame
from shelfsight.plans.common import SERIES, SERIES_DAY, Tables, current_pos
from shelfsight.plans.pos import day_grid_frame, eligibility_frame
from shelfsight.session import table_path

LAGS = [1, 2, 3, 4, 5, 6, 7, 14, 21, 28]


def _w():
    return Window.partitionBy(*SERIES).orderBy("sales_dt")


def nearest_fill_frame(grid: DataFrame, col: str = "on_hand_inventory_qty") -> DataFrame:
    """Unknown days take the nearest known value (earlier side on equal distance), else -1."""
    known = nan_to_null(col)
    df = grid.withColumn("_k", known).withColumn("_kd", F.when(F.col("_k").isNotNull(), F.col("sales_dt")))
    before = Window.partitionBy(*SERIES).orderBy("sales_dt").rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_pv", F.last("_k", True).over(before)).withColumn("_pd", F.last("_kd", True).over(before))
    df = df.withColumn("_nv", next_known(F.col("_k"), SERIES, include_current=False)).withColumn("_nd", next_known(F.col("_kd"), SERIES, include_current=False))
    db, da = F.datediff("sales_dt", "_pd"), F.datediff("_nd", "sales_dt")
    src = (F.when(F.col("_k").isNotNull(), "own")
           .when(F.col("_pd").isNotNull() & (F.col("_nd").isNull() | (db <= da)), "before")
           .when(F.col("_nd").isNotNull(), "after").otherwise("none"))
    df = df.withColumn("source", src)
    val = (F.when(F.col("source") == "own", F.col("_k")).when(F.col("source") == "before", F.col("_pv"))
           .when(F.col("source") == "after", F.col("_nv")).otherwise(F.lit(-1.0)))
    return df.withColumn("on_hand_filled", val).drop("_k", "_kd", "_pv", "_pd", "_nv", "_nd")


def nearest_value_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = day_grid_frame(current_pos(Tables(spark, data_dir).pos_daily))
    return nearest_fill_frame(grid).select(*SERIES_DAY, "on_hand_filled", "source")


def price_fill_frame(grid: DataFrame, window_rows: int = 14) -> DataFrame:
    """raw = amount / units (units > 0); filled forward within 14 rows, then backward,
    then the item's mean raw price over all stores (rounded to 2), else null."""
    raw = F.when(F.col("pos_amt").isNotNull() & (F.col("pos_item_qty") > 0),
                 F.col("pos_amt").cast("double") / F.col("pos_item_qty"))
    df = grid.withColumn("raw_price", raw)
    df = df.withColumn("_fwd", last_known(F.col("raw_price"), SERIES, window_rows, include_current=False))
    df = df.withColumn("_bwd", next_known(F.col("raw_price"), SERIES, include_current=False))
    # Item means via an aggregate (partial sums), not an item-wide window: an item
    # sold everywhere would otherwise be one window partition.
    means = df.groupBy("retailer_item_id").agg(F.round(F.avg("raw_price"), 2).alias("_mean"))
    # One number per item of the catalogue. A shuffled join would gather all days of an item, wherever it is sold, in one task.
    df = df.join(F.broadcast(means), "retailer_item_id", "left")
    kind = (F.when(F.col("raw_price").isNotNull(), "own").when(F.col("_fwd").isNotNull(), "forward")
            .when(F.col("_bwd").isNotNull(), "backward").when(F.col("_mean").isNotNull(), "item_mean").otherwise("none"))
    df = df.withColumn("fill_kind", kind)
    return df.withColumn("filled_price", F.coalesce("raw_price", "_fwd", "_bwd", "_mean")).drop("_fwd", "_bwd", "_mean")


def unit_price_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = day_grid_frame(current_pos(Tables(spark, data_dir).pos_daily))
    return price_fill_frame(grid).select(*SERIES_DAY, "raw_price", "filled_price", "fill_kind")


def series_features(current: DataFrame, as_of: _dt.date | None = None) -> DataFrame:
    """Units with their lags, price and recent stock per grid day of the series eligible on ``as_of`` (the last sales day if not given)."""
    elig = eligibility_frame(current, as_of=as_of).where("eligible").select(*SERIES)
    grid = day_grid_frame(current.join(elig, SERIES, "left_semi"))
    qty = F.when(F.col("pos_item_qty") > 0, F.col("pos_item_qty")).otherwise(F.lit(0.0))
    df = grid.withColumn("qty", qty).withColumn("log_qty", F.log1p("qty"))
    w = _w()
    for k in LAGS:
        df = df.withColumn(f"lag_{k}", F.lag("qty", k).over(w))
    unit = F.when((F.col("pos_amt") > 0) & (F.col("pos_item_qty") > 0), F.col("pos_amt").cast("double") / F.col("pos_item_qty"))
    df = df.withColumn("_p", unit).withColumn("price", F.coalesce(F.col("_p"), last_known(F.col("_p"), SERIES, 14, include_current=False)))
    return df.withColumn("recent_on_hand", F.coalesce(F.col("on_hand_inventory_qty"),
                                                      last_known(F.col("on_hand_inventory_qty"), SERIES, 14, include_current=False)))


def feature_frame(current: DataFrame, stores: DataFrame, pay_cycle: DataFrame, holidays: DataFrame,
                  span: tuple[_dt.date, _dt.date] | None = None, all_lags: bool = False) -> DataFrame:
    """Model input per grid day of eligible series (see ``forecast_feature_build``)."""
    last = None
    if span is None:
        span = tuple(current.agg(F.min("sales_dt"), F.max("sales_dt")).first())
        last = span[1]
    df = series_features(current, last)
    st = stores.dropDuplicates(["organization_unit_num"]).select("organization_unit_num", "country_code")
    pay = pay_cycle_frame(stores, pay_cycle).select("organization_unit_num", "day_of_month", "pay_index")
    cal = calendar_frame(holidays, span[0], span[1]).select(
        "country_code", F.col("cal_date").alias("sales_dt"), "days_to_holiday", "day_of_week")
    df = df.join(st, "organization_unit_num", "left").withColumn("day_of_month", F.dayofmonth("sales_dt"))
    df = df.join(pay, ["organization_unit_num", "day_of_month"], "left")
    df = df.join(cal, ["country_code", "sales_dt"], "left")
    keep = ["qty", "log_qty", *[f"lag_{k}" for k in (LAGS if all_lags else [1, 7, 14, 28])], "price",
            "recent_on_hand", "pay_index", "days_to_holiday", "day_of_week"]
    return df.select(*SERIES_DAY, *keep)


def _feature_inputs(spark: SparkSession, data_dir: str, all_lags: bool = False) -> DataFrame:
    t = Tables(spark, data_dir)
    current = current_pos(t.pos_daily, t.store_master)
    return feature_frame(current, t.store_master, t.pay_cycle, t.holiday_calendar, all_lags=all_lags)


def forecast_feature_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the feature table and write it partitioned by sales_dt."""
    feats = _feature_inputs(spark, data_dir)
    path = table_path(spark, "forecast_features", out_dir, data_dir)
    write_partitioned(feats, path, ["sales_dt"], cluster_by=SERIES)
    return spark.read.schema(feats.schema).parquet(path).select(*feats.columns)


def split_frame(feats: DataFrame, n_days: int = 28) -> DataFrame:
    last = F.max("sales_dt").over(Window.partitionBy(*SERIES))
    return feats.withColumn("split", F.when(F.col("sales_dt") > F.date_sub(last, n_days), "test").otherwise("train"))


def train_test_split_by_time(spark: SparkSession, data_dir: str, n_days: int = 28) -> DataFrame:
    return split_frame(_feature_inputs(spark, data_dir), n_days).select(*SERIES_DAY, "split")


def regular_prices(prices: np.ndarray, threshold: float = 0.025, max_run: int = 49) -> tuple[np.ndarray, np.ndarray]:
    """Regular price and length of the discount so far, for prices by series (rows) and day (columns).

    A price more than ``threshold`` above the regular price becomes regular
    once seen on two consecutive days (the first of them is then marked
    regular too); a price more than ``threshold`` below starts or continues a
    discount run; a run of ``max_run`` days makes its price the new regular.
    """
    out, runs = np.full(prices.shape, np.nan), np.zeros(prices.shape, np.int64)
    regular, days, dear = np.full(len(prices), np.nan), np.zeros(len(prices), np.int64), np.zeros(len(prices), bool)
    for i, p in enumerate(prices.T):
        regular = np.where(np.isnan(regular), p, regular)
        above, below = p > regular * (1 + threshold), p < regular * (1 - threshold)
        again = above & dear & (np.abs(prices[:, i - 1] - p) <= threshold * p)  # dear for the second day
        out[again, i - 1], runs[again, i - 1] = p[again], 0
        days = np.where(below, days + 1, np.where(above & ~again | np.isnan(p), days, 0))
        settled = again | below & (days >= max_run)
        regular, days = np.where(settled, p, regular), np.where(settled, 0, days)
        dear = above & ~again
        out[:, i], runs[:, i] = regular, days
    return out, runs


SERIES_AT_ONCE = 500


def regular_price_frame(rows: DataFrame, threshold: float = 0.025, max_run: int = 49, rows_at_once: int = 100_000) -> DataFrame:
    """reg_price, discount_pct and days_discounted for ``rows``: one price per series and day, without missing days.

    Rows pass through in the order of their series. A worker holds some ``rows_at_once``, whole series,
    however many its partition has.
    """

    def solved(rows: pa.Table) -> pa.Table:
        day = rows["_day"].to_numpy()
        series = np.cumsum(day == 1) - 1
        known = rows["price"].to_numpy()
        regular, runs = np.empty(len(day)), np.empty(len(day), np.int64)
        for at in range(0, series[-1] + 1, SERIES_AT_ONCE):
            part = slice(*np.searchsorted(series, [at, at + SERIES_AT_ONCE]))
            place = series[part] - at, day[part] - 1
            prices = np.full((place[0][-1] + 1, day[part].max()), np.nan)
            prices[place] = known[part]
            regular[part], runs[part] = (x[place] for x in regular_prices(prices, threshold, max_run))
        return rows.drop_columns("_day").append_column("reg_price", pa.array(regular)).append_column("days_discounted", pa.array(runs))

    def rule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.concat_tables([held, pa.Table.from_batches([batch])]) if held else pa.Table.from_batches([batch])
            if len(held) >= rows_at_once:
                last = int(np.flatnonzero(held["_day"].to_numpy() == 1)[-1])  # its days may go on in the next batch
                if last:
                    yield from solved(held[:last]).to_batches()
                    held = held[last:]
        if held:
            yield from solved(held).to_batches()

    prices = rows.select(*SERIES_DAY, "price")
    numbered = prices.withColumn("_day", F.row_number().over(Window.partitionBy(*SERIES).orderBy("sales_dt", "price")))
    each = numbered.mapInArrow(rule, prices.schema.add("reg_price", "double").add("days_discounted", "long"))
    each = each.withColumn("reg_price", F.nullif("reg_price", F.lit(float("nan"))))
    off = F.when(F.col("price").isNotNull() & (F.col("reg_price") > 0), F.greatest(F.lit(0.0), 1 - F.col("price") / F.col("reg_price")) * 100)
    return each.select(*SERIES_DAY, "price", "reg_price", off.alias("discount_pct"), "days_discounted")


def regular_price(spark: SparkSession, data_dir: str, threshold: float = 0.025, max_run: int = 49) -> DataFrame:
    """Regular shelf price vs temporary discounts per series and day."""
    grid = price_fill_frame(day_grid_frame(current_pos(Tables(spark, data_dir).pos_daily)))
    return regular_price_frame(grid.select(*SERIES_DAY, F.nullif("filled_price", F.lit(float("nan"))).alias("price")), threshold, max_run)


def seasonal_index(spark: SparkSession, data_dir: str, harmonics: int = 3) -> DataFrame:
    """Day-of-week and day-of-year effects on log units per item, price held in the model.

    Per item least squares of log(1+units) on weekday dummies, yearly Fourier
    terms and log price, solved from per-item normal equations (one aggregate
    pass); effects are reported per weekday (relative to Sunday) and per day
    of year.
    """
    from shelfsight.plans.forecast import solve_grouped

    cur = current_pos(Tables(spark, data_dir).pos_daily).where(F.col("pos_item_qty").isNotNull())
    price = F.when(F.col("unit_price") > 0, F.log("unit_price")).otherwise(F.lit(0.0))
    doy = F.dayofyear("sales_dt").cast("double")
    terms = [F.lit(1.0), price]
    terms += [(F.dayofweek("sales_dt") == d).cast("double") for d in range(2, 8)]
    for h in range(1, harmonics + 1):
        terms += [F.sin(2 * np.pi * h * doy / 365.25), F.cos(2 * np.pi * h * doy / 365.25)]
    rows = cur.select("retailer_item_id", F.array(*terms).alias("x"), F.log1p(F.greatest("pos_item_qty", F.lit(0.0))).alias("y"))
    coefs = solve_grouped(rows, ["retailer_item_id"], len(terms), ridge=1e-3)
    dow = coefs.select("retailer_item_id", F.posexplode(F.slice("beta", 3, 6)).alias("i", "effect")).select(
        "retailer_item_id", F.lit("day_of_week").alias("component"), (F.col("i") + 2).alias("key"), "effect")
    sun = coefs.select("retailer_item_id", F.lit("day_of_week").alias("component"), F.lit(1).alias("key"),
                       F.lit(0.0).alias("effect"))
    doys = coefs.withColumn("key", F.explode(F.sequence(F.lit(1), F.lit(366))))
    eff = F.lit(0.0)
    for h in range(1, harmonics + 1):
        base = 8 + 2 * (h - 1)
        ang = 2 * np.pi * h * F.col("key").cast("double") / 365.25
        eff = eff + F.element_at("beta", base + 1) * F.sin(ang) + F.element_at("beta", base + 2) * F.cos(ang)
    doys = doys.select("retailer_item_id", F.lit("day_of_year").alias("component"), "key", eff.alias("effect"))
    return dow.unionByName(sun).unionByName(doys).withColumn("key", F.col("key").cast("int"))
