"""LOESS-style daily baseline and lost sales value.

Baseline for a target day d of a series: the current rows on the same weekday
1..12 weeks earlier (d-7k), ranked newest first (r = 1..m), weighted with the
tricube weight w = (1 - (r/m)^3)^3 and fitted by weighted least squares on
x = m + 1 - r; the forecast at x = m + 1, floored at 0 and rounded to cents of
a unit, is the baseline. Fewer than two points or a non-positive denominator
give null; the oldest point always weighs 0.

The history is gathered with one range window per series (days d-84 .. d-7)
instead of a self-join per look-back week, so the plan has a single shuffle
(shared with the current-row de-duplication) and no driver loop over dates.
"""

from __future__ import annotations

import datetime as _dt
from fractions import Fraction
from functools import cache, reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.operators.series import days_range
from shelfsight.operators.tables import read_or_empty, write_partitioned
from shelfsight.plans.common import CURRENT_POS_SQL, SERIES, SERIES_DAY, Tables, current_pos, unit_price_of_row
from shelfsight.session import cut_lineage, table_path

MONEY = "decimal(15,2)"
WEEKS = 12


@cache
def _point_weights(weeks: int) -> list[float]:
    """Weight of each point in the forecast from m points, at m * weeks + (x - 1); 0 where m points give no line.

    The fit is linear in the units sold, and the weights depend on m only.
    """
    out = []
    for m in range(weeks + 1):
        w = {x: (1 - Fraction(m + 1 - x, m) ** 3) ** 3 for x in range(1, m + 1)}
        sw, sx, sxx = (sum(v * x**k for x, v in w.items()) for k in range(3))
        den = sw * sxx - sx * sx
        for x in range(1, weeks + 1):
            slope = w[x] * (sw * x - sx) / den if x <= m and den > 0 else 0
            out.append(float(slope * (m + 1) + (w[x] - slope * sx) / sw) if x <= m and den > 0 else 0.0)
    return out


def with_baseline(current: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """Add ``baseline_qty`` (decimal(15,2), nullable) and ``n_points`` to every current row.

    ``current`` holds one row per series and day. Its ``sales_weekday``, if it has
    one (see ``current_pos``), is used up.
    """
    # Same-weekday history only: the frame holds at most ``weeks`` rows. The
    # window is clustered by series and weekday, which hash partitioning on the
    # series alone also satisfies, so it can share the series exchange. In SQL, as
    # only there a range of days may be ordered by the date itself, and so share the sort.
    units = F.expr(f"""collect_list(coalesce(pos_item_qty, 0D)) over (
        partition by {", ".join(SERIES)}, sales_weekday order by sales_dt range between {7 * weeks} preceding and 7 preceding)""")
    if "sales_weekday" not in current.columns:
        current = current.withColumn("sales_weekday", F.weekday("sales_dt"))
    df = current.withColumn("_h", units).withColumn("n_points", F.size("_h"))
    # The frame lists the oldest day first. One short sum is cheap enough to stay so
    # where filters on the baseline repeat it.
    weights = F.lit(_point_weights(weeks))
    terms = [F.get(weights, F.col("n_points") * weeks + i) * F.get("_h", F.lit(i)) for i in range(weeks)]
    forecast = F.greatest(F.lit(0.0), reduce(add, [F.coalesce(term, F.lit(0.0)) for term in terms]))
    # The oldest point weighs nothing, so that a line takes three.
    base = F.when(F.col("n_points") >= 3, F.round(forecast, 2).cast(MONEY))
    return df.withColumn("baseline_qty", base).drop("_h", "sales_weekday")


def with_lost_sales(with_base: DataFrame) -> DataFrame:
    """Add ``price`` and signed ``lost_sales_amt`` = (baseline - actual) * price, 0 when any is null."""
    df = with_base.withColumn("price", unit_price_of_row())
    lost = (F.col("baseline_qty").cast("double") - F.col("pos_item_qty")) * F.col("price")
    return df.withColumn("lost_sales_amt", F.coalesce(F.round(lost, 2), F.lit(0.0)).cast(MONEY))


def baseline_frame(current: DataFrame) -> DataFrame:
    return with_baseline(current).select(*SERIES_DAY, "baseline_qty", F.col("n_points").cast("int"))


def lost_sales_frame(current: DataFrame) -> DataFrame:
    return with_lost_sales(with_baseline(current)).select(*SERIES_DAY, "lost_sales_amt")


def _target_dates_to_refresh(current: DataFrame, existing: DataFrame, mark) -> DataFrame:
    """Dates whose baseline must be (re)computed: absent from the target, or fed
    by rows loaded after the high-water mark (the row's own day and the 12
    same-weekday days after it)."""
    missing = current.select("sales_dt").distinct().join(existing, "sales_dt", "left_anti")
    if mark is None:
        return missing
    newer = current.where(F.col("load_ts") > F.lit(mark))
    touched = newer.select(F.explode(F.expr(
        f"transform(sequence(0, {WEEKS}), k -> date_add(sales_dt, 7 * k))")).alias("sales_dt")).distinct()
    return missing.unionByName(touched).distinct()


BASELINE_SCHEMA = ("organization_unit_num bigint, retailer_item_id string, sales_dt date, "
                   "baseline_qty decimal(15,2), n_points int")
_AUDIT_SCHEMA = "run_ts timestamp_ntz, rows_written long, dates_written long, high_water_mark timestamp_ntz"


def loess_baseline_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Incrementally load the baseline table (partitioned by sales_dt).

    Only dates missing from the table or touched by rows loaded after the
    stored high-water mark are computed; their partitions are overwritten and
    an audit row (run time, rows, dates, new mark) is appended. With nothing
    new the run writes only the audit row.
    """
    t = Tables(spark, data_dir)
    current = current_pos(t.pos_daily, weekdays=True)
    target = table_path(spark, "loess_baseline", out_dir, data_dir)
    audit_path = table_path(spark, "loess_baseline_audit", out_dir, data_dir)
    audit = read_or_empty(spark, audit_path, spark.createDataFrame([], _AUDIT_SCHEMA).schema)
    mark = audit.agg(F.max("high_water_mark")).first()[0]
    existing = read_or_empty(spark, target, spark.createDataFrame([], BASELINE_SCHEMA).schema)
    existing = existing.select("sales_dt").distinct()
    # Saved first: the list reads partitions of the target that this run replaces.
    dates = cut_lineage(_target_dates_to_refresh(current, existing, mark))
    lo = dates.agg(F.min("sales_dt")).first()[0]
    new_mark = current.agg(F.max("load_ts")).first()[0]
    rows = n_dates = 0
    if lo is not None:
        # History reaches 12 weeks back: read no older input than that (pushed to the scan).
        feed = current.where(F.col("sales_dt") >= F.lit(lo - _dt.timedelta(days=7 * WEEKS)))
        # Date set is bounded by the calendar (days in the data), so broadcast is safe.
        out = baseline_frame(feed).join(F.broadcast(dates), "sales_dt", "left_semi")
        write_partitioned(out, target, ["sales_dt"], cluster_by=SERIES)
        written = spark.read.schema(BASELINE_SCHEMA).parquet(target).join(F.broadcast(dates), "sales_dt", "left_semi")
        rows = written.count()
        n_dates = dates.count()
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(now, rows, n_dates, new_mark)], _AUDIT_SCHEMA).coalesce(1) \
        .write.mode("append").parquet(audit_path)
    result = spark.read.schema(BASELINE_SCHEMA).parquet(target)
    return result.select(*SERIES, "sales_dt", "baseline_qty", "n_points")


def lost_sales_value(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lost sales value per current row with a baseline, written partitioned by sales_dt."""
    t = Tables(spark, data_dir)
    out = lost_sales_frame(current_pos(t.pos_daily, weekdays=True))
    path = table_path(spark, "lost_sales_value", out_dir, data_dir)
    write_partitioned(out, path, ["sales_dt"], cluster_by=SERIES)
    return spark.read.schema(out.schema).parquet(path).select(*SERIES_DAY, "lost_sales_amt")


def baseline_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline computed in memory (no table written)."""
    return baseline_frame(current_pos(Tables(spark, data_dir).pos_daily, weekdays=True))


def accuracy_frame(with_base: DataFrame) -> DataFrame:
    """Error metrics of the baseline per item and overall ('ALL')."""
    pairs = with_base.where(F.col("pos_item_qty").isNotNull() & F.col("baseline_qty").isNotNull())
    a, f = F.col("pos_item_qty"), F.col("baseline_qty").cast("double")
    e = a - f
    df = pairs.select("retailer_item_id", a.alias("a"), f.alias("f"), e.alias("e"))
    A, Fc, E = F.col("a"), F.col("f"), F.col("e")
    g = df.groupingSets([["retailer_item_id"], []], "retailer_item_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(E).alias("me"), F.avg(F.abs(E)).alias("mae"),
        F.sqrt(F.avg(E * E)).alias("rmse"),
        F.avg(F.when(A != 0, F.abs(E) / F.abs(A))).alias("mape"),
        F.avg(F.when(F.abs(A) + F.abs(Fc) > 0, 2 * F.abs(E) / (F.abs(A) + F.abs(Fc)))).alias("smape"),
        F.sum(Fc).alias("_sf"), F.sum(A).alias("_sa"), F.var_pop(E).alias("_ve"), F.var_pop(A).alias("_va"),
        F.grouping_id().alias("_g"))
    item = F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("retailer_item_id"))
    return g.select(item.alias("retailer_item_id"), "n", "me", "mae", "rmse", "mape", "smape",
                    F.when(F.col("_sa") != 0, F.try_divide(F.col("_sf"), F.col("_sa"))).alias("bias"),
                    F.when(F.col("_va") > 0, 1 - F.try_divide(F.col("_ve"), F.col("_va"))).alias("r2"))


def baseline_accuracy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy_frame(with_baseline(current_pos(Tables(spark, data_dir).pos_daily, weekdays=True)))


def monitoring_frame(current: DataFrame) -> DataFrame:
    """Actuals joined to the LOESS baseline and the same-weekday naive forecast."""
    df = with_baseline(current)
    df = df.withColumn("naive", F.first("pos_item_qty").over(days_range(SERIES, -7, -7)))
    df = df.select(*SERIES_DAY, F.col("pos_item_qty").alias("actual"), F.col("baseline_qty").cast("double").alias("loess"),
                   "naive")
    df = df.where(F.col("actual").isNotNull() & (F.col("loess").isNotNull() | F.col("naive").isNotNull()))
    el, en = F.col("actual") - F.col("loess"), F.col("actual") - F.col("naive")
    df = df.withColumn("err_loess", el).withColumn("err_naive", en)
    better = (F.when(F.col("err_naive").isNull(), "loess").when(F.col("err_loess").isNull(), "naive")
              .when(F.abs("err_loess") < F.abs("err_naive"), "loess")
              .when(F.abs("err_loess") > F.abs("err_naive"), "naive").otherwise("tie"))
    return df.withColumn("better_engine", better)


def forecast_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring_frame(current_pos(Tables(spark, data_dir).pos_daily, weekdays=True))


# ---------------------------------------------------------------- reference SQL
# LOESS baseline written as a self-join on the 12 same-weekday days (DuckDB).
def baseline_sql(current_sql: str) -> str:
    return f"""
WITH cur AS ({current_sql}),
h AS (
  SELECT t.organization_unit_num, t.retailer_item_id, t.sales_dt, k, coalesce(p.pos_item_qty, 0) AS y
  FROM cur t CROSS JOIN range(1, 13) r(k)
  JOIN cur p ON p.organization_unit_num = t.organization_unit_num AND p.retailer_item_id = t.retailer_item_id
            AND p.sales_dt = t.sales_dt - CAST(7 * k AS INTEGER)),
r AS (
  SELECT *, count(*) OVER g AS m, row_number() OVER (PARTITION BY organization_unit_num, retailer_item_id, sales_dt
                                                     ORDER BY k) AS rk
  FROM h WINDOW g AS (PARTITION BY organization_unit_num, retailer_item_id, sales_dt)),
w AS (SELECT *, CAST(m + 1 - rk AS DOUBLE) AS x, pow(1 - pow(rk / CAST(m AS DOUBLE), 3), 3) AS wt FROM r),
s AS (
  SELECT organization_unit_num, retailer_item_id, sales_dt, max(m) AS m, sum(wt) AS sw, sum(wt * x) AS sx,
         sum(wt * x * x) AS sxx, sum(wt * y) AS sy, sum(wt * x * y) AS sxy
  FROM w GROUP BY ALL),
f AS (
  SELECT *, sw * sxx - sx * sx AS den FROM s)
SELECT c.organization_unit_num, c.retailer_item_id, c.sales_dt,
       CAST(CASE WHEN coalesce(f.m, 0) >= 2 AND f.den > 0 THEN
         round(greatest(0.0, ((f.sw * f.sxy - f.sx * f.sy) / f.den) * (f.m + 1)
                        + (f.sy - ((f.sw * f.sxy - f.sx * f.sy) / f.den) * f.sx) / f.sw), 2) END AS DECIMAL(15,2))
         AS baseline_qty,
       CAST(coalesce(f.m, 0) AS INTEGER) AS n_points,
       c.pos_item_qty, c.pos_amt, c.unit_price, c.on_hand_inventory_qty
FROM cur c LEFT JOIN f USING (organization_unit_num, retailer_item_id, sales_dt)"""


def lost_sales_sql(current_sql: str) -> str:
    return f"""
SELECT *, CAST(coalesce(round((CAST(baseline_qty AS DOUBLE) - pos_item_qty) * price, 2), 0) AS DECIMAL(15,2))
          AS lost_sales_amt
FROM (SELECT *, CASE WHEN unit_price > 0 THEN unit_price
                     WHEN pos_amt > 0 AND pos_item_qty > 0 THEN CAST(pos_amt AS DOUBLE) / pos_item_qty END AS price
      FROM ({baseline_sql(current_sql)}))"""

LOESS_BASELINE_SQL = f"""
SELECT organization_unit_num, retailer_item_id, sales_dt, baseline_qty, n_points
FROM ({baseline_sql(CURRENT_POS_SQL)})"""

LOST_SALES_VALUE_SQL = f"""
SELECT organization_unit_num, retailer_item_id, sales_dt, lost_sales_amt FROM ({lost_sales_sql(CURRENT_POS_SQL)})"""

BASELINE_ACCURACY_SQL = f"""
WITH p AS (
  SELECT retailer_item_id, pos_item_qty AS a, CAST(baseline_qty AS DOUBLE) AS f, pos_item_qty - CAST(baseline_qty AS DOUBLE) AS e
  FROM ({baseline_sql(CURRENT_POS_SQL)}) WHERE pos_item_qty IS NOT NULL AND baseline_qty IS NOT NULL),
g AS (
  SELECT coalesce(retailer_item_id, 'ALL') AS retailer_item_id, count(*) AS n, avg(e) AS me, avg(abs(e)) AS mae,
         sqrt(avg(e * e)) AS rmse, avg(CASE WHEN a <> 0 THEN abs(e) / abs(a) END) AS mape,
         avg(CASE WHEN abs(a) + abs(f) > 0 THEN 2 * abs(e) / (abs(a) + abs(f)) END) AS smape,
         CASE WHEN sum(a) <> 0 THEN sum(f) / sum(a) END AS bias,
         CASE WHEN var_pop(a) > 0 THEN 1 - var_pop(e) / var_pop(a) END AS r2
  FROM p GROUP BY GROUPING SETS ((retailer_item_id), ()))
SELECT * FROM g"""

FORECAST_MONITORING_SQL = f"""
WITH b AS ({baseline_sql(CURRENT_POS_SQL)}),
j AS (
  SELECT b.organization_unit_num, b.retailer_item_id, b.sales_dt, b.pos_item_qty AS actual,
         CAST(b.baseline_qty AS DOUBLE) AS loess, n.pos_item_qty AS naive
  FROM b LEFT JOIN b n ON n.organization_unit_num = b.organization_unit_num
                      AND n.retailer_item_id = b.retailer_item_id AND n.sales_dt = b.sales_dt - 7)
SELECT *, actual - loess AS err_loess, actual - naive AS err_naive,
       CASE WHEN actual - naive IS NULL THEN 'loess' WHEN actual - loess IS NULL THEN 'naive'
            WHEN abs(actual - loess) < abs(actual - naive) THEN 'loess'
            WHEN abs(actual - loess) > abs(actual - naive) THEN 'naive' ELSE 'tie' END AS better_engine
FROM j WHERE actual IS NOT NULL AND (loess IS NOT NULL OR naive IS NOT NULL)"""
