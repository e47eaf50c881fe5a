"""Shelf alerts: phantom inventory, voids, slow sales, excess stock, caps and
the daily publication.

All per-series rules are range frames over calendar days on the same series
window, so they run in one sorted pass after the single series shuffle:

* phantom inventory: the day and the 4 days before all have a current row
  with zero units and baseline >= 1, and the day's lost value is positive
  (priority 1);
* void: the same over 2 days with baseline >= 2 (priority 2);
* slow sales: lost value summed over the day and the day before is positive
  (priority 3);
* weeks of cover: on hand / (7 x mean daily demand over the last 22 days),
  demand = greatest(baseline, actual).
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsight.functions.keys import canonical_item_id
from shelfsight.functions.stats import poisson_cdf
from shelfsight.operators.ordering import global_row_number
from shelfsight.operators.rules import most_specific_rule
from shelfsight.operators.series import over_days
from shelfsight.operators.tables import export_single_csv, write_partitioned
from shelfsight.plans.baseline import WEEKS, lost_sales_sql, with_baseline, with_lost_sales
from shelfsight.plans.common import (CURRENT_POS_KNOWN_STORES_SQL, CURRENT_POS_SQL, SERIES, SERIES_DAY, Tables,
                                     canonical_item_sql, current_pos, max_sales_date)
from shelfsight.session import table_path

log = logging.getLogger(__name__)
MONEY = "decimal(15,2)"
ALERT_COLUMNS = ["organization_unit_num", "retailer_item_id", "sales_dt", "alert_type", "priority", "lost_sales_amt"]


def _qualifying_run(days: int, min_baseline: float):
    run = over_days(f"count_if(pos_item_qty = 0 and baseline_qty >= {min_baseline})", SERIES, 1 - days, 0)
    return (run == days) & (F.col("lost_sales_amt") > 0)


def alert_rules(current: DataFrame) -> DataFrame:
    """Current rows with baseline, lost value and the three alert flags."""
    lost = over_days("sum(lost_sales_amt)", SERIES, -1, 0)
    df = with_lost_sales(with_baseline(current)).withColumns(
        {"is_phantom": _qualifying_run(5, 1), "is_void": _qualifying_run(2, 2), "lost_2d": lost.cast(MONEY)})
    return df.withColumn("is_slow", F.col("lost_2d") > 0)


def phantom_inventory_frame(current: DataFrame) -> DataFrame:
    df = alert_rules(current).where("is_phantom")
    return df.select(*SERIES_DAY, F.lit("PHANTOM_INVENTORY").alias("alert_type"), F.lit(1).alias("priority"),
                     "lost_sales_amt", "on_hand_inventory_qty")


def void_frame(current: DataFrame) -> DataFrame:
    df = alert_rules(current).where("is_void")
    return df.select(*SERIES_DAY, F.lit("VOID").alias("alert_type"), F.lit(2).alias("priority"), "lost_sales_amt")


def slow_sales_frame(current: DataFrame) -> DataFrame:
    df = alert_rules(current).where("is_slow")
    return df.select(*SERIES_DAY, F.lit("SLOW_SALES").alias("alert_type"), F.lit(3).alias("priority"),
                     F.col("lost_2d").alias("lost_sales_amt"))


def _alert(kind: str, priority: int, lost: "F.Column"):
    return F.struct(F.lit(kind).alias("alert_type"), F.lit(priority).alias("priority"), lost.cast(MONEY).alias("lost_sales_amt"))


def _first_alert():
    """The alert of a row of ``alert_rules``, the lowest priority number winning; null if it raises none."""
    return (F.when(F.col("is_phantom"), _alert("PHANTOM_INVENTORY", 1, F.col("lost_sales_amt")))
            .when(F.col("is_void"), _alert("VOID", 2, F.col("lost_sales_amt")))
            .when(F.col("is_slow"), _alert("SLOW_SALES", 3, F.col("lost_2d"))))


def combined_alerts(current: DataFrame) -> DataFrame:
    """One alert per series-day (no union, no shuffle)."""
    df = alert_rules(current).withColumn("_k", _first_alert()).where(F.col("_k").isNotNull())
    return df.select(*SERIES_DAY, "_k.*", "on_hand_inventory_qty")


def weeks_of_cover_frame(current: DataFrame) -> DataFrame:
    return with_cover(with_baseline(current))


def with_cover(df: DataFrame) -> DataFrame:
    """Add ``weekly_rate`` and ``weeks_cover`` to rows that have their baseline."""
    rate = over_days("avg(greatest(cast(baseline_qty as double), pos_item_qty))", SERIES, -21, 0) * 7
    df = df.withColumn("weekly_rate", rate)
    cover = F.when(F.col("on_hand_inventory_qty").isNotNull() & (F.col("weekly_rate") > 0),
                   F.round(F.col("on_hand_inventory_qty") / F.col("weekly_rate"), 2).cast(MONEY))
    return df.withColumn("weeks_cover", cover)


def _in_excess(min_cover: float = 8, min_stock: float = 10):
    stock = F.col("on_hand_inventory_qty")
    return (stock > 0) & (F.col("weeks_cover") > min_cover) & (stock > min_stock)


EXCESS_PER_STORE = 20


def inventory_cleanup_frame(current: DataFrame, day=None, min_cover: float = 8, min_stock: float = 10,
                            cap: int = EXCESS_PER_STORE, all_days: bool = False) -> DataFrame:
    """Excess-stock candidates on ``day`` (or every day), capped per store by cover."""
    feed = current
    if not all_days:
        # Cover needs 21 days of demand, demand needs 12 weeks of baseline history.
        feed = current.where(F.col("sales_dt").between(F.lit(day - _dt.timedelta(days=21 + 7 * WEEKS)), F.lit(day)))
    df = weeks_of_cover_frame(feed)
    if not all_days:
        df = df.where(F.col("sales_dt") == F.lit(day))
    cand = df.where(_in_excess(min_cover, min_stock))
    w = Window.partitionBy("organization_unit_num", "sales_dt").orderBy(
        F.col("weeks_cover").desc(), F.col("on_hand_inventory_qty").desc(), F.col("retailer_item_id"))
    ranked = cand.withColumn("rank_in_store", F.row_number().over(w)).where(F.col("rank_in_store") <= cap)
    return ranked.select(*SERIES_DAY, "on_hand_inventory_qty", "weeks_cover",
                         F.lit("INVENTORY_CLEANUP").alias("alert_type"), F.col("rank_in_store").cast("int"))


def item_caps(items: DataFrame, caps: DataFrame) -> DataFrame:
    """Catalog item (canonical id) -> most specific cap rule."""
    it = items.withColumn("retailer_item_id", canonical_item_id("retailer_item_id")).dropDuplicates(["retailer_item_id"])
    fields = [("client", "client"), ("manufacturer", "manufacturer"), ("category", "category"), ("brand", "brand")]
    best = most_specific_rule(it, caps, ["retailer_item_id"], fields, "cap_id")
    return best.select("retailer_item_id", F.col("r_cap_id").alias("cap_id"),
                       F.col("r_min_lost_sales_amt").alias("min_lost_sales_amt"),
                       F.col("r_max_alerts_per_store").alias("max_alerts_per_store"))


def caps_filter_frame(alerts: DataFrame, items: DataFrame, caps: DataFrame) -> DataFrame:
    """Apply minimum value and per-store row caps; alerts without a rule pass.

    Rows with ``weeks_cover``, if there is such a column, are excess stock: client rules do not
    apply to them, and a store keeps those of a day that cover most weeks.
    """
    df = alerts.join(item_caps(items, caps), "retailer_item_id", "left")
    excess, most, cover = F.lit(False), F.col("max_alerts_per_store"), []
    if "weeks_cover" in alerts.columns:
        excess = F.col("weeks_cover").isNotNull()
        df = df.withColumn("cap_id", F.when(~excess, F.col("cap_id")))
        most = F.when(excess, EXCESS_PER_STORE).otherwise(most)
        cover = [F.desc("weeks_cover"), F.when(excess, F.col("on_hand_inventory_qty")).desc()]
    df = df.where(F.col("cap_id").isNull() | (F.col("lost_sales_amt") >= F.col("min_lost_sales_amt")))
    w = Window.partitionBy("organization_unit_num", "sales_dt", "cap_id", *([excess] if cover else [])).orderBy(
        "priority", F.col("lost_sales_amt").desc(), *cover, "retailer_item_id")
    df = df.withColumn("_rn", F.row_number().over(w))
    df = df.where(F.col("cap_id").isNull() & ~excess | most.isNull() | (F.col("_rn") <= most))
    return df.select(*ALERT_COLUMNS, "cap_id", "on_hand_inventory_qty")


def published_rows(feed: DataFrame, items: DataFrame, caps: DataFrame) -> DataFrame:
    """Alerts within their caps and excess stock, over every day of ``feed``.

    Both come from one pass over the series: a day's row can raise an alert and be excess stock too.
    """
    excess = F.when(_in_excess(), _alert("INVENTORY_CLEANUP", 4, F.lit(None)))
    found = with_cover(alert_rules(feed)).withColumn("_k", F.explode(F.array_compact(F.array(_first_alert(), excess))))
    cover = F.when(F.col("_k.alert_type") == "INVENTORY_CLEANUP", F.col("weeks_cover")).alias("weeks_cover")
    return caps_filter_frame(found.select(*SERIES_DAY, "_k.*", "on_hand_inventory_qty", cover), items, caps).drop("cap_id")


def confidence_tier_frame(current: DataFrame, max_alerts: int = 5) -> DataFrame:
    """Sales shortfalls per store and day, the least likely tier first and the most valuable first within it.

    The chance of a shortfall is that of selling so little at the baseline's rate:
    Poisson on days with sales, else of a run of days without any.
    """
    days = Window.partitionBy(*SERIES).orderBy("sales_dt")
    df = with_lost_sales(with_baseline(current)).withColumn("n", F.row_number().over(days))
    sold = F.col("pos_item_qty") > 0
    last_sold = F.max(F.when(sold, F.col("n"))).over(days.rowsBetween(Window.unboundedPreceding, 0))
    df = df.withColumn("empty_days", F.col("n") - F.coalesce(last_sold, F.lit(0))).where("baseline_qty > 0 and lost_sales_amt > 0")
    rate = F.col("baseline_qty").cast("double")
    df = df.withColumn("prob", F.when(sold, poisson_cdf("pos_item_qty", rate)).otherwise(F.exp(-rate * F.col("empty_days"))))
    tier = F.lit(0.0)
    for level, chance in ((0.75, 0.25), (0.85, 0.15), (0.9, 0.1), (0.95, 0.05)):
        tier = F.when(F.col("prob") <= chance, level).otherwise(tier)
    order = Window.partitionBy("organization_unit_num", "sales_dt").orderBy(F.desc("confidence"), F.desc("lost_sales_amt"), "retailer_item_id")
    ranked = df.withColumn("confidence", tier).withColumn("alert_rank", F.row_number().over(order)).where(F.col("alert_rank") <= max_alerts)
    return ranked.select(*SERIES_DAY, "prob", "confidence", "lost_sales_amt", "alert_rank")


def publish_frame(current: DataFrame, items: DataFrame, caps: DataFrame, stores: DataFrame,
                  day=None, version: str = "v1") -> DataFrame:
    """Numbered alerts of one day (or of every day when ``day`` is None)."""
    feed = current
    if day is not None:
        feed = current.where(F.col("sales_dt").between(F.lit(day - _dt.timedelta(days=21 + 7 * WEEKS)), F.lit(day)))
    rows = published_rows(feed, items, caps)
    if day is not None:
        rows = rows.where(F.col("sales_dt") == F.lit(day))
    order = [F.col("priority"), F.col("lost_sales_amt").isNull(), -F.col("lost_sales_amt"),
             F.col("organization_unit_num"), F.col("retailer_item_id")]
    numbered = global_row_number(rows, order, "n", group_cols=["sales_dt"])
    names = stores.select("organization_unit_num", "store_name").dropDuplicates(["organization_unit_num"])
    out = numbered.join(names, "organization_unit_num", "left")
    alert_id = F.concat_ws("-", F.lit(version), F.date_format("sales_dt", "yyyyMMdd"), F.col("n").cast("string"))
    return out.select(alert_id.alias("alert_id"), "alert_type", "organization_unit_num", "store_name",
                      "retailer_item_id", "sales_dt", "lost_sales_amt", "on_hand_inventory_qty")


# ---------------------------------------------------------------- jobs

def phantom_inventory_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return phantom_inventory_frame(current_pos(Tables(spark, data_dir).pos_daily, weekdays=True))


def void_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return void_frame(current_pos(Tables(spark, data_dir).pos_daily, weekdays=True))


def slow_sales_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return slow_sales_frame(current_pos(Tables(spark, data_dir).pos_daily, weekdays=True))


def weeks_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    df = weeks_of_cover_frame(current_pos(Tables(spark, data_dir).pos_daily, weekdays=True))
    return df.select(*SERIES_DAY, "weekly_rate", "weeks_cover")


def inventory_cleanup_alerts(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    current = current_pos(Tables(spark, data_dir).pos_daily)
    day = day or max_sales_date(current)
    return inventory_cleanup_frame(current, day)


def alert_caps_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    out = caps_filter_frame(combined_alerts(current_pos(t.pos_daily, weekdays=True)), t.item_master, t.alert_caps)
    return out.select(*ALERT_COLUMNS, "cap_id")


def confidence_tier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return confidence_tier_frame(current_pos(t.pos_daily, t.store_master, weekdays=True))


def daily_alert_publish(spark: SparkSession, data_dir: str, day=None, version: str = "v1",
                        out_dir: str | None = None) -> DataFrame:
    """Compute, cap, number and publish one day's alerts.

    Writes the alert table partitioned by sales_dt and alert_type (a rerun for the same date
    replaces all alerts of that date, also when fewer or none are left), one CSV report with a
    header, and logs the row count per alert type.
    """
    t = Tables(spark, data_dir)
    current = current_pos(t.pos_daily, t.store_master, weekdays=True)
    day = day or max_sales_date(current)
    alerts = publish_frame(current, t.item_master, t.alert_caps, t.store_master, day, version)
    table = table_path(spark, "alerts", out_dir, data_dir)
    folder = f"{table}/sales_dt={day:%Y-%m-%d}"
    alerts.drop("sales_dt").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("alert_type").parquet(folder)
    published = spark.read.schema(alerts.schema).option("basePath", table).parquet(folder)
    published = published.select("alert_id", "alert_type", "organization_unit_num", "store_name",
                                  "retailer_item_id", "sales_dt", "lost_sales_amt", "on_hand_inventory_qty")
    report = table_path(spark, f"alert_reports/{day:%Y%m%d}", out_dir, data_dir)
    export_single_csv(published.orderBy(F.length("alert_id"), "alert_id"), report)
    for r in published.groupBy("alert_type").count().collect():
        log.info("alerts published on %s: %s = %d", day, r["alert_type"], r["count"])
    return published


def trailing_zero_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-sale days ending at each series' last day (missing days count as zero)."""
    current = current_pos(Tables(spark, data_dir).pos_daily)
    g = current.groupBy(*SERIES).agg(
        F.min("sales_dt").alias("first_dt"), F.max("sales_dt").alias("last_dt"),
        F.max(F.when(F.col("pos_item_qty") > 0, F.col("sales_dt"))).alias("last_sale"))
    since = F.datediff("last_dt", "last_sale")
    run = F.when(F.col("last_sale").isNull(), F.datediff("last_dt", "first_dt") + 1).otherwise(since)
    return g.select(*SERIES, "last_dt", run.cast("int").alias("zero_run"), since.cast("int").alias("days_since_sale"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
def _rules_sql(current_sql: str) -> str:
    return f"""
  SELECT *,
    sum(CASE WHEN pos_item_qty = 0 AND baseline_qty >= 1 THEN 1 ELSE 0 END) OVER (PARTITION BY organization_unit_num,
        retailer_item_id ORDER BY sales_dt RANGE BETWEEN INTERVAL 4 DAY PRECEDING AND CURRENT ROW) = 5
      AND lost_sales_amt > 0 AS is_phantom,
    sum(CASE WHEN pos_item_qty = 0 AND baseline_qty >= 2 THEN 1 ELSE 0 END) OVER (PARTITION BY organization_unit_num,
        retailer_item_id ORDER BY sales_dt RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND CURRENT ROW) = 2
      AND lost_sales_amt > 0 AS is_void,
    CAST(sum(lost_sales_amt) OVER (PARTITION BY organization_unit_num, retailer_item_id ORDER BY sales_dt
        RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(15,2)) AS lost_2d,
    7 * avg(greatest(CAST(baseline_qty AS DOUBLE), pos_item_qty)) OVER (PARTITION BY organization_unit_num,
        retailer_item_id ORDER BY sales_dt RANGE BETWEEN INTERVAL 21 DAY PRECEDING AND CURRENT ROW) AS weekly_rate
  FROM ({lost_sales_sql(current_sql)})"""


PHANTOM_INVENTORY_SQL = f"""
SELECT organization_unit_num, retailer_item_id, sales_dt, 'PHANTOM_INVENTORY' AS alert_type, 1 AS priority,
       lost_sales_amt, on_hand_inventory_qty
FROM ({_rules_sql(CURRENT_POS_SQL)}) WHERE is_phantom"""

VOID_SQL = f"""
SELECT organization_unit_num, retailer_item_id, sales_dt, 'VOID' AS alert_type, 2 AS priority, lost_sales_amt
FROM ({_rules_sql(CURRENT_POS_SQL)}) WHERE is_void"""

SLOW_SALES_SQL = f"""
SELECT organization_unit_num, retailer_item_id, sales_dt, 'SLOW_SALES' AS alert_type, 3 AS priority,
       lost_2d AS lost_sales_amt
FROM ({_rules_sql(CURRENT_POS_SQL)}) WHERE lost_2d > 0"""

WEEKS_OF_COVER_SQL = f"""
SELECT organization_unit_num, retailer_item_id, sales_dt, weekly_rate,
       CAST(CASE WHEN on_hand_inventory_qty IS NOT NULL AND weekly_rate > 0
                 THEN round(on_hand_inventory_qty / weekly_rate, 2) END AS DECIMAL(15,2)) AS weeks_cover
FROM ({_rules_sql(CURRENT_POS_SQL)})"""


def cleanup_sql(current_sql: str, day_sql: str = "(SELECT max(sales_dt) FROM cur)", all_days: bool = False) -> str:
    day_filter = "" if all_days else f"AND sales_dt = {day_sql}"
    return f"""
WITH cur AS ({current_sql}),
c AS (
  SELECT organization_unit_num, retailer_item_id, sales_dt, on_hand_inventory_qty, weeks_cover
  FROM (SELECT *, CAST(CASE WHEN on_hand_inventory_qty IS NOT NULL AND weekly_rate > 0
                           THEN round(on_hand_inventory_qty / weekly_rate, 2) END AS DECIMAL(15,2)) AS weeks_cover
        FROM ({_rules_sql(current_sql)}))
  WHERE on_hand_inventory_qty > 0 AND weeks_cover > 8 AND on_hand_inventory_qty > 10 {day_filter})
SELECT * FROM (
  SELECT *, 'INVENTORY_CLEANUP' AS alert_type,
         CAST(row_number() OVER (PARTITION BY organization_unit_num, sales_dt ORDER BY weeks_cover DESC,
              on_hand_inventory_qty DESC, retailer_item_id) AS INTEGER) AS rank_in_store
  FROM c) WHERE rank_in_store <= 20"""


INVENTORY_CLEANUP_SQL = cleanup_sql(CURRENT_POS_SQL)


def caps_sql(current_sql: str) -> str:
    norm = "lower(regexp_replace({0}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'))"
    match = " AND ".join(f"(c.{f} IS NULL OR {norm.format('c.' + f)} = {norm.format('i.' + f)})"
                         for f in ("client", "manufacturer", "category", "brand"))
    spec = " + ".join(f"CASE WHEN c.{f} IS NULL THEN 0 ELSE 1 END" for f in ("client", "manufacturer", "category", "brand"))
    return f"""
WITH r AS ({_rules_sql(current_sql)}),
a AS (
  SELECT organization_unit_num, retailer_item_id, sales_dt, on_hand_inventory_qty,
         CASE WHEN is_phantom THEN 'PHANTOM_INVENTORY' WHEN is_void THEN 'VOID' ELSE 'SLOW_SALES' END AS alert_type,
         CASE WHEN is_phantom THEN 1 WHEN is_void THEN 2 ELSE 3 END AS priority,
         CASE WHEN is_phantom OR is_void THEN lost_sales_amt ELSE lost_2d END AS lost_sales_amt
  FROM r WHERE is_phantom OR is_void OR lost_2d > 0),
items AS (
  SELECT {canonical_item_sql('retailer_item_id')} AS item, client, manufacturer, category, brand FROM item_master),
ic AS (
  SELECT item, cap_id, min_lost_sales_amt, max_alerts_per_store FROM (
    SELECT i.item, c.*, row_number() OVER (PARTITION BY i.item ORDER BY {spec} DESC, c.cap_id) AS rn
    FROM items i JOIN alert_caps c ON {match}) WHERE rn = 1),
k AS (
  SELECT a.*, ic.cap_id, ic.min_lost_sales_amt, ic.max_alerts_per_store
  FROM a LEFT JOIN ic ON ic.item = a.retailer_item_id
  WHERE ic.cap_id IS NULL OR a.lost_sales_amt >= ic.min_lost_sales_amt),
n AS (
  SELECT *, row_number() OVER (PARTITION BY organization_unit_num, sales_dt, cap_id
                               ORDER BY priority, lost_sales_amt DESC, retailer_item_id) AS rn FROM k)
SELECT organization_unit_num, retailer_item_id, sales_dt, alert_type, priority, lost_sales_amt, cap_id,
       on_hand_inventory_qty
FROM n WHERE cap_id IS NULL OR max_alerts_per_store IS NULL OR rn <= max_alerts_per_store"""


ALERT_CAPS_FILTER_SQL = f"""
SELECT organization_unit_num, retailer_item_id, sales_dt, alert_type, priority, lost_sales_amt, cap_id
FROM ({caps_sql(CURRENT_POS_SQL)})"""


def publish_sql(current_sql: str, version: str = "v1", day_sql: str | None = None) -> str:
    day_filter = f"WHERE sales_dt = {day_sql}" if day_sql else ""
    return f"""
WITH cur AS ({current_sql}),
rows AS (
  SELECT organization_unit_num, retailer_item_id, sales_dt, alert_type, priority, lost_sales_amt, on_hand_inventory_qty
  FROM ({caps_sql(current_sql)})
  UNION ALL
  SELECT organization_unit_num, retailer_item_id, sales_dt, alert_type, 4, NULL, on_hand_inventory_qty
  FROM ({cleanup_sql(current_sql, all_days=True)})),
num AS (
  SELECT *, row_number() OVER (PARTITION BY sales_dt ORDER BY priority, lost_sales_amt DESC NULLS LAST,
                               organization_unit_num, retailer_item_id) AS n
  FROM rows {day_filter})
SELECT '{version}' || '-' || strftime(sales_dt, '%Y%m%d') || '-' || CAST(n AS VARCHAR) AS alert_id, alert_type,
       num.organization_unit_num, s.store_name, retailer_item_id, sales_dt, lost_sales_amt, on_hand_inventory_qty
FROM num LEFT JOIN (SELECT organization_unit_num, min(store_name) AS store_name FROM store_master GROUP BY 1) s
  ON s.organization_unit_num = num.organization_unit_num"""


DAILY_ALERT_PUBLISH_SQL = publish_sql(CURRENT_POS_KNOWN_STORES_SQL, "v1",
                                      f"(SELECT max(sales_dt) FROM ({CURRENT_POS_KNOWN_STORES_SQL}))")

TRAILING_ZERO_RUN_SQL = f"""
SELECT organization_unit_num, retailer_item_id, max(sales_dt) AS last_dt,
       CAST(CASE WHEN max(CASE WHEN pos_item_qty > 0 THEN sales_dt END) IS NULL THEN max(sales_dt) - min(sales_dt) + 1
            ELSE max(sales_dt) - max(CASE WHEN pos_item_qty > 0 THEN sales_dt END) END AS INTEGER) AS zero_run,
       CAST(max(sales_dt) - max(CASE WHEN pos_item_qty > 0 THEN sales_dt END) AS INTEGER) AS days_since_sale
FROM ({CURRENT_POS_SQL}) GROUP BY 1, 2"""
