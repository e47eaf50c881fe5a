"""POS feed jobs: clean ingest, incremental load, restatements, series grid,
eligibility, key spellings and feed checks."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsight.functions.keys import canonical_item_id, nan_to_null, padded_id, strip_space
from shelfsight.operators.pick import pick_one
from shelfsight.operators.series import densify_days
from shelfsight.operators.tables import VersionedTable, write_partitioned
from shelfsight.plans.common import (CLEAN_COLUMNS, CURRENT_POS_SQL, POS_INGEST_SQL, SERIES, SERIES_DAY, Tables,
                                     canonical_item_sql, current_pos, validate_pos)
from shelfsight.session import table_path


def pos_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw feed -> clean current table partitioned by sales_dt, bad rows quarantined.

    A rerun overwrites only the sales_dt partitions present in the new data.
    """
    t = Tables(spark, data_dir)
    checked = validate_pos(t.pos_daily, t.store_master)
    quarantine = checked.where(F.col("reject_reason").isNotNull())
    write_partitioned(quarantine, table_path(spark, "pos_quarantine", out_dir, data_dir), ["sales_dt"], cluster_by=SERIES)
    clean = current_pos(t.pos_daily, t.store_master).select(*CLEAN_COLUMNS)
    path = table_path(spark, "pos_clean", out_dir, data_dir)
    write_partitioned(clean, path, ["sales_dt"], cluster_by=SERIES)
    return spark.read.schema(clean.schema).parquet(path).select(*CLEAN_COLUMNS)


def _newest_loads(rows: DataFrame) -> DataFrame:
    """Newest load wins per key; n_versions adds up. Batches are cut on load_ts,
    so equal load times never meet across batches."""
    order = [-F.unix_micros(F.col("load_ts").cast("timestamp"))]
    merged = pick_one(rows.repartition(*SERIES), SERIES_DAY, order, counts={"n_versions": F.sum("n_versions")})
    return merged.select(*CLEAN_COLUMNS)


def incremental_load(spark: SparkSession, pos_raw: DataFrame, stores: DataFrame, table: VersionedTable,
                     cut: _dt.datetime) -> bool:
    """One run: merge rows loaded in (stored mark, cut] into the clean table.

    The new high-water mark is committed in the same manifest row as the new
    table version, so a run stopped before its commit leaves both untouched
    and can simply be repeated. Returns False (and writes nothing) when no
    row is new.
    """
    mark = table.high_water_mark()
    window = F.col("load_ts") <= F.lit(cut)
    if mark is not None:
        window = window & (F.col("load_ts") > F.lit(mark))
    batch_raw = pos_raw.where(window)
    new_mark = batch_raw.agg(F.max("load_ts")).first()[0]
    if new_mark is None:
        return False
    batch = current_pos(batch_raw, stores).select(*CLEAN_COLUMNS)
    table.merge(batch, SERIES_DAY, "sales_dt", _newest_loads, high_water_mark=new_mark)
    return True


def pos_incremental_load(spark: SparkSession, data_dir: str, cuts: list | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Apply the feed in load-time slices (default: thirds of the load-time span)."""
    t = Tables(spark, data_dir)
    raw = t.pos_daily
    if cuts is None:
        lo, hi = raw.agg(F.min("load_ts"), F.max("load_ts")).first()
        cuts = [lo + (hi - lo) / 3, lo + 2 * (hi - lo) / 3, hi]
    table = VersionedTable(spark, table_path(spark, f"pos_clean_incremental/{_dt.datetime.now():%Y%m%d%H%M%S%f}", out_dir, data_dir))
    for cut in cuts:
        incremental_load(spark, raw, t.store_master, table, cut)
    return table.read().select(*CLEAN_COLUMNS)


def restatement_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-loaded vs latest values of every key loaded more than once."""
    good = validate_pos(Tables(spark, data_dir).pos_daily).where(F.col("reject_reason").isNull())
    good = good.repartition(*SERIES)
    load_us = F.unix_micros(F.col("load_ts").cast("timestamp"))
    tie = [F.col("raw_item_id"), F.col("pos_item_qty").isNull(), -F.col("pos_item_qty")]
    vals = F.struct("pos_item_qty", "pos_amt")
    g = good.groupBy(*SERIES_DAY).agg(
        F.min_by(vals, F.struct(load_us, *tie)).alias("_old"),
        F.min_by(vals, F.struct(-load_us, *tie)).alias("_new"),
        F.count_distinct("load_ts").alias("n_loads"))
    g = g.where(F.col("n_loads") >= 2)
    same = F.col("_old.pos_item_qty").eqNullSafe(F.col("_new.pos_item_qty")) & F.col("_old.pos_amt").eqNullSafe(
        F.col("_new.pos_amt"))
    return g.select(*SERIES_DAY, F.col("_old.pos_item_qty").alias("old_qty"), F.col("_new.pos_item_qty").alias("new_qty"),
                    F.col("_old.pos_amt").alias("old_amt"), F.col("_new.pos_amt").alias("new_amt"),
                    (F.col("_new.pos_item_qty") - F.col("_old.pos_item_qty")).alias("diff_qty"),
                    (~same).alias("changed"), "n_loads")


def day_grid_frame(current: DataFrame) -> DataFrame:
    """Dense store-item-day grid from each series' first to last day."""
    cols = current.select(*SERIES_DAY, "pos_item_qty", "on_hand_inventory_qty", "pos_amt")
    return densify_days(cols, SERIES, "sales_dt", "is_filled")


def store_item_day_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = day_grid_frame(current_pos(Tables(spark, data_dir).pos_daily))
    return grid.select(*SERIES_DAY, "pos_item_qty", "on_hand_inventory_qty", "is_filled")


def eligibility_frame(current: DataFrame, min_days: int = 42, recent_days: int = 28, as_of=None) -> DataFrame:
    pos_day = F.when(F.col("pos_item_qty") > 0, F.col("sales_dt"))
    g = current.groupBy(*SERIES).agg(F.count(pos_day).alias("n_positive_days"), F.min(pos_day).alias("first_sale_dt"),
                                     F.max(pos_day).alias("last_sale_dt"))
    as_of_col = F.lit(as_of) if as_of is not None else F.lit(current.agg(F.max("sales_dt")).first()[0])
    ok = (F.col("n_positive_days") >= min_days) & (F.col("last_sale_dt") >= F.date_sub(as_of_col, recent_days))
    return g.withColumn("eligible", F.coalesce(ok, F.lit(False)))


def series_eligibility(spark: SparkSession, data_dir: str, min_days: int = 42, recent_days: int = 28) -> DataFrame:
    """Series with enough positive-sale days and a recent sale (model-training gate)."""
    return eligibility_frame(current_pos(Tables(spark, data_dir).pos_daily), min_days, recent_days)


def approved_item_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows of approved catalog items; everything when nothing is approved."""
    t = Tables(spark, data_dir)
    return approved_frame(current_pos(t.pos_daily), t.item_master)


def approved_frame(cur: DataFrame, items: DataFrame) -> DataFrame:
    approved = items.where(F.col("approved")).select(canonical_item_id("retailer_item_id").alias("retailer_item_id"))
    if approved.limit(1).count() > 0:
        cur = cur.join(approved.distinct(), "retailer_item_id", "left_semi")
    return cur.select(*SERIES_DAY, "pos_item_qty", "pos_amt")


BLACKOUTS = ((_dt.date(2021, 3, 1), _dt.date(2021, 3, 31)),)


def blackout_training_history(spark: SparkSession, data_dir: str, blackouts: Sequence[tuple[_dt.date, _dt.date]] = BLACKOUTS,
                              out_dir: str | None = None) -> DataFrame:
    """Sales history for model training without abnormal periods; writes the training history table."""
    t = Tables(spark, data_dir)
    out = training_history_frame(approved_frame(current_pos(t.pos_daily, t.store_master), t.item_master), blackouts)
    path = table_path(spark, "training_history", out_dir, data_dir)
    out.write.mode("overwrite").parquet(path)
    return spark.read.schema(out.schema).parquet(path)


def training_history_frame(sales: DataFrame, blackouts: Sequence[tuple[_dt.date, _dt.date]], min_days: int = 84) -> DataFrame:
    """Rows outside all ``blackouts`` (both ends included) of series with ``min_days`` selling days left; unknown and negative figures become 0."""
    for first, last in blackouts:
        sales = sales.where(~F.col("sales_dt").between(F.lit(first), F.lit(last)))
    clean = sales.withColumns({c: F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)).cast(sales.schema[c].dataType) for c in ("pos_item_qty", "pos_amt")})
    selling = F.count_if(F.col("pos_item_qty") > 0).over(Window.partitionBy(*SERIES))
    return clean.withColumn("selling_days", selling).where(F.col("selling_days") >= min_days).select(*SERIES_DAY, "pos_item_qty", "pos_amt")


def item_key_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw item id spelling in sales and visits mapped to its catalog id."""
    t = Tables(spark, data_dir)
    raw = t.pos_daily.select(F.col("retailer_item_id").alias("raw_id")).unionByName(
        t.visit_responses.select(F.col("retailer_item_id").alias("raw_id")))
    g = raw.where(F.col("raw_id").isNotNull()).groupBy("raw_id").agg(F.count(F.lit(1)).alias("n_rows"))
    catalog = t.item_master.select(canonical_item_id("retailer_item_id").alias("canonical_id")).distinct() \
        .withColumn("in_catalog", F.lit(True))
    g = g.withColumn("canonical_id", canonical_item_id("raw_id")).join(catalog, "canonical_id", "left")
    return g.select("raw_id", "canonical_id", padded_id("canonical_id", 15).alias("padded_id"),
                    F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"), "n_rows")


def pos_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, keys and units per calendar day of the raw feed, with missing days."""
    raw = Tables(spark, data_dir).pos_daily
    raw = raw.withColumn("item", canonical_item_id("retailer_item_id")).withColumn("qty", nan_to_null("pos_item_qty"))
    daily = raw.groupBy("sales_dt").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("organization_unit_num").alias("n_stores"),
        F.count_distinct("item").alias("n_items"),
        F.count_distinct("organization_unit_num", "item").alias("n_store_items"),
        F.sum("qty").alias("total_units"), F.sum(F.col("qty").isNull().cast("long")).alias("n_null_qty"))
    # The calendar between first and last day: bounded by the date span, built from one row.
    cal = daily.agg(F.explode(F.sequence(F.min("sales_dt"), F.max("sales_dt"))).alias("sales_dt"))
    out = cal.join(daily, "sales_dt", "left")
    zero = F.lit(0).cast("long")
    return out.select("sales_dt", F.coalesce("n_rows", zero).alias("n_rows"), F.coalesce("n_stores", zero).alias("n_stores"),
                      F.coalesce("n_items", zero).alias("n_items"), F.coalesce("n_store_items", zero).alias("n_store_items"),
                      "total_units", F.coalesce("n_null_qty", zero).alias("n_null_qty"),
                      F.col("n_rows").isNull().alias("is_missing"))


class StaleFeedError(RuntimeError):
    """Raised when a retailer's newest sales date is older than allowed."""


def freshness_frame(raw: DataFrame, as_of=None, max_lag: int = 2) -> DataFrame:
    g = raw.groupBy(strip_space("retailer").alias("retailer")).agg(
        F.max("sales_dt").alias("newest_dt"), F.max("load_ts").alias("newest_load"))
    if as_of is None:
        as_of = raw.agg(F.max("sales_dt")).first()[0] + _dt.timedelta(days=1)
    lag = F.datediff(F.lit(as_of), F.col("newest_dt"))
    return g.select("retailer", "newest_dt", "newest_load", lag.alias("lag_days"), (lag <= max_lag).alias("fresh"))


def pos_freshness_check(spark: SparkSession, data_dir: str, as_of=None, max_lag: int = 2,
                        fail_on_stale: bool = True) -> DataFrame:
    """Freshness per retailer; raises StaleFeedError when any retailer is stale."""
    report = freshness_frame(Tables(spark, data_dir).pos_daily, as_of, max_lag)
    if fail_on_stale:
        stale = [r.retailer for r in report.where(~F.col("fresh")).select("retailer").limit(100).collect()]
        if stale:
            raise StaleFeedError(f"stale POS feed for retailers: {stale}")
    return report


# ---------------------------------------------------------------- reference SQL (DuckDB)
_GOOD_ROWS_SQL = f"""
  SELECT *, {canonical_item_sql('retailer_item_id')} AS item,
         CASE WHEN isnan(pos_item_qty) THEN NULL ELSE pos_item_qty END AS qty
  FROM pos_daily"""

RESTATEMENT_COMPARE_SQL = f"""
WITH g AS (SELECT * FROM ({_GOOD_ROWS_SQL}) WHERE item <> '' AND sales_dt <= CAST(load_ts AS DATE)),
o AS (SELECT *, row_number() OVER (PARTITION BY organization_unit_num, item, sales_dt
                                   ORDER BY load_ts, retailer_item_id, qty DESC NULLS LAST) AS r_old,
             row_number() OVER (PARTITION BY organization_unit_num, item, sales_dt
                                ORDER BY load_ts DESC, retailer_item_id, qty DESC NULLS LAST) AS r_new,
             count(DISTINCT load_ts) OVER (PARTITION BY organization_unit_num, item, sales_dt) AS n_loads FROM g)
SELECT a.organization_unit_num, a.item AS retailer_item_id, a.sales_dt, a.qty AS old_qty, b.qty AS new_qty,
       a.pos_amt AS old_amt, b.pos_amt AS new_amt, b.qty - a.qty AS diff_qty,
       NOT (a.qty IS NOT DISTINCT FROM b.qty AND a.pos_amt IS NOT DISTINCT FROM b.pos_amt) AS changed, a.n_loads
FROM o a JOIN o b ON a.organization_unit_num = b.organization_unit_num AND a.item = b.item AND a.sales_dt = b.sales_dt
WHERE a.r_old = 1 AND b.r_new = 1 AND a.n_loads >= 2"""

STORE_ITEM_DAY_GRID_SQL = f"""
WITH cur AS ({CURRENT_POS_SQL}),
b AS (SELECT organization_unit_num, retailer_item_id, min(sales_dt) AS lo, max(sales_dt) AS hi FROM cur GROUP BY 1, 2),
g AS (SELECT organization_unit_num, retailer_item_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS sales_dt
      FROM b)
SELECT g.*, c.pos_item_qty, c.on_hand_inventory_qty, CASE WHEN c.sales_dt IS NULL THEN 1 ELSE 0 END AS is_filled
FROM g LEFT JOIN cur c USING (organization_unit_num, retailer_item_id, sales_dt)"""

SERIES_ELIGIBILITY_SQL = f"""
WITH cur AS ({CURRENT_POS_SQL})
SELECT organization_unit_num, retailer_item_id, count(CASE WHEN pos_item_qty > 0 THEN 1 END) AS n_positive_days,
       min(CASE WHEN pos_item_qty > 0 THEN sales_dt END) AS first_sale_dt,
       max(CASE WHEN pos_item_qty > 0 THEN sales_dt END) AS last_sale_dt,
       coalesce(count(CASE WHEN pos_item_qty > 0 THEN 1 END) >= 42
                AND max(CASE WHEN pos_item_qty > 0 THEN sales_dt END) >= (SELECT max(sales_dt) FROM cur) - 28, false)
         AS eligible
FROM cur GROUP BY 1, 2"""

APPROVED_ITEM_FILTER_SQL = f"""
WITH cur AS ({CURRENT_POS_SQL}),
ap AS (SELECT DISTINCT {canonical_item_sql('retailer_item_id')} AS item FROM item_master WHERE approved)
SELECT organization_unit_num, retailer_item_id, sales_dt, pos_item_qty, pos_amt FROM cur
WHERE (SELECT count(*) FROM ap) = 0 OR retailer_item_id IN (SELECT item FROM ap)"""

ITEM_KEY_NORMALIZE_SQL = f"""
WITH raw AS (SELECT retailer_item_id AS raw_id FROM pos_daily UNION ALL SELECT retailer_item_id FROM visit_responses),
g AS (SELECT raw_id, count(*) AS n_rows FROM raw WHERE raw_id IS NOT NULL GROUP BY 1),
cat AS (SELECT DISTINCT {canonical_item_sql('retailer_item_id')} AS c FROM item_master)
SELECT raw_id, {canonical_item_sql('raw_id')} AS canonical_id,
       right(repeat('0', 15) || {canonical_item_sql('raw_id')}, 15) AS padded_id,
       {canonical_item_sql('raw_id')} IN (SELECT c FROM cat) AS in_catalog, n_rows
FROM g"""

POS_FEED_PROFILE_SQL = f"""
WITH r AS (SELECT *, {canonical_item_sql('retailer_item_id')} AS item,
                  CASE WHEN isnan(pos_item_qty) THEN NULL ELSE pos_item_qty END AS qty FROM pos_daily),
d AS (SELECT sales_dt, count(*) AS n_rows, count(DISTINCT organization_unit_num) AS n_stores,
             count(DISTINCT item) AS n_items, count(DISTINCT (organization_unit_num, item)) AS n_store_items,
             sum(qty) AS total_units, count(*) - count(qty) AS n_null_qty FROM r GROUP BY 1),
c AS (SELECT CAST(unnest(generate_series(min(sales_dt), max(sales_dt), INTERVAL 1 DAY)) AS DATE) AS sales_dt FROM r)
SELECT c.sales_dt, coalesce(n_rows, 0) AS n_rows, coalesce(n_stores, 0) AS n_stores, coalesce(n_items, 0) AS n_items,
       coalesce(n_store_items, 0) AS n_store_items, total_units, coalesce(n_null_qty, 0) AS n_null_qty,
       n_rows IS NULL AS is_missing
FROM c LEFT JOIN d USING (sales_dt)"""

POS_FRESHNESS_SQL = """
SELECT regexp_replace(retailer, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS retailer, max(sales_dt) AS newest_dt,
       max(load_ts) AS newest_load,
       CAST((SELECT max(sales_dt) FROM pos_daily) + 1 - max(sales_dt) AS INTEGER) AS lag_days,
       (SELECT max(sales_dt) FROM pos_daily) + 1 - max(sales_dt) <= 2 AS fresh
FROM pos_daily GROUP BY 1"""
