"""Shared inputs of the jobs: table access and the current POS rows."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsight.functions.keys import canonical_item_id, nan_to_null
from shelfsight.operators.spread import spread
from shelfsight.sources.tables import read_table

SERIES = ["organization_unit_num", "retailer_item_id"]
SERIES_DAY = [*SERIES, "sales_dt"]
HOT_ITEM = "100004271"


class Tables:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def current_pos(self) -> DataFrame:
        return current_pos(self.pos_daily, self.store_master)


def validate_pos(pos_raw: DataFrame, stores: DataFrame | None = None) -> DataFrame:
    """Raw POS rows with canonical item id, NaN as null and a ``reject_reason``.

    A row is rejected when its store is unknown (only checked when ``stores``
    is given), its canonical item id is empty, or it is dated after the day it
    was loaded.
    """
    df = (pos_raw.withColumn("raw_item_id", F.col("retailer_item_id"))
          .withColumn("retailer_item_id", canonical_item_id("raw_item_id"))
          .withColumn("pos_item_qty", nan_to_null("pos_item_qty"))
          .withColumn("on_hand_inventory_qty", nan_to_null("on_hand_inventory_qty"))
          .withColumn("unit_price", nan_to_null("unit_price")))
    unknown_store = F.lit(False)
    if stores is not None:
        known = stores.select("organization_unit_num").distinct().withColumn("_known", F.lit(True))
        df = df.join(known, "organization_unit_num", "left")
        unknown_store = F.col("_known").isNull()
    reason = (F.when(unknown_store, "unknown_store")
              .when(F.col("retailer_item_id") == "", "empty_item_id")
              .when(F.col("sales_dt") > F.to_date("load_ts"), "sales_after_load"))
    out = df.withColumn("reject_reason", reason)
    return out.drop("_known") if stores is not None else out


def current_pos(pos_raw: DataFrame, stores: DataFrame | None = None, weekdays: bool = False, only: DataFrame | None = None) -> DataFrame:
    """Current POS rows: one per (store, canonical item, day), newest load wins.

    Ties on load time: smallest raw id, then largest quantity (nulls last).
    ``n_versions`` counts the good rows of the key, repeats included.

    The rows are hash-partitioned by series (store, item) before the
    de-duplication, so this and every later per-series window share
    that one shuffle. Few rows are delivered twice, so combining them before the
    shuffle would save little and cost a second sort. A series holds one row per
    day and delivery, so partitions stay bounded even when one item is sold everywhere.
    Almost every key has a single row: ranking a key's rows moves each row once,
    where an aggregate would copy and compare the order for each column.

    With ``weekdays``, rows have their ``sales_weekday`` and lie sorted by it within a
    series: the baseline then needs no sort of its own. ``only`` holds the series to keep.
    """
    good = validate_pos(pos_raw, stores).where(F.col("reject_reason").isNull()).drop("reject_reason")
    if only is not None:
        # The join's shuffle serves the rows too. With one side spread, neither is packed into few, large partitions.
        kept = spread(only.select(*SERIES), *SERIES).distinct()
        good = good.join(kept.hint("shuffle_hash"), SERIES, "left_semi")  # a merge would sort all rows once more
    if weekdays:
        good = good.withColumn("sales_weekday", F.weekday("sales_dt"))
    good = spread(good, *SERIES)
    order = [-F.unix_micros(F.col("load_ts").cast("timestamp")), F.col("raw_item_id"),
             F.col("pos_item_qty").isNull(), -F.col("pos_item_qty")]
    key_columns = [*SERIES, "sales_weekday", "sales_dt"] if weekdays else SERIES_DAY
    key = Window.partitionBy(*key_columns)
    ranked = good.withColumns({"_rank": F.row_number().over(key.orderBy(*order)), "n_versions": F.count(F.lit(1)).over(key)})
    others = [c for c in good.columns if c not in SERIES_DAY]
    return ranked.where(F.col("_rank") == 1).select(*SERIES_DAY, *others, "n_versions")


CLEAN_COLUMNS = ["organization_unit_num", "retailer_item_id", "sales_dt", "pos_item_qty", "pos_amt",
                 "on_hand_inventory_qty", "unit_price", "load_ts", "n_versions"]


def max_sales_date(current: DataFrame):
    """Latest sales date (a single scalar job; used to pin date parameters as literals)."""
    return current.agg(F.max("sales_dt")).first()[0]


def unit_price_of_row() -> "F.Column":
    """Price of a current row: unit_price when positive, else amount over quantity."""
    up = F.col("unit_price")
    derived = F.when((F.col("pos_amt") > 0) & (F.col("pos_item_qty") > 0),
                     F.col("pos_amt").cast("double") / F.col("pos_item_qty"))
    return F.when(up.isNotNull() & ~F.isnan(up) & (up > 0), up).otherwise(derived)


# ---------------------------------------------------------------- reference SQL
# DuckDB text of the current POS rows, used by the reference queries that test
# the jobs (tables registered as views under their own names).
_EDGE_SPACE_SQL = r"'^[\s\p{Z}]+|[\s\p{Z}]+$'"


def canonical_item_sql(col: str) -> str:
    return f"regexp_replace(regexp_replace({col}, {_EDGE_SPACE_SQL}, '', 'g'), '^0+', '')"


def current_pos_sql(known_stores: bool = False) -> str:
    """DuckDB SELECT of the current POS rows (same rules as ``current_pos``)."""
    store_check = ("AND organization_unit_num IN (SELECT organization_unit_num FROM store_master)"
                   if known_stores else "")
    return f"""
    SELECT organization_unit_num, item AS retailer_item_id, sales_dt, qty AS pos_item_qty, pos_amt,
           oh AS on_hand_inventory_qty, up AS unit_price, load_ts, n_versions, retailer, client, country_code
    FROM (
      SELECT *, row_number() OVER (PARTITION BY organization_unit_num, item, sales_dt
                                   ORDER BY load_ts DESC, retailer_item_id ASC, qty DESC NULLS LAST) AS rn,
                count(*) OVER (PARTITION BY organization_unit_num, item, sales_dt) AS n_versions
      FROM (
        SELECT *, {canonical_item_sql('retailer_item_id')} AS item,
               CASE WHEN isnan(pos_item_qty) THEN NULL ELSE pos_item_qty END AS qty,
               CASE WHEN isnan(on_hand_inventory_qty) THEN NULL ELSE on_hand_inventory_qty END AS oh,
               CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS up
        FROM pos_daily) v
      WHERE item <> '' AND sales_dt <= CAST(load_ts AS DATE) {store_check}) r
    WHERE rn = 1"""


CURRENT_POS_SQL = current_pos_sql(False)
CURRENT_POS_KNOWN_STORES_SQL = current_pos_sql(True)

POS_INGEST_SQL = f"""
SELECT organization_unit_num, retailer_item_id, sales_dt, pos_item_qty, pos_amt, on_hand_inventory_qty,
       unit_price, load_ts, n_versions
FROM ({CURRENT_POS_KNOWN_STORES_SQL})"""
