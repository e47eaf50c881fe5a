"""Reference data: pay-cycle profile per store, country calendar with holiday
distance, and item groups sharing UPC codes."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsight.functions.keys import canonical_item_id, clean_state, strip_space
from shelfsight.operators.graph import connected_components
from shelfsight.operators.tables import write_partitioned
from shelfsight.plans.common import Tables
from shelfsight.session import table_path


def pay_cycle_frame(stores: DataFrame, pay_cycle: DataFrame) -> DataFrame:
    """31 rows per store: the pay index of its state, or of DEFAULT when the state
    is unknown, empty, not profiled, or the store is outside the US."""
    states = pay_cycle.select(clean_state("state").alias("state_used")).distinct().withColumn("_known", F.lit(True))
    s = stores.dropDuplicates(["organization_unit_num"]).select(
        "organization_unit_num", "country_code", clean_state("state").alias("state_used"))
    s = s.join(states, "state_used", "left")
    use = F.when(F.col("_known") & (strip_space("country_code") == "US"), F.col("state_used")).otherwise(F.lit("DEFAULT"))
    s = s.select("organization_unit_num", use.alias("state_used"))
    days = s.withColumn("day_of_month", F.explode(F.sequence(F.lit(1), F.lit(31))))
    prof = pay_cycle.select(clean_state("state").alias("state_used"), "day_of_month", "pay_index") \
        .dropDuplicates(["state_used", "day_of_month"])
    return days.join(prof, ["state_used", "day_of_month"], "left").select(
        "organization_unit_num", "state_used", F.col("day_of_month").cast("int"), "pay_index")


def pay_cycle_index(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pay_cycle_frame(t.store_master, t.pay_cycle)


WEEKDAYS = ["sun", "mon", "tue", "wed", "thu", "fri", "sat"]


def calendar_frame(holidays: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """One row per country and day with calendar parts and signed holiday distance.

    Nearest holidays come from two running windows over each country's days
    (last holiday at or before, first at or after), not from a join of every
    day with every holiday. A country's window holds its calendar days: bounded.
    """
    hol = holidays.select("country_code", F.col("holiday_date").alias("d")).distinct()
    countries = hol.select("country_code").distinct()
    days = countries.withColumn("d", F.explode(F.sequence(F.lit(start), F.lit(end))))
    both = days.withColumn("_cal", F.lit(True)).join(hol.withColumn("_hol", F.lit(True)), ["country_code", "d"], "full")
    w = Window.partitionBy("country_code").orderBy("d")
    hd = F.when(F.col("_hol"), F.col("d"))
    both = both.withColumn("_prev", F.last(hd, True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    both = both.withColumn("_next", F.first(hd, True).over(w.rowsBetween(0, Window.unboundedFollowing)))
    cal = both.where(F.col("_cal"))
    to_next = F.datediff("_next", "d")
    to_prev = F.datediff("_prev", "d")
    dist = (F.when(F.col("_next").isNull() & F.col("_prev").isNull(), F.lit(-366))
            .when(F.col("_prev").isNull(), to_next).when(F.col("_next").isNull(), to_prev)
            .when(to_next <= -to_prev, to_next).otherwise(to_prev))
    out = cal.select("country_code", F.col("d").alias("cal_date"), F.dayofweek("d").alias("day_of_week"),
                     F.dayofmonth("d").alias("day_of_month"), F.weekofyear("d").alias("week_of_year"),
                     F.month("d").alias("month"), F.year("d").alias("year"), dist.cast("int").alias("days_to_holiday"),
                     F.coalesce(F.col("_hol"), F.lit(False)).cast("int").alias("is_holiday"))
    out = out.withColumn("holiday_window", (F.abs("days_to_holiday") <= 3).cast("int"))
    for i, name in enumerate(WEEKDAYS, start=1):
        out = out.withColumn(f"dow_{name}", (F.col("day_of_week") == i).cast("int"))
    return out


def calendar_dim(spark: SparkSession, data_dir: str, start: str = "2021-01-03", end: str = "2023-12-30",
                 out_dir: str | None = None) -> DataFrame:
    """Country-day calendar, written partitioned by country_code."""
    cal = calendar_frame(Tables(spark, data_dir).holiday_calendar, _dt.date.fromisoformat(start),
                         _dt.date.fromisoformat(end))
    path = table_path(spark, "calendar", out_dir, data_dir)
    write_partitioned(cal, path, ["country_code"], cluster_by=["cal_date"])
    cols = ["country_code", "cal_date", "day_of_week", "day_of_month", "week_of_year", "month", "year",
            "days_to_holiday", "is_holiday", "holiday_window"]
    return spark.read.schema(cal.schema).parquet(path).select(*cols)


def item_code_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items sharing UPC codes, grouped transitively, named by their smallest code.

    Items and codes form a bipartite graph (edges item-code, never item-item
    pairs). Node ids put codes before items ('0'+code < '1'+item), so the
    smallest node of a component is its smallest code.
    """
    items = Tables(spark, data_dir).item_master
    pairs = items.select(canonical_item_id("retailer_item_id").alias("item"),
                         F.explode("upc_codes").alias("code")).withColumn("code", strip_space("code"))
    pairs = pairs.where(F.col("code").isNotNull() & (F.col("code") != "")).distinct()
    edges = pairs.select(F.concat(F.lit("1"), "item").alias("src"), F.concat(F.lit("0"), "code").alias("dst"))
    comp = connected_components(edges)
    item_comp = comp.where(F.col("node").startswith("1")).select(
        F.expr("substring(node, 2)").alias("retailer_item_id"), F.expr("substring(component, 2)").alias("group_code"))
    sizes = item_comp.groupBy("group_code").agg(F.count(F.lit(1)).alias("group_size"))
    return item_comp.join(sizes, "group_code").select("retailer_item_id", "group_code", "group_size")
