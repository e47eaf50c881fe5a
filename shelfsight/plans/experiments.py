"""Store experiments: blocked random assignment, weekly A/B readout, balance
check (two-sample Kolmogorov-Smirnov), matched-control effect and zero-week
profile by arm."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsight.functions.stats import kolmogorov_sf
from shelfsight.operators.knn import exact_knn
from shelfsight.operators.ordering import global_row_number, running_totals
from shelfsight.plans.common import Tables, current_pos

START = "2023-07-02"
WEEK0 = _dt.date(2021, 1, 3)
N_WEEKS = 156


def assign_frame(current: DataFrame, stores: DataFrame, seed: int = 7, block: int = 2,
                 period: tuple | None = None) -> DataFrame:
    """Stores by volume (desc, then id) cut into blocks of ``block``; floor(block/2)
    random stores of each full block go to test (a last block of one is control)."""
    cur = current if period is None else current.where(F.col("sales_dt").between(F.lit(period[0]), F.lit(period[1])))
    vol = cur.groupBy("organization_unit_num").agg(F.sum("pos_item_qty").alias("volume"))
    s = stores.select("organization_unit_num").distinct().join(vol, "organization_unit_num", "left")
    s = s.withColumn("volume", F.coalesce("volume", F.lit(0.0)))
    ranked = global_row_number(s, [-F.col("volume"), F.col("organization_unit_num")], "_rn")
    ranked = ranked.withColumn("block_id", ((F.col("_rn") - 1) / block).cast("int") + 1)
    w = Window.partitionBy("block_id")  # a block holds ``block`` stores
    ranked = ranked.withColumn("_size", F.count(F.lit(1)).over(w))
    ranked = ranked.withColumn("_draw", F.row_number().over(w.orderBy(F.xxhash64(F.lit(seed), "organization_unit_num"),
                                                                      "organization_unit_num")))
    n_test = F.floor(F.least(F.col("_size"), F.lit(block)) / 2)
    arm = F.when(F.col("_draw") <= n_test, "test").otherwise("control")
    return ranked.select("organization_unit_num", "volume", F.col("block_id").cast("int"), arm.alias("arm"))


def _arms(spark: SparkSession, data_dir: str, seed: int = 7):
    t = Tables(spark, data_dir)
    current = current_pos(t.pos_daily, t.store_master)
    return t, current, assign_frame(current, t.store_master, seed)


def experiment_assign(spark: SparkSession, data_dir: str, seed: int = 7, block: int = 2) -> DataFrame:
    t = Tables(spark, data_dir)
    return assign_frame(current_pos(t.pos_daily, t.store_master), t.store_master, seed, block)


def ab_frame(current: DataFrame, arms: DataFrame, start: str = START) -> DataFrame:
    d0 = _dt.date.fromisoformat(start)
    n = arms.groupBy().agg(F.sum((F.col("arm") == "test").cast("long")).alias("n_t"),
                           F.sum((F.col("arm") == "control").cast("long")).alias("n_c"))
    cur = current.where(F.col("sales_dt") >= F.lit(d0)).join(arms.select("organization_unit_num", "arm"),
                                                             "organization_unit_num")
    wk = F.date_add(F.lit(d0), (F.floor(F.datediff("sales_dt", F.lit(d0)) / 7) * 7).cast("int"))
    is_t, is_c = F.col("arm") == "test", F.col("arm") == "control"
    g = cur.groupBy(wk.alias("week_start")).agg(
        F.coalesce(F.sum(F.when(is_t, F.col("pos_item_qty"))), F.lit(0.0)).alias("test_units"),
        F.coalesce(F.sum(F.when(is_c, F.col("pos_item_qty"))), F.lit(0.0)).alias("control_units"),
        F.coalesce(F.sum(F.when(is_t, F.col("pos_amt"))), F.lit(0)).cast("decimal(25,2)").alias("test_sales"),
        F.coalesce(F.sum(F.when(is_c, F.col("pos_amt"))), F.lit(0)).cast("decimal(25,2)").alias("control_sales"))
    g = g.crossJoin(F.broadcast(n))
    tups = F.try_divide(F.col("test_units"), F.col("n_t").cast("double"))
    cups = F.try_divide(F.col("control_units"), F.col("n_c").cast("double"))
    g = g.withColumn("test_units_per_store", tups).withColumn("control_units_per_store", cups)
    impact = F.when(F.col("control_units_per_store") != 0,
                    100 * (F.try_divide(F.col("test_units_per_store"), F.col("control_units_per_store")) - 1))
    return g.select("week_start", "test_units", "control_units", "test_sales", "control_sales",
                    "test_units_per_store", "control_units_per_store", impact.alias("impact_pct"))


def ab_weekly_result(spark: SparkSession, data_dir: str, start: str = START, seed: int = 7) -> DataFrame:
    _, current, arms = _arms(spark, data_dir, seed)
    return ab_frame(current, arms, start)


METRICS = ["total_units", "total_sales", "distinct_items", "days_with_data"]


def ks_two_sample(values: DataFrame, level: float = 0.05) -> DataFrame:
    """Per metric: D = max |F_test - F_control| over the pooled values, asymptotic p-value.

    Values are reduced to (metric, value) counts per arm and cumulated with the
    skew-safe running totals.
    """
    counts = values.groupBy("metric", "value").agg(F.sum((F.col("arm") == "test").cast("long")).alias("k_t"),
                                                   F.sum((F.col("arm") == "control").cast("long")).alias("k_c"))
    cum = running_totals(counts, [F.col("value")], {"c_t": F.col("k_t"), "c_c": F.col("k_c")}, ["metric"])
    sizes = values.groupBy("metric").agg(F.sum((F.col("arm") == "test").cast("long")).alias("n_test"),
                                         F.sum((F.col("arm") == "control").cast("long")).alias("n_control"))
    cum = cum.join(sizes, "metric")
    gap = F.abs(F.try_divide(F.col("c_t"), F.col("n_test")) - F.try_divide(F.col("c_c"), F.col("n_control")))
    d = cum.groupBy("metric", "n_test", "n_control").agg(F.max(gap).alias("d_stat"))
    ok = (F.col("n_test") > 0) & (F.col("n_control") > 0)
    en = F.col("n_test") * F.col("n_control") / (F.col("n_test") + F.col("n_control")).cast("double")
    p = F.when(ok, kolmogorov_sf(F.sqrt(en) * F.col("d_stat")))
    return d.select("metric", "n_test", "n_control", F.when(ok, F.col("d_stat")).alias("d_stat"), p.alias("p_value"),
                    F.when(ok, p > level).alias("balanced"))


def ks_balance(spark: SparkSession, data_dir: str, start: str = START, seed: int = 7) -> DataFrame:
    """Are test and control alike before the start? One KS test per pre-period metric."""
    _, current, arms = _arms(spark, data_dir, seed)
    pre = current.where(F.col("sales_dt") < F.lit(_dt.date.fromisoformat(start)))
    m = pre.groupBy("organization_unit_num").agg(
        F.sum("pos_item_qty").alias("total_units"), F.sum("pos_amt").cast("double").alias("total_sales"),
        F.count_distinct("retailer_item_id").cast("double").alias("distinct_items"),
        F.count_distinct("sales_dt").cast("double").alias("days_with_data"))
    m = arms.select("organization_unit_num", "arm").join(m, "organization_unit_num", "left").fillna(0.0, METRICS)
    long = m.select("arm", F.inline(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
                                               for c in METRICS])))
    return ks_two_sample(long)


def weekly_store_units(current: DataFrame, lo: _dt.date, weeks: int) -> DataFrame:
    """Per store, array of ``weeks`` weekly unit totals starting at ``lo`` (0 for empty weeks)."""
    hi = lo + _dt.timedelta(days=7 * weeks - 1)
    rows = current.where(F.col("sales_dt").between(F.lit(lo), F.lit(hi)))
    w = F.floor(F.datediff("sales_dt", F.lit(lo)) / 7).cast("int")
    per = rows.groupBy("organization_unit_num", w.alias("w")).agg(F.sum("pos_item_qty").alias("u"))
    per = per.groupBy("organization_unit_num").agg(F.map_from_entries(F.collect_list(F.struct("w", "u"))).alias("_m"))
    return per.select("organization_unit_num", F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)),
                                                          lambda i: F.coalesce(F.col("_m")[i], F.lit(0.0))).alias("vec"))


def matched_control_effect(spark: SparkSession, data_dir: str, start: str = START, k: int = 3, weeks: int = 12,
                           seed: int = 7) -> DataFrame:
    """Diff-in-diff of each test store against its k nearest control stores on
    the 12 pre-period weekly totals (exact neighbours, blocked, no all-pairs join)."""
    _, current, arms = _arms(spark, data_dir, seed)
    d0 = _dt.date.fromisoformat(start)
    pre = weekly_store_units(current, d0 - _dt.timedelta(days=7 * weeks), weeks)
    post = weekly_store_units(current, d0, weeks)
    base = arms.select("organization_unit_num", "arm").join(pre, "organization_unit_num", "left")
    base = base.withColumn("vec", F.coalesce("vec", F.array_repeat(F.lit(0.0), weeks)))
    q = base.where(F.col("arm") == "test").select(F.col("organization_unit_num").alias("id"), "vec")
    c = base.where(F.col("arm") == "control").select(F.col("organization_unit_num").alias("id"), "vec")
    nn = exact_knn(q, c, k, metric="euclidean", self_zero=False)
    avg = F.aggregate("vec", F.lit(0.0), lambda a, x: a + x) / weeks
    levels = base.select("organization_unit_num", avg.alias("pre")).join(
        post.select("organization_unit_num", avg.alias("post")), "organization_unit_num", "left").fillna(0.0, ["post"])
    ctrl = nn.join(levels.withColumnRenamed("organization_unit_num", "neighbour_id"), "neighbour_id") \
        .groupBy("query_id").agg(F.array_sort(F.collect_list("neighbour_id")).alias("matched_stores"),
                                 F.avg("pre").alias("control_pre"), F.avg("post").alias("control_post"))
    out = ctrl.join(levels.withColumnRenamed("organization_unit_num", "query_id"), "query_id")
    effect = (F.col("post") - F.col("pre")) - (F.col("control_post") - F.col("control_pre"))
    return out.select(F.col("query_id").alias("organization_unit_num"), "matched_stores",
                      F.col("pre").alias("test_pre"), F.col("post").alias("test_post"), "control_pre", "control_post",
                      effect.alias("effect"))


def zero_weeks_profile(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Missing, zero and trailing-missing weeks per store, with its arm."""
    _, current, arms = _arms(spark, data_dir, seed)
    w = F.floor(F.datediff("sales_dt", F.lit(WEEK0)) / 7).cast("int")
    wk = current.where(w.between(0, N_WEEKS - 1)).groupBy("organization_unit_num", w.alias("w")).agg(
        F.sum("pos_item_qty").alias("u"))
    per = wk.groupBy("organization_unit_num").agg(F.count(F.lit(1)).alias("_weeks"),
                                                  F.sum((F.coalesce("u", F.lit(0.0)) <= 0).cast("int")).alias("zero_weeks"),
                                                  F.max("w").alias("_last"))
    out = arms.select("organization_unit_num", "arm").join(per, "organization_unit_num", "left")
    return out.select("organization_unit_num", "arm",
                      (F.lit(N_WEEKS) - F.coalesce("_weeks", F.lit(0))).cast("int").alias("missing_weeks"),
                      F.coalesce("zero_weeks", F.lit(0)).cast("int").alias("zero_weeks"),
                      F.when(F.col("_last").isNull(), F.lit(N_WEEKS)).otherwise(N_WEEKS - 1 - F.col("_last"))
                      .cast("int").alias("trailing_missing"))
