"""Audits, alert checks, demand curves, file loads and app sessions on hand-made rows, against plain versions."""

from __future__ import annotations

import collections
import datetime as dt
import hashlib
import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfsight.functions.splines import bspline_basis
from shelfsight.operators.compare import row_counts
from shelfsight.plans import checks, demand

DAY = dt.date(2023, 1, 2)  # a Monday
SERIES = "organization_unit_num long, retailer_item_id string"
day = lambda n: DAY + dt.timedelta(n)


def test_chain_stops_at_the_first_empty_stage(spark):
    rows = [(1, DAY, 5, 3), (1, day(1), None, 0), (1, day(3), 5, 0), (2, day(3), 1, 1), (9, day(9), 1, 1)]
    valued = spark.createDataFrame(rows, "organization_unit_num long, sales_dt date, baseline_qty int, lost_sales_amt int")
    alerts = spark.createDataFrame([(1, DAY), (1, day(3))], "organization_unit_num long, sales_dt date")
    stores = spark.createDataFrame([(1, "shop"), (2, "mart")], "organization_unit_num long, retailer string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in checks.chain_frame(valued, alerts, stores).collect()}
    assert {k: v for k, v in got.items() if k[0] == "shop"} == {("shop", DAY): (1, 1, 1, 1, None), ("shop", day(1)): (1, 0, 0, 0, "baselines"), ("shop", day(2)): (0, 0, 0, 0, "sales"), ("shop", day(3)): (1, 1, 0, 1, "losses")}
    assert len(got) == 8 and got["mart", day(3)] == (1, 1, 1, 0, "alerts")


def test_the_chain_reads_its_inputs_once(spark):
    valued = spark.createDataFrame([(1, DAY, 5, 3)], "organization_unit_num long, sales_dt date, baseline_qty int, lost_sales_amt int")
    stores = spark.createDataFrame([(1, "shop")], "organization_unit_num long, retailer string")
    plan = checks.chain_frame(valued, valued, stores)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") == 3  # the saved counts, for retailers, first and last date, and the result


def test_limits_count_alerts_as_a_plain_loop_does(spark):
    draw = random.Random(6)
    losses = {(s, i, day(d)): draw.randint(-12, 12) for s in range(3) for i in "ab" for d in range(12) if draw.random() < 0.8}
    df = spark.createDataFrame([(*k, v) for k, v in losses.items()], f"{SERIES}, sales_dt date, v int").selectExpr("* except (v)", "cast(v as decimal(15,2)) lost_sales_amt")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in checks.threshold_frame(df, spark.createDataFrame([("a", "acme")], "retailer_item_id string, client string")).collect()}
    want = {}
    for client, item in (("acme", "a"), ("unknown", "b")):
        pairs = {(s, d) for s, i, d in losses if i == item}
        for method, value in (("net", lambda v: v), ("loss_only", lambda v: max(v, 0))):
            sums = {k: value(v) + value(losses.get((k[0], k[1], k[2] - dt.timedelta(1)), 0)) for k, v in losses.items() if k[1] == item}
            for low in (0, 3, 10, 20):
                hit = {k: v for k, v in sums.items() if v > 0 and v >= low}
                want[client, method, low] = (len(hit), len({k[0] for k in hit}), Decimal(sum(hit.values())), len(hit) / len(pairs))
    assert got == want


def test_baselines_above_all_earlier_sales_are_implausible(spark):
    rows = [(1, "a", DAY, 9.0, None), (1, "a", day(1), 2.0, 9), (1, "a", day(2), None, 10), (1, "a", day(3), 50.0, 10), (1, "a", day(4), 1.0, 11), (2, "a", DAY, None, 1), (2, "a", day(1), None, 1)]
    ruled = spark.createDataFrame(rows, f"{SERIES}, sales_dt date, pos_item_qty double, baseline_qty int").selectExpr("*", "3L n_points", "1 lost_sales_amt", "sales_dt > '2023-01-04' is_slow")
    got = checks.implausible_frame(ruled).collect()
    assert sorted((r.organization_unit_num, r.sales_dt, r.highest_qty, r.raised_alert) for r in got) == [(1, day(2), 9.0, False), (1, day(3), 9.0, True), (2, day(1), 0.0, False)]


def test_coverage_gives_the_first_reason(spark):
    recent = spark.createDataFrame([(1, "a", 4), (1, "a", 2), (2, "a", 2), (3, "a", None), (1, "b", 5), (1, "x", 7)], f"{SERIES}, pos_amt int")
    eligibility = spark.createDataFrame([(1, "a", 50, True), (2, "a", 3, False), (3, "a", 50, False), (1, "b", 50, True)], f"{SERIES}, n_positive_days long, eligible boolean")
    owned = spark.createDataFrame([("a", "acme"), ("b", "acme")], "retailer_item_id string, client string")
    got = checks.coverage_frame(recent, spark.createDataFrame([("a",), ("a",)], "retailer_item_id string"), eligibility, owned).collect()
    assert sorted((r.client, r.status, r.n_series, float(r.sales), round(r.sales_share, 4)) for r in got) == [
        ("acme", "forecast", 1, 6.0, 0.4615), ("acme", "no_recent_sale", 1, 0.0, 0.0), ("acme", "not_approved", 1, 5.0, 0.3846), ("acme", "short_history", 1, 2.0, 0.1538), ("unknown", "not_approved", 1, 7.0, 1.0)]


def test_cubic_basis_adds_up_to_one_and_matches_its_formula(spark):
    got = np.array([r.b for r in spark.range(1, 367).select(bspline_basis(F.col("id").cast("double"), 1, 366, 17).alias("b")).collect()])
    assert got.shape == (366, 20) and np.allclose(got.sum(axis=1), 1)
    u = (np.arange(366) / 365 * 17)[:, None] - np.arange(-3, 17)  # distance from where each spline starts
    piece = [u**3, -3 * u**3 + 12 * u**2 - 12 * u + 4, 3 * u**3 - 24 * u**2 + 60 * u - 44, (4 - u) ** 3]
    assert np.allclose(got, np.select([(u >= k) & (u < k + 1) for k in range(4)], piece, 0) / 6)


def test_season_curve_recovers_a_cubic(spark):
    curve = lambda x: 5 + (x / 100) ** 3 - 2 * (x / 100) ** 2
    year = [dt.date(2023, 1, 1) + dt.timedelta(k) for k in range(365)]
    rows = [("all", d, curve(d.timetuple().tm_yday) + e) for d in year for e in (-1.0, 1.0)] + [("half", d, 2.0) for d in year[:200]]
    got = collections.defaultdict(dict)
    for r in demand.season_frame(spark.createDataFrame(rows, "category string, sales_dt date, units double")).collect():
        got[r.category][r.day_of_year] = r
    mean = np.mean([r[2] for r in rows if r[0] == "all"])
    assert len(got["all"]) == 366 and got["all"][366].n_points == 0
    assert all(r.season_units == pytest.approx(curve(x), abs=1e-6) and r.season_index == pytest.approx(curve(x) / mean) for x, r in got["all"].items())
    assert {(r.season_units, r.season_index) for r in got["half"].values()} == {(None, None)}


def test_demand_model_beats_the_mean_and_sees_no_later_week(spark):
    draw = random.Random(4)
    rows = [(s, i, DAY + dt.timedelta(7 * w), float(10 * s + 3 * w % 5 + draw.randint(0, 2))) for s in range(1, 7) for i in "ab" for w in range(40)]
    current = spark.createDataFrame(rows, f"{SERIES}, sales_dt date, pos_item_qty double")
    items = spark.createDataFrame([("00a", "food", 1.0, None, True)], "retailer_item_id string, category string, base_price double, case_pack int, approved boolean")
    stores = spark.createDataFrame([(1, "r", None, 5)], "organization_unit_num long, retailer string, country_code string, sq_ft int")
    known = demand.demand_rows(current, items, stores).cache()
    assert known.count() == 12 * 39 and known.where("part = 'test'").count() == 12 * 8
    last = current.agg(F.max("sales_dt")).first()[0]
    later = demand.demand_rows(current.withColumn("pos_item_qty", F.when(F.col("sales_dt") == last, 999.0).otherwise(F.col("pos_item_qty"))), items, stores)
    assert known.drop("units").exceptAll(later.drop("units")).isEmpty()
    model, tried = demand.fit_demand(known.where("part = 'train'"))
    test = model.transform(known.where("part = 'test'")).select("units", F.expm1("prediction").alias("p")).toPandas()
    mean = known.where("part = 'train'").agg(F.avg("units")).first()[0]
    assert ((test.units - test.p) ** 2).mean() < 0.2 * ((test.units - mean) ** 2).mean() and len(tried) == 2


def test_rows_are_counted_after_their_shuffle_only(spark):
    rows = spark.createDataFrame([(1, 0.0), (1, -0.0), (2, float("nan"))], "k long, v double")
    counts = row_counts(rows, rows.where("k = 1"))
    assert sorted((r.k, r.n_original, r.n_copy) for r in counts.collect()) == [(1, 2, 2), (2, 1, 0)]
    plan = row_counts(rows, rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Exchange") > plan.rindex("HashAggregate")
