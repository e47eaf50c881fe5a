"""Gap fills, prices, calendars, experiments, text weights and column profiles on hand-made rows, against plain versions."""

from __future__ import annotations

import collections
import datetime as dt
import math
import random
import statistics

import numpy as np
import pytest
from shelfsight.plans import catalog, experiments, features, similarity
from shelfsight.plans.pos import day_grid_frame

DAY = dt.date(2023, 1, 2)  # a Monday
SERIES = "organization_unit_num long, retailer_item_id string"
day = lambda n: DAY + dt.timedelta(n)


def test_unknown_stock_takes_the_nearest_known_value(spark):
    stock = [None, 5.0, None, None, 8.0, math.nan, None, None, 2.0, None]
    grid = spark.createDataFrame([(1, "a", day(i), v) for i, v in enumerate(stock)] + [(2, "a", DAY, None)], f"{SERIES}, sales_dt date, on_hand_inventory_qty double")
    got = {(r.organization_unit_num, r.sales_dt): (r.on_hand_filled, r.source) for r in features.nearest_fill_frame(grid).collect()}
    known = {i: v for i, v in enumerate(stock) if v is not None and v == v}
    for i in range(len(stock)):
        near = min(known, key=lambda k: (abs(k - i), k))
        assert got[1, day(i)] == (known[near], "own" if near == i else "before" if near < i else "after")
    assert got[2, DAY] == (-1.0, "none")


def test_prices_are_filled_forward_then_backward_then_by_item(spark):
    sold = [(None, None), (2.0, 6), (0.0, 0), (None, None)] + [(None, None)] * 13 + [(1.0, 5)]
    rows = [(1, "a", day(i), q, a) for i, (q, a) in enumerate(sold)] + [(2, "a", DAY, None, None), (2, "b", DAY, None, None)]
    grid = spark.createDataFrame(rows, f"{SERIES}, sales_dt date, pos_item_qty double, pos_amt int")
    got = {(r.organization_unit_num, r.retailer_item_id, (r.sales_dt - DAY).days): (r.filled_price, r.fill_kind) for r in features.price_fill_frame(grid).collect()}
    assert got[1, "a", 0] == (3.0, "backward") and got[1, "a", 1] == (3.0, "own")
    assert all(got[1, "a", i] == (3.0, "forward") for i in range(2, 16)) and got[1, "a", 16] == (5.0, "backward")  # 14 days forward at most
    assert got[2, "a", 0] == (4.0, "item_mean") and got[2, "b", 0] == (None, "none")


def test_missing_days_and_item_prices_move_no_series_to_another_task(spark):
    sold = spark.createDataFrame([(1, "a", DAY, 1.0, 2.0, 3)], f"{SERIES}, sales_dt date, pos_item_qty double, on_hand_inventory_qty double, pos_amt int")
    grid = day_grid_frame(sold)
    assert "Join" not in grid._jdf.queryExecution().executedPlan().toString()
    plan = features.price_fill_frame(grid)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(retailer_item_id") == 1  # the sums of the item means only


def test_regular_price_outlasts_a_discount(spark):
    prices = [10.0, 8.0, 8.0, None, 10.0, 12.0, 10.0, 12.0, 12.0, 12.0]
    rows = spark.createDataFrame([(1, "a", day(i), p) for i, p in enumerate(prices)], f"{SERIES}, sales_dt date, price double")
    got = features.regular_price_frame(rows).orderBy("sales_dt").toPandas()
    assert got.reg_price.tolist() == [10.0] * 7 + [12.0] * 3  # one dear day is no new price, two are
    assert got.days_discounted.tolist() == [0, 1, 2, 2, 0, 0, 0, 0, 0, 0]
    assert got.discount_pct[1] == pytest.approx(20) and math.isnan(got.discount_pct[3])


def test_regular_prices_do_not_depend_on_the_rows_held_at_once(spark):
    rng = random.Random(4)
    rows = [(s, "a", day(i), rng.choice([None, 8.0, 10.0, 12.0])) for s in range(30) for i in range(rng.randint(1, 40))]
    df = spark.createDataFrame(rows, f"{SERIES}, sales_dt date, price double").coalesce(1)
    whole = features.regular_price_frame(df)
    cut = features.regular_price_frame(df, rows_at_once=5)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        assert len(rows) == cut.count() and sorted(map(str, whole.collect())) == sorted(map(str, cut.collect()))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def price_day_by_day(prices: list[float], threshold: float, max_run: int) -> tuple[list[float], list[int]]:
    regular, days, dear, out = math.nan, 0, None, []
    for i, p in enumerate(prices):
        if not math.isnan(p):
            regular = p if math.isnan(regular) else regular
            if p > regular * (1 + threshold):
                if dear == i - 1 and abs(prices[i - 1] - p) <= threshold * p:
                    regular, days, dear = p, 0, None
                    out[-1] = (p, 0)
                else:
                    dear = i
            elif p < regular * (1 - threshold):
                days, dear = days + 1, None
                regular, days = (p, 0) if days >= max_run else (regular, days)
            else:
                days, dear = 0, None
        out.append((regular, days))
    return tuple(map(list, zip(*out, strict=True)))


def test_regular_prices_of_many_series_equal_those_of_each():
    draw = np.random.default_rng(3)
    prices = draw.choice([8.0, 9.9, 10.0, 10.1, 12.0, 12.1, math.nan], (300, 40), p=[0.3, 0.1, 0.2, 0.1, 0.1, 0.1, 0.1])
    regular, runs = features.regular_prices(prices, 0.025, 4)
    for row, one, run in zip(prices.tolist(), regular, runs, strict=True):
        expected = price_day_by_day(row, 0.025, 4)
        np.testing.assert_array_equal(one, expected[0])
        assert run.tolist() == expected[1]


def test_the_last_days_of_each_series_are_for_testing(spark):
    rows = spark.createDataFrame([(1, "a", day(i)) for i in range(40)] + [(2, "a", day(i)) for i in range(5)], f"{SERIES}, sales_dt date")
    got = collections.Counter((r[0], r.split) for r in features.split_frame(rows, 28).collect())
    assert got == {(1, "train"): 12, (1, "test"): 28, (2, "test"): 5}


def test_pay_index_falls_back_to_default(spark):
    stores = spark.createDataFrame([(1, "US", " tx "), (2, "US", "ZZ"), (3, "GB", "TX"), (4, "US", None)], "organization_unit_num long, country_code string, state string")
    cycle = spark.createDataFrame([(s, d, float(d * k)) for s, k in (("TX", 2), ("DEFAULT", 1)) for d in range(1, 32)], "state string, day_of_month int, pay_index double")
    got = catalog.pay_cycle_frame(stores, cycle).collect()
    assert {(r.organization_unit_num, r.state_used) for r in got} == {(1, "TX"), (2, "DEFAULT"), (3, "DEFAULT"), (4, "DEFAULT")}
    assert len(got) == 124 and all(r.pay_index == r.day_of_month * (2 if r.organization_unit_num == 1 else 1) for r in got)


def test_calendar_measures_the_way_to_the_nearest_holiday(spark):
    holidays = [day(-9), day(3), day(8)]
    frame = catalog.calendar_frame(spark.createDataFrame([("US", h, "h") for h in holidays], "country_code string, holiday_date date, holiday_name string"), DAY, day(12))
    for r in frame.collect():
        near = min(((h - r.cal_date).days for h in holidays), key=lambda n: (abs(n), n < 0))
        assert (r.days_to_holiday, r.is_holiday, r.holiday_window) == (near, int(near == 0), int(abs(near) <= 3))
        assert (r.day_of_week, r.week_of_year) == (r.cal_date.isoweekday() % 7 + 1, r.cal_date.isocalendar().week)
        assert [r[f"dow_{d}"] for d in catalog.WEEKDAYS] == [int(k == r.cal_date.isoweekday() % 7) for k in range(7)]


def test_experiment_pairs_stores_of_like_volume(spark):
    stores = spark.createDataFrame([(s,) for s in range(9)], "organization_unit_num long")
    sales = spark.createDataFrame([(s, "a", DAY, float(100 - s)) for s in range(8)], f"{SERIES}, sales_dt date, pos_item_qty double")
    got = {r.organization_unit_num: (r.volume, r.block_id, r.arm) for r in experiments.assign_frame(sales, stores).collect()}
    assert {s: g[:2] for s, g in got.items()} == {s: (100.0 - s, s // 2 + 1) for s in range(8)} | {8: (0.0, 5)}
    assert all({got[2 * b][2], got[2 * b + 1][2]} == {"test", "control"} for b in range(4)) and got[8][2] == "control"
    assert {r.organization_unit_num: r.arm for r in experiments.assign_frame(sales.repartition(5), stores).collect()} == {s: g[2] for s, g in got.items()}


def test_weekly_result_compares_units_per_store(spark):
    arms = spark.createDataFrame([(1, "test"), (2, "control"), (3, "control")], "organization_unit_num long, arm string")
    rows = [(1, DAY, 6.0, 3), (2, DAY, 4.0, 2), (3, day(6), 4.0, None), (1, day(7), 5.0, 1), (1, day(-1), 99.0, 9)]
    got = experiments.ab_frame(spark.createDataFrame(rows, "organization_unit_num long, sales_dt date, pos_item_qty double, pos_amt int"), arms, str(DAY)).orderBy("week_start").collect()
    assert [(r.week_start, r.test_units, r.control_units, float(r.control_sales), r.control_units_per_store, r.impact_pct) for r in got] == [(DAY, 6.0, 8.0, 2.0, 4.0, pytest.approx(50)), (day(7), 5.0, 0.0, 0.0, 0.0, None)]


def test_ks_statistic_is_the_largest_gap(spark):
    draw = random.Random(8)
    a, b = [draw.randrange(12) for _ in range(40)], [draw.randrange(4, 16) for _ in range(30)]
    rows = [("m", float(v), arm) for arm, values in (("test", a), ("control", b)) for v in values] + [("same", 1.0, "test"), ("same", 1.0, "control"), ("lone", 1.0, "test")]
    got = {r.metric: r for r in experiments.ks_two_sample(spark.createDataFrame(rows, "metric string, value double, arm string")).collect()}
    gap = max(abs(sum(x <= v for x in a) / 40 - sum(x <= v for x in b) / 30) for v in range(16))
    z = math.sqrt(40 * 30 / 70) * gap
    assert got["m"].d_stat == pytest.approx(gap) and got["m"].p_value == pytest.approx(2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * z * z) for k in range(1, 50)), abs=1e-6)
    assert not got["m"].balanced and got["same"].balanced and (got["lone"].d_stat, got["lone"].balanced) == (None, None)


def test_weekly_arrays_and_their_warped_distance(spark):
    rows = [(1, "a", dt.date(2021, 1, 3), 2.0), (1, "a", dt.date(2021, 1, 9), 1.0), (1, "a", dt.date(2021, 1, 17), None), (1, "a", dt.date(2020, 1, 1), 9.0)]
    got = similarity.weekly_pivot_frame(spark.createDataFrame(rows, f"{SERIES}, sales_dt date, pos_item_qty double"), n_weeks=4).first()
    assert (got.weeks, got.n_weeks_with_data) == ([3.0, 0.0, 0.0, 0.0], 2)
    x, p = np.random.default_rng(1).random((5, 9)), np.random.default_rng(2).random(9)
    for row, found in zip(x, similarity._dtw_batch(x, p, 3), strict=True):
        best = {(-1, -1): 0.0}
        for i in range(9):
            for j in range(max(0, i - 3), min(9, i + 4)):
                best[i, j] = abs(row[i] - p[j]) + min(best.get(k, math.inf) for k in ((i - 1, j), (i, j - 1), (i - 1, j - 1)))
        assert found == pytest.approx(best[8, 8])
