"""Error measures, alert tiers, alert answers, training history and holiday uplift on hand-made rows."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest

from shelfsight.plans import alerts, error_measures, pos

DAY = dt.date(2023, 1, 2)  # a Monday
SALES = "organization_unit_num long, retailer_item_id string, sales_dt date, pos_item_qty double, baseline_qty decimal(15,2)"


def sales(spark, *series):
    rows = [(k, "a", DAY + dt.timedelta(i), a, f) for k, pairs in enumerate(series) for i, (a, f) in enumerate(pairs)]
    return spark.createDataFrame(rows, SALES.replace("decimal(15,2)", "double")).selectExpr("* except (baseline_qty)", "cast(baseline_qty as decimal(15,2)) baseline_qty")


PAIRS = [(3.0, 2.0), (0.0, 1.5), (5.0, 4.0), (None, 9.0), (4.0, 4.5), (7.0, 3.0), (2.0, None)]


def test_error_family_matches_its_formulas(spark):
    got = {r.organization_unit_num: r for r in error_measures.error_family_frame(sales(spark, PAIRS, [(2.0, 2.0)], [(1.0, 3.0), (1.0, 2.0)])).collect()}
    a, f = zip(*[p for p in PAIRS if None not in p], strict=True)
    e = [x - y for x, y in zip(a, f, strict=True)]
    p = [x / (y + 1e-10) for x, y in zip(e, a, strict=True)]
    n, size, share, mean = len(a), [*map(abs, e)], [*map(abs, p)], statistics.mean(a)
    mse = sum(x * x for x in e) / n
    want = {
        "n": n, "mse": mse, "nrmse": math.sqrt(mse) / (max(a) - min(a)), "mdae": statistics.median(size), "gmae": statistics.geometric_mean(size),
        "mpe": sum(p) / n, "mdape": statistics.median(share), "rmspe": math.sqrt(sum(x * x for x in p) / n), "maape": sum(map(math.atan, share)) / n,
        "smdape": statistics.median(2 * s / (x + y + 1e-10) for s, x, y in zip(size, a, f, strict=True)),
        "rrse": math.sqrt(mse * n / sum((x - mean) ** 2 for x in a)), "rae": sum(size) / (sum(abs(x - mean) for x in a) + 1e-10),
        "std_ae": math.sqrt(sum((x - sum(size) / n) ** 2 for x in e) / (n - 1)), "std_ape": math.sqrt(sum((x - sum(share) / n) ** 2 for x in p) / (n - 1)),
    }
    assert {c: got[0][c] for c in want} == pytest.approx(want, rel=1e-9)
    assert (got[1].n, got[1].gmae, got[1].nrmse, got[1].rrse, got[1].std_ae) == (1, 0.0, None, None, None)
    assert (got[2].nrmse, got[2].rrse) == (None, None)


def test_skill_compares_with_the_pair_before(spark):
    got = {r.organization_unit_num: r for r in error_measures.skill_frame(sales(spark, PAIRS, [(2.0, 2.0)], [(1.0, 1.0), (1.0, 2.0)])).collect()}
    a, f = zip(*[p for p in PAIRS if None not in p], strict=True)
    e, d, df = ([x - y for x, y in zip(*z, strict=True)] for z in ((a, f), (a[1:], a[:-1]), (f[1:], f[:-1])))
    r = [abs(x / (y + 1e-10)) for x, y in zip(e[1:], d, strict=True)]
    u = statistics.mean(abs(x) / (abs(x) + abs(y) + 1e-10) for x, y in zip(e[1:], d, strict=True))
    step = statistics.mean(map(abs, d))
    want = {"n": 5, "mase": statistics.mean(map(abs, e)) / step, "rmsse": math.sqrt(statistics.mean(x * x for x in e)) / step, "mrae": statistics.mean(r),
            "mdrae": statistics.median(r), "gmrae": statistics.geometric_mean(r), "mbrae": u, "umbrae": u / (1 - u), "mda": statistics.mean((x > 0) == (y > 0) for x, y in zip(d, df, strict=True))}
    assert {c: got[0][c] for c in want} == pytest.approx(want, rel=1e-9)
    assert 1 not in got
    assert (got[2].mase, got[2].umbrae, got[2].mda) == (None, None, 0.0)


def test_confidence_tiers_rank_unlikely_shortfalls_first(spark):
    day = dt.date(2023, 6, 5)
    rows = [(1, item, day - dt.timedelta(7 * k), float(units)) for item, units in (("a", 3), ("b", 1), ("c", 9)) for k in range(1, 13)]
    rows += [(1, "a", day, 0.0), (1, "b", day, 0.0), (1, "c", day, 8.0)]
    df = spark.createDataFrame(rows, "organization_unit_num long, retailer_item_id string, sales_dt date, pos_item_qty double").selectExpr("*", "2D unit_price", "cast(null as decimal(15,2)) pos_amt")
    got = [(r.retailer_item_id, round(r.prob, 6), r.confidence, float(r.lost_sales_amt), r.alert_rank) for r in alerts.confidence_tier_frame(df, 2).orderBy("alert_rank").collect()]
    assert got == [("a", round(math.exp(-3), 6), 0.95, 6.0, 1), ("b", round(math.exp(-1), 6), 0.0, 2.0, 2)]
    everything = {r.retailer_item_id: r.prob for r in alerts.confidence_tier_frame(df, 9).collect()}
    assert everything["c"] == pytest.approx(sum(math.exp(-9) * 9**k / math.factorial(k) for k in range(9)))


def test_training_history_leaves_out_blackouts(spark):
    rows = [(1, "a", DAY + dt.timedelta(i), q) for i, q in enumerate((1.0, 2.0, -3.0, None, 4.0, 5.0))] + [(2, "a", DAY + dt.timedelta(i), 1.0) for i in range(3)]
    df = spark.createDataFrame(rows, "organization_unit_num long, retailer_item_id string, sales_dt date, pos_item_qty double").selectExpr("*", "cast(pos_item_qty as decimal(15,2)) pos_amt")
    out = (DAY + dt.timedelta(1), DAY + dt.timedelta(1))
    got = pos.training_history_frame(df, [out, out], min_days=3)
    assert got.schema["pos_amt"].dataType == df.schema["pos_amt"].dataType
    assert sorted((r.organization_unit_num, r.sales_dt.day, r.pos_item_qty, float(r.pos_amt)) for r in got.collect()) == [(1, 2, 1, 1), (1, 4, 0, 0), (1, 5, 0, 0), (1, 6, 4, 4), (1, 7, 5, 5)]
    assert pos.training_history_frame(df, [], min_days=3).count() == 9
