"""Baseline, lost sales and alerts against DuckDB references, plus edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfsight.functions.keys import canonical_item_id
from shelfsight.plans import alerts, baseline, pos
from shelfsight.plans.common import Tables, current_pos
from shelfsight.sources.tables import SCHEMAS
from tests.compare import assert_same, duck

KEY = ["organization_unit_num", "retailer_item_id", "sales_dt"]


@pytest.fixture(scope="module", params=["tiny", "odd"])
def data(request, tiny_dir, odd_dir):
    return tiny_dir if request.param == "tiny" else odd_dir


def test_current_rows(spark, data):
    t = Tables(spark, data)
    from shelfsight.plans.common import CLEAN_COLUMNS
    got = current_pos(t.pos_daily, t.store_master).select(*CLEAN_COLUMNS)
    assert_same(got, duck(data), pos.POS_INGEST_SQL, KEY)


def test_loess_baseline(spark, data):
    got = baseline.baseline_query(spark, data)
    assert_same(got, duck(data), baseline.LOESS_BASELINE_SQL, KEY)


def test_lost_sales(spark, data):
    got = baseline.lost_sales_frame(current_pos(Tables(spark, data).pos_daily))
    assert_same(got, duck(data), baseline.LOST_SALES_VALUE_SQL, KEY)


def test_accuracy_and_monitoring(spark, data):
    con = duck(data)
    assert_same(baseline.baseline_accuracy_metrics(spark, data), con, baseline.BASELINE_ACCURACY_SQL,
                ["retailer_item_id"], rel=1e-6, abs_tol=1e-6)
    assert_same(baseline.forecast_monitoring(spark, data), con, baseline.FORECAST_MONITORING_SQL, KEY)


@pytest.mark.parametrize("name,job,keys", [
    ("PHANTOM_INVENTORY_SQL", alerts.phantom_inventory_alerts, KEY),
    ("VOID_SQL", alerts.void_alerts, KEY),
    ("SLOW_SALES_SQL", alerts.slow_sales_alerts, KEY),
    ("WEEKS_OF_COVER_SQL", alerts.weeks_of_cover, KEY),
    ("INVENTORY_CLEANUP_SQL", alerts.inventory_cleanup_alerts, KEY),
    ("ALERT_CAPS_FILTER_SQL", alerts.alert_caps_filter, KEY),
    ("TRAILING_ZERO_RUN_SQL", alerts.trailing_zero_run, ["organization_unit_num", "retailer_item_id"]),
])
def test_alert_jobs(spark, data, name, job, keys):
    assert_same(job(spark, data), duck(data), getattr(alerts, name), keys)


def test_publish_numbering(spark, data, tmp_path):
    got = alerts.daily_alert_publish(spark, data, out_dir=str(tmp_path))
    assert_same(got, duck(data), alerts.DAILY_ALERT_PUBLISH_SQL, ["alert_id"])


def test_published_alerts_lie_in_folders_by_day_and_type(spark, tiny_dir, tmp_path):
    day = alerts.alert_caps_filter(spark, tiny_dir).agg({"sales_dt": "max"}).first()[0]
    got = alerts.daily_alert_publish(spark, tiny_dir, day=day, out_dir=str(tmp_path))
    types = {r.alert_type for r in got.select("alert_type").distinct().collect()}
    assert types
    assert {p.name for p in tmp_path.glob(f"alerts/sales_dt={day}/alert_type=*")} == {f"alert_type={x}" for x in types}


def test_filters_on_the_baseline_repeat_no_lambda_functions(spark):
    rows = spark.createDataFrame([(1, "a", dt.date(2023, 1, 2), 1.0)], "organization_unit_num long, retailer_item_id string, sales_dt date, pos_item_qty double")
    plan = baseline.with_baseline(rows).where("baseline_qty > 0")._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan


def test_the_baseline_shares_the_sort_of_the_current_rows(spark, data):
    feed = Tables(spark, data).pos_daily
    shared = baseline.with_baseline(current_pos(feed, weekdays=True))
    assert shared._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    alone = baseline.with_baseline(current_pos(feed))
    assert shared.columns == alone.columns
    assert shared.exceptAll(alone).count() == alone.exceptAll(shared).count() == 0


def test_clean_item_ids_stay_and_others_are_trimmed(spark):
    ids = {"120": "120", "0120": "120", " 0012\t": "12", "\u00a012": "12", "12\u2003": "12", "\u00e91\u00e9": "\u00e91\u00e9", "0": "", "": "", None: None}
    got = spark.createDataFrame([(k,) for k in ids], "id string").select("id", canonical_item_id("id").alias("clean")).collect()
    assert {r.id: r.clean for r in got} == ids


def test_alerts_and_excess_stock_come_from_one_pass(spark):
    days = [dt.date(2023, 1, 2) + dt.timedelta(i) for i in range(100)]
    rows = [(1, "a", d, 6.0, None, None, 2.0) for d in days[:-1]] + [(1, "a", days[-1], 0.0, None, 500.0, 2.0)]
    sales = spark.createDataFrame(rows, "organization_unit_num long, retailer_item_id string, sales_dt date, pos_item_qty double, pos_amt decimal(15,2), on_hand_inventory_qty double, unit_price double")
    items, caps = (spark.createDataFrame([], SCHEMAS[x]) for x in ("item_master", "alert_caps"))
    found = alerts.published_rows(sales, items, caps)
    assert sorted((r.sales_dt, r.alert_type, r.priority, float(r.lost_sales_amt or -1)) for r in found.collect()) == [
        (days[-1], "INVENTORY_CLEANUP", 4, -1), (days[-1], "SLOW_SALES", 3, 12)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("collect_list(") == 1  # the baseline's history


def test_current_rows_keep_the_configured_partitions(spark, data):
    rows = current_pos(Tables(spark, data).pos_daily)
    assert rows.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_rows_of_chosen_series_keep_the_configured_partitions(spark, data):
    t = Tables(spark, data)
    everything = current_pos(t.pos_daily, weekdays=True)
    chosen = everything.where("organization_unit_num % 2 = 0").select("organization_unit_num", "retailer_item_id")  # one row per day
    rows = current_pos(t.pos_daily, weekdays=True, only=chosen)
    assert rows.count() == chosen.count() > 0
    assert rows.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_alert_rules_share_one_sort(spark, tiny_dir):
    found = alerts.with_cover(alerts.alert_rules(current_pos(Tables(spark, tiny_dir).pos_daily, weekdays=True)))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 2  # by weekday for the baseline, by day for the rules
