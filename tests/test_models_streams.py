"""Models per item, recommendations, seasonal effects and stream counts on made-up rows, against plain versions."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math

import numpy as np
import pytest
from shelfsight.plans import features
from shelfsight.sources.tables import SCHEMAS
from shelfsight.streaming import pos

START = dt.datetime(2023, 1, 2)


def rows_of(spark, table: str, rows: list[dict]):
    """Rows of a table's schema, with null in all columns that are not given."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS[table].fields) for r in rows], SCHEMAS[table])


def test_weekday_effects_are_found(spark, tmp_path):
    effect = [0.0, 0.1, 0.2, -0.2, 0.3, 0.5, 0.4]  # from Sunday
    days = [START + dt.timedelta(i) for i in range(728)]
    sold = [{"retailer": "R", "client": "C", "country_code": "US", "organization_unit_num": 1, "retailer_item_id": "100000001", "sales_dt": d.date(), "load_ts": d, "record_source_cd": "DAILY_FEED",
             "pos_item_qty": math.expm1(2 + effect[(d.weekday() + 1) % 7] + 0.3 * math.sin(2 * math.pi * d.timetuple().tm_yday / 365.25)), "unit_price": 2.0} for d in days]
    rows_of(spark, "pos_daily", sold).write.parquet(str(tmp_path / "pos_daily.parquet"))
    got = {(r.component, r.key): r.effect for r in features.seasonal_index(spark, str(tmp_path)).collect()}
    assert [got["day_of_week", d] for d in range(1, 8)] == pytest.approx(effect, abs=0.02)
    assert got["day_of_year", 91] - got["day_of_year", 274] == pytest.approx(0.6, abs=0.02)


def test_running_totals_hold_every_delivery(spark, tmp_path):
    sold = [("A ", 2.0, 5), ("a", math.nan, 1), ("B", None, None), ("a", -1.0, 2)]
    for retailer, units, amount in sold:
        rows_of(spark, "pos_daily", [{"retailer": retailer, "pos_item_qty": units, "pos_amt": amount and decimal.Decimal(amount)}]).write.mode("append").parquet(f"{tmp_path}/landing")
        totals = pos.running_totals(spark, f"{tmp_path}/landing", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    got = {r.retailer.lower(): (r.n_rows, r.units, r.sales) for r in totals.collect()}
    assert got == {"a": (3, 1.0, 8), "b": (1, None, None)}
