"""POS feed jobs and visit-response jobs against DuckDB references."""

from __future__ import annotations

import pytest

from shelfsight.plans import pos, visits
from tests.compare import assert_same, duck

SERIES = ["organization_unit_num", "retailer_item_id"]
DAY = [*SERIES, "sales_dt"]


@pytest.fixture(scope="module", params=["tiny", "odd"])
def data(request, tiny_dir, odd_dir):
    return tiny_dir if request.param == "tiny" else odd_dir


@pytest.mark.parametrize("job,sql,keys", [
    (pos.restatement_compare, pos.RESTATEMENT_COMPARE_SQL, DAY),
    (pos.store_item_day_grid, pos.STORE_ITEM_DAY_GRID_SQL, DAY),
    (pos.series_eligibility, pos.SERIES_ELIGIBILITY_SQL, SERIES),
    (pos.approved_item_filter, pos.APPROVED_ITEM_FILTER_SQL, DAY),
    (pos.item_key_normalize, pos.ITEM_KEY_NORMALIZE_SQL, ["raw_id"]),
    (pos.pos_feed_profile, pos.POS_FEED_PROFILE_SQL, ["sales_dt"]),
    (visits.duplicate_response_groups, visits.DUPLICATE_RESPONSE_GROUPS_SQL, ["response_id"]),
    (visits.time_per_task, visits.TIME_PER_TASK_SQL, ["country_code"]),
    (visits.visit_duration_outliers, visits.VISIT_DURATION_OUTLIERS_SQL, ["call_id"]),
    (visits.visit_sessions, visits.VISIT_SESSIONS_SQL, ["organization_unit_num", "session_start"]),
    (visits.coverage_pre_post_by_state, visits.COVERAGE_PRE_POST_SQL, ["organization_unit_num", "period"]),
], ids=lambda v: getattr(v, "__name__", None) if callable(v) else None)
def test_against_reference(spark, data, job, sql, keys):
    assert_same(job(spark, data), duck(data), sql, keys)


def test_freshness_report(spark, data):
    got = pos.pos_freshness_check(spark, data, fail_on_stale=False)
    assert_same(got, duck(data), pos.POS_FRESHNESS_SQL, ["retailer"])


def test_freshness_fails_when_stale(spark, data):
    import datetime as dt
    with pytest.raises(pos.StaleFeedError):
        pos.pos_freshness_check(spark, data, as_of=dt.date(2030, 1, 1))


def test_ingest_tables(spark, data, tmp_path):
    got = pos.pos_ingest(spark, data, out_dir=str(tmp_path))
    n = assert_same(got, duck(data), pos.POS_INGEST_SQL, DAY)
    # a rerun replaces the partitions it touches and leaves the same table
    again = pos.pos_ingest(spark, data, out_dir=str(tmp_path))
    assert again.count() == n


def test_incremental_load_equals_ingest(spark, data, tmp_path):
    got = pos.pos_incremental_load(spark, data, out_dir=str(tmp_path))
    assert_same(got, duck(data), pos.POS_INGEST_SQL, DAY)


def test_responses_ingest(spark, data, tmp_path):
    got = visits.visit_responses_ingest(spark, data, out_dir=str(tmp_path))
    assert_same(got, duck(data), visits.VISIT_RESPONSES_INGEST_SQL, ["response_id"])
