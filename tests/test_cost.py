"""Cost-to-serve jobs against DuckDB references, plus the tag parser on
made-up tag strings with stray commas, spaces, repeated and empty keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfsight.plans import cost
from tests.compare import assert_same, duck


@pytest.fixture(scope="module", params=["tiny", "odd"])
def data(request, tiny_dir, odd_dir):
    return tiny_dir if request.param == "tiny" else odd_dir


@pytest.mark.parametrize("job,sql,keys", [
    (cost.usage_tag_parse, cost.USAGE_TAG_PARSE_SQL, ["usage_id"]),
    (cost.usage_price_as_of, cost.USAGE_PRICE_AS_OF_SQL, ["usage_id"]),
    (cost.usage_duration_check, cost.USAGE_DURATION_CHECK_SQL, ["workspace_id"]),
], ids=lambda v: getattr(v, "__name__", None) if callable(v) else None)
def test_against_reference(spark, data, job, sql, keys):
    assert_same(job(spark, data), duck(data), sql, keys)


def test_cost_attribution(spark, data, tmp_path):
    got = cost.cost_attribution(spark, data, out_dir=str(tmp_path))
    assert_same(got, duck(data), cost.COST_ATTRIBUTION_SQL, ["month", "client", "job", "sku"])


def test_tag_pairs_edge_cases(spark):
    rows = [(1, " ,client: Acme , job:load,,env: prod ,"), (2, "client:a,client:b"), (3, ":x, nokey , JOB : y:z"),
            (4, ""), (5, None), (6, ",,,")]
    df = spark.createDataFrame(rows, "usage_id long, tags string")
    got = {r.usage_id: (r.client, r.job, r.env) for r in cost.with_tags(df).select("usage_id", *cost.TAG_KEYS).collect()}
    assert got == {1: ("Acme", "load", "prod"), 2: ("b", None, None), 3: (None, "y:z", None),
                   4: (None, None, None), 5: (None, None, None), 6: (None, None, None)}


def test_ols_fit_recovers_a_line(spark):
    pts = spark.range(10).select(F.col("id").cast("double").alias("x")).withColumn("y", 3 + 2 * F.col("x"))
    r = cost.ols_fit(pts, "x", "y").first()
    assert (r.n_points, round(r.intercept, 9), round(r.slope, 9), round(r.r2, 9)) == (10, 3.0, 2.0, 1.0)
