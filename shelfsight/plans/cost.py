"""Cost to serve: usage records priced as of their start time, tags parsed,
monthly attribution by client and job, and a cost-per-store-item regression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.functions.keys import norm_text
from shelfsight.operators.intervals import as_of_lookup
from shelfsight.operators.tables import write_partitioned
from shelfsight.plans.common import SERIES, Tables, current_pos
from shelfsight.session import table_path

TAG_KEYS = ["client", "job", "env"]
_SPACE = r"(?U)^\s+|\s+$"


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, _SPACE, "")


def tag_pairs(tags: str | Column) -> Column:
    """Array of (k, v) from 'key:value, ...' text: outer commas dropped, pieces
    trimmed, split at the first ':', pieces without ':' or key ignored."""
    c = F.col(tags) if isinstance(tags, str) else tags
    body = F.regexp_replace(_trim(c), r"^[,\s]+|[,\s]+$", "")
    pieces = F.split(body, ",")
    kv = F.transform(F.filter(pieces, lambda p: F.instr(p, ":") > 0), lambda p: F.struct(
        F.lower(_trim(F.substring_index(p, ":", 1))).alias("k"),
        _trim(F.substring(p, F.instr(p, ":") + 1, 1 << 30)).alias("v")))
    return F.filter(kv, lambda x: x["k"] != "")


def tag_value(pairs: Column, key: str) -> Column:
    """Value of ``key`` (the last one when repeated), null when absent."""
    return F.try_element_at(F.reverse(F.filter(pairs, lambda x: x["k"] == key)), F.lit(1))["v"]


def with_tags(usage: DataFrame) -> DataFrame:
    df = usage.withColumn("_tags", F.when(F.col("tags").isNotNull(), tag_pairs("tags")))
    for k in TAG_KEYS:
        df = df.withColumn(k, tag_value(F.col("_tags"), k))
    return df.drop("_tags")


def usage_tag_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_tags(Tables(spark, data_dir).usage_records).select("usage_id", *TAG_KEYS)


def priced_usage(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Usage with the list price valid at its start (latest start wins on overlap)."""
    out = as_of_lookup(usage, prices, "sku", "usage_start_time", "price_start_time", "price_end_time", ["unit_price"])
    return out.withColumn("cost", F.col("usage_quantity") * F.col("unit_price"))


def usage_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return priced_usage(t.usage_records, t.sku_prices).select("usage_id", "sku", "usage_quantity", "unit_price", "cost")


def attribution_frame(usage: DataFrame, prices: DataFrame) -> DataFrame:
    df = priced_usage(with_tags(usage), prices)
    df = df.withColumn("month", F.date_format("usage_start_time", "yyyy-MM"))
    for k in ("client", "job"):
        df = df.withColumn(k, F.coalesce(F.col(k), F.lit("untagged")))
    priced = F.col("unit_price").isNotNull()
    g = df.groupBy("month", "client", "job", "sku").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_distinct(F.to_date("usage_start_time")).alias("n_days"),
        F.sum("usage_quantity").alias("quantity"), F.sum(F.when(priced, F.col("cost"))).alias("cost"),
        F.coalesce(F.sum(F.when(~priced, F.col("usage_quantity"))), F.lit(0.0)).alias("unpriced_quantity"),
        F.sum(F.when(priced, F.col("usage_quantity"))).alias("_pq"))
    avg_price = F.when(F.col("_pq") != 0, F.try_divide(F.col("cost"), F.col("_pq")))
    return g.select("month", "client", "job", "sku", "n_records", "n_days", "quantity", "cost", "unpriced_quantity",
                    avg_price.alias("avg_price"))


def cost_attribution(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly cost by client tag, job tag and sku; report written partitioned by month."""
    t = Tables(spark, data_dir)
    report = attribution_frame(t.usage_records, t.sku_prices)
    path = table_path(spark, "cost_attribution", out_dir, data_dir)
    write_partitioned(report, path, ["month"], cluster_by=["client", "job", "sku"])
    return spark.read.schema(report.schema).parquet(path).select("month", "client", "job", "sku", "n_records", "n_days", "quantity", "cost",
                                           "unpriced_quantity", "avg_price")


def ols_fit(points: DataFrame, x: str, y: str) -> DataFrame:
    """One-row simple regression y = a + b x: n_points, intercept, slope, r2."""
    X, Y = F.col(x).cast("double"), F.col(y).cast("double")
    g = points.agg(F.count(F.lit(1)).alias("n"), F.sum(X).alias("sx"), F.sum(Y).alias("sy"),
                   F.sum(X * X).alias("sxx"), F.sum(X * Y).alias("sxy"), F.sum(Y * Y).alias("syy"))
    n = F.col("n").cast("double")
    vxx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    vyy = F.col("syy") - F.col("sy") * F.col("sy") / n
    ok = (F.col("n") >= 3) & (vxx > 1e-12 * F.greatest(F.col("sxx"), F.lit(1e-300)))
    slope = F.when(ok, F.try_divide(vxy, vxx))
    intercept = F.when(ok, (F.col("sy") - slope * F.col("sx")) / n)
    r2 = F.when(ok & (vyy > 0), F.try_divide(vxy * vxy, vxx * vyy))
    return g.select(F.col("n").alias("n_points"), intercept.alias("intercept"), slope.alias("slope"), r2.alias("r2"))


def cost_per_store_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of monthly client cost on the client's distinct store-items selling that month."""
    t = Tables(spark, data_dir)
    cost = attribution_frame(t.usage_records, t.sku_prices).where(F.col("client") != "untagged") \
        .groupBy("month", F.lower(F.col("client")).alias("client")).agg(F.sum("cost").alias("cost"))
    cur = current_pos(t.pos_daily).select(*SERIES, F.date_format("sales_dt", "yyyy-MM").alias("month"),
                                           norm_text("client").alias("client"))
    counts = cur.groupBy("month", "client").agg(F.count_distinct(*SERIES).alias("store_items"))
    points = cost.join(counts, ["month", "client"]).where(F.col("cost").isNotNull())
    return ols_fit(points, "store_items", "cost")


def usage_duration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage record checks per workspace: missing or early ends, negatives, unknown skus."""
    t = Tables(spark, data_dir)
    skus = t.sku_prices.select("sku").distinct().withColumn("_known", F.lit(True))
    u = t.usage_records.join(skus, "sku", "left")
    secs = (F.unix_micros(F.col("usage_end_time").cast("timestamp"))
            - F.unix_micros(F.col("usage_start_time").cast("timestamp"))) / 1e6
    end, start = F.col("usage_end_time"), F.col("usage_start_time")
    return u.groupBy("workspace_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum(end.isNull().cast("long")).alias("n_missing_end"),
        F.coalesce(F.sum((end < start).cast("long")), F.lit(0)).alias("n_end_before_start"),
        F.sum((F.col("usage_quantity") < 0).cast("long")).alias("n_negative"),
        F.sum(F.col("_known").isNull().cast("long")).alias("n_unknown_sku"),
        F.round(F.coalesce(F.sum(F.when(end >= start, secs / 60.0)), F.lit(0.0)), 2).alias("total_minutes"))


# ---------------------------------------------------------------- reference SQL
# DuckDB text of the cost jobs (tables registered as views under their own
# names); the tests compare the jobs with it.
_TRIM = r"regexp_replace({}, '^\s+|\s+$', '', 'g')"
_KV = ("list_filter(list_transform(list_filter(string_split(regexp_replace(" + _TRIM.format("tags")
       + r", '^[,\s]+|[,\s]+$', '', 'g'), ','), lambda p: instr(p, ':') > 0), lambda p: {'k': lower("
       + _TRIM.format("split_part(p, ':', 1)") + "), 'v': " + _TRIM.format("substr(p, instr(p, ':') + 1)")
       + "}), lambda x: x.k <> '')")

TAGGED_USAGE_SQL = f"""
SELECT *, list_filter(kv, lambda x: x.k = 'client')[-1].v AS client, list_filter(kv, lambda x: x.k = 'job')[-1].v AS job,
       list_filter(kv, lambda x: x.k = 'env')[-1].v AS env
FROM (SELECT *, {_KV} AS kv FROM usage_records)"""

USAGE_TAG_PARSE_SQL = f"SELECT usage_id, client, job, env FROM ({TAGGED_USAGE_SQL})"

_PRICED_SQL = """
SELECT u.*, m.unit_price, u.usage_quantity * m.unit_price AS cost
FROM ({usage}) u
LEFT JOIN (
  SELECT usage_id, arg_max(p.unit_price, p.price_start_time) AS unit_price
  FROM ({usage}) x JOIN sku_prices p
    ON x.sku = p.sku AND p.price_start_time <= x.usage_start_time
   AND (p.price_end_time IS NULL OR x.usage_start_time < p.price_end_time)
  GROUP BY usage_id) m USING (usage_id)"""

USAGE_PRICE_AS_OF_SQL = (
    "SELECT usage_id, sku, usage_quantity, unit_price, cost FROM ("
    + _PRICED_SQL.format(usage="SELECT * FROM usage_records") + ")")

COST_ATTRIBUTION_SQL = f"""
WITH d AS (
  SELECT strftime(usage_start_time, '%Y-%m') AS month, coalesce(client, 'untagged') AS client,
         coalesce(job, 'untagged') AS job, sku, usage_start_time, usage_quantity, unit_price, cost
  FROM ({_PRICED_SQL.format(usage=TAGGED_USAGE_SQL)}))
SELECT month, client, job, sku, count(*) AS n_records, count(DISTINCT CAST(usage_start_time AS DATE)) AS n_days,
       sum(usage_quantity) AS quantity, sum(cost) FILTER (WHERE unit_price IS NOT NULL) AS cost,
       coalesce(sum(usage_quantity) FILTER (WHERE unit_price IS NULL), 0) AS unpriced_quantity,
       CASE WHEN sum(usage_quantity) FILTER (WHERE unit_price IS NOT NULL) <> 0
            THEN sum(cost) FILTER (WHERE unit_price IS NOT NULL)
                 / sum(usage_quantity) FILTER (WHERE unit_price IS NOT NULL) END AS avg_price
FROM d GROUP BY ALL"""

USAGE_DURATION_CHECK_SQL = """
SELECT workspace_id, count(*) AS n_records, count(*) FILTER (WHERE usage_end_time IS NULL) AS n_missing_end,
       count(*) FILTER (WHERE usage_end_time < usage_start_time) AS n_end_before_start,
       count(*) FILTER (WHERE usage_quantity < 0) AS n_negative,
       count(*) FILTER (WHERE sku NOT IN (SELECT sku FROM sku_prices WHERE sku IS NOT NULL) OR sku IS NULL) AS n_unknown_sku,
       round(coalesce(sum(epoch_us(usage_end_time) - epoch_us(usage_start_time))
                      FILTER (WHERE usage_end_time >= usage_start_time), 0) / 60e6, 2) AS total_minutes
FROM usage_records GROUP BY workspace_id"""
