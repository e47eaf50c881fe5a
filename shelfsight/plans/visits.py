"""Field-rep visit responses: current responses, answer standardisation,
duplicates, time studies, sessions and coverage before/after the first visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsight.functions.keys import canonical_item_id, clean_state, norm_text, strip_space
from shelfsight.operators.pick import pick_one
from shelfsight.operators.rules import most_specific_rule
from shelfsight.operators.tables import write_partitioned
from shelfsight.plans.common import CURRENT_POS_KNOWN_STORES_SQL, Tables, canonical_item_sql, current_pos
from shelfsight.session import table_path

STANDARD_COLUMNS = ["response_id", "call_id", "organization_unit_num", "retailer_item_id", "call_date",
                    "standard_response_cd", "intervention_rank", "intervention_group", "intervention_start_day",
                    "intervention_end_day", "mapping_id"]
_MAPPED = ["standard_response_cd", "intervention_rank", "intervention_group", "intervention_start_day",
           "intervention_end_day", "mapping_id"]


def current_responses(raw: DataFrame) -> DataFrame:
    """Latest delivery per response_id (rows equal in id and received_ts are copies)."""
    order = [-F.unix_micros(F.col("received_ts").cast("timestamp")), F.col("answer").isNull(), F.col("answer")]
    return pick_one(raw, ["response_id"], order)


def standardise_responses(raw: DataFrame, mapping: DataFrame, stores: DataFrame) -> DataFrame:
    """Current responses with canonical item id and the most specific active mapping.

    A mapping row matches when its answer text equals the answer ignoring case
    and surrounding space, and each of country, client and banner is null or
    equal to the response's (banner from the store; null for unknown stores).
    Most non-null fields win, then the smallest mapping_id.
    """
    cur = current_responses(raw).withColumn("retailer_item_id", canonical_item_id("retailer_item_id"))
    banners = stores.select("organization_unit_num", "banner").dropDuplicates(["organization_unit_num"])
    cur = cur.join(banners, "organization_unit_num", "left")
    active = mapping.where(F.col("is_active"))
    fields = [("country_code", "country_code"), ("client", "client"), ("banner", "banner")]
    best = most_specific_rule(cur, active, ["response_id"], fields, "mapping_id", equi=[("answer", "answer_text")])
    rule_cols = [c for c in best.columns if c.startswith("r_")]
    return best.select(*cur.columns, *[F.col(f"r_{c}").alias(c) for c in _MAPPED]).drop(*rule_cols)


def visit_responses_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Standardised current responses, written partitioned by call_date, plus a
    table of unmatched answers with counts."""
    t = Tables(spark, data_dir)
    std = standardise_responses(t.visit_responses, t.response_mapping, t.store_master)
    path = table_path(spark, "responses_standardised", out_dir, data_dir)
    out = std.select(*STANDARD_COLUMNS)
    write_partitioned(out, path, ["call_date"], cluster_by=["organization_unit_num", "response_id"])
    unmatched = (std.where(F.col("mapping_id").isNull())
                 .groupBy(F.coalesce(norm_text("answer"), F.lit("<null>")).alias("answer"))
                 .agg(F.count(F.lit(1)).alias("n_responses")))
    unmatched.coalesce(1).write.mode("overwrite").parquet(table_path(spark, "responses_unmatched", out_dir, data_dir))
    return spark.read.schema(out.schema).parquet(path).select(*STANDARD_COLUMNS)


def duplicate_response_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response ids delivered more than once, with the kept delivery time and answers."""
    raw = Tables(spark, data_dir).visit_responses
    g = raw.groupBy("response_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*raw.columns)).alias("n_distinct_rows"),
        F.max("received_ts").alias("kept_received_ts"),
        F.array_sort(F.collect_set(strip_space("answer"))).alias("answers"),
        F.count_distinct(norm_text("answer")).alias("_n_answers"))
    g = g.where(F.col("n_rows") > 1)
    return g.select("response_id", "n_rows", "n_distinct_rows", "kept_received_ts", "answers",
                    (F.col("_n_answers") > 1).alias("has_conflict"))


def visits(raw: DataFrame) -> DataFrame:
    """One row per call: store, country, duration in minutes and tasks done."""
    dur = (F.col("visit_end_ts").cast("timestamp").cast("long")
           - F.col("visit_start_ts").cast("timestamp").cast("long")) / 60.0
    return raw.groupBy("call_id").agg(
        F.min("organization_unit_num").alias("organization_unit_num"),
        F.min("country_code").alias("country_code"),
        F.max(dur).alias("duration_min"),
        F.max("tasks_done").alias("tasks"),
        F.max(F.col("visit_end_ts").isNull().cast("int")).alias("_no_end"))


def time_per_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes per task per country: least-squares slope through the origin."""
    v = visits(Tables(spark, data_dir).visit_responses)
    v = v.where((F.col("_no_end") == 0) & (F.col("duration_min") > 0) & (F.col("tasks") > 0))
    return v.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n_visits"),
        (F.sum(F.col("tasks") * F.col("duration_min")) / F.sum(F.col("tasks") * F.col("tasks"))).alias("minutes_per_task"),
        F.avg("duration_min").alias("mean_duration"))


def visit_duration_outliers(spark: SparkSession, data_dir: str, min_minutes: float = 2,
                            planned_per_task: float = 10, factor: float = 3) -> DataFrame:
    """Flag visits too short, far longer than planned, or without end/tasks."""
    v = visits(Tables(spark, data_dir).visit_responses)
    reason = (F.when((F.col("_no_end") == 1) | F.col("duration_min").isNull() | F.col("tasks").isNull(), "invalid")
              .when(F.col("duration_min") < min_minutes, "too_short")
              .when(F.col("duration_min") > factor * planned_per_task * F.col("tasks"), "too_long")
              .otherwise("ok"))
    v = v.withColumn("reason", reason)
    return v.select("call_id", "organization_unit_num", "duration_min", F.col("tasks").cast("int"),
                    (F.col("reason") == "ok").alias("kept"), "reason")


def visit_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Rep sessions per store: start times more than ``gap_minutes`` apart split sessions."""
    raw = Tables(spark, data_dir).visit_responses
    starts = raw.groupBy("organization_unit_num", "visit_start_ts").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("organization_unit_num").orderBy("visit_start_ts")
    gap = F.col("visit_start_ts").cast("timestamp").cast("long") - F.lag(
        F.col("visit_start_ts").cast("timestamp").cast("long")).over(w)
    starts = starts.withColumn("_new", F.when(gap.isNull() | (gap > gap_minutes * 60), 1).otherwise(0))
    starts = starts.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    tagged = raw.select("organization_unit_num", "visit_start_ts", "call_id").join(
        starts.select("organization_unit_num", "visit_start_ts", "_sid"), ["organization_unit_num", "visit_start_ts"])
    s = tagged.groupBy("organization_unit_num", "_sid").agg(
        F.min("visit_start_ts").alias("session_start"), F.max("visit_start_ts").alias("_last"),
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("call_id").alias("n_calls"))
    return s.select("organization_unit_num", "session_start",
                    (F.col("_last") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
                    "n_rows", "n_calls")


def coverage_pre_post_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units before and after each store's first visit, by store and state."""
    t = Tables(spark, data_dir)
    starts = t.visit_responses.groupBy("organization_unit_num").agg(F.min("call_date").alias("_start"))
    states = t.store_master.select("organization_unit_num",
                                   F.coalesce(clean_state("state"), F.lit("UNKNOWN")).alias("state")
                                   ).dropDuplicates(["organization_unit_num"])
    cur = current_pos(t.pos_daily, t.store_master).join(starts, "organization_unit_num")
    cur = cur.withColumn("period", F.when(F.col("sales_dt") < F.col("_start"), "pre").otherwise("post"))
    g = cur.groupBy("organization_unit_num", "period").agg(
        F.count_distinct("sales_dt").alias("n_days"), F.sum("pos_item_qty").alias("units"))
    g = g.join(states, "organization_unit_num", "left").withColumn("state", F.coalesce("state", F.lit("UNKNOWN")))
    return g.select("organization_unit_num", "state", "period", "n_days", "units",
                    (F.col("units") / F.col("n_days")).alias("units_per_day"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
_NORM = "lower(regexp_replace({0}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'))"
CURRENT_RESPONSES_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY received_ts DESC,
                                              answer IS NULL, answer) AS rn FROM visit_responses) WHERE rn = 1"""


def _std_sql() -> str:
    match = " AND ".join([f"(m.{f} IS NULL OR {_NORM.format('m.' + f)} = {_NORM.format('r.' + f)})"
                          for f in ("country_code", "client", "banner")])
    spec = " + ".join(f"CASE WHEN m.{f} IS NULL THEN 0 ELSE 1 END" for f in ("country_code", "client", "banner"))
    return f"""
WITH cur AS (SELECT c.*, {canonical_item_sql('c.retailer_item_id')} AS item, s.banner
             FROM ({CURRENT_RESPONSES_SQL}) c
             LEFT JOIN (SELECT organization_unit_num, min(banner) AS banner FROM store_master GROUP BY 1) s
               USING (organization_unit_num)),
hits AS (
  SELECT r.response_id, m.*, row_number() OVER (PARTITION BY r.response_id ORDER BY {spec} DESC, m.mapping_id) AS k
  FROM cur r JOIN response_mapping m ON m.is_active AND {_NORM.format('m.answer_text')} = {_NORM.format('r.answer')}
   AND {match})
SELECT cur.response_id, cur.call_id, cur.organization_unit_num, cur.item AS retailer_item_id, cur.call_date,
       h.standard_response_cd, h.intervention_rank, h.intervention_group, h.intervention_start_day,
       h.intervention_end_day, h.mapping_id, cur.received_ts
FROM cur LEFT JOIN (SELECT * FROM hits WHERE k = 1) h USING (response_id)"""


VISIT_RESPONSES_INGEST_SQL = f"SELECT * EXCLUDE (received_ts) FROM ({_std_sql()})"
STANDARD_RESPONSES_SQL = _std_sql()

DUPLICATE_RESPONSE_GROUPS_SQL = """
SELECT response_id, count(*) AS n_rows, count(DISTINCT v) AS n_distinct_rows, max(received_ts) AS kept_received_ts,
       coalesce(list_sort(list_distinct(list(regexp_replace(answer, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'))
                 FILTER (WHERE answer IS NOT NULL))), CAST([] AS VARCHAR[])) AS answers,
       count(DISTINCT lower(regexp_replace(answer, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'))) > 1 AS has_conflict
FROM (SELECT *, visit_responses AS v FROM visit_responses) GROUP BY response_id HAVING count(*) > 1"""

_VISITS_SQL = """
SELECT call_id, min(organization_unit_num) AS organization_unit_num, min(country_code) AS country_code,
       max(epoch(visit_end_ts) - epoch(visit_start_ts)) / 60.0 AS duration_min, max(tasks_done) AS tasks,
       max(CASE WHEN visit_end_ts IS NULL THEN 1 ELSE 0 END) AS no_end
FROM visit_responses GROUP BY call_id"""

TIME_PER_TASK_SQL = f"""
SELECT country_code, count(*) AS n_visits, sum(tasks * duration_min) / sum(tasks * tasks) AS minutes_per_task,
       avg(duration_min) AS mean_duration
FROM ({_VISITS_SQL}) WHERE no_end = 0 AND duration_min > 0 AND tasks > 0 GROUP BY 1"""

VISIT_DURATION_OUTLIERS_SQL = f"""
SELECT call_id, organization_unit_num, duration_min, CAST(tasks AS INTEGER) AS tasks, reason = 'ok' AS kept, reason
FROM (SELECT *, CASE WHEN no_end = 1 OR duration_min IS NULL OR tasks IS NULL THEN 'invalid'
                     WHEN duration_min < 2 THEN 'too_short' WHEN duration_min > 30 * tasks THEN 'too_long'
                     ELSE 'ok' END AS reason FROM ({_VISITS_SQL}))"""

VISIT_SESSIONS_SQL = """
WITH s AS (SELECT DISTINCT organization_unit_num, visit_start_ts FROM visit_responses),
f AS (SELECT *, CASE WHEN lag(visit_start_ts) OVER w IS NULL
                       OR visit_start_ts - lag(visit_start_ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS nw
      FROM s WINDOW w AS (PARTITION BY organization_unit_num ORDER BY visit_start_ts)),
i AS (SELECT *, sum(nw) OVER (PARTITION BY organization_unit_num ORDER BY visit_start_ts) AS sid FROM f)
SELECT i.organization_unit_num, min(v.visit_start_ts) AS session_start,
       max(v.visit_start_ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS n_rows,
       count(DISTINCT v.call_id) AS n_calls
FROM visit_responses v JOIN i USING (organization_unit_num, visit_start_ts) GROUP BY i.organization_unit_num, i.sid"""

COVERAGE_PRE_POST_SQL = f"""
WITH st AS (SELECT organization_unit_num, min(call_date) AS start FROM visit_responses GROUP BY 1),
sm AS (SELECT organization_unit_num,
              coalesce(nullif(upper(regexp_replace(min(state), '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')), ''),
                       'UNKNOWN') AS state FROM store_master GROUP BY 1),
c AS (SELECT cur.*, CASE WHEN sales_dt < st.start THEN 'pre' ELSE 'post' END AS period
      FROM ({CURRENT_POS_KNOWN_STORES_SQL}) cur JOIN st USING (organization_unit_num))
SELECT organization_unit_num, coalesce(sm.state, 'UNKNOWN') AS state, period, count(DISTINCT sales_dt) AS n_days,
       sum(pos_item_qty) AS units, sum(pos_item_qty) / count(DISTINCT sales_dt) AS units_per_day
FROM c LEFT JOIN sm USING (organization_unit_num) GROUP BY ALL"""
