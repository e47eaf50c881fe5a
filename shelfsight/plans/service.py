"""What field service achieves: value per hour of each kind of rep action, and a daily report per client."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.operators.tables import write_partitioned
from shelfsight.plans.alerts import publish_frame
from shelfsight.plans.common import SERIES, Tables, current_pos
from shelfsight.plans.measurement import sold_inputs, summary_frame
from shelfsight.plans.visits import visit_duration_outliers
from shelfsight.session import table_path

TOTAL = "decimal(25,2)"


def time_value_frame(responses: DataFrame, calls: DataFrame, measured: DataFrame) -> DataFrame:
    """Per standard response: number, minutes and measured value of fully measured responses.

    A call's minutes are shared equally among all its responses, also those without a
    measured value. ``calls`` has call_id and duration_min of the calls that count.
    """
    timed = responses.join(calls.select("call_id", "duration_min"), "call_id")
    share = timed.groupBy("call_id").agg((F.first("duration_min") / F.count(F.lit(1))).alias("minutes"))
    value = measured.where("is_complete").select("response_id", "total_effect_value")
    rows = timed.select("response_id", "call_id", "standard_response_cd").join(value, "response_id").join(share, "call_id")
    out = rows.groupBy("standard_response_cd").agg(F.count(F.lit(1)).alias("n_responses"), F.sum("minutes").alias("minutes"), F.sum("total_effect_value").cast(TOTAL).alias("measured_value"))
    return out.withColumn("value_per_hour", F.try_divide(60 * F.col("measured_value").cast("double"), F.col("minutes")))


def _responses(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Standardised responses and the summary of those that were measured."""
    responses, _, cache = sold_inputs(t)
    return responses, summary_frame(cache, t.pos_daily.agg(F.max("sales_dt")).first()[0])


def rep_time_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours spent and sales value gained per kind of rep action."""
    t = Tables(spark, data_dir)
    responses, measured = _responses(t)
    calls = visit_duration_outliers(spark, data_dir).where("kept")
    return time_value_frame(responses, calls, measured)


def visibility_frame(sold: DataFrame, alerts: DataFrame, responses: DataFrame, measured: DataFrame, items: DataFrame) -> DataFrame:
    """Per client and day: products in distribution, alerts, measurable and measured visits and their value.

    The client is that of the item; items that the catalogue lacks count for 'unknown'.
    """
    counts = {"distribution_points": (sold, "sales_dt"), "n_alerts": (alerts, "sales_dt"), "n_measurable": (responses.where("standard_response_cd is not null"), "call_date"),
              "n_measured": (measured.where("is_complete"), "call_date")}
    parts = None
    for name, (rows, day) in counts.items():
        value = F.sum("total_effect_value") if name == "n_measured" else F.lit(None)
        part = rows.groupBy("retailer_item_id", F.col(day).alias("report_date")).agg(F.count(F.lit(1)).alias("n"), value.cast(TOTAL).alias("value")).withColumn("kind", F.lit(name))
        parts = part if parts is None else parts.unionByName(part)
    owners = items.select("retailer_item_id", "client").dropDuplicates(["retailer_item_id"])
    owned = parts.join(owners, "retailer_item_id", "left").withColumn("client", F.coalesce("client", F.lit("unknown")))
    sums = [F.coalesce(F.sum(F.when(F.col("kind") == name, F.col("n"))), F.lit(0)).alias(name) for name in counts]
    return owned.groupBy("client", "report_date").agg(*sums, F.coalesce(F.sum("value"), F.lit(0)).cast(TOTAL).alias("measured_value"))


def month_frame(report: DataFrame) -> DataFrame:
    """Per client and month: days with alerts and days with measured value against the month's working days."""
    month = F.trunc("report_date", "month").alias("month")
    days = report.groupBy("client", month).agg(F.count_if(F.col("n_alerts") > 0).alias("days_with_alerts"), F.count_if(F.col("measured_value") > 0).alias("days_with_value"))
    return days.withColumn("working_days", F.size(F.filter(F.sequence("month", F.last_day("month")), lambda d: F.weekday(d) < 5)))


def service_visibility_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the daily report by date, and a summary by month beside it."""
    t = Tables(spark, data_dir)
    current = current_pos(t.pos_daily, t.store_master, weekdays=True)
    responses, measured = _responses(t)
    alerts = publish_frame(current, t.item_master, t.alert_caps, t.store_master)
    report = visibility_frame(current.select(*SERIES, "sales_dt"), alerts, responses, measured, t.item_master)
    path = table_path(spark, "service_visibility", out_dir, data_dir)
    write_partitioned(report, path, ["report_date"], cluster_by=["client"])
    stored = spark.read.schema(report.schema).parquet(path).select(*report.columns)
    month_frame(stored).write.mode("overwrite").parquet(table_path(spark, "service_visibility_months", out_dir, data_dir))
    return stored
