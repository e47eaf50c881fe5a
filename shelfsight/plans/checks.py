"""Checks on the way from sales to alerts: broken chains, alert limits, implausible baselines, forecast coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsight.functions.dates import day_number
from shelfsight.operators.series import days_range
from shelfsight.plans.alerts import alert_rules, caps_filter_frame, combined_alerts
from shelfsight.plans.baseline import lost_sales_frame, with_baseline, with_lost_sales
from shelfsight.plans.common import SERIES, SERIES_DAY, Tables, current_pos
from shelfsight.plans.pos import approved_frame, eligibility_frame
from shelfsight.session import cut_lineage

TOTAL = "decimal(25,2)"
STAGES = {"n_sales": "sales", "n_baselines": "baselines", "n_losses": "losses", "n_alerts": "alerts"}


def with_client(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Adds the client of the item, 'unknown' for items that the catalogue lacks."""
    owners = items.select("retailer_item_id", "client").dropDuplicates(["retailer_item_id"])
    return rows.drop("client").join(owners, "retailer_item_id", "left").withColumn("client", F.coalesce("client", F.lit("unknown")))


def chain_frame(valued: DataFrame, alerts: DataFrame, stores: DataFrame) -> DataFrame:
    """Per retailer and date, rows at every stage and the first stage without any; dates without data included.

    ``valued`` holds sales with baseline_qty and lost_sales_amt.
    """
    retailers = stores.select("organization_unit_num", "retailer").dropDuplicates(["organization_unit_num"])
    flags = {"n_sales": F.lit(1), "n_baselines": F.col("baseline_qty").isNotNull().cast("int"), "n_losses": (F.col("lost_sales_amt") > 0).cast("int"), "n_alerts": F.lit(0)}
    rows = valued.select("organization_unit_num", "sales_dt", *[c.alias(name) for name, c in flags.items()])
    raised = alerts.select("organization_unit_num", "sales_dt", *[F.lit(int(name == "n_alerts")).alias(name) for name in STAGES])
    counts = rows.unionByName(raised).join(retailers, "organization_unit_num").groupBy("retailer", "sales_dt").agg(*[F.sum(c).alias(c) for c in STAGES])
    counts = cut_lineage(counts)  # a row per retailer and date, read three times below
    span = counts.agg(F.min("sales_dt").alias("first"), F.max("sales_dt").alias("last"))
    grid = counts.select("retailer").distinct().crossJoin(F.broadcast(span)).select("retailer", F.explode(F.sequence("first", "last")).alias("sales_dt"))
    full = grid.join(counts, ["retailer", "sales_dt"], "left").fillna(0, [*STAGES])
    return full.withColumn("stopped_at", F.coalesce(*[F.when(F.col(c) == 0, stage) for c, stage in STAGES.items()]))


def alert_chain_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the chain from sales to alerts broke off, when a day's alerts are missing."""
    t = Tables(spark, data_dir)
    current = current_pos(t.pos_daily, weekdays=True)
    return chain_frame(with_lost_sales(with_baseline(current)), caps_filter_frame(combined_alerts(current), t.item_master, t.alert_caps), t.store_master)


def threshold_frame(losses: DataFrame, items: DataFrame, minimums: Sequence[int] = (0, 3, 10, 20)) -> DataFrame:
    """Slow-sales alerts per client at several minimum lost values.

    An alert is a day whose losses, with those of the day before, sum to more than 0 and reach the minimum. Method
    'net' lets sales above the baseline offset losses, 'loss_only' counts them as 0.
    """
    value = {"net": F.col("lost_sales_amt"), "loss_only": F.greatest("lost_sales_amt", F.lit(0))}
    both = with_client(losses.withColumns({m: F.sum(v).over(days_range(SERIES, -1, 0)) for m, v in value.items()}), items)
    cases = [(m, low) for m in value for low in minimums]
    hit = lambda m, low: (F.col(m) > 0) & (F.col(m) >= low)
    # by store and day, then by store, then by client: no distinct counts, which would multiply the rows
    sums = [x for k, (m, low) in enumerate(cases) for x in (F.count_if(hit(m, low)).alias(f"n{k}"), F.sum(F.when(hit(m, low), F.col(m))).alias(f"v{k}"))]
    again = [x for k in range(len(cases)) for x in (F.sum(f"n{k}").alias(f"n{k}"), F.sum(f"v{k}").alias(f"v{k}"))]
    days = both.groupBy("client", "organization_unit_num", "sales_dt").agg(*sums)
    stores = days.groupBy("client", "organization_unit_num").agg(*again, F.count(F.lit(1)).alias("days"))
    clients = stores.groupBy("client").agg(*again, F.sum("days").alias("days"), *[F.count_if(F.col(f"n{k}") > 0).alias(f"s{k}") for k in range(len(cases))])
    rows = [F.struct(F.lit(m).alias("method"), F.lit(low).alias("min_lost_sales"), F.col(f"n{k}").alias("n_alerts"), F.col(f"s{k}").alias("n_stores"),
                     F.coalesce(f"v{k}", F.lit(0)).cast(TOTAL).alias("lost_sales_amt"), (F.col(f"n{k}") / F.col("days")).alias("alerts_per_store_day")) for k, (m, low) in enumerate(cases)]
    return clients.select("client", F.inline(F.array(*rows)))


def alert_threshold_whatif(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each client's slow-sales alerts would be under other limits."""
    t = Tables(spark, data_dir)
    return threshold_frame(lost_sales_frame(current_pos(t.pos_daily, weekdays=True)), t.item_master)


def implausible_frame(ruled: DataFrame) -> DataFrame:
    """Baselines above everything that the store-item sold on any earlier day, and whether they raised a slow-sales alert."""
    earlier = Window.partitionBy(*SERIES).orderBy(day_number("sales_dt")).rangeBetween(Window.unboundedPreceding, -1)
    highest = F.max(F.coalesce("pos_item_qty", F.lit(0.0))).over(earlier)
    found = ruled.withColumn("highest_qty", highest).where(F.col("baseline_qty").cast("double") > F.col("highest_qty"))
    return found.select(*SERIES_DAY, "baseline_qty", "highest_qty", F.col("n_points").cast("int"), "lost_sales_amt", F.coalesce("is_slow", F.lit(False)).alias("raised_alert"))


def implausible_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline forecasts that no earlier sale supports, and the false alerts they raise."""
    return implausible_frame(alert_rules(current_pos(Tables(spark, data_dir).pos_daily, weekdays=True)))


def _status(min_days: int) -> Column:
    return (F.when(F.col("approved_item").isNull(), "not_approved").when(F.coalesce("n_positive_days", F.lit(0)) < min_days, "short_history")
            .when(~F.coalesce("eligible", F.lit(False)), "no_recent_sale").otherwise("forecast"))


def coverage_frame(recent: DataFrame, approved: DataFrame, eligibility: DataFrame, items: DataFrame, min_days: int = 42) -> DataFrame:
    """Series and sales per client by whether forecasts cover them, or why not.

    ``approved`` holds the items that may be forecast, ``eligibility`` the positive days of each series.
    """
    series = recent.groupBy(*SERIES).agg(F.coalesce(F.sum("pos_amt"), F.lit(0)).cast(TOTAL).alias("sales"))
    marked = series.join(approved.select("retailer_item_id", F.lit(1).alias("approved_item")).distinct(), "retailer_item_id", "left").join(eligibility, SERIES, "left")
    out = with_client(marked.withColumn("status", _status(min_days)), items).groupBy("client", "status").agg(F.count(F.lit(1)).alias("n_series"), F.sum("sales").cast(TOTAL).alias("sales"))
    total = F.sum("sales").over(Window.partitionBy("client"))  # at most four rows a client
    return out.withColumn("sales_share", F.try_divide(F.col("sales").cast("double"), total.cast("double")))


def forecast_coverage(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """How much of each client's recent sales the forecast models cover."""
    t = Tables(spark, data_dir)
    everything = current_pos(t.pos_daily)
    as_of = everything.agg(F.max("sales_dt")).first()[0]
    recent = current_pos(t.pos_daily, t.store_master).where(F.col("sales_dt").between(F.date_sub(F.lit(as_of), days - 1), F.lit(as_of)))
    return coverage_frame(recent, approved_frame(recent, t.item_master), eligibility_frame(everything, as_of=as_of), t.item_master)
