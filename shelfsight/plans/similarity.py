"""Weekly series, similar stores per item, the store-neighbour graph, dynamic
time warping to a reference pattern, and peer-store alerts."""

from __future__ import annotations

import datetime as _dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsight.functions.stats import normal_ppf, poisson_cdf
from shelfsight.operators.graph import connected_components, pagerank
from shelfsight.operators.knn import exact_knn
from shelfsight.operators.series import days_range
from shelfsight.operators.tables import write_partitioned
from shelfsight.plans.baseline import with_lost_sales, with_baseline
from shelfsight.plans.common import HOT_ITEM, SERIES, SERIES_DAY, Tables, current_pos
from shelfsight.session import table_path

WEEK0 = _dt.date(2021, 1, 3)
N_WEEKS = 156


def weekly_pivot_frame(current: DataFrame, origin: _dt.date = WEEK0, n_weeks: int = N_WEEKS) -> DataFrame:
    """One row per series: ``weeks`` = array of weekly unit sums (0 for empty weeks).

    Long form until the last step: (series, week) sums, then one bounded
    collect per series (at most ``n_weeks`` entries), not a 156-column pivot.
    """
    w = F.floor(F.datediff("sales_dt", F.lit(origin)) / 7).cast("int")
    wk = current.where(w.between(0, n_weeks - 1)).groupBy(*SERIES, w.alias("w")).agg(
        F.coalesce(F.sum("pos_item_qty"), F.lit(0.0)).alias("u"))
    per = wk.groupBy(*SERIES).agg(F.map_from_entries(F.collect_list(F.struct("w", "u"))).alias("_m"),
                                  F.count(F.lit(1)).cast("int").alias("n_weeks_with_data"))
    weeks = F.transform(F.sequence(F.lit(0), F.lit(n_weeks - 1)), lambda i: F.coalesce(F.col("_m")[i], F.lit(0.0)))
    return per.select(*SERIES, weeks.alias("weeks"), "n_weeks_with_data")


def weekly_series_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_pivot_frame(current_pos(Tables(spark, data_dir).pos_daily))


def similar_frame(pivot: DataFrame, k: int = 10) -> DataFrame:
    v = pivot.select("retailer_item_id", F.col("organization_unit_num").alias("id"), F.col("weeks").alias("vec"))
    nn = exact_knn(v, v, k, metric="cosine", group_cols=["retailer_item_id"])
    return nn.select("retailer_item_id", F.col("query_id").alias("test_organization_unit_num"),
                     F.col("neighbour_id").alias("organization_unit_num"), "distance",
                     F.col("rank").alias("neighbour_rank"))


def similar_stores(spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Per item, the k stores with the most alike weekly sales (cosine), self included;
    written as a table partitioned by item."""
    sim = similar_frame(weekly_pivot_frame(current_pos(Tables(spark, data_dir).pos_daily)), k)
    path = table_path(spark, "similar_stores", out_dir, data_dir)
    write_partitioned(sim, path, ["retailer_item_id"], cluster_by=["test_organization_unit_num"])
    return spark.read.schema(sim.schema).parquet(path).select("retailer_item_id", "test_organization_unit_num", "organization_unit_num",
                                           "distance", "neighbour_rank")


def neighbour_edges(sim: DataFrame, max_distance: float = 0.2) -> DataFrame:
    e = sim.where((F.col("test_organization_unit_num") != F.col("organization_unit_num"))
                  & (F.col("distance") < max_distance))
    return e.select(F.col("test_organization_unit_num").alias("src"), F.col("organization_unit_num").alias("dst"))


def _sim(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_frame(weekly_pivot_frame(current_pos(Tables(spark, data_dir).pos_daily)))


def store_neighbour_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of stores linked by being similar for some item."""
    e = neighbour_edges(_sim(spark, data_dir))
    und = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    comp = connected_components(und)
    deg = und.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("degree"))
    size = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    out = comp.join(size, "component").join(deg, "node")
    return out.select(F.col("node").alias("organization_unit_num"), "component", "component_size", "degree")


def store_neighbour_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    e = neighbour_edges(_sim(spark, data_dir))
    und = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    pr = pagerank(und)
    return pr.select(F.col("node").alias("organization_unit_num"), F.col("rank").alias("pagerank"))


def _dtw_batch(x: np.ndarray, p: np.ndarray, band: int) -> np.ndarray:
    """Banded DTW of each row of ``x`` to ``p``, vectorised over rows."""
    n, m = x.shape[1], len(p)
    inf = np.inf
    prev = np.full((x.shape[0], m + 1), inf)
    prev[:, 0] = 0.0
    for i in range(1, n + 1):
        cur = np.full((x.shape[0], m + 1), inf)
        lo, hi = max(1, i - band), min(m, i + band)
        for j in range(lo, hi + 1):
            cost = np.abs(x[:, i - 1] - p[j - 1])
            cur[:, j] = cost + np.minimum(np.minimum(prev[:, j], cur[:, j - 1]), prev[:, j - 1])
        prev = cur
    return prev[:, m]


def scaled(c: str) -> F.Column:
    mx = F.array_max(c)
    return F.when(mx > 0, F.transform(c, lambda v: v / mx)).otherwise(F.col(c))


def dtw_pattern_distance(spark: SparkSession, data_dir: str, band: int = 4, top: int = 10,
                         pattern_item: str = HOT_ITEM) -> DataFrame:
    """DTW distance of every scaled weekly series to the mean scaled series of one
    item; the ``top`` closest and farthest (distributed top-k, ties by store, item)."""
    piv = weekly_pivot_frame(current_pos(Tables(spark, data_dir).pos_daily)).withColumn("x", scaled("weeks"))
    # The pattern is N_WEEKS numbers: averaged on the executors, then shipped as a constant.
    pat_rows = piv.where(F.col("retailer_item_id") == pattern_item).select(F.posexplode("x").alias("i", "v")) \
        .groupBy("i").agg(F.avg("v").alias("v")).orderBy("i").collect()
    pattern = np.zeros(N_WEEKS)
    for r in pat_rows:
        pattern[r.i] = r.v
    pat_b = spark.sparkContext.broadcast(pattern)

    @F.pandas_udf(T.DoubleType())
    def dtw(xs: pd.Series) -> pd.Series:
        if len(xs) == 0:
            return pd.Series([], dtype="float64")
        mat = np.stack([np.asarray(v, dtype=np.float64) for v in xs])
        return pd.Series(_dtw_batch(mat, pat_b.value, band))

    d = piv.select(*SERIES, dtw("x").alias("distance"))
    closest = d.orderBy("distance", *SERIES).limit(top).withColumn("side", F.lit("closest"))
    farthest = d.orderBy(F.col("distance").desc(), *SERIES).limit(top).withColumn("side", F.lit("farthest"))
    both = closest.unionByName(farthest)
    rank = F.row_number().over(
        Window.partitionBy("side").orderBy(
            F.when(F.col("side") == "closest", F.col("distance")).otherwise(-F.col("distance")), *SERIES))
    return both.withColumn("rank", rank.cast("int")).select(*SERIES, "distance", "side", "rank")


def peer_store_alerts(spark: SparkSession, data_dir: str, k: int = 10, min_prob: float = 0.9,
                      min_value: float = 0.0) -> DataFrame:
    """Statistical alerts on each series' last day from similar stores' sales.

    Expected rate on the last day = the series' own 28-day mean scaled by the
    ratio of its peers' same-day units to their 28-day means (peers: the k
    similar stores for the item, self excluded). Probability of the shortfall:
    Poisson CDF of the observed units when positive, else the probability of
    the observed zero run at that rate; z = -ppf(prob). Lost units =
    max(rate - obs, 0), value = lost units x price.
    """
    t = Tables(spark, data_dir)
    current = current_pos(t.pos_daily)
    sim = similar_frame(weekly_pivot_frame(current), k).where(
        F.col("test_organization_unit_num") != F.col("organization_unit_num"))
    base = with_lost_sales(with_baseline(current))
    w28 = days_range(SERIES, -28, -1)
    base = base.withColumn("mean28", F.avg(F.coalesce("pos_item_qty", F.lit(0.0))).over(w28))
    last = base.groupBy(*SERIES).agg(F.max("sales_dt").alias("sales_dt"))
    obs = base.join(last, [*SERIES, "sales_dt"])
    peers = sim.join(last.withColumnRenamed("organization_unit_num", "test_organization_unit_num"),
                     ["test_organization_unit_num", "retailer_item_id"])
    peers = peers.join(base.select(*SERIES_DAY, F.col("pos_item_qty").alias("peer_qty"), F.col("mean28").alias("peer_mean")), SERIES_DAY)
    ratio = peers.groupBy("test_organization_unit_num", "retailer_item_id").agg(
        F.try_divide(F.sum(F.coalesce("peer_qty", F.lit(0.0))), F.sum("peer_mean")).alias("peer_ratio"))
    o = obs.join(ratio.withColumnRenamed("test_organization_unit_num", "organization_unit_num"), SERIES, "left")
    o = o.withColumn("rate", F.col("mean28") * F.coalesce("peer_ratio", F.lit(1.0)))
    runs = base.groupBy(*SERIES).agg(F.max(F.when(F.col("pos_item_qty") > 0, F.col("sales_dt"))).alias("_ls"))
    o = o.join(runs, SERIES, "left").withColumn(
        "n_days_last_sale", F.coalesce(F.datediff("sales_dt", "_ls"), F.lit(999)))
    obs_q = F.coalesce("pos_item_qty", F.lit(0.0))
    p_zero = F.pow(F.exp(-F.col("rate")), F.greatest(F.col("n_days_last_sale"), F.lit(1)))
    prob_low = F.when(obs_q > 0, poisson_cdf(obs_q, F.col("rate"))).otherwise(p_zero)
    o = o.withColumn("prob", F.lit(1.0) - prob_low).withColumn("zscore", -normal_ppf(F.least(F.greatest(
        prob_low, F.lit(1e-12)), F.lit(1 - 1e-12))))
    lost = F.greatest(F.col("rate") - obs_q, F.lit(0.0))
    o = o.withColumn("lost_units", lost).withColumn("lost_value", F.round(lost * F.col("price"), 2))
    o = o.withColumn("issue", F.when((obs_q == 0) & (F.col("n_days_last_sale") <= 1), "PHANTOM_INVENTORY")
                     .otherwise("SLOW_SALES"))
    return o.where((F.col("prob") >= min_prob) & (F.col("lost_value") > min_value) & (F.col("rate") > 0)).select(
        *SERIES, "sales_dt", "pos_item_qty", "rate", "prob", "zscore", "lost_units", "lost_value", "issue")
