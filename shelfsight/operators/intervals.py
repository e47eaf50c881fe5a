"""As-of lookups: attach the value valid at a point in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 200_000


def small_enough(df: DataFrame, max_rows: int) -> bool:
    """Bounded row count check that stops reading after ``max_rows`` + 1 rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def as_of_lookup(facts: DataFrame, ranges: DataFrame, key: str, t_col: str, start: str, end: str,
                 value_cols: list[str], max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Attach ``value_cols`` of the range with ``start <= t < end`` (null end = open).

    When several ranges match, the one with the latest start wins, of equal
    starts the one with the greatest end (open ends last), then the greatest values. Small range
    tables (checked) are grouped into one array per key and broadcast: each fact
    row then picks its range with array functions, with no shuffle of the facts.
    Larger range tables are first cut into disjoint pieces per key (work on the
    range table only); facts then take a shuffled equi-join to the pieces on
    (key, month of ``t_col``), which matches each fact to at most one piece.
    """
    if small_enough(ranges, max_broadcast_rows):
        packed = ranges.groupBy(key).agg(
            F.collect_list(F.struct(F.col(start).alias("s"), F.col(end).alias("e"),
                                    *[F.col(v).alias(v) for v in value_cols])).alias("_ranges"))
        joined = facts.join(F.broadcast(packed), key, "left")
        t = F.col(t_col)
        hits = F.filter("_ranges", lambda r: (r["s"] <= t) & (r["e"].isNull() | (t < r["e"])))
        best = F.when(F.size(hits) > 0, F.array_max(hits))  # latest start: struct order starts with s
        out = joined.withColumn("_hit", F.when(F.col("_ranges").isNull(), F.lit(None)).otherwise(best))
        for v in value_cols:
            out = out.withColumn(v, F.col("_hit")[v])
        return out.drop("_ranges", "_hit")
    segs = _segments(ranges, key, start, end, value_cols)
    # Facts meet only the segments of their key that overlap their month: each
    # fact matches at most one segment, and a hot key spreads over its months.
    span = facts.agg(F.min(t_col).alias("_lo"), F.max(t_col).alias("_hi"))
    segs = segs.crossJoin(F.broadcast(span)).where(F.col("_e").isNull() | (F.col("_e") > F.col("_lo")))
    seg_lo = _month(F.greatest(F.col("_s"), F.col("_lo")))
    seg_hi = _month(F.coalesce(F.least(F.col("_e"), F.col("_hi")), F.col("_hi")))
    segs = segs.where(F.col("_s") <= F.col("_hi")).withColumn(
        "_sb", F.explode(F.sequence(seg_lo, seg_hi, F.expr("INTERVAL 1 MONTH")))).drop("_lo", "_hi")
    tagged = facts.withColumn("_b", _month(F.col(t_col)))
    cond = ((tagged[key] == segs["_k"]) & (tagged["_b"] == segs["_sb"]) & (segs["_s"] <= tagged[t_col])
            & (segs["_e"].isNull() | (tagged[t_col] < segs["_e"])))
    return tagged.join(segs, cond, "left").drop("_b", "_sb", "_k", "_s", "_e")


def _month(c):
    return F.date_trunc("month", c)


def _segments(ranges: DataFrame, key: str, start: str, end: str, value_cols: list[str]) -> DataFrame:
    """Disjoint [_s, _e) pieces per key, each carrying the values of the covering
    range with the latest start; pieces covered by no range are dropped.

    Work is on the range table only: its boundaries cut each key's time line
    into pieces, and each piece picks its winner among the ranges of the key.
    """
    r = ranges.where(F.col(key).isNotNull() & F.col(start).isNotNull())
    bounds = r.select(F.col(key).alias("_k"), F.col(start).alias("_t")).unionByName(
        r.where(F.col(end).isNotNull()).select(F.col(key).alias("_k"), F.col(end).alias("_t"))).distinct()
    w = Window.partitionBy("_k").orderBy("_t")
    pieces = bounds.select("_k", F.col("_t").alias("_s"), F.lead("_t").over(w).alias("_e"))
    rr = r.select(F.col(key).alias("_rk"), F.col(start).alias("_rs"), F.col(end).alias("_re"), *value_cols)
    cover = (pieces["_k"] == rr["_rk"]) & (rr["_rs"] <= pieces["_s"]) & (rr["_re"].isNull() | (pieces["_s"] < rr["_re"]))
    best = pieces.join(rr, cover).groupBy("_k", "_s", "_e").agg(
        F.max(F.struct("_rs", "_re", *value_cols)).alias("_v"))
    return best.select("_k", "_s", "_e", *[F.col("_v")[v].alias(v) for v in value_cols])
