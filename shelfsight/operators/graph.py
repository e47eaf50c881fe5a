"""Graph iterations on edge DataFrames (no graph library needed).

Both algorithms iterate joins and aggregations; every round's state is cut
from the growing lineage with a reliable checkpoint, and the loop stops on a
scalar convergence test (the only value brought to the driver).
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.session import cut_lineage


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) with component = smallest node id of its connected component.

    Alternating stars: every node first ties its larger neighbours, then its
    smaller ones, to the smallest node it knows. Edges only ever shrink toward
    the smallest node, so a chain of n nodes settles in about log(n) rounds.
    The loop ends when a round leaves the edges unchanged, whatever their number.
    """
    e = cut_lineage(edges.select(F.greatest(src, dst).alias("src"), F.least(src, dst).alias("dst"))
                    .where(F.col("src") != F.col("dst")).distinct())
    state = _fingerprint(e)
    while state[0]:
        both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        smallest = both.groupBy("src").agg(F.min(F.least("src", "dst")).alias("low"))
        large = both.join(smallest, "src").where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()
        smallest = large.groupBy("src").agg(F.min("dst").alias("low"))
        small = large.join(smallest, "src").select(F.explode(F.array("src", "dst")).alias("src"), F.col("low").alias("dst"))
        e = cut_lineage(small.where(F.col("src") != F.col("dst")).distinct())
        if (now := _fingerprint(e)) == state:
            break
        state = now
    roots = e.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return e.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free sum of row hashes: equal for equal edge sets."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", damping: float = 0.85,
             tol: float = 1e-12, max_rounds: int = 200) -> DataFrame:
    """Stationary PageRank (sums to 1); dangling nodes spread rank evenly."""
    e = cut_lineage(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct())
    nodes = e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node"))).distinct()
    nodes = cut_lineage(nodes)
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    out_deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    e = cut_lineage(e.join(out_deg, "src"))
    ranks = cut_lineage(nodes.withColumn("rank", F.lit(1.0 / n)))
    for _ in range(max_rounds):
        contrib = e.join(ranks.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("rank") / F.col("deg")).alias("c"))
        dangling = ranks.join(out_deg.withColumnRenamed("src", "node"), "node", "left_anti").agg(
            F.coalesce(F.sum("rank"), F.lit(0.0)).alias("dm"))
        new = nodes.join(contrib, "node", "left").crossJoin(F.broadcast(dangling)).select(
            "node", ((1 - damping) / n + damping * (F.coalesce("c", F.lit(0.0)) + F.col("dm") / n)).alias("rank"))
        new = cut_lineage(new)
        delta = new.alias("a").join(ranks.alias("b"), "node").agg(F.sum(F.abs(F.col("a.rank") - F.col("b.rank")))).first()[0]
        ranks = new
        if delta is not None and delta < tol:
            return ranks
    raise RuntimeError(f"PageRank did not settle within {max_rounds} rounds")


def triangle_counts(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, triangles) for every node with an edge to another: sets of three linked nodes that include it.

    Edges point from the node with fewer neighbours to the one with more, so that
    of a hub's many neighbours only pairs among the even larger ones are tried.
    """
    both = undirected(edges, src, dst)
    degrees = both.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("degree"))
    place = F.struct("degree", "node")
    placed = (both.join(degrees.select(F.col("node").alias("src"), place.alias("a")), "src")
              .join(degrees.select(F.col("node").alias("dst"), place.alias("b")), "dst"))
    up = cut_lineage(placed.where("a < b").select("a", "b"))
    pairs = up.join(up.select("a", F.col("b").alias("c")), "a").where("b < c")
    closed = pairs.join(up.select(F.col("a").alias("b"), F.col("b").alias("c")), ["b", "c"])
    found = closed.select(F.explode(F.array("a.node", "b.node", "c.node")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("n"))
    return degrees.join(found, "node", "left").select("node", F.coalesce("n", F.lit(0)).cast("long").alias("triangles"))


def hops_from(edges: DataFrame, start: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, hops): fewest edges, in any direction, from a node of ``start`` (column node); nodes out of reach are left out.

    Each round goes on from the nodes reached last. Their neighbours lie one step
    before, beside or behind them, so only the last two rounds have to be kept apart.
    """
    both = cut_lineage(undirected(edges, src, dst).withColumnRenamed("src", "node"))
    frontier = cut_lineage(start.select("node").distinct())
    before, levels = frontier.limit(0), []
    while not frontier.isEmpty():
        levels.append(frontier.withColumn("hops", F.lit(len(levels))))
        known = frontier.unionByName(before)
        after = both.join(frontier, "node").select(F.col("dst").alias("node")).distinct().join(known, "node", "left_anti")
        before, frontier = frontier, cut_lineage(after)
    return functools.reduce(DataFrame.unionByName, levels, frontier.withColumn("hops", F.lit(0)))


def communities(edges: DataFrame, rounds: int = 5, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, community) by label propagation: every node starts with its own id as label, and in each
    round all nodes at once take the label most frequent among their neighbours, the smallest on a tie."""
    both = cut_lineage(undirected(edges, src, dst))
    labels = both.select(F.col("src").alias("node"), F.col("src").alias("community")).distinct()
    for _ in range(rounds):
        votes = both.join(labels.withColumnRenamed("node", "src"), "src").groupBy("dst", "community").agg(F.count(F.lit(1)).alias("n"))
        labels = cut_lineage(votes.groupBy(F.col("dst").alias("node")).agg(F.min_by("community", F.struct(-F.col("n"), "community")).alias("community")))
    return labels
