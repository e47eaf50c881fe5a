"""Position of each store in the network of similar stores, to choose stores that can speak for many others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.operators.graph import communities, hops_from, triangle_counts, undirected
from shelfsight.plans.common import Tables, current_pos
from shelfsight.plans.similarity import neighbour_edges, similar_frame, weekly_pivot_frame
from shelfsight.session import cut_lineage


def network_frame(edges: DataFrame, rounds: int = 5) -> DataFrame:
    """Per store with an edge: triangles around it, hops to the hub (null when out of reach) and its community.

    The hub is the store with most neighbours, the smallest number on a tie.
    """
    both = cut_lineage(undirected(edges))
    hub = both.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "node").limit(1)
    out = triangle_counts(both).join(hops_from(both, hub), "node", "left").join(communities(both, rounds), "node")
    return out.select(F.col("node").alias("organization_unit_num"), "triangles", F.col("hops").alias("hops_to_hub"), "community")


def store_network_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    similar = similar_frame(weekly_pivot_frame(current_pos(Tables(spark, data_dir).pos_daily)))
    return network_frame(neighbour_edges(similar))
