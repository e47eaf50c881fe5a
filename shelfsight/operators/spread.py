"""Partitions that stay small in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` together, in as many partitions as ``spark.sql.shuffle.partitions``.

    With a number given, adaptive execution does not pack partitions into fewer. It would go by their
    compressed size, and repetitive rows such as daily sales take many times that in a sort or hash table.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
