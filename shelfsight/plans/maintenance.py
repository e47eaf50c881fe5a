"""Maintenance of the clean sales table: compaction, version expiry and
column statistics, without changing its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsight.operators.tables import VersionedTable
from shelfsight.plans.common import CLEAN_COLUMNS, SERIES
from shelfsight.plans.pos import pos_ingest
from shelfsight.session import table_path
from shelfsight.sources.files import path_exists

# Rough width of one clean row in parquet, used to turn a file size into rows.
_BYTES_PER_ROW = 48


def maintain(clean: DataFrame, table: VersionedTable, target_file_mb: int = 128, keep: int = 2) -> DataFrame:
    """Publish ``clean`` as the newest version of ``table`` in files of about ``target_file_mb``,
    clustered by store and item, let versions beyond ``keep`` expire, refresh statistics;
    returns the published rows."""
    table.compact(clean, max(1, target_file_mb * 1024 * 1024 // _BYTES_PER_ROW), cluster_by=SERIES)
    table.expire(keep)
    table.refresh_stats()
    return table.read()


def table_maintenance(spark: SparkSession, data_dir: str, target_file_mb: int = 128, keep: int = 2,
                      out_dir: str | None = None) -> DataFrame:
    """Maintain the clean sales table that ``pos_ingest`` wrote (it runs first if there is none).

    The daily loads leave one folder of small files per sales date. Reports read the
    compacted versions instead, and see a new one only once it is complete.
    """
    path = table_path(spark, "pos_clean", out_dir, data_dir)
    clean = spark.read.parquet(path) if path_exists(spark, path) else pos_ingest(spark, data_dir, out_dir)
    table = VersionedTable(spark, table_path(spark, "pos_clean_compacted", out_dir, data_dir))
    return maintain(clean.select(*CLEAN_COLUMNS), table, target_file_mb, keep).select(*CLEAN_COLUMNS)
