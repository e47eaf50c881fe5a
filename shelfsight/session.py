"""Session helpers: a local session for tools and tests, and storage roots.

Library jobs never create their own session; they take one. Durable
intermediate tables and checkpoints live under the folder the cluster names
in ``spark.checkpoint.dir`` so that lost executors can be recovered from a
shared file system.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cpus: int | str = "*", shuffle_partitions: int = 8, app: str = "shelfsight") -> SparkSession:
    """A local session configured like the cluster profile (AQE on, UTC, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cpus}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.driver.memory", "16g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only when none is configured.

    On a cluster ``spark.checkpoint.dir`` must name a shared folder; a missing
    setting is an error there. In local mode (tests, tools) a fresh folder
    under the system temp directory is taken instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="shelfsight-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_root(spark: SparkSession, data_dir: str | None = None) -> str:
    """Root for tables written by jobs when the caller gives no output folder.

    Each data folder has its own, so tables of two data sets never mix. Under a
    configured ``spark.checkpoint.dir`` it stays the same from session to session.
    """
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    root = base.rstrip("/") + "/shelfsight-tables"
    return f"{root}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}" if data_dir else root


def table_path(spark: SparkSession, name: str, out_dir: str | None = None, data_dir: str | None = None) -> str:
    """Location of a job's output table ``name`` (``out_dir`` wins when given)."""
    base = out_dir if out_dir else work_root(spark, data_dir)
    return os.path.join(base, name) if "://" not in base else base.rstrip("/") + "/" + name


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's scratch output (never reused, never deleted)."""
    return table_path(spark, f"_runs/{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later steps do not repeat its work."""
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder (never local)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
