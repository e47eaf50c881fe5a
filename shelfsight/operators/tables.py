"""Sinks: partitioned writes, partition overwrite, single-file reports and a
versioned parquet table with upsert, compaction, expiry and statistics.

The versioned table is a folder of immutable versions (``v=000001`` ...) plus
an append-only manifest table. A version becomes visible only when its
manifest row is written, after its data files are complete, so a concurrent
reader sees either the old or the new version, never a mix. A merge into a
partitioned table writes only the partitions it touches; all others are read from
the versions that hold them. Expiry hides old versions in the manifest and removes the
folders of those that the same table object wrote. Folders of earlier runs are left to
the storage lifecycle policy, because a job must not delete data it did not write.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsight.operators.pick import pick_one
from shelfsight.operators.spread import spread
from shelfsight.session import cut_lineage


def write_partitioned(df: DataFrame, path: str, by: list[str], mode: str = "overwrite", dynamic: bool = True,
                      cluster_by: list[str] | None = None) -> None:
    """Write parquet partitioned by ``by``; with ``dynamic`` an overwrite replaces
    only the partitions present in ``df`` (reruns for one date replace that date).

    Rows are rebalanced on ``by`` first: adaptive execution packs small partition
    values into one task (few, large files) and splits a large value over several. Files
    are sorted on ``cluster_by``, so that readers can skip parts of them.
    """
    df = df.hint("rebalance", *by).sortWithinPartitions(*by, *(cluster_by or []))
    writer = df.write.mode(mode).partitionBy(*by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def append_run(df: DataFrame, path: str, run_id: str, load_ts: _dt.datetime) -> None:
    """Append with run id and load time given by the caller (repeatable output)."""
    (df.withColumn("run_id", F.lit(run_id))
       .withColumn("load_ts", F.lit(load_ts).cast("timestamp_ntz"))
       .write.mode("append").parquet(path))


def export_single_csv(df: DataFrame, path: str) -> None:
    """One CSV file with a header, for people and file drops; one task streams all rows into it.

    Void-typed columns become strings so the CSV has a type.
    """
    cols = [F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, T.NullType) else F.col(f.name)
            for f in df.schema.fields]
    df.select(*cols).coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


_MANIFEST = T.StructType([
    T.StructField("version", T.LongType()), T.StructField("op", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()), T.StructField("row_count", T.LongType()),
    T.StructField("expired", T.BooleanType()), T.StructField("path", T.StringType()),
    T.StructField("high_water_mark", T.TimestampNTZType()),
    T.StructField("partition_by", T.StringType()), T.StructField("touched", T.ArrayType(T.StringType())),
])


def _partition_text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("<null>"))


class VersionedTable:
    """Immutable parquet versions under ``root`` with a manifest of commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[int, str] = {}

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def manifest(self) -> DataFrame:
        return read_or_empty(self.spark, self.manifest_path, _MANIFEST)

    def _live_versions(self) -> list[int]:
        m = self.manifest()
        expired = m.where("op = 'expire'").select("version")
        live = m.where("op != 'expire'").join(expired, "version", "left_anti")
        return sorted(r.version for r in live.select("version").distinct().collect())

    def latest_version(self) -> int | None:
        live = self._live_versions()
        return live[-1] if live else None

    def _parts(self, version: int) -> list[Row]:
        """Manifest rows of the versions that make up ``version``, newest first: back to the last one written as a whole."""
        rows = self.manifest().where((F.col("version") <= version) & (F.col("op") != "expire")).orderBy(F.desc("version")).collect()
        if not rows or rows[0].version != version:
            raise ValueError(f"version {version} is not committed")
        whole = next(i for i, r in enumerate(rows) if r.touched is None)
        return rows[: whole + 1]

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.latest_version() if version is None else version
        if v is None:
            return None
        parts = self._parts(v)
        out, newer, by = None, set(), parts[0].partition_by
        for row in parts:
            part = self.spark.read.parquet(row.path)
            if newer:
                part = part.where(~_partition_text(by).isin(*newer))
            out = part if out is None else out.unionByName(part)
            newer |= set(row.touched or ())
        return out

    def high_water_mark(self):
        """Mark stored with the latest committed version (None before the first)."""
        v = self.latest_version()
        if v is None:
            return None
        row = self.manifest().where((F.col("version") == v) & (F.col("op") != "expire")).first()
        return row.high_water_mark

    def _next_version(self) -> int:
        m = self.manifest().agg(F.max("version")).first()[0]
        return 1 if m is None else int(m) + 1

    def _commit(self, v: int, op: str, rows: int, path: str | None, mark=None, partition_by: str | None = None,
                touched: list[str] | None = None) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        row = self.spark.createDataFrame([(v, op, now, rows, op == "expire", path, mark, partition_by, touched)], _MANIFEST)
        row.coalesce(1).write.mode("append").parquet(self.manifest_path)

    def commit(self, df: DataFrame, op: str = "write", partition_by: str | None = None,
               sort_by: list[str] | None = None, high_water_mark=None, touched: list[str] | None = None) -> int:
        """Write ``df`` as the next version, then publish it with one manifest row
        (which also stores the high-water mark, atomically with the data; without a
        new one the last mark stays in force). With ``touched``, ``df`` replaces only
        the partitions of these values."""
        high_water_mark = high_water_mark or self.high_water_mark()
        v = self._next_version()
        path = f"{self.root}/v={v:06d}-{uuid.uuid4().hex[:8]}"
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        writer = out.write.mode("errorifexists")
        if partition_by:
            # Dealt out by number: packed by size, a thousand small partitions would be written by one task.
            writer = spread(out, partition_by).write.mode("errorifexists").partitionBy(partition_by)
        writer.parquet(path)
        rows = self.spark.read.schema(df.schema).parquet(path).count()
        if partition_by and not rows:
            df.limit(0).write.mode("append").parquet(path)  # a file without rows, for the schema
        self._commit(v, op, rows, path, high_water_mark, partition_by, touched)
        self._written[v] = path
        return v

    def merge(self, updates: DataFrame, keys: list[str], partition_by: str, combine: Callable[[DataFrame], DataFrame],
              high_water_mark=None, op: str = "merge") -> int:
        """Put ``updates`` beside the stored rows of the partitions they touch and store what ``combine`` makes of both.

        Also touched are partitions that hold a row with one of the ``keys`` so far.
        Files of all other partitions stay as they are. Without updates or a new
        mark, there is no new version.
        """
        current = self.read()
        if current is None:
            return self.commit(combine(updates), op, partition_by, high_water_mark=high_water_mark)
        updates = cut_lineage(updates)
        values = updates.select(_partition_text(partition_by).alias("value"))
        if partition_by not in keys:
            stored = current.join(updates.select(*keys).distinct(), keys, "left_semi")
            values = values.unionByName(stored.select(_partition_text(partition_by).alias("value")))
        touched = [r.value for r in values.distinct().collect()]  # one short text per partition
        if not touched and high_water_mark is None:
            return self.latest_version()
        held = current.where(_partition_text(partition_by).isin(*touched))
        return self.commit(combine(held.unionByName(updates, allowMissingColumns=True)), op, partition_by, high_water_mark=high_water_mark, touched=touched)

    def upsert(self, updates: DataFrame, keys: list[str], partition_by: str, high_water_mark=None, op: str = "merge") -> int:
        """MERGE: rows of ``updates``, unique by ``keys``, replace stored rows with equal keys; others are kept."""
        newer = "_is_update"
        return self.merge(updates.withColumn(newer, F.lit(True)), keys, partition_by,
                          lambda rows: pick_one(rows, keys, [F.col(newer).isNull()]).select(*updates.columns), high_water_mark, op)

    def has_op(self, op: str) -> bool:
        """True when a commit named ``op`` (e.g. a stream batch id) is already published."""
        return self.manifest().where(F.col("op") == op).limit(1).count() > 0

    def compact(self, rows: DataFrame, rows_per_file: int, cluster_by: list[str]) -> int:
        """Publish ``rows`` as a version of few, large files clustered by ``cluster_by``.

        Range partitioning on the cluster columns puts neighbouring keys in the
        same file, so parquet min/max statistics let readers skip files.
        """
        files = max(1, -(-rows.count() // max(1, rows_per_file)))
        return self.commit(rows.repartitionByRange(files, *cluster_by), "compact", sort_by=cluster_by)

    def expire(self, keep: int) -> list[int]:
        """Hide all versions but the ``keep`` newest and those that hold partitions of these; returns the hidden ones.

        Their folders are removed if this object wrote them.
        """
        live = self._live_versions()
        needed = {row.version for v in live[max(0, len(live) - keep):] for row in self._parts(v)}
        gone = [v for v in live if v not in needed]
        for v in gone:
            self._commit(v, "expire", 0, None)
            if path := self._written.pop(v, None):
                folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        return gone

    def column_stats(self) -> DataFrame:
        """Per-column row, null and approximate distinct counts plus min and max of
        the latest version, computed in one pass and unpivoted."""
        df = self.read()
        aggs, names = [F.count(F.lit(1)).alias("n_rows")], []
        for i, f in enumerate(df.schema.fields):
            c = F.col(f.name)
            orderable = not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
            names.append(f.name)
            aggs += [F.sum(c.isNull().cast("long")).alias(f"n{i}"), F.approx_count_distinct(c).alias(f"d{i}"),
                     (F.min(c).cast("string") if orderable else F.lit(None).cast("string")).alias(f"lo{i}"),
                     (F.max(c).cast("string") if orderable else F.lit(None).cast("string")).alias(f"hi{i}")]
        wide = df.agg(*aggs)
        per_col = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"n{i}").alias("n_null"),
                                     F.col(f"d{i}").alias("approx_distinct"), F.col(f"lo{i}").alias("min_value"),
                                     F.col(f"hi{i}").alias("max_value")) for i, n in enumerate(names)])
        return wide.select("n_rows", F.inline(per_col))

    def refresh_stats(self) -> str:
        path = f"{self.root}/_stats/v={self.latest_version():06d}-{uuid.uuid4().hex[:8]}"
        self.column_stats().coalesce(1).write.mode("overwrite").parquet(path)
        return path
