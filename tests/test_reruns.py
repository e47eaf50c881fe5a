"""Incremental jobs run again: newer loads, fewer alerts, after compaction, and on another data folder."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from shelfsight.operators.graph import connected_components
from shelfsight.operators.tables import VersionedTable
from shelfsight.plans import baseline, maintenance, pos
from shelfsight.session import table_path


def test_baseline_load_takes_newer_loads(spark, tiny_dir, tmp_path):
    feed = spark.read.parquet(f"{tiny_dir}/pos_daily.parquet").where("organization_unit_num % 5 = 0 and sales_dt >= '2023-09-01'")
    middle = dt.datetime(2023, 12, 1)
    for name, rows in (("first", feed.where(F.col("load_ts") <= F.lit(middle))), ("all", feed)):
        rows.write.parquet(str(tmp_path / name / "pos_daily.parquet"))
    out = str(tmp_path / "out")
    baseline.loess_baseline_load(spark, str(tmp_path / "first"), out)
    again = baseline.loess_baseline_load(spark, str(tmp_path / "all"), out)
    fresh = baseline.loess_baseline_load(spark, str(tmp_path / "all"), str(tmp_path / "fresh"))
    assert fresh.count() > 0
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, fresh.collect()), key=str)


def test_compaction_keeps_the_high_water_mark(spark, tmp_path):
    table, mark = VersionedTable(spark, str(tmp_path / "t")), dt.datetime(2023, 5, 1)
    table.commit(spark.range(10), high_water_mark=mark)
    table.compact(table.read(), 5, ["id"])
    assert table.high_water_mark() == mark
    assert table.read().count() == 10


def test_data_folders_have_their_own_tables(spark):
    assert table_path(spark, "t", None, "/data/a") != table_path(spark, "t", None, "/data/b")
    assert table_path(spark, "t", None, "/data/a") == table_path(spark, "t", None, "/data/a/")


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = connected_components(edges)
    assert found.count() == 301
    assert [r.component for r in found.select("component").distinct().collect()] == [0]


def files_by_day(table: VersionedTable) -> dict[str, set[str]]:
    found = table.read().select("day", F.input_file_name().alias("file")).distinct().collect()
    return {str(day): {r.file for r in found if r.day == day} for day in {r.day for r in found}}


def test_days_of_a_merge_are_written_by_several_tasks(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.upsert(spark.sql("select id, date_add(date'2023-01-01', cast(id as int)) day from range(30)"), ["id"], "day")
    files = [f for found in files_by_day(table).values() for f in found]
    assert len(files) == 30 and len({os.path.basename(f).split("-")[1] for f in files}) > 1


def test_a_merge_leaves_files_of_other_days_untouched(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    days = spark.sql("select id, date_add(date'2023-01-01', cast(id % 4 as int)) day, 'old' note from range(40)")
    table.upsert(days, ["id", "day"], "day")
    before = files_by_day(table)
    table.upsert(spark.sql("select id, date'2023-01-02' day, 'new' note from range(1, 50, 4)"), ["id", "day"], "day")
    after = files_by_day(table)
    assert {d for d in before if before[d] != after[d]} == {"2023-01-02"}
    assert sorted((r.note, r["count"]) for r in table.read().groupBy("note").count().collect()) == [("new", 13), ("old", 30)]
    # by id alone: a row that moves to another day leaves its old one
    table.upsert(spark.sql("select 2L id, cast(null as date) day, 'moved' note"), ["id"], "day")
    assert [(r.day, r.note) for r in table.read().where("id = 2").collect()] == [(None, "moved")]
    assert table.read().count() == 43 and table.read(1).count() == 40
    table.upsert(days.limit(0), ["id"], "day")
    assert table.read().count() == 43


def test_expired_versions_are_removed_but_not_what_others_need(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    folders = lambda: sorted(p.name[:8] for p in (tmp_path / "t").glob("v=*"))
    rows = spark.sql("select id, id % 3 part from range(9)")
    table.commit(rows, partition_by="part")
    table.commit(rows, partition_by="part")
    table.upsert(rows.where("part = 1"), ["id", "part"], "part")
    assert table.expire(1) == [1] and folders() == ["v=000002", "v=000003"]  # the third holds one part, the second all others
    table.compact(table.read(), 100, ["id"])
    assert VersionedTable(spark, table.root).expire(1) == [2, 3] and len(folders()) == 3  # another run's folders stay
    assert table.read().count() == 9


def test_maintenance_publishes_the_ingested_table(spark, tiny_dir, tmp_path):
    clean = pos.pos_ingest(spark, tiny_dir, str(tmp_path))
    for _ in range(3):
        kept = maintenance.table_maintenance(spark, tiny_dir, out_dir=str(tmp_path))
    assert kept.schema == clean.schema and kept.exceptAll(clean).isEmpty() and clean.exceptAll(kept).isEmpty()
    assert len(kept.inputFiles()) < 5 < len(clean.inputFiles())
    assert len(VersionedTable(spark, str(tmp_path / "pos_clean_compacted"))._live_versions()) == 2
