"""Streams of POS files: running totals and the raw -> typed -> gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsight.functions.keys import nan_to_null, norm_text
from shelfsight.operators.pick import pick_one
from shelfsight.operators.tables import VersionedTable
from shelfsight.plans.common import SERIES_DAY, validate_pos
from shelfsight.sources.tables import SCHEMAS
from shelfsight.streaming.common import file_stream, overwrite_each_batch, run_available_now


def running_totals(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Rows, units and sales per retailer over every delivered row, complete at each trigger."""
    s = file_stream(spark, landing_dir, "pos_daily")
    agg = s.groupBy(norm_text("retailer").alias("retailer")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(nan_to_null("pos_item_qty")).alias("units"),
        F.sum("pos_amt").cast("decimal(25,2)").alias("sales"))
    path = f"{out_dir}/running_totals"
    run_available_now(agg.writeStream.outputMode("complete").foreachBatch(overwrite_each_batch(path)), checkpoint_dir)
    return spark.read.parquet(path)


def medallion(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_root: str,
              stores: DataFrame) -> DataFrame:
    """Raw, typed and gold tables, each stream fed by the previous table.

    * raw: every delivered row plus its arrival batch (partitioned by batch,
      a replayed batch overwrites its own partition);
    * typed: rows passing validation, canonical item id (file sink);
    * gold: per store and day, units of the current version of each item-day
      and the number of items, kept by merging each typed batch into a
      current-rows table and recomputing only the touched store-days.
    """
    raw_path, typed_path = f"{out_dir}/raw", f"{out_dir}/typed"
    src = file_stream(spark, landing_dir, "pos_daily")

    def land(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("arrival_batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("arrival_batch").parquet(raw_path))

    run_available_now(src.writeStream.foreachBatch(land), f"{checkpoint_root}/raw")

    raw_schema = T.StructType([*SCHEMAS["pos_daily"].fields, T.StructField("arrival_batch", T.IntegerType())])
    raw = spark.readStream.schema(raw_schema).option("maxFilesPerTrigger", 4).parquet(raw_path)
    typed = validate_pos(raw, stores).where(F.col("reject_reason").isNull()).drop("reject_reason")
    run_available_now(typed.writeStream.format("parquet").option("path", typed_path), f"{checkpoint_root}/typed")

    current = VersionedTable(spark, f"{out_dir}/current")
    gold = VersionedTable(spark, f"{out_dir}/gold")
    typed_schema = spark.read.parquet(typed_path).schema
    order = [-F.unix_micros(F.col("load_ts").cast("timestamp")), F.col("raw_item_id"),
             F.col("pos_item_qty").isNull(), -F.col("pos_item_qty")]

    def to_gold(batch: DataFrame, batch_id: int) -> None:
        if gold.has_op(f"batch-{batch_id}"):
            return
        rows = batch.select(*SERIES_DAY, "raw_item_id", "pos_item_qty", "load_ts")
        current.merge(rows, SERIES_DAY, "sales_dt", lambda both: pick_one(both, SERIES_DAY, order), op=f"batch-{batch_id}")
        touched = rows.select("organization_unit_num", "sales_dt").distinct()
        fresh = current.read().join(touched, ["organization_unit_num", "sales_dt"], "left_semi")
        totals = fresh.groupBy("organization_unit_num", "sales_dt").agg(
            F.sum("pos_item_qty").alias("units"), F.count_distinct("retailer_item_id").alias("n_items"))
        gold.upsert(totals, ["organization_unit_num", "sales_dt"], "sales_dt", op=f"batch-{batch_id}")

    typed_stream = spark.readStream.schema(typed_schema).parquet(typed_path)
    run_available_now(typed_stream.writeStream.foreachBatch(to_gold), f"{checkpoint_root}/gold")
    return gold.read().select("organization_unit_num", "sales_dt", "units", "n_items")
