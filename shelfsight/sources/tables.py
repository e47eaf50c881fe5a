"""Declared schemas for every table the jobs read.

Reading with a declared schema skips schema inference, fails fast on feed
changes and lets Catalyst prune columns and push filters into the parquet
scan. NaN in floating measures is kept as delivered here; jobs that treat NaN
as missing normalise it themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _F = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.FloatType()
_DATE, _TS, _B = T.DateType(), T.TimestampNTZType(), T.BooleanType()
MONEY = T.DecimalType(15, 2)


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "pos_daily": _schema(
        ("retailer", _S), ("client", _S), ("country_code", _S), ("organization_unit_num", _L),
        ("retailer_item_id", _S), ("sales_dt", _DATE), ("pos_item_qty", _D), ("pos_amt", MONEY),
        ("on_hand_inventory_qty", _D), ("unit_price", _D), ("record_source_cd", _S), ("load_ts", _TS),
    ),
    "store_master": _schema(
        ("organization_unit_num", _L), ("store_name", _S), ("retailer", _S), ("country_code", _S),
        ("banner", _S), ("state", _S), ("open_date", _DATE), ("sq_ft", _I),
    ),
    "item_master": _schema(
        ("retailer_item_id", _S), ("upc_codes", T.ArrayType(_S)), ("item_desc", _S), ("brand", _S),
        ("manufacturer", _S), ("client", _S), ("category", _S), ("base_price", _D), ("case_pack", _I),
        ("approved", _B),
    ),
    "visit_responses": _schema(
        ("response_id", _L), ("call_id", _L), ("organization_unit_num", _L), ("retailer_item_id", _S),
        ("client", _S), ("country_code", _S), ("call_date", _DATE), ("visit_start_ts", _TS),
        ("visit_end_ts", _TS), ("received_ts", _TS), ("answer", _S), ("tasks_done", _I), ("notes", _S),
    ),
    "response_mapping": _schema(
        ("mapping_id", _I), ("country_code", _S), ("client", _S), ("banner", _S), ("answer_text", _S),
        ("standard_response_cd", _S), ("intervention_rank", _I), ("intervention_group", _S),
        ("intervention_start_day", _I), ("intervention_end_day", _I), ("is_active", _B),
    ),
    "pay_cycle": _schema(("state", _S), ("day_of_month", _I), ("pay_index", _D)),
    "holiday_calendar": _schema(("country_code", _S), ("holiday_date", _DATE), ("holiday_name", _S)),
    "alert_caps": _schema(
        ("cap_id", _I), ("client", _S), ("manufacturer", _S), ("category", _S), ("brand", _S),
        ("min_lost_sales_amt", MONEY), ("max_alerts_per_store", _I),
    ),
    "sku_prices": _schema(
        ("sku", _S), ("price_start_time", _TS), ("price_end_time", _TS), ("currency_code", _S),
        ("unit_price", _D),
    ),
    "usage_records": _schema(
        ("usage_id", _L), ("workspace_id", _S), ("sku", _S), ("usage_start_time", _TS),
        ("usage_end_time", _TS), ("usage_quantity", _D), ("usage_unit", _S), ("tags", _S),
    ),
    "documents": _schema(("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L)),
    "embeddings": _schema(("vec_id", _L), ("embedding", T.ArrayType(_F)), ("label", _I)),
    "events": _schema(("event_id", _L), ("ts", _TS), ("user_id", _L), ("event_type", _S), ("value", _D), ("props", _S)),
    "labels": _schema(("doc_id", _L), ("quality", _I), ("toxic", _I)),
}


def table_file(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_file(data_dir, name))


def register_views(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> None:
    """Register each table as a temp view of the same name for SQL users."""
    for name in names or list(SCHEMAS):
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
