"""Stored input tables, read with fixed schemas.

Nothing is inferred from data: every reader declares its columns, so a
malformed file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "user_behavior": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "page_clicks": T.StructType([
        T.StructField("arrival_seq", T.LongType()),
        T.StructField("user", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]),
    "click_lines": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "access_lines": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "sensor_readings": T.StructType([
        T.StructField("arrival_seq", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]),
    "search_messages": T.StructType([
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]),
    "user_orders": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "app_payments": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "provider_payments": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "order_events": T.StructType([
        T.StructField("event_seq", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("tx_id", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "behavior_rules": T.StructType([
        T.StructField("rule_id", T.LongType()),
        T.StructField("action1", T.StringType()),
        T.StructField("action2", T.StringType()),
        T.StructField("valid_from", T.TimestampType()),
    ]),
    "cell_mutations": T.StructType([
        T.StructField("mutation_seq", T.LongType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("kind", T.StringType()),
    ]),
    "documents": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]),
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the folder ``base`` (one Parquet file or folder)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))
