"""Typed tables: schemas and parquet readers.

A folder of tables holds one parquet file (or directory) per table, named
``<table>.parquet``.  Readers pass an explicit schema so that a job never
depends on inference, and they read lazily: Catalyst prunes columns and pushes
filters into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from campuscard.session import join_path

ACCOUNTS_TABLE = "student_accounts"
MERCHANTS_TABLE = "shop_merchants"
TRADES_TABLE = "card_trades"
LANDING_TABLE = "landing_lines"

ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("attr1", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("attr3", T.StringType()),
    T.StructField("attr4", T.StringType()),
    T.StructField("degree", T.StringType()),
    T.StructField("src_order", T.LongType()),
])

MERCHANTS_SCHEMA = T.StructType([
    T.StructField("zone_id", T.IntegerType()),
    T.StructField("zone_name", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("extra", T.ArrayType(T.StringType())),
])

TRADES_SCHEMA = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("zone_id", T.IntegerType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("amount", T.LongType()),
    T.StructField("batch", T.IntegerType()),
])

LANDING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TRADE_COLUMNS = [f.name for f in TRADES_SCHEMA.fields]

SCHEMAS = {
    ACCOUNTS_TABLE: ACCOUNTS_SCHEMA,
    MERCHANTS_TABLE: MERCHANTS_SCHEMA,
    TRADES_TABLE: TRADES_SCHEMA,
    LANDING_TABLE: LANDING_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ACCOUNTS_TABLE)


def read_merchants(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MERCHANTS_TABLE)


def read_trades(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRADES_TABLE)


def read_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text lines as a table of (path, line_no, line)."""
    return read_table(spark, folder, LANDING_TABLE)
