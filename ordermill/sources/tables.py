"""Readers of the shop's stored tables.

Each reader takes the folder holding the tables and applies the declared
schema, so a column of the wrong type fails at planning time, and later
filters and projections reach the Parquet scan as pushed filters and a
pruned read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill import schemas
from ordermill.session import table_path


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_orders(spark: SparkSession, data_dir: str, name: str = "order_records") -> DataFrame:
    """The order table: one row per order record, as stored."""
    return read_parquet(spark, table_path(data_dir, name), schemas.ORDERS)


def read_products(spark: SparkSession, data_dir: str, name: str = "products") -> DataFrame:
    """The product list: one row per product, the current price included."""
    return read_parquet(spark, table_path(data_dir, name), schemas.PRODUCTS)


def read_order_loads(spark: SparkSession, data_dir: str, name: str = "order_loads") -> DataFrame:
    """The log of nightly order loads: orders with the date each row came in."""
    return read_parquet(spark, table_path(data_dir, name), schemas.ORDER_LOADS)


def read_price_history(spark: SparkSession, data_dir: str, name: str = "price_history") -> DataFrame:
    """Each product's prices with the time from which they hold."""
    return read_parquet(spark, table_path(data_dir, name), schemas.PRICE_HISTORY)


def read_topic_records(spark: SparkSession, data_dir: str, name: str = "order_messages") -> DataFrame:
    """Stored records of a topic, with the columns a topic source gives."""
    return read_parquet(spark, table_path(data_dir, name), schemas.TOPIC_RECORDS)


def read_csv_lines(spark: SparkSession, data_dir: str, name: str = "csv_lines") -> DataFrame:
    """Incoming CSV files, one row per record with its file name and line number."""
    return read_parquet(spark, table_path(data_dir, name), schemas.CSV_LINES)
