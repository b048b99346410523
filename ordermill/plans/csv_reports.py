"""Batch jobs that parse the incoming CSV files without writing anything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources.csvfiles import duplicate_product_lines, parse_order_lines, parse_product_lines
from ordermill.sources.tables import read_csv_lines


def run_orders_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_order_lines(read_csv_lines(spark, data_dir))


def run_products_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_product_lines(read_csv_lines(spark, data_dir))


def run_duplicate_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_product_lines(read_csv_lines(spark, data_dir))
