"""Reports on how many customers are active, on sales by every grouping, and on the demand to expect."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import analyses, customers, forecast
from ordermill.operators.filters import orders_in_days
from ordermill.plans.mart_jobs import open_warehouse
from ordermill.plans.warehouse import CUSTOMER_SKETCHES, Warehouse
from ordermill.sources.tables import read_orders, read_products


def run_trailing_active_customers(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    return customers.trailing_active_customers(read_orders(spark, data_dir), days)


TRAILING_ACTIVE_CUSTOMERS_SQL = """
WITH b AS (
  SELECT DISTINCT user_id, CAST(order_timestamp AS DATE) AS day FROM order_records
  WHERE status = 'COMPLETE' AND order_timestamp IS NOT NULL AND user_id IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT date, COUNT(DISTINCT user_id) AS active_customers FROM d LEFT JOIN b ON day BETWEEN date - 27 AND date GROUP BY date
"""


def run_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.sales_cube(read_orders(spark, data_dir), read_products(spark, data_dir))


SALES_CUBE_SQL = """
SELECT GROUPING(month) = 0 AS by_month, GROUPING(category) = 0 AS by_category, GROUPING(status) = 0 AS by_status, month, category, status,
       COUNT(*) AS order_count, COUNT(DISTINCT user_id) AS customers, SUM(quantity)::BIGINT AS total_quantity, SUM(quantity * price)::DECIMAL(31, 2) AS total_value
FROM (SELECT o.*, price, category, CAST(date_trunc('month', order_timestamp) AS DATE) AS month FROM order_records o JOIN products USING (product_id))
GROUP BY CUBE (month, category, status)
"""


def run_product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.product_demand_forecast(read_orders(spark, data_dir), read_products(spark, data_dir))


def store_customer_sketches(warehouse: Warehouse, orders: DataFrame, start, end) -> None:
    """Store the customers of each date of an inclusive range as a sketch, replacing those stored before."""
    warehouse.ensure((CUSTOMER_SKETCHES,))
    warehouse.overwrite_dates(CUSTOMER_SKETCHES, customers.daily_customer_sketches(orders_in_days(orders, start, end)), start, end)


def month_ranges(first: dt.date, last: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Every range from the first day of a month to the last day of the same or a later one."""
    number = lambda day: day.year * 12 + day.month - 1
    starts = [dt.date(n // 12, n % 12 + 1, 1) for n in range(number(first), number(last) + 2)]
    return [(a, b - dt.timedelta(days=1)) for i, a in enumerate(starts) for b in starts[i + 1 :]]


def run_customers_in_any_range(
    spark: SparkSession, data_dir: str, ranges: Iterable[tuple[dt.date, dt.date]] | None = None, warehouse_dir: str | None = None
) -> DataFrame:
    """Store a sketch of every date's customers, then estimate the customers of date ranges from these (default: all spans of months)."""
    orders = read_orders(spark, data_dir)
    warehouse = open_warehouse(spark, "customers", warehouse_dir)
    warehouse.ensure((CUSTOMER_SKETCHES,))
    warehouse.replace(CUSTOMER_SKETCHES, customers.daily_customer_sketches(orders))
    stored = warehouse.partitions(CUSTOMER_SKETCHES)
    if ranges is None:
        ranges = month_ranges(min(stored), max(stored)) if stored else []
    return customers.customers_in_ranges(warehouse.table(CUSTOMER_SKETCHES), ranges)
