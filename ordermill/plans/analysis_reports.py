"""Read-only jobs that relate products, customers and prices, each with its answer in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import analyses
from ordermill.sources.tables import read_orders, read_price_history, read_products


def run_category_best_sellers(spark: SparkSession, data_dir: str, k: int = 10, start=None, end=None) -> DataFrame:
    return analyses.category_best_sellers(read_orders(spark, data_dir), read_products(spark, data_dir), k, start, end)


CATEGORY_BEST_SELLERS_SQL = """
WITH s AS (
  SELECT p.category, p.product_id, p.product_name, CAST(SUM(o.quantity) AS BIGINT) AS units,
         CAST(SUM(o.quantity * p.price) AS DECIMAL(31,2)) AS revenue
  FROM order_records o JOIN products p ON o.product_id = p.product_id
  WHERE o.status = 'COMPLETE'
  GROUP BY p.category, p.product_id, p.product_name),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS position
  FROM s)
SELECT category, position, product_id, product_name, units, revenue FROM r WHERE position <= 10
"""


def run_customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.customer_cohort_retention(read_orders(spark, data_dir), read_products(spark, data_dir))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH k AS (
  SELECT o.user_id, CAST(date_trunc('month', o.order_timestamp) AS DATE) AS month, o.quantity * p.price AS revenue
  FROM order_records o LEFT JOIN products p ON o.product_id = p.product_id
  WHERE o.status = 'COMPLETE' AND o.order_timestamp IS NOT NULL AND o.user_id IS NOT NULL),
c AS (SELECT user_id, MIN(month) AS cohort_month FROM k GROUP BY user_id),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month),
latest AS (SELECT MAX(month) AS last_month FROM k),
g AS (
  SELECT cohort_month, cohort_size, CAST(unnest(generate_series(cohort_month, last_month, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM s, latest),
a AS (
  SELECT c.cohort_month, k.month, COUNT(DISTINCT k.user_id) AS active, SUM(k.revenue) AS revenue
  FROM k JOIN c ON k.user_id = c.user_id GROUP BY 1, 2)
SELECT g.cohort_month, CAST(date_diff('month', g.cohort_month, g.month) AS INTEGER) AS months_after,
       CAST(g.cohort_size AS BIGINT) AS cohort_size, CAST(coalesce(a.active, 0) AS BIGINT) AS active_customers,
       CAST(coalesce(a.revenue, 0) AS DECIMAL(15,2)) AS revenue
FROM g LEFT JOIN a ON g.cohort_month = a.cohort_month AND g.month = a.month
"""


def run_products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.products_bought_together(read_orders(spark, data_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (
  SELECT DISTINCT user_id, order_timestamp, product_id FROM order_records
  WHERE status = 'COMPLETE' AND order_timestamp IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, COUNT(*) AS baskets FROM i GROUP BY product_id),
t AS (SELECT COUNT(*) AS total FROM (SELECT DISTINCT user_id, order_timestamp FROM i)),
p AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS together
  FROM i a JOIN i b ON a.user_id = b.user_id AND a.order_timestamp = b.order_timestamp AND a.product_id < b.product_id
  GROUP BY 1, 2)
SELECT p.product_a, p.product_b, CAST(p.together AS BIGINT) AS baskets_together, CAST(a.baskets AS BIGINT) AS baskets_a,
       CAST(b.baskets AS BIGINT) AS baskets_b,
       CAST(p.together AS DOUBLE) * CAST(t.total AS DOUBLE) / (CAST(a.baskets AS DOUBLE) * CAST(b.baskets AS DOUBLE)) AS lift
FROM p JOIN n a ON p.product_a = a.product_id JOIN n b ON p.product_b = b.product_id, t
"""


def run_revenue_at_sale_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.revenue_at_sale_price(read_orders(spark, data_dir), read_products(spark, data_dir), read_price_history(spark, data_dir))


REVENUE_AT_SALE_PRICE_SQL = """
WITH k AS (
  SELECT o.order_timestamp, o.product_id, o.quantity, p.price FROM order_records o JOIN products p ON o.product_id = p.product_id
  WHERE o.status = 'COMPLETE' AND o.order_timestamp IS NOT NULL)
SELECT CAST(k.order_timestamp AS DATE) AS date, CAST(COUNT(*) AS INTEGER) AS total_orders,
       CAST(SUM(k.quantity * h.price) AS DECIMAL(15,2)) AS sale_revenue,
       CAST(SUM(k.quantity * k.price) AS DECIMAL(15,2)) AS current_revenue,
       CAST(COUNT(*) FILTER (WHERE h.price IS NULL) AS INTEGER) AS unpriced_orders
FROM k ASOF LEFT JOIN price_history h ON k.product_id = h.product_id AND k.order_timestamp >= h.valid_from
GROUP BY 1
"""
