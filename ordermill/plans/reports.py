"""Read-only jobs over the shop's tables: each reads the tables in a folder and
returns the answer as a DataFrame.

Every job has the signature ``(spark, data_dir, **parameters)``. Where an
answer can be stated in plain SQL over the same tables, the SQL sits beside
the job as a constant named for what it computes; the test suite runs it on
DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import enrich, filters, marts, quality, questions
from ordermill.operators.summary import daily_summary, one_date
from ordermill.sources.tables import read_orders, read_products

DEFAULT_DAY = "2024-01-03"
DEFAULT_USER = "USER-00000001"
DEFAULT_CATEGORY = "Beverage"
DEFAULT_START = "2024-01-01 00:00:00"
DEFAULT_END = "2024-02-01 00:00:00"

# Half-up rounding to cents of ``total / n`` with integer arithmetic, for the SQL below.
_ROUND_SQL = "CAST(sign({t}) * ((2 * abs(CAST(round({t} * 100) AS HUGEINT)) + ({n})) // (2 * ({n}))) / 100.0 AS DECIMAL({p},2))"


def _round_sql(total: str, n: str, precision: int) -> str:
    return _ROUND_SQL.format(t=total, n=n, p=precision)


def run_completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.completed_orders(read_orders(spark, data_dir))


COMPLETED_ORDERS_SQL = "SELECT * FROM order_records WHERE status = 'COMPLETE'"


def run_orders_for_day(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return filters.orders_on_date(read_orders(spark, data_dir), day)


ORDERS_FOR_DAY_SQL = f"""
SELECT * FROM order_records
WHERE order_timestamp >= TIMESTAMP '{DEFAULT_DAY} 00:00:00'
  AND order_timestamp < TIMESTAMP '{DEFAULT_DAY} 00:00:00' + INTERVAL 1 DAY
"""


def run_orders_in_range(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return filters.orders_in_range(read_orders(spark, data_dir), start, end)


ORDERS_IN_RANGE_SQL = f"""
SELECT * FROM order_records
WHERE status = 'COMPLETE' AND order_timestamp >= TIMESTAMP '{DEFAULT_START}' AND order_timestamp < TIMESTAMP '{DEFAULT_END}'
"""


def run_orders_of_user(spark: SparkSession, data_dir: str, user_id: str = DEFAULT_USER) -> DataFrame:
    return filters.orders_of_user(read_orders(spark, data_dir), user_id)


ORDERS_OF_USER_SQL = f"SELECT * FROM order_records WHERE status = 'COMPLETE' AND user_id = '{DEFAULT_USER}'"


def run_orders_of_category(spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY) -> DataFrame:
    return enrich.orders_of_category(read_orders(spark, data_dir), read_products(spark, data_dir), category)


ORDERS_OF_CATEGORY_SQL = f"""
SELECT o.*, p.category FROM order_records o JOIN products p ON o.product_id = p.product_id
WHERE o.status = 'COMPLETE' AND p.category = '{DEFAULT_CATEGORY}'
"""


def run_priced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.priced_orders(read_orders(spark, data_dir), read_products(spark, data_dir))


PRICED_ORDERS_SQL = """
SELECT o.*, p.price, p.category FROM order_records o JOIN products p ON o.product_id = p.product_id
"""


def run_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.order_revenue(read_orders(spark, data_dir), read_products(spark, data_dir))


ORDER_REVENUE_SQL = """
SELECT o.order_id, o.order_timestamp, o.user_id, o.product_id, o.quantity, p.price,
       CAST(o.quantity * p.price AS DECIMAL(21,2)) AS revenue
FROM order_records o JOIN products p ON o.product_id = p.product_id
WHERE o.status = 'COMPLETE'
"""


def run_completed_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.order_history(read_orders(spark, data_dir))


COMPLETED_ORDER_HISTORY_SQL = """
SELECT order_id, user_id, order_timestamp, product_id, quantity FROM order_records WHERE status = 'COMPLETE'
"""


def run_unknown_product_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.unknown_product_orders(read_orders(spark, data_dir), read_products(spark, data_dir))


UNKNOWN_PRODUCT_ORDERS_SQL = """
SELECT o.* FROM order_records o
WHERE o.status = 'COMPLETE' AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = o.product_id)
"""


def run_table_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_orders(spark, data_dir).agg(F.count(F.lit(1)).alias("cnt"))


TABLE_ROW_COUNT_SQL = "SELECT COUNT(*)::BIGINT AS cnt FROM order_records"


def run_daily_revenue(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return marts.daily_revenue(read_orders(spark, data_dir), read_products(spark, data_dir), start, end)


_PRICED_COMPLETED_SQL = """
SELECT CAST(o.order_timestamp AS DATE) AS date, p.category, o.quantity, o.quantity * p.price AS revenue
FROM order_records o JOIN products p ON o.product_id = p.product_id
WHERE o.status = 'COMPLETE' AND o.order_timestamp IS NOT NULL
"""

DAILY_REVENUE_SQL = f"""
WITH k AS ({_PRICED_COMPLETED_SQL})
SELECT date, CAST(SUM(revenue) AS DECIMAL(15,2)) AS total_revenue, CAST(COUNT(*) AS INTEGER) AS total_orders,
       CAST(SUM(quantity) AS INTEGER) AS total_quantity, {_round_sql("SUM(revenue)", "COUNT(*)", 10)} AS avg_order_value
FROM k GROUP BY date
"""


def run_daily_category_orders(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return marts.daily_category_orders(read_orders(spark, data_dir), read_products(spark, data_dir), start, end)


DAILY_CATEGORY_ORDERS_SQL = f"""
WITH k AS ({_PRICED_COMPLETED_SQL})
SELECT date, category, CAST(COUNT(*) AS INTEGER) AS order_count, CAST(SUM(quantity) AS INTEGER) AS total_quantity,
       CAST(SUM(revenue) AS DECIMAL(15,2)) AS total_revenue
FROM k GROUP BY date, category
"""


def run_first_order_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.first_order_per_user(read_orders(spark, data_dir))


_FIRST_ORDER_SQL = """
SELECT user_id, order_id, order_timestamp, product_id, quantity, status FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY order_timestamp, order_id NULLS LAST,
                               product_id NULLS LAST, quantity NULLS LAST) AS rn
  FROM order_records
  WHERE status = 'COMPLETE' AND order_timestamp IS NOT NULL AND user_id IS NOT NULL
) WHERE rn = 1
"""
FIRST_ORDER_PER_USER_SQL = _FIRST_ORDER_SQL


def run_daily_new_customers(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return marts.daily_new_customers(read_orders(spark, data_dir), read_products(spark, data_dir), start, end)


DAILY_NEW_CUSTOMERS_SQL = f"""
WITH f AS ({_FIRST_ORDER_SQL})
SELECT CAST(f.order_timestamp AS DATE) AS date, CAST(COUNT(*) AS INTEGER) AS new_customer_count,
       CAST(SUM(f.quantity * p.price) AS DECIMAL(15,2)) AS new_customer_revenue
FROM f JOIN products p ON f.product_id = p.product_id
GROUP BY 1
"""


def run_zero_fill_revenue(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return marts.zero_filled_daily_revenue(read_orders(spark, data_dir), read_products(spark, data_dir), start, end)


ZERO_FILL_REVENUE_SQL = f"""
WITH r AS ({DAILY_REVENUE_SQL}),
span AS (SELECT MIN(CAST(order_timestamp AS DATE)) AS s, MAX(CAST(order_timestamp AS DATE)) AS e FROM order_records),
days AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS date FROM span)
SELECT d.date,
       CASE WHEN r.date IS NULL THEN CAST(0 AS DECIMAL(15,2)) ELSE r.total_revenue END AS total_revenue,
       CASE WHEN r.date IS NULL THEN 0 ELSE r.total_orders END AS total_orders,
       CASE WHEN r.date IS NULL THEN 0 ELSE r.total_quantity END AS total_quantity,
       CASE WHEN r.date IS NULL THEN CAST(0 AS DECIMAL(10,2)) ELSE r.avg_order_value END AS avg_order_value
FROM days d LEFT JOIN r ON d.date = r.date
"""


def run_user_revenue(spark: SparkSession, data_dir: str, user_id: str = DEFAULT_USER) -> DataFrame:
    return questions.user_revenue(read_orders(spark, data_dir), read_products(spark, data_dir), user_id)


_USER_TOTALS_SQL = """
SELECT o.user_id, COUNT(DISTINCT o.order_id) AS total_orders, CAST(SUM(o.quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(o.quantity * p.price) AS DECIMAL(31,2)) AS total_revenue,
       {avg} AS avg_order_value_rounded
FROM order_records o JOIN products p ON o.product_id = p.product_id
WHERE o.status = 'COMPLETE' AND {where}
GROUP BY o.user_id
"""
USER_REVENUE_SQL = _USER_TOTALS_SQL.format(
    avg=_round_sql("SUM(o.quantity * p.price)", "COUNT(o.quantity * p.price)", 21), where=f"o.user_id = '{DEFAULT_USER}'"
)


def run_user_revenue_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.user_revenue_all(read_orders(spark, data_dir), read_products(spark, data_dir))


USER_REVENUE_ALL_SQL = _USER_TOTALS_SQL.format(
    avg=_round_sql("SUM(o.quantity * p.price)", "COUNT(o.quantity * p.price)", 21), where="o.user_id IS NOT NULL"
)


def run_completed_orders_on_date(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return questions.completed_orders_on_date(read_orders(spark, data_dir), day)


COMPLETED_ORDERS_ON_DATE_SQL = f"""
SELECT CAST(order_timestamp AS DATE) AS order_date, COUNT(*)::BIGINT AS completed_order_count,
       COUNT(DISTINCT user_id)::BIGINT AS unique_customers
FROM order_records
WHERE status = 'COMPLETE' AND CAST(order_timestamp AS DATE) = DATE '{DEFAULT_DAY}'
GROUP BY 1
"""


def run_avg_daily_category_orders(
    spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    return questions.avg_daily_category_orders(read_orders(spark, data_dir), read_products(spark, data_dir), category, start, end)


AVG_DAILY_CATEGORY_ORDERS_SQL = f"""
WITH d AS (
  SELECT CAST(o.order_timestamp AS DATE) AS day, COUNT(*) AS n
  FROM order_records o JOIN products p ON o.product_id = p.product_id
  WHERE p.category = '{DEFAULT_CATEGORY}' AND o.status = 'COMPLETE'
    AND o.order_timestamp >= TIMESTAMP '{DEFAULT_START}' AND o.order_timestamp < TIMESTAMP '{DEFAULT_END}'
  GROUP BY 1)
SELECT {_round_sql("SUM(n)", "COUNT(*)", 18)} AS avg_daily_orders FROM d
"""


def run_category_avg_daily_orders(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    return questions.category_avg_daily_orders(read_orders(spark, data_dir), read_products(spark, data_dir), start, end)


CATEGORY_AVG_DAILY_ORDERS_SQL = f"""
WITH d AS (
  SELECT p.category, CAST(o.order_timestamp AS DATE) AS day, COUNT(*) AS n
  FROM order_records o JOIN products p ON o.product_id = p.product_id
  WHERE o.status = 'COMPLETE' AND o.order_timestamp IS NOT NULL
  GROUP BY 1, 2)
SELECT category, COUNT(*)::BIGINT AS days_with_orders, {_round_sql("SUM(n)", "COUNT(*)", 18)} AS avg_daily_orders
FROM d GROUP BY category
"""


def run_first_purchase_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.first_purchase_date(read_orders(spark, data_dir))


FIRST_PURCHASE_DATE_SQL = """
SELECT user_id, MIN(CAST(order_timestamp AS DATE)) AS first_date FROM order_records
WHERE status = 'COMPLETE' AND order_timestamp IS NOT NULL AND user_id IS NOT NULL
GROUP BY user_id
"""


def run_acquisitions_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.acquisitions_by_date(read_orders(spark, data_dir))


ACQUISITIONS_BY_DATE_SQL = f"""
SELECT first_date, COUNT(*)::BIGINT AS new_customer_count FROM ({FIRST_PURCHASE_DATE_SQL}) GROUP BY first_date
"""


def run_peak_acquisition_date(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    return questions.peak_acquisition_date(read_orders(spark, data_dir), k)


PEAK_ACQUISITION_DATE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY new_customer_count DESC, first_date) AS INTEGER) AS rank, first_date, new_customer_count
FROM ({ACQUISITIONS_BY_DATE_SQL}) ORDER BY new_customer_count DESC, first_date LIMIT 1
"""


def run_category_ranking(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return questions.category_ranking(read_orders(spark, data_dir), read_products(spark, data_dir), day)


CATEGORY_RANKING_SQL = f"""
WITH c AS ({DAILY_CATEGORY_ORDERS_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, category ASC NULLS LAST) AS INTEGER) AS position,
       category, order_count, total_revenue
FROM c WHERE date = DATE '{DEFAULT_DAY}'
"""


def run_daily_summary(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    orders, products = read_orders(spark, data_dir), read_products(spark, data_dir)
    return daily_summary(
        one_date(spark, day),
        marts.zero_filled_daily_revenue(orders, products, day, day),
        marts.daily_new_customers(orders, products, day, day),
        marts.daily_category_orders(orders, products, day, day),
    )


def run_mart_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, products = read_orders(spark, data_dir), read_products(spark, data_dir)
    return quality.mart_consistency(marts.daily_revenue(orders, products), marts.daily_category_orders(orders, products))


MART_CONSISTENCY_CHECK_SQL = f"""
WITH r AS ({DAILY_REVENUE_SQL}), c AS ({DAILY_CATEGORY_ORDERS_SQL}),
s AS (SELECT date, SUM(order_count) AS co, SUM(total_revenue) AS cr FROM c GROUP BY date)
SELECT r.date, r.total_orders, CAST(s.co AS BIGINT) AS category_orders, r.total_revenue,
       CAST(s.cr AS DECIMAL(25,2)) AS category_revenue,
       (r.total_orders IS NOT DISTINCT FROM s.co) AND (r.total_revenue IS NOT DISTINCT FROM s.cr) AS consistent
FROM r LEFT JOIN s ON r.date = s.date
"""


def run_unique_customers_per_day_approx(spark: SparkSession, data_dir: str, relative_error: float = 0.01) -> DataFrame:
    """Distinct customers per day by HyperLogLog++ sketches: bounded memory per group."""
    kept = filters.completed_orders(read_orders(spark, data_dir)).where(F.col("order_timestamp").isNotNull())
    return kept.groupBy(F.to_date("order_timestamp").alias("date")).agg(
        F.approx_count_distinct("user_id", relative_error).alias("unique_customers")
    )


def run_order_row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.order_row_violations(read_orders(spark, data_dir))


ORDER_ROW_VIOLATIONS_SQL = """
SELECT * FROM (SELECT
  COUNT(*) FILTER (WHERE order_id IS NULL) AS order_id_null,
  COUNT(*) FILTER (WHERE order_timestamp IS NULL) AS order_timestamp_null,
  COUNT(*) FILTER (WHERE user_id IS NULL) AS user_id_null,
  COUNT(*) FILTER (WHERE product_id IS NULL) AS product_id_null,
  COUNT(*) FILTER (WHERE quantity IS NULL) AS quantity_null,
  COUNT(*) FILTER (WHERE status IS NULL) AS status_null,
  COUNT(*) FILTER (WHERE length(order_id) > 20) AS order_id_too_long,
  COUNT(*) FILTER (WHERE length(user_id) > 20) AS user_id_too_long,
  COUNT(*) FILTER (WHERE length(product_id) > 20) AS product_id_too_long,
  COUNT(*) FILTER (WHERE length(status) > 20) AS status_too_long,
  COUNT(*) FILTER (WHERE quantity <= 0) AS quantity_not_positive
FROM order_records) UNPIVOT (violations FOR rule IN (COLUMNS(*)))
"""


def run_product_row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.product_row_violations(read_products(spark, data_dir))


PRODUCT_ROW_VIOLATIONS_SQL = """
SELECT * FROM (SELECT
  COUNT(*) FILTER (WHERE product_id IS NULL) AS product_id_null,
  COUNT(*) FILTER (WHERE product_name IS NULL) AS product_name_null,
  COUNT(*) FILTER (WHERE price IS NULL) AS price_null,
  COUNT(*) FILTER (WHERE category IS NULL) AS category_null,
  COUNT(*) FILTER (WHERE length(product_id) > 20) AS product_id_too_long,
  COUNT(*) FILTER (WHERE length(product_name) > 100) AS product_name_too_long,
  COUNT(*) FILTER (WHERE length(category) > 50) AS category_too_long,
  COUNT(*) FILTER (WHERE price < 0) AS price_negative
FROM products) UNPIVOT (violations FOR rule IN (COLUMNS(*)))
"""


def run_duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_order_ids(read_orders(spark, data_dir))


DUPLICATE_ORDER_IDS_SQL = """
SELECT order_id, COUNT(*)::BIGINT AS row_count,
       COUNT(DISTINCT (order_id, order_timestamp, user_id, product_id, quantity, status))::BIGINT AS distinct_rows
FROM order_records GROUP BY order_id HAVING COUNT(*) > 1
"""


def run_question_report(
    spark: SparkSession,
    data_dir: str,
    user_id: str = DEFAULT_USER,
    day: str = DEFAULT_DAY,
    category: str = DEFAULT_CATEGORY,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    show: bool = True,
) -> DataFrame:
    """The four business questions in turn, printed; returns ``(question, answer)`` rows.

    Each answer row is given as JSON text so the four differently shaped
    answers fit one table.
    """
    answers = [
        ("Q1 user revenue", run_user_revenue(spark, data_dir, user_id)),
        ("Q2 completed orders on date", run_completed_orders_on_date(spark, data_dir, day)),
        ("Q3 average daily category orders", run_avg_daily_category_orders(spark, data_dir, category, start, end)),
        ("Q4 peak acquisition date", run_peak_acquisition_date(spark, data_dir, 1)),
    ]
    out = None
    for question, df in answers:
        if show:
            print(question)
            df.show(truncate=False)
        part = df.select(F.lit(question).alias("question"), F.to_json(F.struct("*")).alias("answer"))
        out = part if out is None else out.unionByName(part)
    return out


def run_monthly_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-level revenue, orders, units, average order value and new customers.

    Rolled up from the daily revenue and new-customer rows (one row per day
    each), so the month totals agree with the marts by construction.
    """
    orders, products = read_orders(spark, data_dir), read_products(spark, data_dir)
    return marts.monthly_rollup(marts.daily_revenue(orders, products), marts.daily_new_customers(orders, products))


MONTHLY_REVENUE_ROLLUP_SQL = f"""
WITH r AS ({DAILY_REVENUE_SQL}), n AS ({DAILY_NEW_CUSTOMERS_SQL}),
rm AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, SUM(total_revenue) AS rev, SUM(total_orders) AS n_orders,
              SUM(total_quantity) AS qty FROM r GROUP BY 1),
nm AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, SUM(new_customer_count) AS nc, SUM(new_customer_revenue) AS ncr
       FROM n GROUP BY 1)
SELECT rm.month, CAST(rev AS DECIMAL(25,2)) AS total_revenue, CAST(n_orders AS BIGINT) AS total_orders,
       CAST(qty AS BIGINT) AS total_quantity, {_round_sql("rev", "n_orders", 10)} AS avg_order_value,
       CAST(coalesce(nc, 0) AS BIGINT) AS new_customers, CAST(ncr AS DECIMAL(25,2)) AS new_customer_revenue
FROM rm LEFT JOIN nm ON rm.month = nm.month
"""
