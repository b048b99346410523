"""Restating the daily marts after a nightly load that brings late or corrected orders.

A late order changes its own day, and can move a customer's first purchase, which
changes another day. So the marts are computed over the orders as they stand
after the load, compared with what is stored, and only dates that differ are
rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.functions.timeparse import as_date
from ordermill.operators import marts
from ordermill.plans.mart_jobs import open_warehouse
from ordermill.plans.reports import DAILY_NEW_CUSTOMERS_SQL, DAILY_REVENUE_SQL
from ordermill.plans.warehouse import Warehouse
from ordermill.session import checkpointed
from ordermill.sources.tables import read_order_loads, read_products

BUILDERS = {
    "daily_revenue": marts.daily_revenue,
    "daily_category_orders": marts.daily_category_orders,
    "daily_new_customers": marts.daily_new_customers,
}


def current_orders(loads: DataFrame) -> DataFrame:
    """One row per order id: the one loaded last, whatever its status."""
    order = F.struct(*schemas.ORDER_COLUMNS)
    return loads.groupBy("order_id").agg(F.max_by(order, F.struct("loaded_on", "load_seq")).alias("order")).select("order.*")


def restate_marts(warehouse: Warehouse, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Bring the three marts to the state of ``orders`` and report the dates whose main figures changed.

    Dates that differ in any mart are replaced in all three, and cleared where
    they have no rows any more; other dates are not touched. Days without sales
    have no revenue row.
    """
    new = {name: checkpointed(build(orders, products)) for name, build in BUILDERS.items()}
    old = {name: checkpointed(warehouse.table(name)) for name in BUILDERS}
    differing = None
    for name in BUILDERS:
        before, after = old[name].drop("created_at"), new[name].drop("created_at")
        dates = before.exceptAll(after).unionByName(after.exceptAll(before)).select("date")
        differing = dates if differing is None else differing.unionByName(dates)
    differing = checkpointed(differing.distinct())
    for name, rows in new.items():
        warehouse.overwrite_partitions(name, rows.join(differing, "date", "left_semi"))
        emptied = old[name].select("date").distinct().join(differing, "date", "left_semi").join(rows, "date", "left_anti")
        for row in emptied.collect():
            warehouse.clear_date(name, row.date)
    return _changes(old, new)


def _changes(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    def figures(tables: dict[str, DataFrame], state: str) -> DataFrame:
        sales = tables["daily_revenue"].select("date", F.col("total_revenue").alias(f"revenue_{state}"), F.col("total_orders").alias(f"orders_{state}"))
        first = tables["daily_new_customers"].select("date", F.col("new_customer_count").alias(f"new_customers_{state}"))
        return sales.join(first, "date", "full_outer")

    names = ("revenue", "orders", "new_customers")
    same = F.lit(True)
    for name in names:
        same = same & F.col(f"{name}_before").eqNullSafe(F.col(f"{name}_after"))
    both = figures(old, "before").join(figures(new, "after"), "date", "full_outer")
    return both.where(~same).select("date", *(f"{name}_{state}" for name in names for state in ("before", "after")))


def run_late_load_backfill(spark: SparkSession, data_dir: str, loaded_on=None, warehouse_dir: str | None = None) -> DataFrame:
    """Dates that the load of one night (default: the latest) changed, with their figures before and after."""
    loads, products = read_order_loads(spark, data_dir), read_products(spark, data_dir)
    night = as_date(loaded_on) if loaded_on else loads.agg(F.max("loaded_on")).first()[0]
    night = F.lit(night).cast("date")
    warehouse = open_warehouse(spark, "late-load", warehouse_dir)
    warehouse.ensure_marts()
    restate_marts(warehouse, current_orders(loads.where(F.col("loaded_on") < night)), products)
    return restate_marts(warehouse, current_orders(loads.where(F.col("loaded_on") <= night)), products)


_STATE_SQL = """
SELECT order_id, order_timestamp, user_id, product_id, quantity, status FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_on DESC, load_seq DESC) AS rn FROM order_loads
  WHERE loaded_on {} (SELECT MAX(loaded_on) FROM order_loads)) WHERE rn = 1
"""
LATE_LOAD_BACKFILL_SQL = f"""
WITH orders_before AS ({_STATE_SQL.format("<")}), orders_after AS ({_STATE_SQL.format("<=")}),
rb AS ({DAILY_REVENUE_SQL.replace("order_records", "orders_before")}),
ra AS ({DAILY_REVENUE_SQL.replace("order_records", "orders_after")}),
nb AS ({DAILY_NEW_CUSTOMERS_SQL.replace("order_records", "orders_before")}),
na AS ({DAILY_NEW_CUSTOMERS_SQL.replace("order_records", "orders_after")}),
days AS (SELECT date FROM rb UNION SELECT date FROM ra UNION SELECT date FROM nb UNION SELECT date FROM na)
SELECT d.date, rb.total_revenue AS revenue_before, ra.total_revenue AS revenue_after, rb.total_orders AS orders_before,
       ra.total_orders AS orders_after, nb.new_customer_count AS new_customers_before, na.new_customer_count AS new_customers_after
FROM days d LEFT JOIN rb ON d.date = rb.date LEFT JOIN ra ON d.date = ra.date
LEFT JOIN nb ON d.date = nb.date LEFT JOIN na ON d.date = na.date
WHERE rb.total_revenue IS DISTINCT FROM ra.total_revenue OR rb.total_orders IS DISTINCT FROM ra.total_orders
   OR nb.new_customer_count IS DISTINCT FROM na.new_customer_count
"""
