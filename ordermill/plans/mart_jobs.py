"""Jobs that maintain tables: marts, reloads, quarantine loads and merges.

Each job has the signature ``(spark, data_dir, **parameters)``: it reads the
shop's tables from ``data_dir``, keeps what it writes in a fresh warehouse
below the session's shared checkpoint folder (or in ``warehouse_dir`` when
given), and returns the contract's view of the result as a DataFrame.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.functions.timeparse import as_date, date_literal
from ordermill.operators import marts
from ordermill.operators.enrich import conform_to_schema
from ordermill.operators.quality import revenue_quality_gate
from ordermill.plans import daily, loads
from ordermill.plans.reports import DEFAULT_DAY
from ordermill.plans.warehouse import ORDER_TABLE, PRODUCT_TABLE, Warehouse
from ordermill.session import new_workspace
from ordermill.sources.tables import read_csv_lines, read_orders, read_products


def open_warehouse(spark: SparkSession, label: str, warehouse_dir: str | None = None) -> Warehouse:
    return Warehouse(spark, warehouse_dir or new_workspace(spark, label))


def seed_source_tables(warehouse: Warehouse, orders: DataFrame | None = None, products: DataFrame | None = None) -> None:
    """Copy the tables that a job changes into the warehouse as writable tables."""
    if orders is not None:
        warehouse.ensure((ORDER_TABLE,))
        warehouse.fill(ORDER_TABLE, Warehouse.with_order_date(orders))
    if products is not None:
        warehouse.ensure((PRODUCT_TABLE,))
        warehouse.fill(PRODUCT_TABLE, products)


def run_ensure_marts(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Create the three marts (partitioned by date) if missing, fill them, and describe them."""
    wh = open_warehouse(spark, "ensure-marts", warehouse_dir)
    wh.ensure_marts()
    daily.backfill(wh, read_orders(spark, data_dir), read_products(spark, data_dir))
    parts = [
        wh.table(name).agg(F.lit(name).alias("mart"), F.count(F.lit(1)).alias("rows"), F.count_distinct("date").alias("dates"))
        for name in daily.MART_NAMES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("partitioned_by", F.lit("date"))


def run_mart_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw daily aggregates cast and ordered to the revenue mart's declared types."""
    orders, products = read_orders(spark, data_dir), read_products(spark, data_dir)
    raw = marts.daily_revenue(orders, products).select(
        "created_at", "avg_order_value", "total_quantity", "total_orders", "total_revenue", "date"
    )
    return conform_to_schema(raw, schemas.DAILY_REVENUE)


def run_daily_mart_run(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, warehouse_dir: str | None = None) -> DataFrame:
    """The daily job for one run date; returns the day's summary row."""
    wh = open_warehouse(spark, "daily-run", warehouse_dir)
    result = daily.daily_run(wh, read_orders(spark, data_dir), read_products(spark, data_dir), day)
    return result.summary


def run_mart_backfill(spark: SparkSession, data_dir: str, start=None, end=None, warehouse_dir: str | None = None) -> DataFrame:
    """Backfill the three marts over a range (default: all order dates); returns the revenue rows."""
    wh = open_warehouse(spark, "backfill", warehouse_dir)
    orders = read_orders(spark, data_dir)
    result = daily.backfill(wh, orders, read_products(spark, data_dir), start, end)
    lo, hi = min(result.rows_written["daily_revenue"]), max(result.rows_written["daily_revenue"])
    return wh.table("daily_revenue").where((F.col("date") >= date_literal(lo)) & (F.col("date") <= date_literal(hi)))


def run_replace_date(spark: SparkSession, data_dir: str, day: str | None = None, warehouse_dir: str | None = None) -> DataFrame:
    """Build the marts for every date once, re-run one date twice; returns the category mart."""
    wh = open_warehouse(spark, "replace-date", warehouse_dir)
    orders, products = read_orders(spark, data_dir), read_products(spark, data_dir)
    first = daily.backfill(wh, orders, products)
    day = as_date(day) if day else max(first.rows_written["daily_revenue"])
    daily.daily_run(wh, orders, products, day)
    daily.daily_run(wh, orders, products, day)
    return wh.table("daily_category_orders")


def insert_if_absent(warehouse: Warehouse, table: str, rows: DataFrame, keys: list[str]) -> int:
    """Append the rows whose key is not in the table yet; existing rows never change.

    The new rows are checkpointed before the append, so the write does not
    read the table it is adding to. Returns the number of rows inserted.
    """
    missing = rows.join(warehouse.table(table).select(*keys), on=keys, how="left_anti").checkpoint(eager=True)
    n = missing.count()
    if n:
        warehouse.append(table, missing)
    return n


def run_insert_if_absent(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Revenue mart of sales days, then a zero row for each absent date of the span."""
    wh = open_warehouse(spark, "insert-if-absent", warehouse_dir)
    orders, products = read_orders(spark, data_dir), read_products(spark, data_dir)
    wh.ensure_marts()
    span = daily.order_span(orders)
    wh.overwrite_dates("daily_revenue", marts.daily_revenue(orders, products), *span)
    zeros = marts.zero_revenue_rows(marts.calendar(spark, *span))
    insert_if_absent(wh, "daily_revenue", zeros, ["date"])
    return wh.table("daily_revenue")


def run_append_if_nonempty(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Rows written per mart and run date when every date of the span is run."""
    wh = open_warehouse(spark, "append-if-nonempty", warehouse_dir)
    orders = read_orders(spark, data_dir)
    result = daily.backfill(wh, orders, read_products(spark, data_dir))
    start, end = daily.order_span(orders)
    return daily.rows_written_report(spark, result, start, end)


def run_revenue_quality_gate(spark: SparkSession, data_dir: str, day=None, warehouse_dir: str | None = None) -> DataFrame:
    """Rows of the revenue mart for a date (or all rows) after running every date of the span."""
    wh = open_warehouse(spark, "quality-gate", warehouse_dir)
    daily.backfill(wh, read_orders(spark, data_dir), read_products(spark, data_dir))
    return revenue_quality_gate(wh.table("daily_revenue"), day)


def run_orders_csv_reload(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Replace the order table from the incoming order files, all or nothing."""
    wh = open_warehouse(spark, "orders-reload", warehouse_dir)
    seed_source_tables(wh, orders=read_orders(spark, data_dir))
    return loads.reload_orders(wh, read_csv_lines(spark, data_dir))


def run_products_csv_reload(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Replace the product table from ``products.csv``, all or nothing."""
    wh = open_warehouse(spark, "products-reload", warehouse_dir)
    seed_source_tables(wh, products=read_products(spark, data_dir))
    return loads.reload_products(wh, read_csv_lines(spark, data_dir))


def run_order_load_quarantine(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the order files line by line; good rows appended, the rest quarantined."""
    wh = open_warehouse(spark, "quarantine-load", warehouse_dir)
    seed_source_tables(wh, orders=read_orders(spark, data_dir))
    return loads.load_orders_with_quarantine(wh, read_csv_lines(spark, data_dir)).outcomes


def run_orders_csv_merge(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Upsert the valid incoming orders into the order table by order id."""
    wh = open_warehouse(spark, "orders-merge", warehouse_dir)
    seed_source_tables(wh, orders=read_orders(spark, data_dir))
    return loads.merge_orders(wh, read_csv_lines(spark, data_dir))


def run_price_change_restatement(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Daily revenue before and after replacing the product list with the new file."""
    wh = open_warehouse(spark, "price-restatement", warehouse_dir)
    orders, products = read_orders(spark, data_dir), read_products(spark, data_dir)
    seed_source_tables(wh, products=products)
    daily.backfill(wh, orders, wh.products())
    before = wh.table("daily_revenue").where(F.col("total_orders") > 0).select("date", "total_revenue").checkpoint(eager=True)
    wh.replace(PRODUCT_TABLE, loads.valid_product_list(read_csv_lines(spark, data_dir)))
    daily.backfill(wh, orders, wh.products())
    after = wh.table("daily_revenue").where(F.col("total_orders") > 0).select("date", "total_revenue")
    joined = before.withColumnRenamed("total_revenue", "old_total_revenue").join(
        after.withColumnRenamed("total_revenue", "new_total_revenue"), on="date", how="full_outer"
    )
    return joined.select(
        "date",
        "old_total_revenue",
        "new_total_revenue",
        (~F.col("old_total_revenue").eqNullSafe(F.col("new_total_revenue"))).alias("changed"),
    )


def run_late_history_backfill(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """New-customer mart after late orders arrive, backfilled from the earliest late date."""
    wh = open_warehouse(spark, "late-history", warehouse_dir)
    orders, products = read_orders(spark, data_dir), read_products(spark, data_dir)
    seed_source_tables(wh, orders, products)
    wh.ensure_marts()
    span = daily.order_span(orders)
    wh.overwrite_dates("daily_new_customers", marts.daily_new_customers(orders, products), *span)
    loaded = loads.load_orders_with_quarantine(wh, read_csv_lines(spark, data_dir))
    if loaded.earliest_date is not None:
        combined = wh.orders()
        last = daily.order_span(combined)[1]
        rows = marts.daily_new_customers(combined, wh.products(), loaded.earliest_date, last)
        wh.overwrite_dates("daily_new_customers", rows, loaded.earliest_date, last)
    return wh.table("daily_new_customers")

