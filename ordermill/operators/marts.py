"""The three daily marts and the first-order logic behind the new-customer mart.

All marts count completed orders only and price them at the product's
current price. Each builder takes an optional inclusive date range, so a
daily run is a range of one day and a backfill is one pass over many days.
Aggregations are hash aggregates with map-side partial aggregation, so a hot
product or date costs one partial row per task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.functions.money import revenue, rounded_mean
from ordermill.functions.timeparse import as_date, date_literal, ntz_literal, order_date
from ordermill.operators.enrich import conform_to_schema, join_products
from ordermill.operators.filters import completed_orders, orders_in_days


def load_time(created_at: dt.datetime | None = None) -> Column:
    """``created_at`` of mart rows: the load time, or a fixed instant for repeatable runs."""
    if created_at is None:
        return F.current_timestamp()
    return F.lit(created_at.isoformat(sep=" ")).cast("timestamp")


def _priced_completed(orders: DataFrame, products: DataFrame, start, end) -> DataFrame:
    kept = orders_in_days(completed_orders(orders), start, end).select("order_timestamp", "product_id", "quantity")
    return join_products(kept, products).select(
        order_date().alias("date"), "category", "quantity", revenue().alias("revenue")
    )


def category_totals(orders: DataFrame, products: DataFrame, start=None, end=None) -> DataFrame:
    """Completed orders, units and revenue per calendar day and category as stored, before any rounding or casts."""
    return _priced_completed(orders, products, start, end).groupBy("date", "category").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("revenue").alias("total_revenue"),
    )


def daily_revenue(orders: DataFrame, products: DataFrame, start=None, end=None, created_at=None) -> DataFrame:
    """Revenue, completed orders, units and average order value per calendar day.

    One row per date with at least one priced completed order; the average
    is total revenue over order count, rounded half away from zero.
    """
    agg = _priced_completed(orders, products, start, end).groupBy("date").agg(
        F.sum("revenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("quantity").alias("total_quantity"),
    )
    return _revenue_rows(agg, created_at)


def revenue_from_categories(totals: DataFrame, created_at=None) -> DataFrame:
    """The rows of :func:`daily_revenue`, summed from :func:`category_totals` instead of the orders."""
    agg = totals.groupBy("date").agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("order_count").alias("total_orders"),
        F.sum("total_quantity").alias("total_quantity"),
    )
    return _revenue_rows(agg, created_at)


def _revenue_rows(totals: DataFrame, created_at) -> DataFrame:
    shaped = totals.select(
        "date",
        F.col("total_revenue").cast(schemas.MONEY).alias("total_revenue"),
        F.col("total_orders").cast("int").alias("total_orders"),
        F.col("total_quantity").cast("int").alias("total_quantity"),
    )
    return conform_to_schema(
        shaped.withColumn("avg_order_value", rounded_mean(F.col("total_revenue"), F.col("total_orders"), 10)).withColumn(
            "created_at", load_time(created_at)
        ),
        schemas.DAILY_REVENUE,
    )


def daily_category_orders(orders: DataFrame, products: DataFrame, start=None, end=None, created_at=None) -> DataFrame:
    """Completed orders, units and revenue per calendar day and category as stored."""
    return category_rows(category_totals(orders, products, start, end), created_at)


def category_rows(totals: DataFrame, created_at=None) -> DataFrame:
    """Category mart rows from :func:`category_totals`."""
    return conform_to_schema(totals.withColumn("created_at", load_time(created_at)), schemas.DAILY_CATEGORY_ORDERS)


def purchase_key() -> Column:
    """An order as a struct that sorts by time, then order id, product id and quantity, nulls last."""
    return F.struct(
        F.col("order_timestamp").alias("ts"),
        F.col("order_id").isNull().alias("oid_null"),
        F.col("order_id").alias("oid"),
        F.col("product_id").isNull().alias("pid_null"),
        F.col("product_id").alias("pid"),
        F.col("quantity").isNull().alias("qty_null"),
        F.col("quantity").alias("qty"),
    )


def purchases(orders: DataFrame) -> DataFrame:
    """Completed orders that can be a user's first: those with a time and a user."""
    return completed_orders(orders).where(F.col("order_timestamp").isNotNull() & F.col("user_id").isNotNull())


def first_order_rows(firsts: DataFrame) -> DataFrame:
    """Full order rows from ``user_id`` and ``first``, a :func:`purchase_key`."""
    return firsts.select(
        "user_id",
        F.col("first.oid").alias("order_id"),
        F.col("first.ts").alias("order_timestamp"),
        F.col("first.pid").alias("product_id"),
        F.col("first.qty").alias("quantity"),
        F.lit("COMPLETE").alias("status"),
    )


def first_order_per_user(orders: DataFrame) -> DataFrame:
    """Each user's earliest completed order over all history, one full row per user.

    Ties on the time go to the smallest order id, then product id, then
    quantity, nulls last. The choice is a ``min`` over a struct of those sort
    keys: an aggregate with map-side partial aggregation, so a shared account
    holding a third of all rows still sends one row per task to the shuffle.
    Spark runs it as a sort aggregate: each task sorts its own rows by user,
    but none holds a whole user's history.
    """
    return first_order_rows(purchases(orders).groupBy("user_id").agg(F.min(purchase_key()).alias("first")))


def first_orders_in_days(orders: DataFrame, start=None, end=None) -> DataFrame:
    """First completed orders of users whose first order falls in the inclusive range.

    With a start date, full rows are kept for the range only: a user with an
    order in the range is new there unless an earlier completed order exists.
    Both the range and the earlier history (its user ids alone) are reduced to
    one row per user before they are joined, so a shared account with very many
    orders is never gathered in one task.
    """
    kept = purchases(orders)
    if start is None:
        return orders_in_days(first_order_per_user(kept), None, end)
    in_range = orders_in_days(kept, start, end)
    earlier = kept.where(F.col("order_timestamp") < ntz_literal(as_date(start)))
    return first_order_per_user(in_range).join(earlier.select("user_id").distinct(), "user_id", "left_anti")


def daily_new_customers(
    orders: DataFrame, products: DataFrame, start=None, end=None, created_at=None, first_orders: DataFrame | None = None
) -> DataFrame:
    """Users whose first completed order fell on each date, and that order's revenue.

    With ``first_orders``, a kept table of every user's first order, the order
    history is not read.

    The first order is chosen over all history before the range is applied,
    and the product join comes after the choice: a user whose first order
    names an unknown product is never counted.
    """
    firsts = first_orders_in_days(orders, start, end) if first_orders is None else orders_in_days(first_orders, start, end)
    return new_customers_from_first_orders(firsts, products, created_at)


def new_customers_from_first_orders(first_orders: DataFrame, products: DataFrame, created_at=None) -> DataFrame:
    """New-customer mart rows from users' first orders: count and first-order revenue per date."""
    priced = join_products(first_orders, products, ("price",)).select(order_date().alias("date"), revenue().alias("revenue"))
    agg = priced.groupBy("date").agg(
        F.count(F.lit(1)).alias("new_customer_count"), F.sum("revenue").alias("new_customer_revenue")
    )
    return conform_to_schema(agg.withColumn("created_at", load_time(created_at)), schemas.DAILY_NEW_CUSTOMERS)


def order_date_span(orders: DataFrame) -> DataFrame:
    """One row ``(start, end)``: first and last calendar date of any order time."""
    return orders.where(F.col("order_timestamp").isNotNull()).agg(
        F.min(order_date()).alias("start"), F.max(order_date()).alias("end")
    )


def calendar(spark_or_span, start=None, end=None) -> DataFrame:
    """One row per date of an inclusive range, as a ``date`` column.

    Given a span DataFrame (``start``, ``end``) the range stays lazy; given a
    session and two dates it is built from literals. The calendar has one row
    per day, so it is small whatever the size of the order table.
    """
    if isinstance(spark_or_span, DataFrame):
        span = spark_or_span
        if start is not None or end is not None:
            span = span.select(
                (date_literal(start) if start is not None else F.col("start")).alias("start"),
                (date_literal(end) if end is not None else F.col("end")).alias("end"),
            )
    else:
        span = spark_or_span.range(1).select(date_literal(start).alias("start"), date_literal(end).alias("end"))
    return span.where(F.col("start") <= F.col("end")).select(F.explode(F.sequence("start", "end")).alias("date"))


def zero_fill_revenue(revenue_rows: DataFrame, days: DataFrame, created_at=None) -> DataFrame:
    """Daily revenue with a zero row for each day of ``days`` that has no sales.

    Only missing days are filled: a day with orders but no known revenue
    keeps its null revenue and average.
    """
    present = revenue_rows.drop("created_at").withColumn("_present", F.lit(True))
    joined = days.join(present, on="date", how="left")
    missing = F.col("_present").isNull()

    def fill(name, zero):
        return F.when(missing, zero).otherwise(F.col(name)).alias(name)

    filled = joined.select(
        "date",
        fill("total_revenue", F.lit(0).cast(schemas.MONEY)),
        fill("total_orders", F.lit(0)),
        fill("total_quantity", F.lit(0)),
        fill("avg_order_value", F.lit(0).cast(schemas.PRICE)),
    )
    return conform_to_schema(filled.withColumn("created_at", load_time(created_at)), schemas.DAILY_REVENUE)


def zero_revenue_rows(days: DataFrame, created_at=None) -> DataFrame:
    """A zero revenue row (0.00, 0, 0, 0.00) for each date of ``days``."""
    zeros = days.select(
        "date",
        F.lit(0).cast(schemas.MONEY).alias("total_revenue"),
        F.lit(0).alias("total_orders"),
        F.lit(0).alias("total_quantity"),
        F.lit(0).cast(schemas.PRICE).alias("avg_order_value"),
        load_time(created_at).alias("created_at"),
    )
    return conform_to_schema(zeros, schemas.DAILY_REVENUE)


def zero_filled_daily_revenue(orders: DataFrame, products: DataFrame, start=None, end=None, created_at=None) -> DataFrame:
    """Daily revenue for every date of the range; the default range is the span of order dates."""
    if start is None or end is None:
        days = calendar(order_date_span(orders), start, end)
    else:
        days = calendar(orders.sparkSession, as_date(start), as_date(end))
    return zero_fill_revenue(daily_revenue(orders, products, start, end), days, created_at)


def monthly_rollup(revenue_rows: DataFrame, new_customer_rows: DataFrame) -> DataFrame:
    """Month totals from daily revenue and new-customer rows (months with revenue rows)."""
    month = F.trunc("date", "month").alias("month")
    rev = revenue_rows.groupBy(month).agg(
        F.sum("total_revenue").cast("decimal(25,2)").alias("total_revenue"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_quantity").alias("total_quantity"),
    )
    new = new_customer_rows.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.sum("new_customer_count").alias("new_customers"),
        F.sum("new_customer_revenue").cast("decimal(25,2)").alias("new_customer_revenue"),
    )
    joined = rev.join(new, on="month", how="left")
    return joined.select(
        "month",
        "total_revenue",
        "total_orders",
        "total_quantity",
        rounded_mean(F.col("total_revenue"), F.col("total_orders"), 10).alias("avg_order_value"),
        F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"),
        "new_customer_revenue",
    )
