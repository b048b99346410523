"""Row filters over the order table.

Every predicate is a plain column comparison on a stored column, so Catalyst
pushes it into the Parquet scan (``PushedFilters``) and, for a table
partitioned or sorted by time, skips whole files and row groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.timeparse import in_days, ntz_literal, on_day

COMPLETE = "COMPLETE"


def completed_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly ``COMPLETE`` (no trimming, case counts)."""
    return orders.where(F.col("status") == F.lit(COMPLETE))


def orders_on_date(orders: DataFrame, day: str | dt.date) -> DataFrame:
    """One calendar day's orders, any status: ``[d, d+1)`` on the stored time."""
    return orders.where(on_day(F.col("order_timestamp"), day))


def orders_in_days(orders: DataFrame, start=None, end=None) -> DataFrame:
    """Orders with a time on an inclusive range of calendar days (open ends allowed)."""
    return orders.where(in_days(F.col("order_timestamp"), start, end))


def orders_in_range(orders: DataFrame, start, end) -> DataFrame:
    """Completed orders with a time in the half-open range ``[start, end)``; null leaves an end open."""
    ts = F.col("order_timestamp")
    kept = completed_orders(orders).where(ts.isNotNull())
    if start is not None:
        kept = kept.where(ts >= ntz_literal(start))
    return kept if end is None else kept.where(ts < ntz_literal(end))


def filter_by_key(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly."""
    return df.where(F.col(column) == F.lit(value))


def orders_of_user(orders: DataFrame, user_id: str) -> DataFrame:
    """One user's completed orders; the id is compared exactly."""
    return filter_by_key(completed_orders(orders), "user_id", user_id)


def order_history(orders: DataFrame) -> DataFrame:
    """All completed orders with only the columns first-purchase logic needs."""
    return completed_orders(orders).select("order_id", "user_id", "order_timestamp", "product_id", "quantity")
