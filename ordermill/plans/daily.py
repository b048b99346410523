"""The daily mart job and the range backfill.

``daily_run`` rebuilds one date in each mart (a zero revenue row when the day
had no sales, no category or new-customer rows then), checks the revenue
mart, and returns the day's summary. ``backfill`` does the same for a range
of dates in one pass per mart instead of one job per day; by construction
its result equals the daily runs it covers.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ordermill.functions.timeparse import as_date, date_literal
from ordermill.operators import marts
from ordermill.operators.quality import enforce_gate, revenue_quality_gate
from ordermill.operators.summary import daily_summary
from ordermill.plans.warehouse import Warehouse
from ordermill.session import checkpointed

MART_NAMES = ("daily_revenue", "daily_category_orders", "daily_new_customers")


@dataclass
class RunResult:
    """What a run wrote: the summary of its dates and the rows written per mart and date."""

    summary: DataFrame
    rows_written: dict[str, dict[dt.date, int]] = field(default_factory=dict)


def mart_rows(orders: DataFrame, products: DataFrame, start, end, created_at=None, first_orders: DataFrame | None = None) -> dict[str, DataFrame]:
    """The three marts' rows for an inclusive range; revenue is zero-filled over it.

    The range's orders are read and priced once: revenue is summed from the
    totals per day and category, which are few.
    """
    totals = checkpointed(marts.category_totals(orders, products, start, end))
    days = marts.calendar(orders.sparkSession, as_date(start), as_date(end))
    return {
        "daily_revenue": marts.zero_fill_revenue(marts.revenue_from_categories(totals), days, created_at),
        "daily_category_orders": marts.category_rows(totals, created_at),
        "daily_new_customers": marts.daily_new_customers(orders, products, start, end, created_at, first_orders),
    }


def summary_for(warehouse: Warehouse, start, end) -> DataFrame:
    """The daily report for each date of a range, read back from the marts."""
    spark = warehouse.spark
    days = marts.calendar(spark, as_date(start), as_date(end))
    in_range = (F.col("date") >= date_literal(start)) & (F.col("date") <= date_literal(end))
    return daily_summary(
        days,
        warehouse.table("daily_revenue").where(in_range),
        warehouse.table("daily_new_customers").where(in_range),
        warehouse.table("daily_category_orders").where(in_range),
    )


def daily_run(
    warehouse: Warehouse, orders: DataFrame, products: DataFrame, day, created_at=None, first_orders: DataFrame | None = None
) -> RunResult:
    """Rebuild one date in the three marts, gate on the revenue mart, and summarise the day.

    Given ``first_orders``, as :class:`~ordermill.plans.first_orders.FirstOrders`
    keeps them, only the day's orders are read; without, new customers are told
    by the whole order history.

    Each mart's partition for the date is replaced by a static overwrite, so
    a re-run never duplicates a day and a day that became empty is cleared.
    Raises :class:`~ordermill.operators.quality.QualityGateFailed` when the
    revenue mart has no row for the date afterwards.
    """
    day = as_date(day)
    warehouse.ensure_marts()
    written: dict[str, dict[dt.date, int]] = {}
    for name, rows in mart_rows(orders, products, day, day, created_at, first_orders).items():
        # The row count comes with the write itself (no second job).
        seen = Observation(f"{name}_rows_{uuid.uuid4().hex[:8]}")
        warehouse.overwrite_date(name, rows.observe(seen, F.count(F.lit(1)).alias("n")), day)
        written[name] = {day: int(seen.get["n"])}
    enforce_gate(revenue_quality_gate(warehouse.table("daily_revenue"), day), f"daily_revenue for {day}")
    return RunResult(summary_for(warehouse, day, day), written)


def order_span(orders: DataFrame) -> tuple[dt.date, dt.date] | None:
    """First and last calendar date of any order time (one aggregate row)."""
    row = marts.order_date_span(orders).first()
    if row is None or row["start"] is None:
        return None
    return row["start"], row["end"]


def backfill(
    warehouse: Warehouse, orders: DataFrame, products: DataFrame, start=None, end=None, created_at=None, first_orders: DataFrame | None = None
) -> RunResult:
    """Recompute the three marts for an inclusive date range, replacing the range's contents.

    The default range is the span of order dates. Dates outside the range
    are untouched; range dates that now have no rows lose their old ones.
    """
    if start is None or end is None:
        span = order_span(orders)
        if span is None:
            raise ValueError("no order dates to backfill")
        start = as_date(start) if start is not None else span[0]
        end = as_date(end) if end is not None else span[1]
    start, end = as_date(start), as_date(end)
    warehouse.ensure_marts()
    written: dict[str, dict[dt.date, int]] = {}
    for name, rows in mart_rows(orders, products, start, end, created_at, first_orders).items():
        written[name] = warehouse.overwrite_dates(name, rows, start, end)
    return RunResult(summary_for(warehouse, start, end), written)


def rows_written_report(spark, result: RunResult, start, end) -> DataFrame:
    """``(mart, date, rows_written)`` for every mart and every date of the range."""
    start, end = as_date(start), as_date(end)
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    data = [(name, d, int(result.rows_written.get(name, {}).get(d, 0))) for name in MART_NAMES for d in days]
    return spark.createDataFrame(data, "mart string, date date, rows_written int")


def mart_state(warehouse: Warehouse, day) -> DataFrame:
    """One row describing the three marts for a date: row counts and the revenue values."""
    day = as_date(day)
    on = F.col("date") == date_literal(day)
    none_money = F.lit(None).cast("decimal(15,2)")
    none_int = F.lit(None).cast("int")
    tagged = (
        warehouse.table("daily_revenue").where(on).select(F.lit("r").alias("m"), "total_revenue", "total_orders")
        .unionByName(warehouse.table("daily_category_orders").where(on).select(F.lit("c").alias("m"), none_money.alias("total_revenue"), none_int.alias("total_orders")))
        .unionByName(warehouse.table("daily_new_customers").where(on).select(F.lit("n").alias("m"), none_money.alias("total_revenue"), none_int.alias("total_orders")))
    )
    return tagged.agg(
        F.count_if(F.col("m") == "r").cast("int").alias("revenue_rows"),
        F.max("total_revenue").alias("total_revenue"),
        F.max("total_orders").alias("total_orders"),
        F.count_if(F.col("m") == "c").cast("int").alias("category_rows"),
        F.count_if(F.col("m") == "n").cast("int").alias("new_customer_rows"),
    ).select(date_literal(day).alias("date"), "revenue_rows", "total_revenue", "total_orders", "category_rows", "new_customer_rows")
