"""How many different customers bought in a period, for many periods at once.

Distinct counts of overlapping periods can't be added up. Exact counts for a
trailing period come from the spans of days on which each customer counts;
approximate ones for any range come from small daily sketches that can be merged.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.timeparse import order_date
from ordermill.operators.marts import calendar, purchases

#: Log2 of a sketch's registers: estimates are off by about 0.8 % (one standard deviation), and a day takes 16 KB at most.
SKETCH_PRECISION = 14


def trailing_active_customers(orders: DataFrame, days: int = 28) -> DataFrame:
    """For every date of the history, the customers with a completed order on it or in the ``days`` - 1 dates before.

    A purchase keeps a customer active until ``days`` dates later or the next
    purchase, whichever comes first. So customers are counted by running sums over
    the dates on which such spans begin and end, however long the period is.
    """
    bought = purchases(orders).select("user_id", order_date().alias("date")).distinct()
    again = F.lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    spans = bought.select("date", F.least(F.date_add("date", days), again).alias("until"))
    steps = spans.groupBy("date").agg(F.count("*").alias("step")).unionByName(
        spans.groupBy(F.col("until").alias("date")).agg((-F.count("*")).alias("step"))
    )
    steps = steps.groupBy("date").agg(F.sum("step").alias("step"))
    # From here on there is one row per date.
    history = calendar(bought.agg(F.min("date").alias("start"), F.max("date").alias("end")))
    active = F.sum(F.coalesce("step", F.lit(0))).over(Window.orderBy("date"))
    return history.join(steps, "date", "left").select("date", active.alias("active_customers"))


def daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """``date`` and ``customers``, a sketch of the users with a completed order on it."""
    return purchases(orders).groupBy(order_date().alias("date")).agg(F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("customers"))


def customers_in_ranges(sketches: DataFrame, ranges: Iterable[tuple[dt.date, dt.date]]) -> DataFrame:
    """Estimated customers in each inclusive range of dates, from :func:`daily_customer_sketches` alone; 0 without any."""
    asked = sketches.sparkSession.createDataFrame(sorted(set(ranges)), "range_start date, range_end date")
    inside = F.col("date").between(F.col("range_start"), F.col("range_end"))
    merged = asked.join(sketches, inside, "left").groupBy("range_start", "range_end").agg(F.hll_union_agg("customers").alias("all"))
    return merged.select("range_start", "range_end", F.coalesce(F.hll_sketch_estimate("all"), F.lit(0).cast("long")).alias("customers"))
