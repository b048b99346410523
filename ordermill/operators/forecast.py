"""Forecasts of how many units of each product will sell in a week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.timeparse import order_date
from ordermill.operators.filters import completed_orders
from ordermill.session import checkpointed

#: Weeks before the forecast one that it is learned from, and how much less each earlier one counts.
LEARNED_WEEKS = 8
FADING = 0.85
#: Weeks in the past that are forecast too, to show how good forecasts are.
PAST_WEEKS = 4


def product_demand_forecast(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Expected units of each product in the week after the latest sale, and in the last four weeks beside what was sold.

    A forecast is the mean of the weeks before it, the latest counting most. Weeks
    before the first sale of all don't count. Weeks are the periods of seven days
    that end with the latest date of a sale.
    """
    sold = completed_orders(orders).where(F.col("order_timestamp").isNotNull()).join(products.select("product_id"), "product_id", "left_semi")
    daily = checkpointed(sold.groupBy("product_id", order_date().alias("date")).agg(F.sum("quantity").alias("units")))
    span = daily.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    last = F.lit(span.last)
    known = (span.last - span.first).days // 7 + 1 if span.last else 0
    # Week 0 is the coming one, week 1 ends with the latest sale.
    week = (F.floor(F.datediff(last, "date") / 7) + 1).cast("int")
    sums = [F.sum(F.when(week == n, F.col("units"))).alias(f"w{n}") for n in range(1, PAST_WEEKS + LEARNED_WEEKS + 1)]
    weekly = daily.groupBy("product_id").agg(*sums)
    units = lambda n: F.coalesce(F.col(f"w{n}"), F.lit(0))
    forecasts = []
    for n in range(PAST_WEEKS + 1 if span.last else 0):
        earlier = [(FADING ** (m - n - 1), units(m)) for m in range(n + 1, min(n + LEARNED_WEEKS, known) + 1)]
        mean = sum((weight * sold for weight, sold in earlier), F.lit(0.0)) / (sum(weight for weight, _ in earlier) or 1.0)
        forecasts.append(
            F.struct(
                F.date_add(last, 1 - 7 * n).alias("week_start"),
                F.greatest(mean, F.lit(0.0)).alias("expected_units"),
                (units(n) if n else F.lit(None)).cast("long").alias("actual_units"),
            )
        )
    none = F.array().cast("array<struct<week_start: date, expected_units: double, actual_units: long>>")
    rows = products.select("product_id").join(weekly, "product_id", "left").select("product_id", F.inline(F.array(*forecasts) if forecasts else none))
    return rows.select("week_start", "product_id", "expected_units", "actual_units")
