"""The daily report: one row per date from the three marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.functions.timeparse import date_literal


def ranked_categories(category_rows: DataFrame) -> DataFrame:
    """Per date, the category rows as one list, by revenue descending then category.

    ``sort_array`` orders structs field by field, so the struct leads with
    the sort keys (null flags first to put nulls last) and the keys are
    dropped afterwards. The list per date is bounded by the number of
    categories.
    """
    keyed = F.struct(
        F.col("total_revenue").isNull().alias("k1"),
        (-F.col("total_revenue")).alias("k2"),
        F.col("category").isNull().alias("k3"),
        F.col("category").alias("k4"),
        F.col("category").alias("category"),
        F.col("order_count").alias("order_count"),
        F.col("total_revenue").alias("total_revenue"),
    )
    lists = category_rows.groupBy("date").agg(F.sort_array(F.collect_list(keyed)).alias("_sorted"))
    as_lines = F.transform(
        "_sorted", lambda s: F.struct(s["category"].alias("category"), s["order_count"].alias("order_count"), s["total_revenue"].alias("total_revenue"))
    )
    return lists.select("date", as_lines.cast(schemas.CATEGORY_LIST).alias("categories"))


def daily_summary(dates: DataFrame, revenue_rows: DataFrame, new_customer_rows: DataFrame, category_rows: DataFrame) -> DataFrame:
    """The report for each date of ``dates``; any section may be missing (null).

    The categories list is empty, not null, for a date without category rows.
    """
    rev = revenue_rows.select("date", "total_revenue", "total_orders", "avg_order_value")
    new = new_customer_rows.select("date", "new_customer_count", "new_customer_revenue")
    cats = ranked_categories(category_rows)
    joined = dates.select("date").join(rev, "date", "left").join(new, "date", "left").join(cats, "date", "left")
    return joined.select(
        "date",
        "total_revenue",
        "total_orders",
        "avg_order_value",
        "new_customer_count",
        "new_customer_revenue",
        F.coalesce("categories", F.array().cast(schemas.CATEGORY_LIST)).alias("categories"),
    )


def one_date(spark, day) -> DataFrame:
    return spark.range(1).select(date_literal(day).alias("date"))
