"""Attaching product facts to orders.

The product list is a dimension. The join is a plain equi-join on
``product_id``: Catalyst broadcasts the product side when its estimated size
is under ``spark.sql.autoBroadcastJoinThreshold`` and AQE re-plans to a
broadcast at run time when the shuffled size turns out small; beyond that it
stays a sort-merge join, with AQE's skew handling splitting hot products.
No hint forces a broadcast of a side whose size is not known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.functions.money import revenue
from ordermill.operators.filters import completed_orders
from ordermill.schemas import ORDER_COLUMNS


def join_products(orders: DataFrame, products: DataFrame, columns=("price", "category")) -> DataFrame:
    """Orders with their product's current facts; unknown or null product ids drop out."""
    dim = products.select("product_id", *columns)
    joined = orders.join(dim, on="product_id", how="inner")
    return joined.select(*[c for c in orders.columns], *columns)


def priced_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every order (any status) whose product exists, with price and category."""
    return join_products(orders.select(*ORDER_COLUMNS), products)


def order_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Completed orders with price and revenue (quantity times current price)."""
    priced = join_products(completed_orders(orders).select(*ORDER_COLUMNS), products, ("price",))
    return priced.select(*ORDER_COLUMNS[:5], "price", revenue().alias("revenue"))


def orders_of_category(orders: DataFrame, products: DataFrame, category: str) -> DataFrame:
    """Completed orders of products in one category (compared exactly)."""
    dim = products.where(F.col("category") == F.lit(category)).select("product_id", "category")
    return completed_orders(orders).join(dim, on="product_id", how="inner").select(*ORDER_COLUMNS, "category")


def unknown_product_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Completed orders whose product id is null or not in the product list."""
    return completed_orders(orders).join(products.select("product_id"), on="product_id", how="left_anti").select(*ORDER_COLUMNS)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns in the schema's order, cast to its types.

    Casts run under ANSI rules, so a value that overflows its declared type
    fails the job instead of turning into null.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
