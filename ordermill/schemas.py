"""Declared schemas of the shop's tables, its topic records and its marts.

Every input is read against a declared schema so that a price never passes
through a floating-point type and a missing column fails loudly.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

PRICE = DecimalType(10, 2)
MONEY = DecimalType(15, 2)
REVENUE = DecimalType(21, 2)

PRODUCTS = StructType(
    [
        StructField("product_id", StringType()),
        StructField("product_name", StringType()),
        StructField("price", PRICE),
        StructField("category", StringType()),
    ]
)

ORDERS = StructType(
    [
        StructField("order_id", StringType()),
        StructField("order_timestamp", TimestampNTZType()),
        StructField("user_id", StringType()),
        StructField("product_id", StringType()),
        StructField("quantity", IntegerType()),
        StructField("status", StringType()),
    ]
)
ORDER_COLUMNS = [f.name for f in ORDERS.fields]
PRODUCT_COLUMNS = [f.name for f in PRODUCTS.fields]

# Rows of nightly order loads: an order with its place in the log and the date it came in.
ORDER_LOADS = StructType([StructField("load_seq", LongType()), StructField("loaded_on", DateType()), *ORDERS.fields])

PRICE_HISTORY = StructType(
    [
        StructField("product_id", StringType()),
        StructField("valid_from", TimestampNTZType()),
        StructField("price", PRICE),
    ]
)

# Records as a topic source delivers them.
TOPIC_RECORDS = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# The JSON payload of an order message; the event time travels as text.
ORDER_EVENT = StructType(
    [
        StructField("order_id", StringType()),
        StructField("order_timestamp", StringType()),
        StructField("user_id", StringType()),
        StructField("product_id", StringType()),
        StructField("quantity", IntegerType()),
        StructField("status", StringType()),
    ]
)

CSV_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_number", LongType()),
        StructField("line", StringType()),
    ]
)

DAILY_REVENUE = StructType(
    [
        StructField("date", DateType()),
        StructField("total_revenue", MONEY),
        StructField("total_orders", IntegerType()),
        StructField("total_quantity", IntegerType()),
        StructField("avg_order_value", PRICE),
        StructField("created_at", TimestampType()),
    ]
)

DAILY_CATEGORY_ORDERS = StructType(
    [
        StructField("date", DateType()),
        StructField("category", StringType()),
        StructField("order_count", IntegerType()),
        StructField("total_quantity", IntegerType()),
        StructField("total_revenue", MONEY),
        StructField("created_at", TimestampType()),
    ]
)

DAILY_NEW_CUSTOMERS = StructType(
    [
        StructField("date", DateType()),
        StructField("new_customer_count", IntegerType()),
        StructField("new_customer_revenue", MONEY),
        StructField("created_at", TimestampType()),
    ]
)

# A mergeable sketch of each date's customers.
CUSTOMER_SKETCHES = StructType([StructField("date", DateType()), StructField("customers", BinaryType())])

MARTS = {
    "daily_revenue": DAILY_REVENUE,
    "daily_category_orders": DAILY_CATEGORY_ORDERS,
    "daily_new_customers": DAILY_NEW_CUSTOMERS,
}

# Unique key of each mart; every mart is partitioned by its date.
MART_KEYS = {
    "daily_revenue": ["date"],
    "daily_category_orders": ["date", "category"],
    "daily_new_customers": ["date"],
}

CATEGORY_LINE = StructType(
    [
        StructField("category", StringType()),
        StructField("order_count", IntegerType()),
        StructField("total_revenue", MONEY),
    ]
)
CATEGORY_LIST = ArrayType(CATEGORY_LINE)

WINDOW_COUNTS = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("product_id", StringType()),
        StructField("order_count", LongType()),
    ]
)

# Length limits of the source tables' text columns, in characters.
ORDER_TEXT_LIMITS = {"order_id": 20, "user_id": 20, "product_id": 20, "status": 20}
PRODUCT_TEXT_LIMITS = {"product_id": 20, "product_name": 100, "category": 50}
