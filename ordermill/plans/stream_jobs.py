"""Jobs that publish rows to a topic and count them with the streaming job.

Without a reachable broker the topic is a folder of topic records below the
session's shared checkpoint folder; with one, the same functions take the
Kafka source and sink from :mod:`ordermill.sources.topics`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.functions.jsoncodec import decode_fields, payload_text
from ordermill.operators.loading import LOADED, order_line_outcomes
from ordermill.session import new_workspace
from ordermill.sources import topics
from ordermill.sources.tables import read_csv_lines, read_orders, read_products
from ordermill.streaming.counts import ResultTable, run_until_caught_up, windowed_count_stream

PRODUCT_EVENT = schemas.PRODUCTS


def read_back_orders(records: DataFrame) -> DataFrame:
    """Published order messages decoded back into their six text-and-number fields."""
    e = decode_fields(payload_text(F.col("value")), schemas.ORDER_EVENT).alias("e")
    return records.select(e).select("e.*")


def run_orders_topic_publish(spark: SparkSession, data_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Publish every order row as an unkeyed JSON message; return the messages read back."""
    folder = topic_dir or os.path.join(new_workspace(spark, "orders-topic"), "orders")
    topics.publish_to_folder(topics.order_messages(read_orders(spark, data_dir)), folder, "orders")
    return read_back_orders(topics.folder_topic(spark, folder))


def run_products_topic_publish(spark: SparkSession, data_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Publish every product row as an unkeyed JSON message; return the messages read back."""
    folder = topic_dir or os.path.join(new_workspace(spark, "products-topic"), "products")
    topics.publish_to_folder(topics.product_messages(read_products(spark, data_dir)), folder, "products")
    records = topics.folder_topic(spark, folder)
    return records.select(decode_fields(payload_text(F.col("value")), PRODUCT_EVENT).alias("p")).select("p.*")


def run_csv_topic_replay_counts(spark: SparkSession, data_dir: str, workspace: str | None = None) -> DataFrame:
    """Publish the loadable CSV orders, then count them per product and minute from the earliest record."""
    root = workspace or new_workspace(spark, "csv-replay")
    folder = os.path.join(root, "topic")
    loaded = order_line_outcomes(read_csv_lines(spark, data_dir)).where(F.col("outcome") == LOADED)
    topics.publish_to_folder(topics.order_messages(loaded.select(*schemas.ORDER_COLUMNS)), folder, "orders")
    sink = ResultTable(os.path.join(root, "counts"), "complete")
    counts = windowed_count_stream(topics.folder_topic_stream(spark, folder))
    run_until_caught_up(counts, os.path.join(root, "checkpoint"), sink, "complete")
    return sink.read(spark)
