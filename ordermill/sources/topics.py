"""Topic sources and sinks: a Kafka topic, or a folder of topic records.

Order and product rows travel as unkeyed JSON messages. On a cluster the
topic is Kafka (``spark-sql-kafka`` on the classpath); a folder of Parquet
files with the columns a Kafka source gives (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``) stands in for it
wherever no broker is reachable, and replays stored topic records through
the very same decoding and counting code.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.functions.jsoncodec import encode_json_rows, order_payload


def publish_to_kafka(values: DataFrame, bootstrap_servers: str, topic: str, options: dict | None = None) -> None:
    """Write a ``value`` column (and ``key`` if present) to a Kafka topic."""
    cols = ["key", "value"] if "key" in values.columns else ["value"]
    writer = values.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    fail_on_data_loss: bool = False,
    options: dict | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic as a stream; lost offsets are tolerated by default."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def as_topic_records(values: DataFrame, topic: str, partitions: int = 3) -> DataFrame:
    """Messages as topic records: null key, JSON value, a partition and a unique offset.

    The partition is a hash of the payload; offsets are unique and
    increasing within each Spark task, as ``monotonically_increasing_id``
    gives them, without gathering a topic partition into one task.
    """
    return values.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.hash("value"), F.lit(partitions)).cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish_to_folder(values: DataFrame, folder: str, topic: str, partitions: int = 3) -> None:
    """Append messages to a folder of topic records (one new folder of files per publish)."""
    as_topic_records(values, topic, partitions).write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch-{uuid.uuid4().hex[:12]}")


def folder_topic(spark: SparkSession, folder: str) -> DataFrame:
    """All records published to a topic folder, as a batch DataFrame."""
    return spark.read.schema(schemas.TOPIC_RECORDS).parquet(f"{folder.rstrip('/')}/*")


def folder_topic_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic folder as a stream, from its earliest records; new publishes arrive as new batches."""
    reader = spark.readStream.schema(schemas.TOPIC_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/*")


def order_messages(orders: DataFrame) -> DataFrame:
    """Order rows as JSON message values."""
    return order_payload(orders)


def product_messages(products: DataFrame) -> DataFrame:
    """Product rows as JSON message values; the price is a JSON number."""
    return encode_json_rows(products.select(*schemas.PRODUCT_COLUMNS))
