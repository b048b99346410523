"""Publishing rows as topic messages and reading them back."""

from __future__ import annotations

import datetime as dt
import os

from helpers import canonical
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ordermill.operators.loading import LOADED, order_line_outcomes
from ordermill.operators.windows import windowed_order_counts
from ordermill.functions.jsoncodec import decode_order_events
from ordermill.plans import stream_jobs
from ordermill.sources.tables import read_csv_lines, read_orders, read_products
from ordermill.sources import topics


def test_order_messages_round_trip(spark, odd_dir, workdir):
    back = stream_jobs.run_orders_topic_publish(spark, odd_dir, os.path.join(workdir, "t"))
    orders = read_orders(spark, odd_dir).select(
        "order_id",
        F.date_format("order_timestamp", "yyyy-MM-dd HH:mm:ss").alias("order_timestamp"),
        "user_id", "product_id", "quantity", "status",
    )
    assert canonical(back.collect()) == canonical(orders.collect())


def test_null_fields_are_written(spark, workdir):
    from ordermill import schemas

    row = [("O1", dt.datetime(2024, 1, 1), None, None, None, None)]
    value = topics.order_messages(spark.createDataFrame(row, schemas.ORDERS)).first()["value"]
    assert '"user_id":null' in value and '"quantity":null' in value


def test_product_messages_round_trip(spark, odd_dir, workdir):
    back = stream_jobs.run_products_topic_publish(spark, odd_dir, os.path.join(workdir, "t"))
    assert canonical(back.collect()) == canonical(read_products(spark, odd_dir).collect())


def test_csv_replay_equals_batch_count(spark, small_dir, workdir):
    got = stream_jobs.run_csv_topic_replay_counts(spark, small_dir, workdir)
    loaded = order_line_outcomes(read_csv_lines(spark, small_dir)).where(F.col("outcome") == LOADED)
    records = topics.as_topic_records(topics.order_messages(loaded.select("order_id", "order_timestamp", "user_id", "product_id", "quantity", "status")), "orders")
    expected = windowed_order_counts(decode_order_events(records))
    assert canonical(got.collect()) == canonical(expected.collect())


def test_kafka_reader_gets_its_options(spark, monkeypatch):
    """Without a broker: what the reader is told, the last word on an option being the caller's."""
    told = {}
    monkeypatch.setattr(DataStreamReader, "format", lambda self, source: told.update(format=source) or self)
    monkeypatch.setattr(DataStreamReader, "option", lambda self, key, value: told.update({key: value}) or self)
    monkeypatch.setattr(DataStreamReader, "load", lambda self: dict(told))
    basic = {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "orders", "startingOffsets": "latest", "failOnDataLoss": "false"}
    assert topics.kafka_stream(spark, "broker:9092", "orders") == basic
    more = topics.kafka_stream(spark, "broker:9092", "orders", "earliest", fail_on_data_loss=True, options={"maxOffsetsPerTrigger": "1000"})
    assert more == basic | {"startingOffsets": "earliest", "failOnDataLoss": "true", "maxOffsetsPerTrigger": "1000"}


def test_kafka_writer_gets_its_options(spark, monkeypatch):
    told = {}
    monkeypatch.setattr(DataFrameWriter, "format", lambda self, sink: told.update(format=sink) or self)
    monkeypatch.setattr(DataFrameWriter, "option", lambda self, key, value: told.update({key: value}) or self)
    monkeypatch.setattr(DataFrameWriter, "save", lambda self: told.update(columns=self._df.columns))
    topics.publish_to_kafka(spark.sql("SELECT 'v' AS value, 1 AS other"), "broker:9092", "orders", {"kafka.acks": "all"})
    assert told == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "topic": "orders", "kafka.acks": "all", "columns": ["value"]}
