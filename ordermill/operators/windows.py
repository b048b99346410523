"""Event-time window counts of order events, shared by batch and stream.

The same function builds the batch query and the streaming query: applied to
a streaming DataFrame it becomes a stateful aggregation whose state lives in
the state store, keyed by window and product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.jsoncodec import complete_object, decode_fields, payload_object, payload_text, typed_payload
from ordermill.functions.timeparse import parse_event_time


def windowed_order_counts(events: DataFrame, size: str = "1 minute", watermark: str | None = None) -> DataFrame:
    """Orders per product per tumbling event-time window, every status counted.

    Windows are aligned to whole multiples of ``size`` from the epoch in
    UTC. Rows without an event time are dropped; a null product is a group of
    its own; ``order_count`` counts non-null order ids. The aggregation is
    partial per task, so a product holding a tenth of all events adds one
    row per task and window to the shuffle. ``watermark`` declares how late
    an event may arrive when ``events`` is a stream.

    Rows without an event time are parked at the epoch, where they count for
    nothing, and a window that holds no others is dropped after the aggregation. A filter on
    the time itself would be pushed below the payload decoding and parse
    every payload a second time.
    """
    prepared = events.select(
        F.coalesce(F.col("order_timestamp"), F.lit(0).cast("timestamp")).alias("event_time"),
        F.col("order_timestamp").isNotNull().alias("has_time"),
        "product_id",
        "order_id",
    )
    if watermark:
        prepared = prepared.withWatermark("event_time", watermark)
    counts = prepared.groupBy(F.window("event_time", size).alias("window"), "product_id").agg(
        F.count(F.when(F.col("has_time"), F.col("order_id"))).alias("order_count"), F.max("has_time").alias("timed")
    )
    return counts.where("timed").select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "product_id",
        "order_count",
    )


def event_time_text(messages: DataFrame) -> DataFrame:
    """Position, the payload's event-time text, and that text parsed strictly."""
    text = decode_fields(payload_text(F.col("value"))).getField("order_timestamp")
    return messages.select("partition", "offset", text.alias("event_text")).withColumn(
        "event_time", parse_event_time(F.col("event_text"))
    )


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """Messages a window count cannot use, with why: no payload, not JSON, or no event time.

    The payload is parsed once into a column of its own, which the reason
    then reads twice (object check and event time); Catalyst keeps such an
    expensive column in its own projection instead of copying it into each use.
    """
    parsed = messages.select(
        "partition", "offset", "value", typed_payload(payload_text(F.col("value"))).alias("typed")
    )
    is_object = complete_object(F.col("typed"), payload_text(F.col("value")))
    event_time = parse_event_time(F.when(is_object, payload_object(F.col("typed"))["order_timestamp"]))
    reason = (
        F.when(F.col("value").isNull(), F.lit("no_payload"))
        .when(~is_object, F.lit("not_json"))
        .when(event_time.isNull(), F.lit("bad_time"))
    )
    # Zero or one row per message: exploding a one-element array with the
    # nulls filtered out keeps the reason in a single expression. A filter on
    # the reason would be pushed below the parse and run it again.
    one_or_none = F.filter(F.array(reason), lambda r: r.isNotNull())
    return parsed.select("partition", "offset", F.explode(one_or_none).alias("reason"))


def event_time_lag(messages: DataFrame, watermark_seconds: int = 120) -> DataFrame:
    """Per day of event time: messages, those later than the watermark, and lag percentiles."""
    text = decode_fields(payload_text(F.col("value"))).getField("order_timestamp")
    lagged = messages.select(parse_event_time(text).alias("event_time"), F.col("timestamp").alias("broker_time")).select(
        F.to_date(F.col("event_time")).alias("date"),
        (F.unix_micros("broker_time") - F.unix_micros("event_time")).alias("lag_us"),
    )
    # Rows without an event time have no lag and form the null-date group,
    # dropped through its zero count (see windowed_order_counts for why).
    lag_s = F.col("lag_us") / F.lit(1_000_000)
    stats = lagged.groupBy("date").agg(
        F.count("lag_us").alias("messages"),
        F.count_if(F.col("lag_us") > F.lit(watermark_seconds * 1_000_000)).alias("later_than_watermark"),
        F.percentile_approx(lag_s, [0.5, 0.95, 0.99], 10000).alias("p"),
        F.min(lag_s).alias("min_lag_seconds"),
        F.max(lag_s).alias("max_lag_seconds"),
    )
    return stats.where(F.col("messages") > 0).select(
        "date",
        "messages",
        "later_than_watermark",
        F.col("p")[0].alias("p50_lag_seconds"),
        F.col("p")[1].alias("p95_lag_seconds"),
        F.col("p")[2].alias("p99_lag_seconds"),
        "min_lag_seconds",
        "max_lag_seconds",
    )
