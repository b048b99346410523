"""Batch jobs over stored records of the orders topic.

These read the topic's records as a table and apply the same decoding and
window counting that the streaming job applies to live records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.jsoncodec import decode_order_events
from ordermill.operators.windows import event_time_text, undecodable_messages, windowed_order_counts
from ordermill.sources.tables import read_topic_records
from ordermill.streaming.sessions import GAP_SECONDS, shopping_sessions


def run_order_event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_order_events(read_topic_records(spark, data_dir))


# The payload checks shared by the SQL below: a complete JSON object, and its fields.
_PAYLOAD_SQL = """
SELECT "partition", "offset", t,
       CASE WHEN t IS NOT NULL AND json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS is_object
FROM (SELECT "partition", "offset", CAST(decode(value) AS VARCHAR) AS t FROM order_messages)
"""
_EVENT_TIME_SQL = """
CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
     THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END
"""


def _field(name: str) -> str:
    return f"CASE WHEN is_object THEN json_extract_string(t, '$.{name}') END"


ORDER_EVENT_DECODE_SQL = f"""
WITH m AS ({_PAYLOAD_SQL})
SELECT "partition", "offset", {_field("order_id")} AS order_id,
       {_EVENT_TIME_SQL.format(x=_field("order_timestamp"))} AS order_timestamp,
       {_field("user_id")} AS user_id, {_field("product_id")} AS product_id,
       CASE WHEN is_object THEN CASE WHEN json_type(t, '$.quantity') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(t, '$.quantity') AS INTEGER) END END AS quantity,
       {_field("status")} AS status
FROM m
"""


def run_event_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_time_text(read_topic_records(spark, data_dir))


EVENT_TIME_PARSE_SQL = f"""
WITH m AS ({_PAYLOAD_SQL})
SELECT "partition", "offset", {_field("order_timestamp")} AS event_text,
       {_EVENT_TIME_SQL.format(x=_field("order_timestamp"))} AS event_time
FROM m
"""


def run_windowed_order_counts(spark: SparkSession, data_dir: str, size: str = "1 minute") -> DataFrame:
    return windowed_order_counts(decode_order_events(read_topic_records(spark, data_dir)), size)


def _window_counts_sql(seconds: int) -> str:
    return f"""
WITH e AS ({ORDER_EVENT_DECODE_SQL}),
w AS (SELECT to_timestamp(floor(epoch(order_timestamp) / {seconds}) * {seconds}) AS ws, product_id, order_id
      FROM e WHERE order_timestamp IS NOT NULL)
SELECT ws AS window_start, ws + INTERVAL {seconds} SECOND AS window_end, product_id, COUNT(order_id)::BIGINT AS order_count
FROM w GROUP BY ws, product_id
"""


WINDOWED_ORDER_COUNTS_SQL = _window_counts_sql(60)


def run_daily_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return windowed_order_counts(decode_order_events(read_topic_records(spark, data_dir)), "1 day")


DAILY_WINDOW_COUNTS_SQL = _window_counts_sql(86400)


def run_undecodable_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return undecodable_messages(read_topic_records(spark, data_dir))


UNDECODABLE_ORDER_MESSAGES_SQL = f"""
WITH m AS ({_PAYLOAD_SQL}), r AS (
SELECT "partition", "offset",
       CASE WHEN t IS NULL THEN 'no_payload' WHEN NOT is_object THEN 'not_json'
            WHEN ({_EVENT_TIME_SQL.format(x=_field("order_timestamp"))}) IS NULL THEN 'bad_time' END AS reason
FROM m)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def run_shopping_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    return shopping_sessions(read_topic_records(spark, data_dir), gap_seconds)


SHOPPING_SESSIONS_SQL = f"""
WITH e AS (SELECT user_id, order_timestamp AS t, order_id FROM ({ORDER_EVENT_DECODE_SQL}) WHERE user_id IS NOT NULL AND order_timestamp IS NOT NULL),
g AS (SELECT *, t - LAG(t) OVER (PARTITION BY user_id ORDER BY t) <= INTERVAL 30 MINUTE AS near FROM e),
s AS (SELECT *, COUNT(*) FILTER (near IS NOT TRUE) OVER (PARTITION BY user_id ORDER BY t, near NULLS FIRST ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT user_id, MIN(t) AS session_start, MAX(t) AS session_end, COUNT(DISTINCT order_id) AS order_count FROM s GROUP BY user_id, session
"""


def run_event_time_lag(spark: SparkSession, data_dir: str, watermark_seconds: int = 120) -> DataFrame:
    """How late order events reach the topic, per day of event time.

    For decodable messages: broker time minus event time in seconds
    (negative when the producer's clock runs ahead). Per day: the message
    count, how many lag more than the stream's watermark delay, and the
    approximate median, 95th and 99th percentile and exact extremes of the
    lag. The percentiles are mergeable sketches with bounded memory per day.
    """
    from ordermill.operators.windows import event_time_lag

    return event_time_lag(read_topic_records(spark, data_dir), watermark_seconds)
