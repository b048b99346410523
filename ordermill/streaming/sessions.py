"""Shopping sessions of customers, from the order topic as a stream or as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.jsoncodec import decode_order_events

GAP_SECONDS = 30 * 60


def shopping_sessions(records: DataFrame, gap_seconds: int = GAP_SECONDS, watermark: str | None = None) -> DataFrame:
    """Each customer's messages in sessions: those at most ``gap_seconds`` apart belong together.

    ``order_count`` counts different orders, so repeated messages change nothing.
    Messages without a user or a readable event time are left out.

    As a stream in complete mode, a message extends or joins sessions however late
    it is, and the state keeps all of them. With a ``watermark``, append mode gives
    each session once, when it can't change any more, and forgets it.
    """
    events = decode_order_events(records, keep=())
    order = F.struct("user_id", F.col("order_timestamp").alias("at"), "order_id")
    # A list of one order or none: a plain filter would be pushed below the decoding and parse every payload twice.
    placed = events.select(F.inline(F.filter(F.array(order), lambda o: o["user_id"].isNotNull() & o["at"].isNotNull())))
    if watermark:
        placed = placed.withWatermark("at", watermark)
    # Event times are whole seconds, so the half second only takes in those exactly a gap apart.
    session = F.session_window("at", f"{gap_seconds} seconds 500 milliseconds")
    return placed.groupBy("user_id", session.alias("session")).agg(
        F.min("at").alias("session_start"), F.max("at").alias("session_end"), F.size(F.collect_set("order_id")).cast("long").alias("order_count")
    ).select("user_id", "session_start", "session_end", "order_count")
