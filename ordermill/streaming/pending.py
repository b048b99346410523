"""Orders that stay pending for too long, reported by a stream over the nightly loads.

The stream keeps the pending orders as state, in groups, each with a timer for the
night on which the time of its next order is up. The clock is the watermark, which
follows the dates of the loads.

A night can reach the stream in several batches. An order is reported with the
first of them; if a later one shows that it stopped pending that same night, the
report is withdrawn. Both are rows of a log, which :func:`standing_reports` reads.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

PENDING = "PENDING"
DAYS = 7
#: Groups that the orders are dealt into. One call of Python follows a whole group, as calls cost far more than orders.
GROUPS = 1024
_DAY_MS = 86_400_000


def _follower(days: int):
    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # Orders that are pending, with the day since when: those still to be reported, and those that were.
        waiting, reported = state.get if state.exists else ({}, {})
        rows = sorted(row for frame in frames for row in zip(frame.day, frame.load_seq, frame.order_id, frame.pending, strict=True))
        log = []
        for day, _, order, pending in rows:
            since = waiting.get(order)
            if since is not None and day > since + days:
                log.append((order, since, False))
                reported[order] = waiting.pop(order)
            if pending:
                if order not in reported:
                    waiting.setdefault(order, day)
            elif waiting.pop(order, None) is None and (since := reported.pop(order, None)) is not None and day <= since + days:
                log.append((order, since, True))
        # The watermark is a millisecond behind the latest night, and a timer goes off once it is behind the watermark.
        for order in [o for o, since in waiting.items() if _alarm(since, days) < state.getCurrentWatermarkMs()]:
            log.append((order, waiting[order], False))
            reported[order] = waiting.pop(order)
        if waiting or reported:
            state.update((waiting, reported))
            if waiting:
                state.setTimeoutTimestamp(_alarm(min(waiting.values()), days))
        elif state.exists:
            state.remove()
        if log:
            yield pd.DataFrame([(order, since, since + days, withdrawn) for order, since, withdrawn in log], columns=["order_id", "since", "due", "withdrawn"])

    return follow


def _alarm(since: int, days: int) -> int:
    return int(since + days) * _DAY_MS - 2


def pending_reports(loads: DataFrame, days: int = DAYS, groups: int = GROUPS) -> DataFrame:
    """The log of reports of a stream of load rows, for append mode: ``order_id``, ``pending_since``, ``reported_on``, ``withdrawn``.

    Rows must arrive in order of ``loaded_on``, then ``load_seq``; batches may
    begin and end anywhere. An order is pending from its first pending row to its
    next row of another status, and is reported if that takes more than ``days``.
    Orders are followed in ``groups`` by a hash of their id; a checkpoint holds for
    one number of groups.
    """
    day = F.unix_date("loaded_on")
    nights = loads.select(
        F.pmod(F.xxhash64("order_id"), F.lit(groups)).cast("int").alias("group"),
        "order_id",
        "load_seq",
        F.col("status").eqNullSafe(PENDING).alias("pending"),
        day.alias("day"),
        F.timestamp_seconds(day.cast("long") * 86400).alias("night"),
    )
    log = nights.withWatermark("night", "1 millisecond").groupBy("group").applyInPandasWithState(
        _follower(days), "order_id string, since int, due int, withdrawn boolean", "waiting map<string,int>, reported map<string,int>", "append", GroupStateTimeout.EventTimeTimeout
    )
    return log.select("order_id", F.date_from_unix_date("since").alias("pending_since"), F.date_from_unix_date("due").alias("reported_on"), "withdrawn")


def standing_reports(log: DataFrame) -> DataFrame:
    """The reports of the log that were not withdrawn."""
    reports = log.groupBy("order_id", "pending_since", "reported_on").agg(F.max("withdrawn").alias("withdrawn"))
    return reports.where(~F.col("withdrawn")).drop("withdrawn")


STUCK_ORDERS_SQL = """
WITH r AS (SELECT order_id, loaded_on, load_seq, status IS NOT DISTINCT FROM 'PENDING' AS pending FROM order_loads),
s AS (SELECT *, LAG(pending, 1, false) OVER o AS was,
             MIN(loaded_on) FILTER (NOT pending) OVER (o ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS stopped
      FROM r WINDOW o AS (PARTITION BY order_id ORDER BY loaded_on, load_seq))
SELECT order_id, loaded_on AS pending_since, loaded_on + 7 AS reported_on FROM s
WHERE pending AND NOT was AND (stopped IS NULL OR stopped > loaded_on + 7) AND loaded_on + 7 <= (SELECT MAX(loaded_on) FROM order_loads)
"""
