"""Orders that stay pending, over batches that begin and end anywhere. The orders are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from helpers import canonical, sql_rows, write_tables

from ordermill import schemas
from ordermill.streaming.counts import ResultTable, run_until_caught_up, start_counts
from ordermill.streaming.pending import STUCK_ORDERS_SQL, pending_reports, standing_reports

#: Night, order, status, in order of arrival.
LOADS = [
    (1, "stuck", "PENDING"), (1, "paid on the last night", "PENDING"), (1, "paid too late", "PENDING"), (1, "lower case", "pending"),
    (2, "stuck twice", "PENDING"), (2, "no status", "PENDING"), (2, "back and forth", "PENDING"), (2, "back and forth", "COMPLETE"), (2, "back and forth", "PENDING"),
    (5, "stuck", "PENDING"), (6, "no status", None),
    (8, "other", "COMPLETE"), (8, "paid on the last night", "COMPLETE"), (8, "paid on the last night", "PENDING"),
    (9, "paid too late", "COMPLETE"), (10, "stuck twice", "CANCEL"), (11, "stuck twice", "PENDING"), (11, "not yet", "PENDING"), (12, "not yet", "PENDING"),
    (18, "other", "COMPLETE"), (18, "not yet", "COMPLETE"),
]


@pytest.mark.parametrize("cuts", [[], [12], [2, 12, 13, 20]])
def test_an_order_is_reported_when_its_week_is_over(spark, workdir, cuts):
    rows = [(i, dt.date(2024, 1, night), order, None, "U1", "A", 1, status) for i, (night, order, status) in enumerate(LOADS)]
    source, log = os.path.join(workdir, "source"), ResultTable(os.path.join(workdir, "log"), "append")
    for k, (start, end) in enumerate(zip([0, *cuts], [*cuts, len(rows)], strict=True)):
        spark.createDataFrame(rows[start:end], schemas.ORDER_LOADS).coalesce(1).write.parquet(os.path.join(source, f"b{k}"))
        stream = pending_reports(spark.readStream.schema(schemas.ORDER_LOADS).parquet(f"{source}/*"))
        run_until_caught_up(stream, os.path.join(workdir, "cp"), log, "append")
    got = standing_reports(spark.read.parquet(log.path)).collect()
    assert {(r.order_id, r.pending_since.day) for r in got} == {
        ("stuck", 1), ("paid too late", 1), ("stuck twice", 2), ("stuck twice", 11), ("back and forth", 2), ("paid on the last night", 8)
    }
    write_tables(spark, workdir, order_loads=spark.createDataFrame(rows, schemas.ORDER_LOADS))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_loads AS SELECT * FROM '{workdir}/order_loads.parquet/*.parquet'")
    assert canonical(got) == sql_rows(con, STUCK_ORDERS_SQL)


def test_orders_are_followed_in_groups(spark, workdir):
    """One call of Python and one row of state for a group, however many orders it has."""
    rows = [(i, dt.date(2024, 1, 1 if i < 300 else 9), f"O{i}", None, "U1", "A", 1, "PENDING") for i in range(301)]
    spark.createDataFrame(rows, schemas.ORDER_LOADS).coalesce(1).write.parquet(os.path.join(workdir, "source", "b0"))
    stream = pending_reports(spark.readStream.schema(schemas.ORDER_LOADS).parquet(os.path.join(workdir, "source", "*")), groups=4)
    log = ResultTable(os.path.join(workdir, "log"), "append")
    query = start_counts(stream, os.path.join(workdir, "cp"), log, "append", available_now=True)
    query.awaitTermination()
    assert standing_reports(spark.read.parquet(log.path)).count() == 300
    assert max(op.numRowsTotal for p in query.recentProgress for op in p.stateOperators) <= 4
