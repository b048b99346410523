"""Warehouse jobs end to end on the stored tables, against the marts' SQL."""

from __future__ import annotations

import pytest
from helpers import canonical, duck, sql_rows

from ordermill.plans import mart_jobs, reports


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck(path)


def test_backfill_holds_the_zero_filled_revenue(spark, scale):
    path, con = scale
    got = canonical(mart_jobs.run_mart_backfill(spark, path).collect(), ("created_at",))
    assert got == sql_rows(con, reports.ZERO_FILL_REVENUE_SQL)


def test_insert_if_absent_gives_the_zero_filled_revenue(spark, scale):
    path, con = scale
    got = canonical(mart_jobs.run_insert_if_absent(spark, path).collect(), ("created_at",))
    assert got == sql_rows(con, reports.ZERO_FILL_REVENUE_SQL)


def test_replace_date_keeps_one_row_per_key(spark, scale):
    path, con = scale
    got = canonical(mart_jobs.run_replace_date(spark, path).collect(), ("created_at",))
    assert got == sql_rows(con, reports.DAILY_CATEGORY_ORDERS_SQL)


def test_rows_written_per_mart_and_date(spark, scale):
    path, con = scale
    got = {(r["mart"], r["date"]): r["rows_written"] for r in mart_jobs.run_append_if_nonempty(spark, path).collect()}
    days = {r[0] for r in con.sql(reports.ZERO_FILL_REVENUE_SQL).fetchall()}
    cats = {}
    for r in con.sql(reports.DAILY_CATEGORY_ORDERS_SQL).fetchall():
        cats[r[0]] = cats.get(r[0], 0) + 1
    new = {r[0] for r in con.sql(reports.DAILY_NEW_CUSTOMERS_SQL).fetchall()}
    expected = {}
    for day in days:
        expected[("daily_revenue", day)] = 1
        expected[("daily_category_orders", day)] = cats.get(day, 0)
        expected[("daily_new_customers", day)] = 1 if day in new else 0
    assert got == expected


def test_quality_gate_counts_every_day(spark, scale):
    path, con = scale
    row = mart_jobs.run_revenue_quality_gate(spark, path).first()
    assert (row["row_count"], row["passed"]) == (len(con.sql(reports.ZERO_FILL_REVENUE_SQL).fetchall()), True)
    outside = mart_jobs.run_revenue_quality_gate(spark, path, "2030-01-01").first()
    assert (outside["row_count"], outside["passed"]) == (0, False)


def test_daily_mart_run_summary(spark, scale):
    path, con = scale
    row = mart_jobs.run_daily_mart_run(spark, path, "2024-01-03").first()
    revenue = {r[0]: r for r in con.sql(reports.ZERO_FILL_REVENUE_SQL).fetchall()}
    day = row["date"]
    assert (row["total_revenue"], row["total_orders"], row["avg_order_value"]) == (
        revenue[day][1], revenue[day][2], revenue[day][4]
    )
    cats = sorted(
        ((r[1], r[2], r[4]) for r in con.sql(reports.DAILY_CATEGORY_ORDERS_SQL).fetchall() if r[0] == day),
        key=lambda c: (c[2] is None, -(c[2] or 0), c[0] is None, c[0] or ""),
    )
    assert [tuple(c) for c in row["categories"]] == cats
