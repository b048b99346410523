"""Invariants of the daily job, the backfill and the mart maintenance steps."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from fixture_data import frames
from helpers import canonical
from pyspark.sql import functions as F

from ordermill.functions.timeparse import on_day
from ordermill.operators.quality import QualityGateFailed
from ordermill.plans import daily
from ordermill.plans.mart_jobs import insert_if_absent
from ordermill.plans.warehouse import Warehouse
from ordermill.operators import marts

d = dt.date.fromisoformat
MARTS = daily.MART_NAMES


def contents(wh, drop=("created_at",)):
    return {name: canonical(wh.table(name).collect(), drop) for name in MARTS}


@pytest.fixture(scope="module")
def shop(spark):
    return frames(spark)


def test_daily_run_summary_and_rerun(spark, shop, workdir):
    orders, products = shop
    wh = Warehouse(spark, workdir)
    first = daily.daily_run(wh, orders, products, "2024-01-03").summary.first()
    assert first["total_revenue"] == D("14.50") and first["total_orders"] == 3 and first["avg_order_value"] == D("4.83")
    assert first["new_customer_count"] == 1 and first["new_customer_revenue"] == D("10.00")
    assert [(c["category"], c["order_count"]) for c in first["categories"]] == [("Beverage", 2), ("Food", 1)]
    before = contents(wh)
    daily.daily_run(wh, orders, products, "2024-01-03")
    assert contents(wh) == before


def test_empty_day_gets_zero_row_only(spark, shop, workdir):
    orders, products = shop
    wh = Warehouse(spark, workdir)
    result = daily.daily_run(wh, orders, products, "2024-01-02")
    row = result.summary.first()
    assert (row["total_revenue"], row["total_orders"], row["new_customer_count"], row["categories"]) == (D("0.00"), 0, None, [])
    assert result.rows_written == {"daily_revenue": {d("2024-01-02"): 1}, "daily_category_orders": {d("2024-01-02"): 0}, "daily_new_customers": {d("2024-01-02"): 0}}


def test_day_that_became_empty_is_cleared(spark, shop, workdir):
    orders, products = shop
    wh = Warehouse(spark, workdir)
    daily.daily_run(wh, orders, products, "2024-01-01")
    daily.daily_run(wh, orders, products, "2024-01-03")
    other = canonical(wh.table("daily_category_orders").where(F.col("date") == F.lit("2024-01-01").cast("date")).collect())
    withdrawn = orders.where(~on_day(F.col("order_timestamp"), "2024-01-03"))
    daily.daily_run(wh, withdrawn, products, "2024-01-03")
    state = daily.mart_state(wh, "2024-01-03").first()
    assert (state["revenue_rows"], state["total_revenue"], state["total_orders"], state["category_rows"], state["new_customer_rows"]) == (1, D("0.00"), 0, 0, 0)
    assert canonical(wh.table("daily_category_orders").where(F.col("date") == F.lit("2024-01-01").cast("date")).collect()) == other


def test_backfill_equals_daily_runs(spark, shop, workdir):
    orders, products = shop
    by_range = Warehouse(spark, workdir + "/range")
    daily.backfill(by_range, orders, products, "2023-12-31", "2024-01-05")
    by_day = Warehouse(spark, workdir + "/days")
    for k in range(6):
        daily.daily_run(by_day, orders, products, d("2023-12-31") + dt.timedelta(days=k))
    assert contents(by_range) == contents(by_day)


def test_backfill_clears_range_only(spark, shop, workdir):
    orders, products = shop
    wh = Warehouse(spark, workdir)
    daily.backfill(wh, orders, products)
    kept = canonical(wh.table("daily_category_orders").where(F.col("date") > F.lit("2024-01-05").cast("date")).collect())
    withdrawn = orders.where(F.col("order_timestamp") < F.lit("2024-01-02 00:00:00").cast("timestamp_ntz"))
    daily.backfill(wh, withdrawn, products, "2024-01-02", "2024-01-05")
    cats = wh.table("daily_category_orders")
    in_range = cats.where(F.col("date").between(F.lit("2024-01-02").cast("date"), F.lit("2024-01-05").cast("date")))
    assert in_range.count() == 0
    assert canonical(cats.where(F.col("date") > F.lit("2024-01-05").cast("date")).collect()) == kept
    assert wh.table("daily_revenue").where(F.col("date") == F.lit("2024-01-03").cast("date")).first()["total_orders"] == 0


def test_gate_fails_without_the_date(spark, shop, workdir):
    from ordermill.operators.quality import enforce_gate, revenue_quality_gate

    orders, products = shop
    wh = Warehouse(spark, workdir)
    daily.backfill(wh, orders, products)
    assert revenue_quality_gate(wh.table("daily_revenue"), "2024-01-02").first()["row_count"] == 1
    with pytest.raises(QualityGateFailed):
        enforce_gate(revenue_quality_gate(wh.table("daily_revenue"), "2030-01-01"), "daily_revenue")


def test_insert_if_absent_is_idempotent(spark, shop, workdir):
    orders, products = shop
    wh = Warehouse(spark, workdir)
    wh.ensure_marts()
    wh.overwrite_dates("daily_revenue", marts.daily_revenue(orders, products), "2023-12-31", "2024-02-01")
    before = {r["date"]: r for r in wh.table("daily_revenue").collect()}
    zeros = marts.zero_revenue_rows(marts.calendar(spark, d("2023-12-31"), d("2024-02-01")))
    assert insert_if_absent(wh, "daily_revenue", zeros, ["date"]) == 33 - 5
    assert insert_if_absent(wh, "daily_revenue", zeros, ["date"]) == 0
    after = {r["date"]: r for r in wh.table("daily_revenue").collect()}
    assert len(after) == 33 and all(after[k] == v for k, v in before.items())
    expected = canonical(marts.zero_filled_daily_revenue(orders, products).collect(), ("created_at",))
    assert canonical(after.values(), ("created_at",)) == expected


def test_marts_survive_a_new_session_catalog(spark, shop, workdir):
    orders, products = shop
    wh = Warehouse(spark, workdir)
    daily.backfill(wh, orders, products)
    before = contents(wh)
    for name in MARTS:
        spark.sql(f"DROP TABLE {wh.name(name)}")
    again = Warehouse(spark, workdir)
    again.ensure_marts()
    assert contents(again) == before
