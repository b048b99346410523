"""Active customers over periods and date ranges, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from helpers import write_tables

from ordermill import schemas
from ordermill.operators.customers import customers_in_ranges, trailing_active_customers
from ordermill.operators.forecast import product_demand_forecast
from ordermill.plans import customer_reports
from ordermill.plans.warehouse import CUSTOMER_SKETCHES, Warehouse

FIRST = dt.date(2023, 12, 20)


def made_orders(spark, users=3000, days=60, seed=1):
    drawn = random.Random(seed)
    rows = []
    for i in range(6000):
        day = FIRST + dt.timedelta(days=drawn.choice([0, days - 1, *range(10, 40)]))
        user = drawn.choice([None, "U0", *[f"U{drawn.randrange(users)}"] * 8])
        rows.append((f"O{i}", dt.datetime.combine(day, dt.time(drawn.randrange(24))) if drawn.random() > 0.02 else None, user, "P", 1, drawn.choice(["COMPLETE"] * 3 + ["CANCEL"])))
    return rows, spark.createDataFrame(rows + rows[:50], schemas.ORDERS)


def exact(rows, start, end):
    return len({r[2] for r in rows if r[5] == "COMPLETE" and r[1] and r[2] and start <= r[1].date() <= end})


@pytest.mark.parametrize("days", [1, 7, 28])
def test_trailing_customers_match_sets(spark, days):
    rows, orders = made_orders(spark, users=200)
    got = {r.date: r.active_customers for r in trailing_active_customers(orders, days).collect()}
    dates = [FIRST + dt.timedelta(days=i) for i in range(60)]
    assert got == {d: exact(rows, d - dt.timedelta(days=days - 1), d) for d in dates}
    assert trailing_active_customers(orders.limit(0), days).count() == 0


def test_any_range_from_stored_days(spark, workdir):
    rows, orders = made_orders(spark)
    write_tables(spark, workdir, order_records=orders)
    got = customer_reports.run_customers_in_any_range(spark, workdir, warehouse_dir=workdir + "/marts").collect()
    assert {(r.range_start, r.range_end) for r in got} == set(customer_reports.month_ranges(FIRST, FIRST + dt.timedelta(days=59))) and len(got) == 6
    for r in got:
        assert abs(r.customers - exact(rows, r.range_start, r.range_end)) <= 0.05 * exact(rows, r.range_start, r.range_end)

    warehouse = Warehouse(spark, workdir + "/marts")
    first, last, empty = FIRST, FIRST + dt.timedelta(days=59), FIRST + dt.timedelta(days=3)
    # The first day is run again with fewer orders, the last one without any.
    customer_reports.store_customer_sketches(warehouse, orders.where("user_id = 'U0'"), first, first)
    customer_reports.store_customer_sketches(warehouse, orders.limit(0), last, last)
    again = customers_in_ranges(warehouse.table(CUSTOMER_SKETCHES), [(first, first), (last, last), (empty, empty), (first, last)])
    counts = {(r.range_start, r.range_end): r.customers for r in again.collect()}
    assert (counts[first, first], counts[last, last], counts[empty, empty]) == (1, 0, 0)
    assert counts[first, last] > 1000


def test_forecast_beats_last_week_and_learns_only_from_before(spark):
    """Steady demand with chance ups and downs, made up for the test."""
    drawn = random.Random(3)
    rows = [
        (f"O{p}-{day}", dt.datetime.combine(FIRST + dt.timedelta(days=day), dt.time(12)), "U", f"P{p}", drawn.randint(0, 2 * p), "COMPLETE")
        for p in range(30)
        for day in range(70)
    ]
    rows += [("X", rows[-1][1], "U", "unknown", 99, "COMPLETE"), ("Y", rows[-1][1], "U", "P1", 99, "CANCEL"), ("Z", None, "U", "P1", 99, "COMPLETE")]
    products = spark.createDataFrame([(f"P{p}", None, None, None) for p in [*range(30), "new"]], schemas.PRODUCTS)
    orders = spark.createDataFrame(rows, schemas.ORDERS)
    got = {(r.week_start, r.product_id): r for r in product_demand_forecast(orders, products).collect()}
    starts = [FIRST + dt.timedelta(days=70 - 7 * n) for n in range(5)]
    assert set(got) == {(s, f"P{p}") for s in starts for p in [*range(30), "new"]}
    week = lambda start, p: sum(r[4] for r in rows if r[3] == p and r[5] == "COMPLETE" and r[1] and 0 <= (r[1].date() - start).days < 7)
    off, naive = 0, 0
    for (start, p), r in got.items():
        assert r.expected_units >= 0 and r.actual_units == (None if start == starts[0] else week(start, p))
        if start != starts[0]:
            off += abs(r.expected_units - r.actual_units)
            naive += abs(week(start - dt.timedelta(days=7), p) - r.actual_units)
    assert off < 0.9 * naive
    less = orders.where(orders.order_timestamp < dt.datetime.combine(starts[1], dt.time()))
    before = {r.product_id: r.expected_units for r in product_demand_forecast(less, products).collect() if r.week_start == starts[1]}
    assert before == {p: pytest.approx(got[starts[1], p].expected_units) for p in before} and len(before) == 31
    assert product_demand_forecast(orders.limit(0), products).count() == 0
