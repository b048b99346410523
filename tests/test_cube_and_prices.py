"""The sales cube's customers and the price lookup's parts. The orders and prices are made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import product

from ordermill import schemas
from ordermill.operators import analyses
from ordermill.operators.analyses import sales_cube
from ordermill.operators.asof import with_price_at

DAY = dt.datetime(2024, 1, 5)


def test_customers_count_once_in_every_row_of_the_cube(spark):
    products = spark.sql("SELECT 'A' product_id, 'a' product_name, 2.00BD price, 'food' category UNION ALL SELECT 'B', 'b', 3.00BD, NULL")
    orders = [("1", DAY, "U1", "A", 1, "COMPLETE"), ("2", DAY, "U1", "B", 1, "COMPLETE"), ("3", DAY, "U2", "A", 1, None), ("4", None, None, "B", None, "COMPLETE")]
    cube = sales_cube(spark.createDataFrame(orders, schemas.ORDERS), products)
    # Telling customers apart in eight copies of every row is what takes memory.
    assert "Expand" not in cube._jdf.queryExecution().optimizedPlan().toString()
    got = {(r.by_month, r.by_category, r.by_status, r.category, r.status): (r.order_count, r.customers) for r in cube.where("NOT by_month").collect()}
    assert got[False, False, False, None, None] == (4, 2)
    assert got[False, True, False, "food", None] == (2, 2)
    assert got[False, True, False, None, None] == (2, 1)
    assert got[False, False, True, None, "COMPLETE"] == (3, 1)


def test_customers_are_told_apart_without_copies_of_rows(spark):
    """The columns' values are null, shared and repeated in every combination, and one account has a row in every group."""
    by = ("month", "category", "status")
    rows = [(u, m, c, s) for i, (m, c, s) in enumerate(product((1, 2, None), ("a", "A ", None), ("x", "", None))) for u in ("shared", f"U{i % 4}", f"U{i % 5}", None)]
    priced = spark.createDataFrame(rows + rows[:20], "user_id string, month int, category string, status string")
    groups = analyses._customers_by_group(priced, by, 3)
    plan = groups._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and "Generate" not in plan and plan.count("- Sort ") == 3
    got = groups.collect()
    for n in range(8):
        chosen = [c for i, c in enumerate(by) if not n >> (2 - i) & 1]
        expected, found = {}, Counter()
        for user, *values in rows:
            key = tuple(v for c, v in zip(by, values, strict=True) if c in chosen)
            expected.setdefault(key, set()).update({user} - {None})
        for row in got:
            found[tuple(row[c] for c in chosen)] += row[f"customers_{n}"]
        assert found == {key: len(users) for key, users in expected.items()}


def test_cube_of_no_orders_and_of_orders_without_customers(spark):
    products = spark.sql("SELECT 'A' product_id, 'a' product_name, 2.00BD price, 'food' category")
    assert [r.customers for r in sales_cube(spark.createDataFrame([("1", DAY, None, "A", None, "NEW")], schemas.ORDERS), products).collect()] == [0] * 8
    assert sales_cube(spark.createDataFrame([], schemas.ORDERS), products).collect() == []


def test_only_frequent_products_are_split(spark):
    orders = spark.createDataFrame([(i, "A" if i < 9 else "B", DAY + dt.timedelta(days=i % 3)) for i in range(10)], "id int, product_id string, at timestamp_ntz")
    history = spark.createDataFrame([("A", DAY, 1), ("A", DAY + dt.timedelta(days=1), 2), ("B", DAY, 5)], "product_id string, valid_from timestamp_ntz, price int")
    for frequent in (5, 100):
        rows = with_price_at(orders, "at", history, frequent=frequent).collect()
        assert {r.id: r.held.price for r in rows} == {i: 5 if i == 9 else min(i % 3 + 1, 2) for i in range(10)}
