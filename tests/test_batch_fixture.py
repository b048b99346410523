"""Golden answers of the daily marts and the four questions on the small shop."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from fixture_data import frames

from ordermill.operators import marts

d = dt.date.fromisoformat


@pytest.fixture(scope="module")
def shop(spark):
    return frames(spark)


def rows(df, drop=("created_at",)):
    return sorted(tuple(v for k, v in r.asDict().items() if k not in drop) for r in df.collect())


def test_daily_revenue(shop):
    orders, products = shop
    assert rows(marts.daily_revenue(orders, products)) == [
        (d("2023-12-31"), D("10.00"), 1, 1, D("10.00")),
        (d("2024-01-01"), D("22.25"), 2, 3, D("11.13")),
        (d("2024-01-03"), D("14.50"), 3, 6, D("4.83")),
        (d("2024-01-04"), D("10.00"), 1, 1, D("10.00")),
        (d("2024-02-01"), D("10.00"), 1, 1, D("10.00")),
    ]


def test_mart_types(shop):
    orders, products = shop
    assert marts.daily_revenue(orders, products).dtypes == [
        ("date", "date"),
        ("total_revenue", "decimal(15,2)"),
        ("total_orders", "int"),
        ("total_quantity", "int"),
        ("avg_order_value", "decimal(10,2)"),
        ("created_at", "timestamp"),
    ]


def test_zero_fill_adds_empty_day(shop):
    orders, products = shop
    got = rows(marts.zero_filled_daily_revenue(orders, products, "2024-01-02", "2024-01-02"))
    assert got == [(d("2024-01-02"), D("0.00"), 0, 0, D("0.00"))]
    assert len(rows(marts.zero_filled_daily_revenue(orders, products))) == 33


def test_daily_category_orders(shop):
    orders, products = shop
    assert rows(marts.daily_category_orders(orders, products)) == [
        (d("2023-12-31"), "Beverage", 1, 1, D("10.00")),
        (d("2024-01-01"), "Beverage", 1, 2, D("20.00")),
        (d("2024-01-01"), "Food", 1, 1, D("2.25")),
        (d("2024-01-03"), "Beverage", 2, 4, D("10.00")),
        (d("2024-01-03"), "Food", 1, 2, D("4.50")),
        (d("2024-01-04"), "Beverage", 1, 1, D("10.00")),
        (d("2024-02-01"), "Beverage", 1, 1, D("10.00")),
    ]


def test_daily_new_customers(shop):
    orders, products = shop
    expected = [
        (d("2023-12-31"), 1, D("10.00")),
        (d("2024-01-01"), 1, D("2.25")),
        (d("2024-01-03"), 1, D("10.00")),
    ]
    assert rows(marts.daily_new_customers(orders, products)) == expected
    # A range that starts later must not make returning buyers new.
    assert rows(marts.daily_new_customers(orders, products, "2024-01-03", "2024-01-04")) == expected[2:]
    assert rows(marts.daily_new_customers(orders, products, "2024-01-02", "2024-01-02")) == []


def test_first_order_tie_break(shop):
    orders, _ = shop
    first = {r["user_id"]: r["order_id"] for r in marts.first_order_per_user(orders).collect()}
    assert first == {"U1": "O01", "U2": "O03", "U3": "O06", "U5": "O08"}
