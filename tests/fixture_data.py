"""A small shop, made up for the tests: four products and twelve orders.

The rows cover day and month boundaries, half-up rounding, a cancelled
first order, a day without completed orders, tied first orders, a first
order of an unknown product, a zero price and a near-miss status.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ordermill import schemas

PRODUCTS = [
    ("P1", "Oolong", Decimal("10.00"), "Beverage"),
    ("P2", "Toast", Decimal("2.25"), "Food"),
    ("P3", "Water", Decimal("0.00"), "Beverage"),
    ("P4", "Tart", Decimal("7.10"), "Dessert"),
]


def _t(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


ORDERS = [
    ("O01", _t("2023-12-31 23:59:59"), "U1", "P1", 1, "COMPLETE"),
    ("O02", _t("2024-01-01 00:00:00"), "U1", "P1", 2, "COMPLETE"),
    ("O03", _t("2024-01-01 09:00:00"), "U2", "P2", 1, "COMPLETE"),
    ("O04", _t("2024-01-01 10:00:00"), "U3", "P1", 3, "CANCEL"),
    ("O05", _t("2024-01-02 12:00:00"), "U4", "P2", 1, "PENDING"),
    ("O06", _t("2024-01-03 08:00:00"), "U3", "P1", 1, "COMPLETE"),
    ("O07", _t("2024-01-03 08:00:00"), "U3", "P2", 2, "COMPLETE"),
    ("O08", _t("2024-01-03 09:00:00"), "U5", "P9", 1, "COMPLETE"),
    ("O09", _t("2024-01-03 23:59:59"), "U2", "P3", 3, "COMPLETE"),
    ("O10", _t("2024-01-04 07:00:00"), "U5", "P1", 1, "COMPLETE"),
    ("O11", _t("2024-01-04 08:00:00"), "U6", "P1", 1, "COMPLETED"),
    ("O12", _t("2024-02-01 00:00:00"), "U1", "P1", 1, "COMPLETE"),
]


def frames(spark):
    return spark.createDataFrame(ORDERS, schemas.ORDERS), spark.createDataFrame(PRODUCTS, schemas.PRODUCTS)
