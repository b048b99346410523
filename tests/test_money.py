"""Exact half-away-from-zero averages, checked against Python's decimal arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermill.functions.money import rounded_mean


def expected(total: Decimal, n: int) -> Decimal:
    return (total / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=1, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(min_value=-(10**20), max_value=10**20), st.integers(min_value=1, max_value=2**62)),
        min_size=200,
        max_size=200,
    )
)
def test_rounded_mean_is_exact(spark, pairs):
    pairs += [(2225, 2), (-2225, 2), (1, 3), (5, 1), (-5, 10), (4999999, 10**9), (0, 7)]
    rows = [(Decimal(c) / 100, n) for c, n in pairs]
    df = spark.createDataFrame(rows, "total decimal(38,2), n long")
    got = [r[0] for r in df.select(rounded_mean(F.col("total"), F.col("n"), 38)).collect()]
    assert got == [expected(t, n) for t, n in rows]


def test_null_and_zero_counts(spark):
    df = spark.createDataFrame([(Decimal("1.00"), 0), (None, 3)], "total decimal(10,2), n long")
    assert [r[0] for r in df.select(rounded_mean(F.col("total"), F.col("n"))).collect()] == [None, None]
