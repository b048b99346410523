"""Constraint checks, key checks, quality gates and cross-mart invariants.

Parquet tables enforce no key, NOT NULL or CHECK constraint, so each rule is
a counted predicate: one aggregation pass computes every rule at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.timeparse import date_literal
from ordermill.schemas import ORDER_COLUMNS, ORDER_TEXT_LIMITS, PRODUCT_COLUMNS, PRODUCT_TEXT_LIMITS


def order_rules() -> list[tuple[str, F.Column]]:
    """Constraints of the order table as ``(rule, violated)`` predicates."""
    rules = [(f"{c}_null", F.col(c).isNull()) for c in ORDER_COLUMNS]
    rules += [(f"{c}_too_long", F.char_length(c) > limit) for c, limit in ORDER_TEXT_LIMITS.items()]
    rules.append(("quantity_not_positive", F.col("quantity") <= 0))
    return rules


def product_rules() -> list[tuple[str, F.Column]]:
    """Constraints of the product table as ``(rule, violated)`` predicates."""
    rules = [(f"{c}_null", F.col(c).isNull()) for c in PRODUCT_COLUMNS]
    rules += [(f"{c}_too_long", F.char_length(c) > limit) for c, limit in PRODUCT_TEXT_LIMITS.items()]
    rules.append(("price_negative", F.col("price") < 0))
    return rules


def rule_violations(df: DataFrame, rules) -> DataFrame:
    """``(rule, violations)``: rows breaking each rule, every rule listed, in one pass."""
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules])
    pairs = ", ".join(f"'{name}', `{name}`" for name, _ in rules)
    return counts.selectExpr(f"stack({len(rules)}, {pairs}) as (rule, violations)")


def any_rule_broken(rules) -> F.Column:
    broken = F.lit(False)
    for _, cond in rules:
        broken = broken | F.coalesce(cond, F.lit(False))
    return broken


def order_row_violations(orders: DataFrame) -> DataFrame:
    return rule_violations(orders, order_rules())


def product_row_violations(products: DataFrame) -> DataFrame:
    return rule_violations(products, product_rules())


def duplicate_keys(df: DataFrame, keys: list[str], row_columns: list[str] | None = None) -> DataFrame:
    """Key values on two or more rows, with the row count and distinct whole rows.

    Two aggregations: whole rows first (map-side combined, so pure repeats
    collapse before any key is shuffled), then per key.
    """
    cols = row_columns or df.columns
    per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(*keys).agg(
        F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.where(F.col("row_count") > 1)


def duplicate_order_ids(orders: DataFrame) -> DataFrame:
    """Order ids on more than one row; ``distinct_rows`` > 1 means conflicting versions."""
    return duplicate_keys(orders.select(*ORDER_COLUMNS), ["order_id"]).select(
        "order_id", F.col("row_count").cast("bigint"), F.col("distinct_rows").cast("bigint")
    )


def revenue_quality_gate(mart: DataFrame, day=None) -> DataFrame:
    """``(row_count, passed)``: rows of the revenue mart for ``day`` (or all rows)."""
    rows = mart if day is None else mart.where(F.col("date") == date_literal(day))
    return rows.agg(F.count(F.lit(1)).alias("row_count")).select("row_count", (F.col("row_count") > 0).alias("passed"))


class QualityGateFailed(RuntimeError):
    """The revenue mart lacks the run date after a daily run."""


def enforce_gate(gate: DataFrame, what: str) -> int:
    """Raise :class:`QualityGateFailed` unless the gate passed; returns the row count."""
    row = gate.first()
    if row is None or not row["passed"]:
        raise QualityGateFailed(f"quality gate failed: {what} has no rows")
    return int(row["row_count"])


def mart_consistency(revenue_mart: DataFrame, category_mart: DataFrame) -> DataFrame:
    """Per date: do the category totals add up to the daily totals?"""
    cats = category_mart.groupBy("date").agg(
        F.sum("order_count").alias("category_orders"), F.sum("total_revenue").alias("category_revenue")
    )
    joined = revenue_mart.select("date", "total_orders", "total_revenue").join(cats, on="date", how="left")
    consistent = F.col("total_orders").eqNullSafe(F.col("category_orders")) & F.col("total_revenue").eqNullSafe(
        F.col("category_revenue")
    )
    return joined.select(
        "date",
        "total_orders",
        F.col("category_orders").cast("bigint").alias("category_orders"),
        "total_revenue",
        F.col("category_revenue").cast("decimal(25,2)").alias("category_revenue"),
        consistent.alias("consistent"),
    )
