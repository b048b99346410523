"""Loading incoming CSV files into the order and product tables.

Three ways to load, as a data team needs them:

* ``reload_*``: replace the whole table, all or nothing. Every line is
  validated first, in one aggregation pass; the table is replaced only when
  every line is good, and is left exactly as it was otherwise.
* ``load_orders_with_quarantine``: append the good lines, and write every
  other line with its raw text and outcome to a quarantine table.
* ``merge_orders``: upsert by order id, so a re-sent order replaces all of
  its earlier rows; running it again with the same files changes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.operators.loading import (
    DUPLICATE,
    LOADED,
    load_validation,
    order_line_outcomes,
    product_line_outcomes,
    reload_order_outcomes,
    reload_product_outcomes,
)
from ordermill.plans.warehouse import ORDER_TABLE, PRODUCT_TABLE, Warehouse

QUARANTINE_TABLE = "order_quarantine"


def _validated_reload(warehouse: Warehouse, table: str, outcomes: DataFrame, typed_columns: list[str], prepare) -> DataFrame:
    stable = outcomes.checkpoint(eager=True)
    report = load_validation(stable).checkpoint(eager=True)
    row = report.first()
    if row is not None and row["loaded"]:
        warehouse.ensure((table,))
        warehouse.replace(table, prepare(stable.select(*typed_columns)))
    return report


def reload_orders(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Replace the order table from the order files if every line is good.

    Returns ``(loaded, data_lines, bad_lines)``. Lines are judged once and
    checkpointed, so the validation and the write read the same result.
    """
    return _validated_reload(
        warehouse, ORDER_TABLE, reload_order_outcomes(lines), schemas.ORDER_COLUMNS, Warehouse.with_order_date
    )


def reload_products(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Replace the product table from ``products.csv`` if every line is good."""
    return _validated_reload(warehouse, PRODUCT_TABLE, reload_product_outcomes(lines), schemas.PRODUCT_COLUMNS, lambda df: df)


def valid_product_list(lines: DataFrame) -> DataFrame:
    """The good lines of ``products.csv`` as a product table (bad lines left out)."""
    return product_line_outcomes(lines).where(F.col("outcome") == LOADED).select(*schemas.PRODUCT_COLUMNS)


@dataclass
class QuarantineResult:
    """Outcome per line, line counts per outcome, and the earliest order date appended."""

    outcomes: DataFrame
    counts: dict[str, int]
    earliest_date: dt.date | None


def load_orders_with_quarantine(warehouse: Warehouse, lines: DataFrame) -> QuarantineResult:
    """Append loaded lines to the order table; quarantine the rest with raw text and outcome."""
    warehouse.ensure((ORDER_TABLE,))
    stable = order_line_outcomes(lines).checkpoint(eager=True)
    good = stable.where(F.col("outcome") == LOADED).select(*schemas.ORDER_COLUMNS)
    warehouse.append(ORDER_TABLE, Warehouse.with_order_date(good))
    bad = stable.where(F.col("outcome") != LOADED).select("file_name", "line_number", "line", "outcome")
    bad.write.mode("append").parquet(warehouse.location(QUARANTINE_TABLE))
    counts = {r["outcome"]: int(r["n"]) for r in stable.groupBy("outcome").agg(F.count(F.lit(1)).alias("n")).collect()}
    earliest = good.agg(F.min(F.to_date("order_timestamp"))).first()[0]
    return QuarantineResult(stable.select("file_name", "line_number", "outcome"), counts, earliest)


def incoming_orders(lines: DataFrame) -> DataFrame:
    """The valid incoming rows for a merge: one per order id, the last line wins.

    Lines that are good or only duplicated count; for an id on several of
    them, the one with the greatest ``(file_name, line_number)`` is kept.
    """
    ok = order_line_outcomes(lines).where(F.col("outcome").isin(LOADED, DUPLICATE))
    last = ok.groupBy("order_id").agg(
        F.max_by(F.struct(*schemas.ORDER_COLUMNS), F.struct("file_name", "line_number")).alias("row")
    )
    return last.select(*[F.col("row." + c).alias(c) for c in schemas.ORDER_COLUMNS])


def merged_orders(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """The order table after an upsert: rows of incoming ids replaced by the incoming row."""
    kept = current.join(incoming.select("order_id"), on="order_id", how="left_anti").select(*schemas.ORDER_COLUMNS)
    return kept.unionByName(incoming.select(*schemas.ORDER_COLUMNS))


def merge_orders(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Upsert the valid incoming lines into the order table by order id; returns the new table."""
    warehouse.ensure((ORDER_TABLE,))
    return upsert_orders(warehouse, Warehouse.with_order_date(incoming_orders(lines)).checkpoint(eager=True))


def touched_days(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """``order_date`` of the partitions that hold a row to be replaced or receive an incoming one."""
    replaced = warehouse.table(ORDER_TABLE).join(incoming.select("order_id"), on="order_id", how="left_semi")
    return replaced.select("order_date").union(incoming.select("order_date")).distinct()


def upsert_orders(warehouse: Warehouse, incoming: DataFrame, touched: set | None = None) -> DataFrame:
    """Replace the rows of incoming order ids; returns the new table.

    ``incoming`` has one row per order id, with its ``order_date``, and must not
    be computed from the table. Only the order-date partitions that hold a
    replaced row or receive an incoming row are rewritten (a dynamic partition
    overwrite); every other day of the table is left as it is. The rewritten
    days are checkpointed first, because they are computed from the partitions
    being replaced. A caller that knows the :func:`touched_days` already gives them
    as ``touched``; days too many do no harm.
    """
    current = warehouse.table(ORDER_TABLE)
    if touched is None:
        touched = {r[0] for r in touched_days(warehouse, incoming).collect()}
    undated = None in touched
    days = sorted(d for d in touched if d is not None)
    if undated:
        # Rows without a time live in the default partition. A dynamic
        # overwrite replaces it like any other, but cannot empty it; only when
        # every one of its rows is replaced is the whole table rewritten.
        survivors = current.where(F.col("order_date").isNull()).join(incoming.select("order_id"), on="order_id", how="left_anti")
        if not survivors.limit(1).count():
            warehouse.replace(ORDER_TABLE, Warehouse.with_order_date(merged_orders(warehouse.orders(), incoming)))
            return warehouse.orders()
    if days or undated:
        in_days = F.col("order_date").isin(days) if days else F.lit(False)
        if undated:
            in_days = in_days | F.col("order_date").isNull()
        kept = current.where(in_days).join(incoming.select("order_id"), on="order_id", how="left_anti")
        rewritten = kept.unionByName(incoming.select(*kept.columns))
        written = warehouse.overwrite_partitions(ORDER_TABLE, rewritten)
        for day in days:
            if day not in written:
                warehouse.clear_date(ORDER_TABLE, day)
    return warehouse.orders()
