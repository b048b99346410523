"""All-or-nothing reloads, the quarantine load and the merge, on made-up files."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from fixture_data import frames
from helpers import canonical

from ordermill import schemas
from ordermill.plans import loads
from ordermill.plans.mart_jobs import seed_source_tables
from ordermill.plans.warehouse import Warehouse

F1 = "incoming/orders_2024-01-05_000_00.csv"
HEADER = (F1, 1, "order_id,order_timestamp,user_id,product_id,quantity,status")
# Made-up incoming order lines.
GOOD = [HEADER, (F1, 2, "N1,2024-01-05 10:00:00,U9,P1,1,COMPLETE"), (F1, 3, "O02,2024-01-05 11:00:00,U1,P2,4,COMPLETE")]
BAD = GOOD + [(F1, 4, "N2,2024-01-05 12:00:00,U9,P1,0,COMPLETE")]
PRODUCTS_GOOD = [("products.csv", 1, "product_id,product_name,price,category"), ("products.csv", 2, "P1,Oolong,12.00,Beverage")]
PRODUCTS_BAD = PRODUCTS_GOOD + [("products.csv", 3, "P1,Oolong,12.00,Beverage")]


@pytest.fixture
def warehouse(spark, workdir):
    orders, products = frames(spark)
    wh = Warehouse(spark, workdir)
    seed_source_tables(wh, orders, products)
    return wh


def lines(spark, rows):
    return spark.createDataFrame(rows, schemas.CSV_LINES)


def test_bad_reload_leaves_table(spark, warehouse):
    before = canonical(warehouse.orders().collect())
    report = loads.reload_orders(warehouse, lines(spark, BAD)).first()
    assert (report["loaded"], report["data_lines"], report["bad_lines"]) == (False, 3, 1)
    assert canonical(warehouse.orders().collect()) == before


def test_good_reload_replaces_table(spark, warehouse):
    report = loads.reload_orders(warehouse, lines(spark, GOOD)).first()
    assert report["loaded"] and report["bad_lines"] == 0
    assert sorted(r["order_id"] for r in warehouse.orders().collect()) == ["N1", "O02"]


def test_product_reload(spark, warehouse):
    assert not loads.reload_products(warehouse, lines(spark, PRODUCTS_BAD)).first()["loaded"]
    assert warehouse.products().count() == 4
    assert loads.reload_products(warehouse, lines(spark, PRODUCTS_GOOD)).first()["loaded"]
    assert [tuple(r) for r in warehouse.products().collect()] == [("P1", "Oolong", Decimal("12.00"), "Beverage")]


def test_quarantine_load(spark, warehouse, workdir):
    result = loads.load_orders_with_quarantine(warehouse, lines(spark, BAD))
    assert result.counts == {"loaded": 2, "invalid": 1}
    assert result.earliest_date == dt.date(2024, 1, 5)
    assert warehouse.orders().count() == 12 + 2
    quarantined = spark.read.parquet(warehouse.location(loads.QUARANTINE_TABLE)).collect()
    assert [(r["line_number"], r["outcome"]) for r in quarantined] == [(4, "invalid")]


def test_merge_is_idempotent(spark, warehouse):
    first = canonical(loads.merge_orders(warehouse, lines(spark, BAD)).collect())
    assert len(first) == 12 + 1
    o02 = [r for r in first if r[0] == "O02"]
    assert o02 == [("O02", dt.datetime(2024, 1, 5, 11, 0), "U1", "P2", 4, "COMPLETE")]
    assert canonical(loads.merge_orders(warehouse, lines(spark, BAD)).collect()) == first


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merge_of_stored_files_matches_formula(spark, data_root, workdir, scale):
    from ordermill.sources.tables import read_csv_lines, read_orders, read_products

    path = f"{data_root}/{scale}"
    orders, lines_df = read_orders(spark, path), read_csv_lines(spark, path)
    wh = Warehouse(spark, workdir)
    seed_source_tables(wh, orders, read_products(spark, path))
    got = canonical(loads.merge_orders(wh, lines_df).collect())
    incoming = {r["order_id"]: r for r in loads.incoming_orders(lines_df).collect()}
    expected = [r for r in orders.collect() if r["order_id"] not in incoming] + list(incoming.values())
    assert got == canonical(expected)
    assert canonical(loads.merge_orders(wh, lines_df).collect()) == got


def _reload_report_by_hand(raw):
    """``(loaded, data_lines, bad_lines)`` of an order reload, computed line by line in Python."""
    import collections

    import csv_reference as ref

    rows = ref.order_rows(raw)
    ids = collections.Counter(v[0] for _, _, v in rows if v is not None and v[0] is not None)

    def bad(v):
        if v is None or any(x is None for x in v):
            return True
        texts = (v[0], v[2], v[3], v[5])
        return any(len(t) > 20 for t in texts) or v[4] <= 0 or ids[v[0]] > 1

    n_bad = sum(bad(v) for _, _, v in rows)
    return (n_bad == 0, len(rows), n_bad)


def test_reload_key_counts_every_parsed_line(spark, warehouse):
    # Made-up lines: a good line and an invalid line share one order id.
    shared = [HEADER, (F1, 2, "N1,2024-01-05 10:00:00,U9,P1,1,COMPLETE"), (F1, 3, "N1,2024-01-05 11:00:00,U9,P1,0,COMPLETE")]
    report = loads.reload_orders(warehouse, lines(spark, shared)).first()
    assert (report["loaded"], report["data_lines"], report["bad_lines"]) == (False, 2, 2)
    assert tuple(report) == _reload_report_by_hand(shared)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reload_report_on_stored_files(spark, data_root, workdir, scale):
    from ordermill.sources.tables import read_csv_lines

    raw_df = read_csv_lines(spark, f"{data_root}/{scale}")
    wh = Warehouse(spark, workdir)
    report = loads.reload_orders(wh, raw_df).first()
    assert tuple(report) == _reload_report_by_hand([tuple(r) for r in raw_df.collect()])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quarantine_outcomes_on_stored_files(spark, data_root, scale):
    import collections

    import csv_reference as ref

    from ordermill.operators.loading import order_line_outcomes
    from ordermill.sources.tables import read_csv_lines

    raw_df = read_csv_lines(spark, f"{data_root}/{scale}")
    rows = ref.order_rows([tuple(r) for r in raw_df.collect()])

    def invalid(v):
        return any(x is None for x in v) or any(len(t) > 20 for t in (v[0], v[2], v[3], v[5])) or v[4] <= 0

    good_ids = collections.Counter(v[0] for _, _, v in rows if v is not None and not invalid(v))
    expected = {}
    for f, n, v in rows:
        if v is None:
            expected[(f, n)] = "unparsable"
        elif invalid(v):
            expected[(f, n)] = "invalid"
        else:
            expected[(f, n)] = "duplicate" if good_ids[v[0]] > 1 else "loaded"
    got = {(r["file_name"], r["line_number"]): r["outcome"] for r in order_line_outcomes(raw_df).collect()}
    assert got == expected


# Made-up stored orders without a time, and an incoming file re-sending some of them.
UNDATED = [("U01", None, "U7", "P1", 1, "COMPLETE"), ("U02", None, "U8", "P2", 2, "PENDING")]
RESEND_ONE = [HEADER, (F1, 2, "U01,2024-01-05 09:00:00,U7,P1,3,COMPLETE")]
RESEND_ALL = RESEND_ONE + [(F1, 3, "U02,2024-01-06 09:00:00,U8,P2,5,COMPLETE")]


@pytest.mark.parametrize("incoming", [RESEND_ONE, RESEND_ALL], ids=["some_undated_kept", "all_undated_replaced"])
def test_merge_replaces_rows_without_a_time(spark, workdir, incoming):
    orders, products = frames(spark)
    stored = orders.unionByName(spark.createDataFrame(UNDATED, orders.schema))
    wh = Warehouse(spark, workdir)
    seed_source_tables(wh, stored, products)
    got = canonical(loads.merge_orders(wh, lines(spark, incoming)).collect())
    new = {r["order_id"]: r for r in loads.incoming_orders(lines(spark, incoming)).collect()}
    expected = [r for r in stored.collect() if r["order_id"] not in new] + list(new.values())
    assert got == canonical(expected)
    assert canonical(wh.orders().where("order_timestamp IS NULL").collect()) == canonical(
        [r for r in expected if r[1] is None]
    )
