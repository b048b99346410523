"""Loading and publishing real CSV files from a folder."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.plans.csv_folder import file_messages, load_folder, orders_with_products, read_records
from ordermill.plans.warehouse import Warehouse

PRODUCTS = 'product_id,product_name,price,category\nPROD-1,"Tea, ""green""\nloose ",2.50,Beverage\nPROD-2,Ü,1.00,Food\n'
ORDERS = "order_id,order_timestamp,user_id,product_id,quantity,status\nORD-1,2024-03-10 02:30:00,USER-1,PROD-1,2,COMPLETE\n"


def folder_with(path, products, orders):
    os.makedirs(path)
    for name, text in (("products", products), ("orders", orders)):
        with open(f"{path}/{name}.csv", "w", newline="") as f:
            f.write(text)
    return path


def test_good_files_are_loaded_and_a_faulty_one_changes_nothing(spark, workdir):
    wh = Warehouse(spark, f"{workdir}/warehouse")
    first = load_folder(wh, folder_with(f"{workdir}/good", PRODUCTS, ORDERS)).collect()
    assert [(r["table"], r["loaded"], r["records"], r["rows"]) for r in first] == [("products", True, 2, 2), ("orders", True, 1, 1)]
    (row,) = orders_with_products(wh).collect()
    assert row.product_name == 'Tea, "green"\nloose ' and str(row.order_timestamp) == "2024-03-10 02:30:00"
    for i, bad in enumerate(("ORD-2,soon,USER-1,PROD-1,2,COMPLETE", "ORD-2,2024-01-01 00:00:00,USER-1", "ORD-1,2024-01-01 00:00:00,U,P,1,C", "ORD-2,,U,P,1,C")):
        report = load_folder(wh, folder_with(f"{workdir}/bad{i}", PRODUCTS, ORDERS + bad + "\n")).collect()
        assert not report[1]["loaded"] and report[1]["faulty"] > 0 and report[1]["rows"] == 1, bad


def test_records_are_counted_while_they_are_read(spark, workdir, monkeypatch):
    """Only the table that a faulty file leaves as it was has to be counted; files without records count too."""
    wh, counted, header = Warehouse(spark, f"{workdir}/warehouse"), [], ORDERS.split("\n")[0] + "\n"
    monkeypatch.setattr(wh, "table", lambda name: counted.append(name) or Warehouse.table(wh, name))
    steps = {"good": ORDERS, "bad": ORDERS + "ORD-2,,U,P,1,C\n", "header": header, "empty": ""}
    reports = [load_folder(wh, folder_with(f"{workdir}/{name}", PRODUCTS, orders)).collect()[1] for name, orders in steps.items()]
    assert [tuple(r) for r in reports] == [("orders", True, 1, 0, 1), ("orders", False, 2, 1, 1), ("orders", True, 0, 0, 0), ("orders", True, 0, 0, 0)]
    assert counted == ["orders"]
    assert wh.orders().count() == 0


def test_only_real_times_in_full_are_read(spark, workdir):
    good = ["0001-01-01 00:00:00", "2024-02-29 23:59:59", "9999-12-31 00:00:00"]
    bad = ["0000-01-01 00:00:00", "2023-02-29 00:00:00", "2024-01-01 24:00:00", "2024-01-01 00:00:60", "2024-01-01T00:00:00", "2024-01-01", " 2024-01-01 00:00:00", "2024-01-01 00:00:00.5"]
    lines = "".join(f'ORD-{i},"{time}",U,P,1,C\n' for i, time in enumerate(good + bad))
    folder = folder_with(f"{workdir}/times", PRODUCTS, ORDERS.split("\n")[0] + "\n" + lines)
    records = read_records(spark, f"{folder}/orders.csv", schemas.ORDERS)
    assert "gettimestamp" not in records._jdf.queryExecution().optimizedPlan().toString().lower(), "a parse by format is slow"
    assert [r.t for r in records.where("not _broken").select(F.col("order_timestamp").cast("string").alias("t")).collect()] == good
    assert records.where("_broken and order_timestamp is null").count() == len(bad)


def test_every_record_becomes_a_message(spark, workdir):
    folder = folder_with(f"{workdir}/files", PRODUCTS, ORDERS + "ORD-2,,U,P,,C\n")
    assert [r.value for r in file_messages(spark, folder, "orders").collect()] == [
        '{"order_id":"ORD-1","order_timestamp":"2024-03-10 02:30:00","user_id":"USER-1","product_id":"PROD-1","quantity":2,"status":"COMPLETE"}',
        '{"order_id":"ORD-2","order_timestamp":null,"user_id":"U","product_id":"P","quantity":null,"status":"C"}',
    ]
