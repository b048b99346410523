"""CSV record parsing against a plain-Python state machine, on made-up and stored lines."""

from __future__ import annotations

import csv_reference as ref
import pytest
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.functions.csvtext import parsed_fields
from ordermill.operators.loading import order_line_outcomes
from ordermill.plans import csv_reports
from ordermill.sources.csvfiles import duplicate_product_lines, parse_order_lines, parse_product_lines
from ordermill.sources.tables import read_csv_lines

# Made-up CSV records covering quoting, empty fields and broken lines.
RECORDS = [
    'a,b,c',
    '"a,1",b',
    '"say ""hi""",x',
    '"",x',
    'a,,c',
    ',',
    '"unterminated,x',
    'ab"c,d"e',
    '"multi\nline",y',
    '"tab\there"',
]


def test_split_matches_state_machine(spark):
    df = spark.createDataFrame([(r,) for r in RECORDS], "record string")
    got = [r["f"] for r in df.select(parsed_fields(F.col("record")).alias("f")).collect()]
    assert got == [ref.split_record(r) for r in RECORDS]


ORDER_FILE = "incoming/orders_2024-01-01_000_00.csv"
# Made-up order files: a BOM and CRs, blank and repeated lines, bad values.
ORDER_LINES = [
    (ORDER_FILE, 1, "\ufefforder_id,order_timestamp,user_id,product_id,quantity,status\r"),
    (ORDER_FILE, 2, "A1,2024-01-01 10:00:00,U1,P1,2,COMPLETE\r"),
    (ORDER_FILE, 3, ""),
    (ORDER_FILE, 4, "A2,2024-01-01T10:00:00,U1,P1,2,COMPLETE"),
    (ORDER_FILE, 5, "A3,2024-01-01 10:00:00,U1,P1,two,COMPLETE"),
    (ORDER_FILE, 6, "A4,2024-01-01 10:00:00,U1,P1,2"),
    (ORDER_FILE, 7, 'A5,2024-01-01 10:00:00,"U1, jr",P1,0,complete '),
    (ORDER_FILE, 8, "A1,2024-01-02 10:00:00,U2,P2,1,CANCEL"),
    (ORDER_FILE, 9, "A6,,U3,P3,,PENDING"),
    (ORDER_FILE, 10, "A7,2024-02-30 10:00:00,U3,P3,1,PENDING"),
    (ORDER_FILE, 11, "A8,2024-01-03 10:00:00,U3,P3,99999999999,PENDING"),
    (ORDER_FILE, 12, "A9,2024-01-03 10:00:00,U3,P3,-4,PENDING"),
    ("products.csv", 1, "product_id,product_name,price,category"),
    ("products.csv", 2, "P1,Tea,1.5,Beverage"),
    ("products.csv", 3, 'P2,"Jam, ""best""",2.255,Food'),
    ("products.csv", 4, "P3,Bun,abc,Food"),
    ("products.csv", 5, "P1,Tea again,1.50,Beverage"),
    ("products.csv", 6, "P4,Short"),
    ("products.csv", 7, "P5,Gold,100000000.00,Luxury"),
    ("products.csv", 8, "P6,Nothing,,Misc"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(ORDER_LINES, schemas.CSV_LINES)


def test_order_lines(spark, lines):
    got = sorted((r[0], r[1], tuple(r[2:])) for r in parse_order_lines(lines).collect())
    exp = sorted((f, n, tuple(v)) for f, n, v in ref.order_rows(ORDER_LINES) if v is not None)
    assert got == exp
    assert [r[1] for r in got] == [2, 7, 8, 9, 12]


def test_product_lines(spark, lines):
    got = sorted((r[0], tuple(r[1:])) for r in parse_product_lines(lines).collect())
    exp = sorted((n, tuple(v)) for n, v in ref.product_rows(ORDER_LINES) if v is not None)
    assert got == exp
    assert [r[0] for r in got] == [2, 5, 8]


def test_duplicate_product_lines(spark, lines):
    assert [tuple(r) for r in duplicate_product_lines(lines).collect()] == [("P1", 2, 2, 5)]


def test_outcomes(spark, lines):
    got = {r["line_number"]: r["outcome"] for r in order_line_outcomes(lines).collect()}
    assert got == {
        2: "duplicate", 4: "unparsable", 5: "unparsable", 6: "unparsable", 7: "invalid",
        8: "duplicate", 9: "invalid", 10: "unparsable", 11: "unparsable", 12: "invalid",
    }


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_files_match_state_machine(spark, data_root, scale):
    path = f"{data_root}/{scale}"
    raw = [tuple(r) for r in read_csv_lines(spark, path).collect()]
    got = sorted((r[0], r[1], tuple(r[2:])) for r in csv_reports.run_orders_csv_parse(spark, path).collect())
    assert got == sorted((f, n, tuple(v)) for f, n, v in ref.order_rows(raw) if v is not None)
    got = sorted((r[0], tuple(r[1:])) for r in csv_reports.run_products_csv_parse(spark, path).collect())
    assert got == sorted((n, tuple(v)) for n, v in ref.product_rows(raw) if v is not None)
