"""Price restatement and late history, checked against SQL over tables rebuilt in Python."""

from __future__ import annotations

import collections
import os

import csv_reference as ref
import duckdb
import pandas as pd
import pytest
from helpers import canonical

from ordermill.plans import mart_jobs, reports
from ordermill.sources.tables import read_csv_lines


def _raw_lines(spark, path):
    return [tuple(r) for r in read_csv_lines(spark, path).collect()]


def _good_products(raw):
    rows = [(n, v) for n, v in ref.product_rows(raw) if v is not None]

    def ok(v):
        pid, name, price, cat = v
        return None not in v and len(pid) <= 20 and len(name) <= 100 and len(cat) <= 50 and price >= 0

    ids = collections.Counter(v[0] for _, v in rows if ok(v))
    return [v for _, v in rows if ok(v) and ids[v[0]] == 1]


def _loaded_orders(raw):
    rows = [v for _, _, v in ref.order_rows(raw) if v is not None]

    def ok(v):
        return None not in v and all(len(t) <= 20 for t in (v[0], v[2], v[3], v[5])) and v[4] > 0

    ids = collections.Counter(v[0] for v in rows if ok(v))
    return [v for v in rows if ok(v) and ids[v[0]] == 1]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request, data_root):
    return f"{data_root}/{request.param}"


def test_price_change_restatement(spark, scale):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_records AS SELECT * FROM '{scale}/order_records.parquet'")
    con.execute(f"CREATE VIEW products AS SELECT * FROM '{scale}/products.parquet'")
    old = {r[0]: r[1] for r in con.sql(reports.DAILY_REVENUE_SQL).fetchall()}
    new_list = pd.DataFrame(_good_products(_raw_lines(spark, scale)), columns=["product_id", "product_name", "price", "category"])
    con.execute("CREATE OR REPLACE VIEW products AS SELECT product_id, product_name, CAST(price AS DECIMAL(10,2)) AS price, category FROM new_list")
    new = {r[0]: r[1] for r in con.sql(reports.DAILY_REVENUE_SQL).fetchall()}
    expected = [(day, old.get(day), new.get(day), old.get(day) != new.get(day)) for day in set(old) | set(new)]
    got = mart_jobs.run_price_change_restatement(spark, scale).collect()
    assert canonical(got) == canonical(expected)


def test_late_history_backfill(spark, scale):
    raw = _raw_lines(spark, scale)
    late = pd.DataFrame(_loaded_orders(raw), columns=["order_id", "order_timestamp", "user_id", "product_id", "quantity", "status"])
    con = duckdb.connect()
    con.execute(f"CREATE VIEW products AS SELECT * FROM '{scale}/products.parquet'")
    con.execute(f"CREATE VIEW order_records AS SELECT * FROM '{scale}/order_records.parquet'")
    before = {r[0]: r for r in con.sql(reports.DAILY_NEW_CUSTOMERS_SQL).fetchall()}
    earliest = min(late["order_timestamp"]).date()
    con.execute(
        "CREATE OR REPLACE VIEW order_records AS SELECT * FROM '" + os.path.join(scale, "order_records.parquet") + "' "
        "UNION ALL SELECT order_id, CAST(order_timestamp AS TIMESTAMP), user_id, product_id, CAST(quantity AS INTEGER), status FROM late"
    )
    after = {r[0]: r for r in con.sql(reports.DAILY_NEW_CUSTOMERS_SQL).fetchall()}
    expected = [v for k, v in before.items() if k < earliest] + [v for k, v in after.items() if k >= earliest]
    got = mart_jobs.run_late_history_backfill(spark, scale).collect()
    assert canonical(got, ("created_at",)) == canonical(expected)
