"""Reading CSV files from storage with a declared schema."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ordermill import schemas
from ordermill.sources.csvfiles import read_csv

# Made-up order files: one clean, one with a quantity that is not a number.
GOOD = "order_id,order_timestamp,user_id,product_id,quantity,status\nO1,2024-01-01 10:00:00,U1,P1,2,COMPLETE\nO2,2024-01-02 11:30:00,U2,P2,1,PENDING\n"
BAD = GOOD + "O3,2024-01-03 12:00:00,U3,P3,many,COMPLETE\n"


def _write(folder: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "orders.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def test_reads_typed_rows(spark, workdir):
    df = read_csv(spark, _write(os.path.join(workdir, "good"), GOOD), schemas.ORDERS)
    assert df.dtypes[1] == ("order_timestamp", "timestamp_ntz")
    rows = sorted(tuple(r) for r in df.collect())
    assert rows[0] == ("O1", dt.datetime(2024, 1, 1, 10, 0), "U1", "P1", 2, "COMPLETE")
    assert len(rows) == 2


def test_malformed_record_fails_the_read(spark, workdir):
    df = read_csv(spark, _write(os.path.join(workdir, "bad"), BAD), schemas.ORDERS)
    with pytest.raises(Exception) as failure:
        df.collect()
    assert "malformed" in str(failure.value).lower()
