"""The kept table of first orders equals a full rebuild after every load. The loads are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from helpers import canonical, duck, sql_rows
from pyspark.sql import functions as F

from ordermill.operators.marts import first_order_per_user
from ordermill.plans import first_orders
from ordermill.plans.daily import daily_run
from ordermill.plans.late_loads import current_orders
from ordermill.plans.warehouse import Warehouse
from ordermill.sources.tables import read_order_loads

LOADS = "load_seq long, loaded_on date, order_id string, order_timestamp timestamp_ntz, user_id string, product_id string, quantity int, status string"


def made_loads(seed, nights=6):
    """Few users and orders, sent again and again with another time, user or status, so that every case comes up."""
    drawn, rows = random.Random(seed), []
    for night in range(1, nights + 1):
        for _ in range(30):
            placed = None if drawn.random() < 0.05 else dt.datetime(2024, 1, drawn.randint(1, night), drawn.randint(0, 2))
            user = drawn.choice([None, "U0", *[f"U{i}" for i in range(6)]])
            status = drawn.choice(["COMPLETE", "COMPLETE", "CANCEL", None])
            rows.append((len(rows), dt.date(2024, 1, night + 1), f"O{drawn.randrange(40)}", placed, user, drawn.choice(["P1", "P2", None]), drawn.choice([1, 2, None]), status))
    return rows


@pytest.mark.parametrize(("seed", "kept"), [(1, 1), (2, 2)])
def test_table_equals_a_rebuild_after_every_load(spark, workdir, seed, kept):
    loads = spark.createDataFrame(made_loads(seed), LOADS).cache()
    table = first_orders.FirstOrders(spark, workdir + "/firsts", kept)
    for night in range(2, 8):
        until = loads.where(F.col("loaded_on") <= dt.date(2024, 1, night))
        for _ in range(2 if night in (3, 6) else 1):
            table.load(loads, f"2024-01-{night:02d}")
            assert canonical(table.current().collect()) == canonical(first_order_per_user(current_orders(until)).collect())
    changes = table.changes(loads).orderBy("loaded_on").collect()
    before = 0
    for row in changes:
        assert row.customers == before + row.added - row.removed
        before = row.customers
    assert before == table.current().count()


def test_all_loads_match_sql(spark, odd_dir, workdir):
    """The last nights of a stored log, where late and corrected orders are most frequent."""
    loads = read_order_loads(spark, odd_dir)
    nights = [r.loaded_on for r in loads.select("loaded_on").distinct().orderBy(F.desc("loaded_on")).limit(6).collect()]
    merged = loads.withColumn("loaded_on", F.greatest("loaded_on", F.lit(nights[-1])))
    merged.write.parquet(workdir + "/order_loads.parquet")
    got = first_orders.run_first_order_upkeep(spark, workdir)
    con = duck(odd_dir)
    con.execute(f"CREATE OR REPLACE VIEW order_loads AS SELECT * FROM '{workdir}/order_loads.parquet/*.parquet'")
    assert canonical(got.collect()) == sql_rows(con, first_orders.FIRST_ORDER_UPKEEP_SQL)


def test_daily_run_needs_no_history_with_the_table(spark, workdir):
    """A day that was skipped, and first orders that were withdrawn or came late."""
    loads = spark.createDataFrame(made_loads(3), LOADS)
    products = spark.sql("SELECT 'P1' product_id, 'a' product_name, cast(10 as decimal(10,2)) price, 'food' category")
    table = first_orders.FirstOrders(spark, workdir + "/firsts")
    for night in range(2, 8):
        table.load(loads, f"2024-01-{night:02d}")
    orders = current_orders(loads)
    kept, rebuilt = (Warehouse(spark, f"{workdir}/{name}") for name in ("kept", "rebuilt"))
    for day in ("2024-01-01", "2024-01-04"):
        only_today = orders.where(F.to_date("order_timestamp") == F.lit(day).cast("date"))
        daily_run(kept, only_today, products, day, first_orders=table.current())
        daily_run(rebuilt, orders, products, day)
    for name in ("daily_revenue", "daily_category_orders", "daily_new_customers"):
        assert canonical(kept.table(name).collect(), drop=("created_at",)) == canonical(rebuilt.table(name).collect(), drop=("created_at",))


def test_few_rows_are_found_without_a_shuffle_of_all(spark):
    history = spark.range(1000).select(F.concat(F.lit("U"), "id").alias("user_id"))
    found = first_orders._likely(history, "user_id", history.where("user_id IN ('U7', 'U70')"))
    assert {"U7", "U70"} <= {r.user_id for r in found.collect()} and found.count() < 10
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_a_customer_whose_kept_orders_are_withdrawn_gets_the_next_one(spark, workdir):
    """Such customers get a second row for the night; the table shows that one only."""
    nights = [[("O1", 1, "COMPLETE"), ("O2", 2, "COMPLETE"), ("O3", 3, "COMPLETE")], [("O1", 1, "CANCEL"), ("O2", 2, "CANCEL")]]
    rows = [(10 * n + i, dt.date(2024, 1, 5 + n), o, dt.datetime(2024, 1, day), "U1", "P1", 1, status) for n, night in enumerate(nights) for i, (o, day, status) in enumerate(night)]
    loads, table = spark.createDataFrame(rows, LOADS), first_orders.FirstOrders(spark, workdir + "/firsts", kept=1)
    for night in ("2024-01-05", "2024-01-06", "2024-01-06"):
        table.load(loads, night)
    assert [r.order_id for r in table.current().collect()] == ["O3"]
    assert [(r.added, r.changed, r.customers) for r in table.changes(loads).orderBy("loaded_on").collect()] == [(1, 0, 1), (0, 1, 1)]
    assert table.log().where("loaded_on = '2024-01-06'").count() == 1


def test_taking_in_a_night_reads_only_its_own_rows(spark, workdir, monkeypatch):
    """The nights are mixed in the stored table, and one id has a row in several."""
    loads = spark.createDataFrame(sorted(made_loads(4), key=lambda r: r[2:3]), LOADS)
    loads.write.parquet(workdir + "/order_loads.parquet")
    given = []

    def load(table, rows, night, whole=first_orders.FirstOrders.load):
        given.append((night, rows))
        whole(table, rows, night)

    monkeypatch.setattr(first_orders.FirstOrders, "load", load)
    changes = first_orders.run_first_order_upkeep(spark, workdir).collect()
    assert sorted(r.loaded_on for r in changes) == [night for night, _ in given] == sorted({r.loaded_on for r in loads.collect()})
    for night, rows in given:
        own = rows.where(F.col("loaded_on") == night)
        assert canonical(own.collect()) == canonical(loads.where(F.col("loaded_on") == night).collect())
        files = own.select(F.input_file_name().alias("f")).distinct().collect()
        assert files and all(f"loaded_on={night}" in r.f for r in files)
