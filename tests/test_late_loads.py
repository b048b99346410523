"""After a nightly load, the marts equal a full rebuild and unchanged dates keep their rows."""

from __future__ import annotations

import datetime as dt

from helpers import canonical

from ordermill.plans.late_loads import BUILDERS, current_orders, restate_marts
from ordermill.plans.warehouse import Warehouse

LOADS = "load_seq long, loaded_on date, order_id string, order_timestamp timestamp_ntz, user_id string, product_id string, quantity int, status string"


def test_only_changed_dates_are_rewritten(spark, tmp_path):
    def load(seq, night, order, day, user, quantity):
        return seq, dt.date(2024, 1, night), order, dt.datetime(2024, 1, day, 12), user, "P1", quantity, "COMPLETE"

    # Made up for the test: the last night brings an earlier first order of U2, and moves O3 away from the 4th.
    rows = [
        load(1, 5, "O1", 1, "U1", 1),
        load(2, 5, "O2", 3, "U2", 1),
        load(3, 5, "O3", 4, "U1", 2),
        load(4, 6, "O4", 2, "U2", 1),
        load(5, 6, "O3", 2, "U1", 2),
    ]
    products = spark.createDataFrame([("P1", "Tea", "Drinks")], "product_id string, product_name string, category string").selectExpr(
        "product_id", "product_name", "cast(2.50 as decimal(10,2)) as price", "category"
    )
    loads = spark.createDataFrame(rows, LOADS)
    wh = Warehouse(spark, str(tmp_path / "marts"))
    wh.ensure_marts()
    restate_marts(wh, current_orders(loads.where("loaded_on < date'2024-01-06'")), products)
    stamps = {r.date: r.created_at for r in wh.table("daily_revenue").collect()}
    changes = {r.date.day: r for r in restate_marts(wh, current_orders(loads), products).collect()}

    assert set(changes) == {2, 3, 4}
    assert (changes[2].orders_before, changes[2].orders_after, changes[2].new_customers_after) == (None, 2, 1)
    assert (changes[3].orders_after, changes[3].new_customers_before, changes[3].new_customers_after) == (1, 1, None)
    assert (changes[4].orders_before, changes[4].orders_after) == (1, None)
    for name, build in BUILDERS.items():
        rebuilt = build(current_orders(loads), products)
        assert canonical(wh.table(name).collect(), drop=("created_at",)) == canonical(rebuilt.collect(), drop=("created_at",))
    after = {r.date: r.created_at for r in wh.table("daily_revenue").collect()}
    first, third = dt.date(2024, 1, 1), dt.date(2024, 1, 3)
    assert after[first] == stamps[first] and after[third] > stamps[third]
