"""Every job with a SQL statement of its answer matches it on DuckDB.

Run on the smallest scale and on the copy of the tables with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest
from helpers import canonical, duck, sql_rows

from ordermill.plans import analysis_reports, customer_reports, late_loads, reports, topic_reports

CASES = [
    (reports, "completed_orders"),
    (reports, "orders_for_day"),
    (reports, "orders_in_range"),
    (reports, "orders_of_user"),
    (reports, "orders_of_category"),
    (reports, "priced_orders"),
    (reports, "order_revenue"),
    (reports, "completed_order_history"),
    (reports, "unknown_product_orders"),
    (reports, "table_row_count"),
    (reports, "daily_revenue"),
    (reports, "daily_category_orders"),
    (reports, "first_order_per_user"),
    (reports, "daily_new_customers"),
    (reports, "zero_fill_revenue"),
    (reports, "user_revenue"),
    (reports, "user_revenue_all"),
    (reports, "completed_orders_on_date"),
    (reports, "avg_daily_category_orders"),
    (reports, "category_avg_daily_orders"),
    (reports, "first_purchase_date"),
    (reports, "acquisitions_by_date"),
    (reports, "peak_acquisition_date"),
    (reports, "category_ranking"),
    (reports, "mart_consistency_check"),
    (reports, "order_row_violations"),
    (reports, "product_row_violations"),
    (reports, "duplicate_order_ids"),
    (reports, "monthly_revenue_rollup"),
    (analysis_reports, "category_best_sellers"),
    (analysis_reports, "customer_cohort_retention"),
    (analysis_reports, "products_bought_together"),
    (analysis_reports, "revenue_at_sale_price"),
    (customer_reports, "trailing_active_customers"),
    (customer_reports, "sales_cube"),
    (late_loads, "late_load_backfill"),
    (topic_reports, "order_event_decode"),
    (topic_reports, "event_time_parse"),
    (topic_reports, "windowed_order_counts"),
    (topic_reports, "daily_window_counts"),
    (topic_reports, "undecodable_order_messages"),
    (topic_reports, "shopping_sessions"),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck(path)


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, scale, module, name):
    path, con = scale
    df = getattr(module, "run_" + name)(spark, path)
    sql = getattr(module, name.upper() + "_SQL")
    got = canonical(df.collect(), drop=("created_at",))
    assert got == sql_rows(con, sql, drop=("created_at",))


def test_mart_consistency_holds(spark, scale):
    path, _ = scale
    assert all(r["consistent"] for r in reports.run_mart_consistency_check(spark, path).collect())


def test_approximate_distinct_customers(spark, scale):
    path, con = scale
    exact = dict(
        con.sql(
            "SELECT CAST(order_timestamp AS DATE), COUNT(DISTINCT user_id) FROM order_records "
            "WHERE status = 'COMPLETE' AND order_timestamp IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    approx = {r["date"]: r["unique_customers"] for r in reports.run_unique_customers_per_day_approx(spark, path).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_event_time_lag_against_exact_values(spark, scale):
    from ordermill.plans import topic_reports

    path, con = scale
    got = {r["date"]: r for r in topic_reports.run_event_time_lag(spark, path).collect()}
    event_time = {(r["partition"], r["offset"]): r["order_timestamp"] for r in topic_reports.run_order_event_decode(spark, path).collect()}
    lags: dict = {}
    for part, off, broker in con.sql('SELECT "partition", "offset", "timestamp" FROM order_messages').fetchall():
        t = event_time[(part, off)]
        if t is not None:
            lags.setdefault(t.date(), []).append((broker.replace(tzinfo=None) - t.replace(tzinfo=None)).total_seconds())
    assert set(got) == set(lags)
    for day, values in lags.items():
        row, ordered = got[day], sorted(values)
        assert row["messages"] == len(values)
        assert row["later_than_watermark"] == sum(v > 120 for v in values)
        assert abs(row["min_lag_seconds"] - ordered[0]) < 1e-6 and abs(row["max_lag_seconds"] - ordered[-1]) < 1e-6
        # With this accuracy the sketch is exact at these sizes: a value of the data at the requested rank.
        k = max(0, -(-len(ordered) // 2) - 1)
        assert abs(row["p50_lag_seconds"] - ordered[k]) < 1e-6
