"""Physical plans: filters reach the scan, columns are pruned, no Python runs per row."""

from __future__ import annotations

import contextlib
import io

import pytest

from ordermill.operators import loading
from ordermill.plans import csv_reports, mart_jobs, reports, topic_reports
from ordermill.sources.tables import read_csv_lines


@pytest.fixture(autouse=True)
def full_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_status_filter_is_pushed_to_parquet(spark, small_dir):
    text = plan(reports.run_daily_revenue(spark, small_dir))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,COMPLETE)" in text


def test_day_filter_is_a_pushed_range(spark, small_dir):
    text = plan(reports.run_orders_for_day(spark, small_dir))
    assert "GreaterThanOrEqual(order_timestamp,2024-01-03T00:00)" in text and "LessThan(order_timestamp,2024-01-04T00:00)" in text


def test_history_scan_reads_only_needed_columns(spark, small_dir):
    text = plan(reports.run_first_purchase_date(spark, small_dir))
    assert "ReadSchema: struct<order_timestamp:timestamp_ntz,user_id:string,status:string>" in text


def test_no_python_in_any_batch_job(spark, small_dir):
    jobs = [
        reports.run_daily_revenue, reports.run_daily_new_customers, reports.run_user_revenue_all,
        reports.run_daily_summary, topic_reports.run_order_event_decode, topic_reports.run_windowed_order_counts,
        mart_jobs.run_mart_conform,
    ]
    for job in jobs:
        text = plan(job(spark, small_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text


def test_first_order_is_partially_aggregated(spark, small_dir):
    text = plan(reports.run_first_order_per_user(spark, small_dir))
    assert text.count("Aggregate") >= 2 and "Window" not in text


@pytest.mark.parametrize(
    "job",
    [topic_reports.run_order_event_decode, topic_reports.run_windowed_order_counts, topic_reports.run_daily_window_counts],
)
def test_payload_is_parsed_once(spark, small_dir, job):
    # One typed parse per payload; the text probe runs only for payloads the
    # typed parse flags. A second, narrower parse of every payload would show
    # up as a parse wrapped in knownnotnull.
    text = plan(job(spark, small_dir))
    assert "knownnotnull(from_json" not in text
    schemas = {s for s in text.split("from_json(")[1:] if "IntegerType" in s.split("(mode")[0]}
    assert len({s.split("(mode")[0] for s in schemas}) == 1


def test_csv_records_are_split_once(spark, small_dir):
    # The parse holds two splits (plain and quote-aware, one chosen per
    # record). A filter on the parsed values pushed below the parse would
    # copy them into the scan's filter as well.
    for df in (csv_reports.run_orders_csv_parse(spark, small_dir), csv_reports.run_products_csv_parse(spark, small_dir)):
        assert plan(df).count("split(") <= 2
    outcomes = loading.order_line_outcomes(read_csv_lines(spark, small_dir))
    # Two branches (lines and key counts), each splitting once.
    assert plan(outcomes).count("split(") <= 4
