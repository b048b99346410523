"""Command line: ``python -m ordermill <command> ...`` (or through ``spark-submit``).

Commands:

* ``daily-run --data DIR --warehouse PATH --date YYYY-MM-DD``: rebuild one
  date in the three marts, gate on the revenue mart, print the summary.
* ``backfill --data DIR --warehouse PATH [--start D] [--end D]``: recompute
  the marts for a date range (default: every order date).
* ``questions --data DIR [--user U] [--date D] [--category C]``: print the
  four business questions.
* ``stream --bootstrap-servers HOSTS --checkpoint PATH [--topic orders]
  [--starting-offsets latest] [--mode complete] [--sink console]``: run the
  windowed order-count stream from Kafka until stopped.
"""

from __future__ import annotations

import argparse

from ordermill.plans import daily, reports
from ordermill.plans.csv_folder import FILES, file_messages, load_folder
from ordermill.plans.warehouse import Warehouse
from ordermill.session import build_session
from ordermill.sources.tables import read_orders, read_products
from ordermill.sources.topics import kafka_stream, publish_to_kafka
from ordermill.streaming.counts import start_counts, windowed_count_stream


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ordermill")
    sub = p.add_subparsers(dest="command", required=True)
    run = sub.add_parser("daily-run")
    run.add_argument("--data", required=True)
    run.add_argument("--warehouse", required=True)
    run.add_argument("--date", required=True)
    fill = sub.add_parser("backfill")
    fill.add_argument("--data", required=True)
    fill.add_argument("--warehouse", required=True)
    fill.add_argument("--start")
    fill.add_argument("--end")
    q = sub.add_parser("questions")
    q.add_argument("--data", required=True)
    q.add_argument("--user", default=reports.DEFAULT_USER)
    q.add_argument("--date", default=reports.DEFAULT_DAY)
    q.add_argument("--category", default=reports.DEFAULT_CATEGORY)
    load = sub.add_parser("load")
    load.add_argument("--folder", required=True)
    load.add_argument("--warehouse", required=True)
    out = sub.add_parser("publish")
    out.add_argument("--folder", required=True)
    out.add_argument("--bootstrap-servers", required=True)
    s = sub.add_parser("stream")
    s.add_argument("--bootstrap-servers", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--topic", default="orders")
    s.add_argument("--starting-offsets", default="latest")
    s.add_argument("--mode", default="complete", choices=["complete", "update", "append"])
    s.add_argument("--sink", default="console")
    s.add_argument("--window", default="1 minute")
    s.add_argument("--watermark", default="2 minutes")
    return p


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session("ordermill-" + args.command)
    if args.command in ("daily-run", "backfill"):
        wh = Warehouse(spark, args.warehouse)
        orders, products = read_orders(spark, args.data), read_products(spark, args.data)
        if args.command == "daily-run":
            result = daily.daily_run(wh, orders, products, args.date)
        else:
            result = daily.backfill(wh, orders, products, args.start, args.end)
        result.summary.orderBy("date").show(truncate=False)
    elif args.command == "questions":
        reports.run_question_report(spark, args.data, user_id=args.user, day=args.date, category=args.category)
    elif args.command == "load":
        load_folder(Warehouse(spark, args.warehouse), args.folder).show()
    elif args.command == "publish":
        for table in FILES:
            publish_to_kafka(file_messages(spark, args.folder, table), args.bootstrap_servers, table)
    else:
        records = kafka_stream(spark, args.bootstrap_servers, args.topic, args.starting_offsets)
        counts = windowed_count_stream(records, args.window, args.watermark)
        start_counts(counts, args.checkpoint, args.sink, args.mode).awaitTermination()


if __name__ == "__main__":
    main()
