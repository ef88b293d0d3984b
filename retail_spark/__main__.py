"""Command line for the scheduled jobs: ``python -m retail_spark <command> ...``, or this file given to spark-submit.

Commands:
  build      checked rebuild of histories, dimensions, fact and marts into a warehouse folder
  load       checked load of the five raw extracts into a warehouse folder (``--csv`` for headed CSV files)
  publish    write every model and publish it under its layer's name
  refresh    one run of the incremental sales fact (``--full`` rebuilds it)
  snapshot   apply the customer and product extracts to the stored histories
  compact    fold the histories' closed versions into one base folder each
  freshness  freshness of the raw sources at a run time
  checks     the declared data checks on the raw extracts
  finance    write the daily extract for the finance system into a new folder
"""

from __future__ import annotations

import argparse
import datetime as dt

from retail_spark.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="retail_spark")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("build", "load", "refresh", "snapshot", "compact", "freshness", "checks", "publish", "finance"):
        p = sub.add_parser(name)
        if name != "compact":
            p.add_argument("--data", required=True, help="folder of the raw extracts (<table>.parquet)")
        if name in ("build", "load", "refresh", "snapshot", "compact"):
            p.add_argument("--out", required=True, help="warehouse folder")
        if name == "finance":
            p.add_argument("--out", required=True, help="new folder for the extract")
        if name == "load":
            p.add_argument("--csv", action="store_true", help="the extracts are headed CSV files or folders")
        if name == "refresh":
            p.add_argument("--full", action="store_true", help="rebuild the fact instead of adding newer orders")
        if name == "freshness":
            p.add_argument("--run-ts", default=None, help="run time, ISO format (default: now)")
    args = parser.parse_args(argv)
    spark = build_session()

    if args.command == "build":
        from retail_spark.plans.pipeline import build
        report = build(spark, args.data, args.out)
    elif args.command == "load":
        from retail_spark.sources.load import load_csv_folder, load_tables
        report = (load_csv_folder if args.csv else load_tables)(spark, args.data, args.out)
    elif args.command == "publish":
        from retail_spark.plans.pipeline import publish_models
        report = publish_models(spark, args.data)
    elif args.command == "finance":
        from retail_spark.plans.finance import finance_revenue_extract
        report = finance_revenue_extract(spark, args.data, args.out)
    elif args.command == "refresh":
        from retail_spark.plans.incremental import refresh_fact
        from retail_spark.sources.raw import Raw
        raw = Raw(spark, args.data)
        action = refresh_fact(spark, raw.order_items, raw.order_headers, raw.products, args.out, args.full)
        report = spark.createDataFrame([("fact_sales", action)], "table_name string, action string")
    elif args.command == "snapshot":
        from retail_spark.plans.history import customer_history, product_history, refresh_history
        from retail_spark.sources.raw import Raw
        raw = Raw(spark, args.data)
        c = refresh_history(spark, raw.customer_feed, args.out, "snap_customers", customer_history)
        p = refresh_history(spark, raw.product_feed, args.out, "snap_products", product_history)
        report = spark.createDataFrame([("snap_customers", c.count()), ("snap_products", p.count())],
                                       "table_name string, versions long")
    elif args.command == "compact":
        from retail_spark.sources.history_store import compact
        counts = []
        for table in ("snap_customers", "snap_products"):
            history = compact(spark, args.out, table)
            counts.append((table, history.count() if history is not None else 0))
        report = spark.createDataFrame(counts, "table_name string, versions long")
    elif args.command == "freshness":
        from retail_spark.plans.quality import freshness
        from retail_spark.sources.raw import Raw
        run_ts = dt.datetime.fromisoformat(args.run_ts) if args.run_ts else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        report = freshness(Raw(spark, args.data), run_ts)
    else:
        from retail_spark.plans.quality import RAW_CHECKS, check_results
        from retail_spark.sources.raw import Raw
        report = check_results(Raw(spark, args.data).table, RAW_CHECKS)
    report.show(200, truncate=False)


if __name__ == "__main__":
    main()
