"""Command line for the warehouse jobs, as a scheduler would run them.

    python -m retail_marts build    --stage DIR --root DIR [--prefix P] [--buckets N]
    python -m retail_marts refresh  --root DIR [--prefix P]
    python -m retail_marts load-new --stage DIR --target DIR
    python -m retail_marts report   NAME --raw DIR --out DIR

``build`` runs the full build and prints its counts; ``refresh`` reruns the
daily refresh over the raw tables already registered in the catalog (so it
needs a catalog that outlives the session, such as a Hive metastore) and exits
non-zero when a gate fails; ``load-new`` loads stage files not loaded before;
``report`` writes one report over a folder of raw tables as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from retail_marts.operators.quality import QualityGateError
from retail_marts.plans import analytics, build, incremental, warehouse_jobs
from retail_marts.sources.warehouse import Warehouse

REPORTS = (
    "customer_spend",
    "customer_spend_by_person",
    "monthly_revenue",
    "revenue_by_state",
    "kpis",
    "top_categories",
    "monthly_kpis",
    "revenue_by_state_month",
    "delivery_days_by_state",
    "top_categories_by_month",
    "quarterly_revenue",
    "revenue_by_weekday",
    "seller_revenue",
    "payment_totals_by_type",
    "payment_reconciliation",
    "late_delivery_rate_by_state",
    "repeat_customer_share",
    "seller_state_revenue",
    "freight_share_by_category",
    "payment_type_by_state",
    "seller_handover",
    "customer_rfm",
    "products_bought_together",
    "order_stage_durations",
    "raw_reference_audit",
)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="retail_marts")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="full build from a CSV stage")
    b.add_argument("--stage", required=True)
    b.add_argument("--root", required=True)
    b.add_argument("--prefix", default="retail")
    b.add_argument("--buckets", type=int, default=None)
    r = sub.add_parser("refresh", help="daily refresh of staging views and marts")
    r.add_argument("--root", required=True)
    r.add_argument("--prefix", default="retail")
    n = sub.add_parser("load-new", help="load stage files not loaded before")
    n.add_argument("--stage", required=True)
    n.add_argument("--target", required=True)
    p = sub.add_parser("report", help="write one report over raw tables")
    p.add_argument("name", choices=REPORTS)
    p.add_argument("--raw", required=True)
    p.add_argument("--out", required=True)
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"retail_marts-{args.command}").getOrCreate()
    if args.command == "build":
        wh = Warehouse(spark, args.root, args.prefix, raw_buckets=args.buckets)
        for row in build.full_build(wh, args.stage).collect():
            print(f"{row.check_name}\t{row.value}")
        return 0
    if args.command == "refresh":
        try:
            results = warehouse_jobs.refresh(Warehouse(spark, args.root, args.prefix))
        except QualityGateError as failure:
            print(failure, file=sys.stderr)
            return 1
        for gate in results:
            print(f"{gate.check_name}\t{gate.observed}\t{'passed' if gate.passed else 'failed'}")
        return 0
    if args.command == "load-new":
        incremental.load_new_files(spark, args.stage, args.target)
        for row in incremental.load_totals(spark, args.target).collect():
            print(f"{row.dataset}\t{row.files_loaded}\t{row.loaded_rows}\t{row.rejected_rows}")
        return 0
    getattr(analytics, args.name)(spark, args.raw).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
