"""Command-line full run.

    python -m subscriber_analytics --exports <folder> --output <folder> [--mode as_run]

Cluster settings (master, spark.checkpoint.dir, ...) come from
``spark-defaults.conf`` or ``PYSPARK_SUBMIT_ARGS`` as for any PySpark program.

The export folder holds the three exports as Parquet or CSV
(``src_customers``, ``src_billing_transactions``, ``src_network_sessions``). In
its place ``--customers``, ``--billing`` and ``--sessions`` give a path for each.
With ``--database`` the tables can be read by name afterwards.
"""

from __future__ import annotations

import argparse

from . import schemas
from .config import build_session
from .plans import pipeline

EXPORTS = {"customers": schemas.CUSTOMERS, "billing": schemas.BILLING, "sessions": schemas.SESSIONS}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Load the subscriber exports and build the marts.")
    parser.add_argument("--exports", help="folder with the three exports")
    for option, table in EXPORTS.items():
        parser.add_argument(f"--{option}", help=f"path of {table}, in place of --exports")
    parser.add_argument("--output", required=True, help="run folder for landing, staging and marts")
    parser.add_argument("--mode", choices=pipeline.MODES, default="cleaned")
    parser.add_argument("--on-conflict", choices=("error", "skip"), default="error")
    parser.add_argument("--database", help="catalog database in which the tables get their names")
    args = parser.parse_args(argv)
    exports = args.exports or {table: getattr(args, option) for option, table in EXPORTS.items()}
    if not args.exports and None in exports.values():
        parser.error("give --exports, or all of " + ", ".join(f"--{option}" for option in EXPORTS))
    spark = build_session()
    layout = pipeline.RunLayout(args.output.rstrip("/"))
    wide = pipeline.full_run(spark, exports, layout, mode=args.mode, on_conflict=args.on_conflict)
    if args.database:
        pipeline.name_tables(spark, layout, args.database)
    print(f"dw_user_analytics: {wide.count()} customers written to {layout.mart('dw_user_analytics')}")


if __name__ == "__main__":
    main()
