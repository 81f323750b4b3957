"""Run a named query over a folder of raw exports.

    python -m martstar QUERY SOURCE_DIR [--show N] [--output PATH]

Without ``--output`` the first rows are printed; with it the result is written
as Parquet to PATH (replacing what is there).
"""

from __future__ import annotations

import argparse

from martstar import queries
from martstar.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m martstar", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="query name, e.g. sales_kpis or warehouse_load")
    parser.add_argument("source_dir", help="folder holding raw_orders.parquet, raw_order_items.parquet, ... or the same as .csv")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing it")
    args = parser.parse_args(argv)
    fn = getattr(queries, args.query, None)
    if args.query.startswith("_") or getattr(fn, "__module__", None) != queries.__name__:
        parser.error(f"unknown query: {args.query}")
    spark = build_session(f"martstar-{args.query}")
    df = fn(spark, args.source_dir)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
