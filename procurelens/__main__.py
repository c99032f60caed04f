"""Command line: run one query or rebuild the curated tables.

    python -m procurelens list
    python -m procurelens run QUERY --tables DIR [--out PATH] [--show N] [--sort COLUMN [--desc]]
    python -m procurelens refresh --tables DIR --out DIR
"""

from __future__ import annotations

import argparse
import inspect

from procurelens import queries
from procurelens.operators.rows import sort_rows
from procurelens.plans.refresh import refresh_tables, rows_written
from procurelens.session import build_session
from procurelens.sources.tables import INPUT_SCHEMAS, read_table, table_exists


def _query_names() -> list[str]:
    return sorted(name for name, fn in vars(queries).items()
                  if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == queries.__name__
                  and list(inspect.signature(fn).parameters) == ["spark", "root"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="procurelens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query", choices=_query_names())
    run.add_argument("--tables", required=True, help="folder with one <table>.parquet per input")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--sort", help="order the result by this column, NULLs last")
    run.add_argument("--desc", action="store_true", help="sort descending")
    refresh = sub.add_parser("refresh", help="rebuild the curated tables and the scorecard")
    refresh.add_argument("--tables", required=True)
    refresh.add_argument("--out", required=True, help="new folder for the five tables")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in _query_names():
            doc = (getattr(queries, name).__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return
    spark = build_session(master=args.master)
    if args.command == "refresh":
        inputs = {name: read_table(spark, args.tables, name) for name in INPUT_SCHEMAS
                  if name != "supplier_lists" or table_exists(spark, args.tables, name)}
        rows_written(refresh_tables(inputs, args.out)).show()
    else:
        result = getattr(queries, args.query)(spark, args.tables)
        if args.sort:
            result = sort_rows(result, args.sort, args.desc)
        if args.out:
            result.write.parquet(args.out)
        else:
            result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
