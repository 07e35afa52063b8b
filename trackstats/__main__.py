"""Command line: run a job or a named query as a Spark application.

    spark-submit -m trackstats refresh --lines PATH --store PATH
    python -m trackstats refresh --csv PATH [PATH ...] --store jdbc:postgresql://host/db --store-option user=NAME
    python -m trackstats etl --lines PATH --store PATH
    python -m trackstats publish --store PATH
    python -m trackstats load --lines PATH --root PATH [--upto 2023-06-30T00:00:00]
    python -m trackstats query NAME --tables DIR --out PATH

``--store`` is a folder of Parquet tables or the JDBC URL of a database. ``query`` runs any function of
``trackstats.queries`` over a folder of tables and writes its result as Parquet.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from trackstats import queries
from trackstats.plans import jobs
from trackstats.sources.exports import read_export_lines
from trackstats.sources.store import open_store


def query_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(queries, inspect.isfunction)
        if f.__module__ == queries.__name__ and not n.startswith("_") and n != "table"
    )


def _add_store(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--store", required=True, help="folder of Parquet tables, or the JDBC URL of a database")
    parser.add_argument("--store-option", action="append", default=[], metavar="NAME=VALUE", help="connection property of the database")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trackstats", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh", "etl"):
        p = sub.add_parser(name)
        source = p.add_mutually_exclusive_group(required=True)
        source.add_argument("--lines", help="landing export lines (Parquet)")
        source.add_argument("--csv", nargs="+", help="CSV export files or folders, each file with a header line")
        _add_store(p)
    _add_store(sub.add_parser("publish"))
    p = sub.add_parser("load")
    p.add_argument("--lines", required=True)
    p.add_argument("--root", required=True, help="folder of loaded records and their ledger")
    p.add_argument("--upto", help="load deliveries received up to this time (ISO format)")
    p.add_argument("--since", help="consider only deliveries received after this time (ISO format)")
    p = sub.add_parser("query")
    p.add_argument("name", choices=query_names())
    p.add_argument("--tables", required=True, help="folder with one Parquet table per name")
    p.add_argument("--out", required=True, help="where to write the result as Parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"trackstats-{args.command}").getOrCreate()
    store = open_store(args.store, dict(o.split("=", 1) for o in args.store_option)) if "store" in args else None
    if args.command == "refresh" and args.csv:
        jobs.refresh_from_csv(spark, args.csv, store)
    elif args.command == "refresh":
        jobs.full_refresh(spark, read_export_lines(spark, args.lines), store)
    elif args.command == "etl" and args.csv:
        jobs.run_etl_csv(spark, args.csv, store)
    elif args.command == "etl":
        jobs.run_etl(spark, read_export_lines(spark, args.lines), store)
    elif args.command == "publish":
        jobs.publish_reports(spark, store)
    elif args.command == "load":
        upto = dt.datetime.fromisoformat(args.upto) if args.upto else None
        since = dt.datetime.fromisoformat(args.since) if args.since else None
        run = jobs.load_new_export_files(spark, read_export_lines(spark, args.lines), args.root, upto=upto, since=since)
        print("nothing new" if run is None else f"loaded run {run}")
    else:
        getattr(queries, args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
