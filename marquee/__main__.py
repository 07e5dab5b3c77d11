"""Command line: publish the report for a run date, or copy a table into its lake.

    python -m marquee report --tables DIR --execution-date 2023-06-14 [--database reports --table movies]
    python -m marquee ingest --tables DIR --table movie_revenue --lake PATH [--format csv]
    python -m marquee ingest --jdbc-url URL --table movie_revenue --lake PATH --tasks 32 \\
        --jdbc-option user=reader --jdbc-option driver=org.postgresql.Driver

``--tables`` is the folder holding ``<name>.parquet`` tables (for the report:
``revenue_lake`` and ``movies_lake``).  The session comes from the usual Spark
configuration (``spark-submit`` options or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse

from marquee.plans import ingest, report
from marquee.session import build_session
from marquee.sources import jdbc
from marquee.sources.tables import DIMENSION_LAKE_SCHEMA, FACT_LAKE_SCHEMA, Tables

LAKE_SCHEMAS = {"movie_revenue": FACT_LAKE_SCHEMA, "movies": DIMENSION_LAKE_SCHEMA}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m marquee")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="write the report partition of one run date")
    rep.add_argument("--tables", required=True)
    rep.add_argument("--execution-date", required=True)
    rep.add_argument("--database", default="reports")
    rep.add_argument("--table", default="movies")
    rep.add_argument("--lookback-days", type=int, default=7)
    ing = sub.add_parser("ingest", help="copy a table's rows past the lake's mark into the lake")
    where = ing.add_mutually_exclusive_group(required=True)
    where.add_argument("--tables")
    where.add_argument("--jdbc-url", help="read the table from this database instead")
    ing.add_argument("--jdbc-option", action="append", default=[], metavar="NAME=VALUE",
                     help="an option of Spark's database reader, such as user, password or driver; may be repeated")
    ing.add_argument("--tasks", type=int, default=1, help="date ranges of the database table to read at once")
    ing.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="file format of the lake")
    ing.add_argument("--table", required=True, choices=sorted(LAKE_SCHEMAS))
    ing.add_argument("--lake", required=True)
    args = parser.parse_args(argv)

    spark = build_session("marquee-" + args.command)
    if args.command == "report":
        tables = Tables(spark, args.tables)
        rows = report.build_report(tables.revenue_lake, tables.movies_lake, args.execution_date, args.lookback_days)
        name = report.write_report(spark, rows, args.execution_date, database=args.database, table=args.table)
        print(f"wrote {report.read_report_partition(spark, name, args.execution_date).count()} rows to {name}")
    else:
        if args.jdbc_url:
            mark = ingest.next_mark(spark, args.lake, LAKE_SCHEMAS[args.table], file_format=args.format)
            source = jdbc.read_after(spark, args.jdbc_url, args.table, "crawled_date", mark,
                                     dict(option.split("=", 1) for option in args.jdbc_option), num_partitions=args.tasks)
        else:
            source = getattr(Tables(spark, args.tables), args.table)
        copied = ingest.ingest_to_lake(spark, source, args.lake, LAKE_SCHEMAS[args.table], file_format=args.format)
        print(f"copied {copied.count()} rows into {args.lake}")


if __name__ == "__main__":
    main()
