"""Command line: run the daily audit, the all-days report or the feed ingest.

    spark-submit -m eolaudit daily  --root TABLES --day 2026-05-27 [--run-time 2026-05-27T15:35] --out DIR
    spark-submit -m eolaudit range  --root TABLES [--start D] [--end D] --out DIR
    spark-submit -m eolaudit ingest --root TABLES --out DIR

(or `python -m eolaudit ...` with pyspark on the path). The session comes
from the environment (spark-submit or defaults); results are written under
--out and a short summary is printed.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from eolaudit import catalog


def _date(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="eolaudit", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="cmd", required=True)
    d = sub.add_parser("daily", help="the daily audit of one report day")
    d.add_argument("--root", required=True)
    d.add_argument("--day", type=_date, required=True)
    d.add_argument("--run-time", type=dt.datetime.fromisoformat)
    d.add_argument("--out", required=True)
    d.add_argument("--folder", default=catalog.REPORT_FOLDER)
    d.add_argument("--details", default=catalog.DETAILS_PATH)
    r = sub.add_parser("range", help="the six matrices of every day of a range")
    r.add_argument("--root", required=True)
    r.add_argument("--start", type=_date)
    r.add_argument("--end", type=_date)
    r.add_argument("--out", required=True)
    i = sub.add_parser("ingest", help="load raw export lines into the typed feeds")
    i.add_argument("--root", required=True)
    i.add_argument("--out", required=True)
    a = p.parse_args(argv)

    spark = SparkSession.builder.appName(f"eolaudit-{a.cmd}").getOrCreate()
    if a.cmd == "daily":
        out = catalog.daily_unit_eol_report(spark, a.root, a.day, a.run_time, a.out, a.folder, a.details)
    elif a.cmd == "range":
        out = catalog.report_all_days(spark, a.root, a.start, a.end, out_dir=a.out)
        out = out.groupBy("report_date", "sheet").count()
    else:
        out = catalog.ingest_plant_feeds(spark, a.root, a.out)
    out.orderBy(*out.columns[:2]).show(200, truncate=False)


if __name__ == "__main__":
    main()
