"""Empty inputs, repeated runs and odd export lines, with expected rows written by hand."""

import datetime as dt

from eolaudit import catalog
from eolaudit.functions.time import format_run_stamp
from eolaudit.plans.reports import DailyCellStore

from conftest import scale_dir

CELLS = "report_date date, sheet string, n int"


def _lines(spark, *texts):
    return spark.createDataFrame([("NB1/unit_status.txt", i, t.encode("latin-1")) for i, t in enumerate(texts)],
                                 "file_name string, line_no long, raw binary")


def test_range_without_days_is_typed_and_empty(spark, out_dir):
    day = dt.date(1999, 1, 1)
    got = catalog.report_all_days(spark, scale_dir("sf0.001"), day, day, f"{out_dir}/range")
    assert got.count() == 0 and "report_date" in got.columns


def test_run_stamp_ignores_the_session_time_zone(spark):
    df = spark.sql("SELECT timestamp_ntz'2026-03-08 02:30:59' AS t")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.select(format_run_stamp("t", "r_")).head()[0] == "r_2026-03-08_02_30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_store_replaces_days_and_reruns_once(spark, out_dir):
    store = DailyCellStore(spark, f"{out_dir}/store")
    first = spark.createDataFrame([(dt.date(2026, 1, 5), "s", 1), (dt.date(2026, 1, 6), "s", 2)], CELLS)
    assert store.read(first.schema).count() == 0
    store.merge(first, None, None)
    # A merge that stopped after its cells were written leaves this folder behind.
    again = first.filter("n = 2")
    again.drop("report_date").write.parquet(f"{store.cells_path}/batch=2/report_date=2026-01-06")
    store.merge(again, None, None)
    assert [tuple(r) for r in store.read(first.schema).collect()] == [(dt.date(2026, 1, 6), "s", 2)]
