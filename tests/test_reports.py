"""The daily job's writes, restarts, the daily cell store and the laws between forms."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import scale_dir
from eolaudit import catalog
from eolaudit.plans import reports as R
from eolaudit.plans.audit import DayAudit
from eolaudit.sources.tables import Feeds, read_table
from oracle import spark_rows

DAY = catalog.REPORT_DAY


@pytest.fixture(scope="module")
def root():
    return scale_dir("sf0.01")


def run_job(spark, root, run, after_write=None):
    feeds = Feeds.load(spark, root)
    return R.daily_unit_eol_report(spark, feeds, read_table(spark, root, "report_files"),
                                   read_table(spark, root, "message_templates"), run, catalog.DETAILS_PATH,
                                   catalog.REPORT_FOLDER, after_write=after_write)


def test_empty_day_writes_only_contacts(spark, root, out_dir):
    run = R.DailyRun(out_dir, dt.date(2031, 1, 1), dt.datetime(2031, 1, 1, 15, 35))
    assert run_job(spark, root, run).count() == 0
    assert spark.read.text(run.contacts_path).count() > 0
    with pytest.raises(Exception):
        spark.read.parquet(run.manifest_path).count()


class Stop(Exception):
    pass


def test_a_rerun_without_data_leaves_no_message(spark, root, out_dir):
    run = R.DailyRun(out_dir, DAY, dt.datetime.combine(DAY, dt.time(15, 35)))
    feeds = Feeds.load(spark, root)
    others = [read_table(spark, root, t) for t in ("report_files", "message_templates")]
    for status, some in ((feeds.unit_status, True), (feeds.unit_status.filter("false"), False)):
        R.daily_unit_eol_report(spark, feeds.replace(unit_status=status), *others, run, catalog.DETAILS_PATH, catalog.REPORT_FOLDER)
        assert (spark.read.parquet(run.outbox_path).count() > 0) == some
        assert (spark.read.parquet(run.manifest_path).count() > 0) == some


def test_restart_leaves_one_run(spark, root, out_dir):
    once = R.DailyRun(f"{out_dir}/once", DAY, dt.datetime(2026, 5, 27, 15, 35))
    expected = spark_rows(run_job(spark, root, once))
    again = R.DailyRun(f"{out_dir}/again", DAY, dt.datetime(2026, 5, 27, 15, 35))
    for k in (2, 5):
        seen = []

        def hook(path, seen=seen, k=k):
            seen.append(path)
            if len(seen) == k:
                raise Stop(path)

        with pytest.raises(Stop):
            run_job(spark, root, again, hook)
    assert spark_rows(run_job(spark, root, again)) == expected
    for sheet in R.C.REPORT_SHEETS:
        try:
            a = spark.read.parquet(once.sheet_path(sheet))
        except Exception:
            continue
        assert spark_rows(spark.read.parquet(again.sheet_path(sheet))) == spark_rows(a)
    assert spark.read.parquet(again.outbox_path).count() == spark.read.parquet(once.outbox_path).count()


def test_all_days_equal_single_days(spark, root):
    feeds = Feeds.load(spark, root)
    all_days = R.report_all_days(feeds)
    for day in (DAY, dt.date(2026, 2, 16), dt.date(2026, 6, 12)):
        single = DayAudit.for_day(feeds, day).matrix_cells()
        assert spark_rows(all_days.filter(F.col("report_date") == day)) == spark_rows(single)


def test_store_merge_laws(spark, root, out_dir):
    feeds = Feeds.load(spark, root)
    full = spark_rows(R.report_all_days(feeds))
    store = R.DailyCellStore(spark, out_dir)
    early = feeds.replace(unit_status=feeds.unit_status.filter(F.col("unit_serial_number") < "ZT5"))
    store.merge(R.report_all_days(early), None, None)
    span = (dt.date(2025, 12, 1), dt.date(2026, 8, 31))
    assert spark_rows(R.upsert_report_days(store, feeds, *span)) == full
    assert spark_rows(R.upsert_report_days(store, feeds, *span)) == full


def test_wide_equals_long(spark, root):
    wide = catalog.station_matrix_wide(spark, root)
    long = catalog.tractor_station_matrix(spark, root)
    exploded = wide.select("report_date", "work_station_order", "work_station_description",
                           F.explode("cells").alias("unit", "n"), "pct")
    assert spark_rows(exploded.select(*long.columns)) == spark_rows(long)
    keys = wide.select(F.array_sort(F.map_keys("cells")).alias("k")).distinct().count()
    assert keys == 1


def test_plans_have_no_python_nodes(spark, root):
    for q in (catalog.report_all_days, catalog.tractor_station_matrix, catalog.late_signoffs,
              catalog.unit_completion_summary, catalog.scan_delimited_unit_status):
        plan = q(spark, root)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scans_read_only_needed_columns(spark, root):
    plan = catalog.in_scope_units(spark, root)._jdf.queryExecution().executedPlan().toString()
    plan += catalog.crosstab_count(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "zone_description" not in plan and "assembly_line_description" not in plan


def test_all_days_plan_has_no_window(spark, root):
    plan = catalog.report_all_days(spark, root, write=False)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


def test_outbox_messages(spark, root, out_dir):
    box = catalog.notification_outbox(spark, root, out_dir=out_dir)
    latest = catalog.latest_report(spark, root).filter(F.col("folder") == catalog.REPORT_FOLDER).first()["path"]
    rows = box.collect()
    assert rows
    for r in rows:
        assert r["attachments"] == [latest, catalog.DETAILS_PATH]
        assert r["subject"] == "Unit End Of Line Report"
        assert r["greeting"][:1].isupper() or not r["greeting"][:1].isalpha()
        assert r["greeting"] in r["body"] and "${PERSON_NAME}" not in r["body"]


def test_outbox_fails_without_a_report_file(spark, root, out_dir):
    with pytest.raises(FileNotFoundError):
        catalog.notification_outbox(spark, root, folder="/no/such/folder/", out_dir=out_dir)


def test_retries_stop_after_success():
    calls = []

    def job():
        calls.append(1)
        if len(calls) < 3:
            raise RuntimeError("made-up failure for the test")
        return "done"

    assert R.run_with_retries(job, 3, wait_s=lambda i: 0) == "done" and len(calls) == 3
    attempts = []

    def always_fails():
        attempts.append(1)
        raise RuntimeError("made-up failure for the test")

    with pytest.raises(RuntimeError):
        R.run_with_retries(always_fails, 3, wait_s=lambda i: 0)
    assert len(attempts) == 3
