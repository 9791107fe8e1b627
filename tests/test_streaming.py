"""Streaming audits on made-up rows arriving in shuffled files, with a stop and restart."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eolaudit import schemas
from eolaudit.plans.audit import DayAudit
from eolaudit.streaming.days import DailyRecompute
from eolaudit.streaming.jobs import RESULTS
from oracle import spark_rows
from test_golden import CHECKLIST, REQ_COMPS, UNIT_STATUS, us_row

# More made-up rows for a second day, and a late gate that arrives last and
# turns an earlier sign-off late.
EXTRA = [
    us_row("ZRF24011", 11, "2024-01-03", 52, "LOAD", "Ann", "2024-01-03 09:00:00"),
    us_row("ZRF24011", 11, "2024-01-03", 182, "BUILT", "Bob", "2024-01-03 10:00:00"),
    us_row("CAB24012", 12, "2024-01-03", 52, "LOAD", "Dee", "2024-01-03 12:00:00"),
]
LATE_GATE = [us_row("CAB24012", 12, "2024-01-03", 182, "BUILT", "Bob", "2024-01-03 11:00:00")]


@pytest.fixture
def feeds(spark):
    from eolaudit.sources.tables import Feeds

    return Feeds(
        unit_status=spark.createDataFrame(UNIT_STATUS + EXTRA + LATE_GATE, schemas.UNIT_STATUS),
        req_comps=spark.createDataFrame(REQ_COMPS, schemas.REQ_COMPS),
        checklist=spark.createDataFrame(CHECKLIST, schemas.CHECKLIST),
        email_addresses=spark.createDataFrame([], schemas.EMAIL_ADDRESSES),
        tracked_stations=spark.createDataFrame([(s,) for s in ("LOAD", "BUILT", "FINAL")], schemas.TRACKED_STATIONS),
        check_ranks=spark.createDataFrame([("OP 2", 1, True)], schemas.CHECK_RANKS),
        pinned_components=spark.createDataFrame([("GPS", 999)], schemas.PINNED_COMPONENTS),
    )


def arrivals(spark, folder, groups, schema):
    for i, rows in enumerate(groups):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part={i:03d}")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


@pytest.mark.parametrize("result", ["late_signoffs", "station_sheets", "tractor_pct", "family_counts"])
def test_stream_equals_batch(spark, feeds, out_dir, result):
    rows = UNIT_STATUS + EXTRA + LATE_GATE
    groups = [rows[1::3], rows[2::3], rows[0::3][:-1], rows[0::3][-1:]]
    stream = arrivals(spark, f"{out_dir}/in", groups, schemas.UNIT_STATUS)
    job = DailyRecompute(spark, feeds, f"{out_dir}/job", RESULTS[result])
    job.run(stream, f"{out_dir}/ckpt").awaitTermination()
    batch = RESULTS[result](DayAudit(feeds))
    assert spark_rows(job.current().select(*batch.columns)) == spark_rows(batch)


def test_late_gate_arriving_last_revises_output(spark, feeds, out_dir):
    stream = arrivals(spark, f"{out_dir}/in", [UNIT_STATUS + EXTRA, LATE_GATE], schemas.UNIT_STATUS)
    job = DailyRecompute(spark, feeds, f"{out_dir}/job", RESULTS["late_signoffs"])
    job.run(stream, f"{out_dir}/ckpt").awaitTermination()
    late = {r["unit_serial_number"] for r in job.current().filter(F.col("report_date") == dt.date(2024, 1, 3)).collect()}
    assert late == {"CAB24012"}
