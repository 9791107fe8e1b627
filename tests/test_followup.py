"""Follow-up checks on hand-written rows. All of them are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eolaudit import catalog, schemas
from eolaudit.config import AuditConfig
from eolaudit.operators import scope
from eolaudit.operators.traceability import recall_groups, serial_duplicates
from eolaudit.plans import followup
from eolaudit.plans.audit import DayAudit
from eolaudit.sources.tables import Feeds
from test_golden import us_row


def day(k, h=None, m=0, s=0):
    return f"2024-01-{k:02d}" + ("" if h is None else f" {h:02d}:{m:02d}:{s:02d}")


def audit(spark, rows, **given):
    feeds = {t: spark.createDataFrame(given.get(t, []), schemas.TABLES[t]) for t in Feeds.__dataclass_fields__}
    feeds["unit_status"] = spark.createDataFrame(rows, schemas.UNIT_STATUS)
    feeds["tracked_stations"] = spark.createDataFrame([("LOAD",), ("BUILT",), ("FINAL",)], schemas.TRACKED_STATIONS)
    return DayAudit(Feeds(**feeds))


def test_previous_signoffs_have_ties_repeats_and_first_ones(spark):
    rows = [us_row("ZRF24001", 1, day(2), order, "LOAD", "Ann", time) for order, time in [
        (208, day(2, 8)), (52, day(2, 8)),              # first times have no previous one, and a tie no order
        (52, day(2, 8, 30)), (52, day(2, 8, 30)),       # a repeated row counts twice
        (60, day(2, 14)),                               # hours later, after 52
        (50, day(3, 7, 0, 1)),                          # a day later, after 60
        (50, day(3, 8)), (1, "TBD")]]  # the same station again; unusable rows
    no_order = us_row("ZRF24001", 1, day(2), 1, "LOAD", "Ann", day(3, 9))
    rows.append((*no_order[:10], None, *no_order[11:]))
    rows += [us_row(None, 1, day(2), 1, "LOAD", "Ann", day(2, 9)), us_row("ZRF24002", 1, day(2), 1, "LOAD", "Ann", day(2, 9))]
    got = [(r["work_station_order"], r["prev_order"], r["prev_time"]) for r in followup.order_violations(audit(spark, rows)).collect()]
    assert sorted(got) == [(50, 60, dt.datetime(2024, 1, 2, 14)), *[(52, 208, dt.datetime(2024, 1, 2, 8))] * 2]


def test_changes_equal_two_separate_runs(spark):
    rows = [
        us_row("ZRF24001", 1, day(2), 52, "LOAD", "Ann", day(2, 15, 35)),        # seen at the minute itself
        us_row("ZRF24001", 1, day(2), 182, "BUILT", "Bob", day(2, 15, 36)),      # signed after the run
        us_row("ZRF24002", 2, day(2), 182, "BUILT", "Bob", day(2, 10)),
        us_row("ZRF24002", 2, day(2), 52, "LOAD", "Ann", day(2, 12)),            # late only for the run
        us_row("ZRF24002", 2, day(2), 182, "BUILT", "Cy", day(2, 16)),
        us_row("CAB24003", 3, day(2), 208, "FINAL", "Dee", day(3, 7)),
        us_row("CAB24003", 3, day(2), 52, "LOAD", "Dee", "junk"),
        us_row("CAB24003", 3, day(3), 52, "LOAD", "Dee", day(3, 7)),
    ]
    seen = [r if r[-1] == "junk" or r[-1] <= f"{r[4]} 15:35:00" else (*r[:-3], None, None, None) for r in rows]
    columns = ("report_date", "sheet", "item_order", "item", "unit")
    cells = [{tuple(r[c] for c in columns): r["n"] for r in audit(spark, x).matrix_cells().collect()} for x in (seen, rows)]
    assert cells[0].keys() == cells[1].keys()
    want = {(*k, n, cells[1][k]) for k, n in cells[0].items() if n != cells[1][k]}
    got = {tuple(r) for r in followup.changed_after_run(audit(spark, rows)).collect()}
    assert got == want and len(want) == 4 and all(n_run < n_closed for *_, n_run, n_closed in got)


def test_streaks_follow_the_stations_own_days(spark):
    def row(k, station, name, serial="ZRF24001"):
        return us_row(serial, 1, day(k), {"LOAD": 52, "FINAL": 208}[station], station, name, name and day(k, 8))

    rows = [row(5, "LOAD", None), row(5, "LOAD", None, "ZRF24002"), row(8, "LOAD", None), row(9, "LOAD", "Ann"),
            row(10, "LOAD", None),                            # a weekend between, a good day, a single day
            row(5, "FINAL", None), row(10, "FINAL", None),    # not on the sheets of the days between
            row(12, "FINAL", "Ann")]
    got = {(r["work_station_description"], r["first_day"].day, r["last_day"].day, r["days"], r["zero_cells"])
           for r in followup.station_zero_streaks(audit(spark, rows)).collect()}
    assert got == {("LOAD", 5, 8, 2, 3), ("LOAD", 10, 10, 1, 1), ("FINAL", 5, 10, 2, 2)}


COMPONENT = "unit_serial_number string, component_serial_number string"


def test_a_placeholder_serial_on_most_units(spark):
    rows = [(f"U{i}", " TBD\t") for i in range(300)] + [("U1", "TBD"), ("U1", "a"), ("U2", "A"), ("U2", "A "), (None, "a"), ("U3", " "), ("U4", None)]
    got = {tuple(r) for r in serial_duplicates(spark.createDataFrame(rows, COMPONENT)).collect()}
    assert got == {("TBD", f"U{i}", 1 + (i == 1), 300) for i in range(300)}


def test_the_rows_of_a_placeholder_serial_are_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.files.maxPartitionBytes": "20k", "spark.sql.files.openCostInBytes": "1k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = spark.range(400_000).select(F.concat(F.lit("U"), "id").alias("unit_serial_number"), F.when(F.col("id") % 5 > 0, "TBD").otherwise(
            F.concat(F.lit("s"), (F.col("id") / 10).cast("int"))).alias("component_serial_number"))
        found = serial_duplicates(rows)
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_recall_groups_follow_chains_and_placeholders(spark):
    chain = [(f"U{k:03d}", f"s{j}") for k in range(40) for j in (k, k + 1)]            # s1 links U000 and U001, and so on
    placeholder = [(f"V{k:03d}", "TBD") for k in range(500)] * 2
    alone = [("W1", "x"), ("W1", "x"), ("W2", " "), ("W3", None), (None, "s1"), ("W4", "y")]
    rows = spark.createDataFrame(chain + placeholder + alone, "unit_serial_number string, component_serial_number string")
    got = sorted(map(tuple, recall_groups(rows).collect()))
    assert got == [(f"U{k:03d}", "U000", 40, 39) for k in range(40)] + [(f"V{k:03d}", "V000", 500, 1) for k in range(500)]
    assert recall_groups(rows.filter("false")).count() == 0


def test_rework_settles_findings(spark):
    rows = [us_row(s, 1, day(2), 52, "LOAD", "Ann", day(2, 8)) for s in ("ZRF24001", "ZRF24002")]
    missing = [("P1", s, 1, 1, "C1", "Engine", 10, " ") for s in ("ZRF24001", "ZRF24002")]
    rework = spark.createDataFrame([("P1", "ZRF24001", 1, 1, "C1", "Engine", 10, "E1"), ("P1", "ZRF24002", 1, 1, "C1", "Engine", 11, "E2")], schemas.REQ_COMPS)
    a = audit(spark, rows, req_comps=missing)
    got = {(r["unit"], r["n_after"], r["is_open"]) for r in followup.open_component_findings(a, rework).collect()}
    assert got == {("001", 1, False), ("002", 0, True)}
    assert followup.open_component_findings(a, rework.filter("false")).filter("NOT is_open").count() == 0


def test_days_without_serials_are_counted(spark):
    rows = [us_row(None, 1, day(2), 52, "LOAD", "Ann", day(2, 8)), us_row("ZRF24001", 1, day(3), 52, "LOAD", "Ann", day(3, 8))]
    got = sorted(tuple(r) for r in scope.family_counts(audit(spark, rows).scoped).collect())
    assert got == [(dt.date(2024, 1, 2), 0, 0, 0, 0), (dt.date(2024, 1, 3), 1, 0, 1, 0)]


@pytest.mark.parametrize("columns", [catalog.UNIT_COLUMNS, catalog.SHEET_COLUMNS])
def test_a_day_reads_only_the_columns_it_uses(spark, out_dir, columns):
    row = us_row("ZRF24001", 1, day(2), 52, "LOAD", "Ann", day(2, 8))
    spark.createDataFrame([row], schemas.UNIT_STATUS).write.parquet(f"{out_dir}/unit_status.parquet")
    spark.createDataFrame([("LOAD",)], schemas.TRACKED_STATIONS).write.parquet(f"{out_dir}/tracked_stations.parquet")
    a = catalog._day_audit(spark, out_dir, dt.date(2024, 1, 2), AuditConfig(), columns)
    scoped = scope.scoped_signoffs(a.feeds.unit_status, a.feeds.tracked_stations, a.start, a.end)
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = scoped._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    read = next(line for line in plan.splitlines() if "unit_status.parquet" in line).partition("ReadSchema: struct<")[2]
    assert {c.partition(":")[0] for c in read.rstrip(">").split(",")} == set(columns)
    assert catalog.in_scope_units(spark, out_dir, dt.date(2024, 1, 2)).count() == 1
