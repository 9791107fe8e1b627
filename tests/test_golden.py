"""A hand-derived day: every sheet checked cell by cell.

All values are invented for the test. Stations LOAD (52), BUILT (182, the
gate) and FINAL (208) are tracked; OTHER is not. Times are on 2024-01-02.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eolaudit import schemas
from eolaudit.config import AuditConfig
from eolaudit.plans.audit import DayAudit
from eolaudit.plans.reports import matrix_exceptions
from eolaudit.sources.tables import Feeds

D = dt.date(2024, 1, 2)
CFG = AuditConfig()


def t(h, m=0):
    return f"2024-01-02 {h:02d}:{m:02d}:00"


def us_row(serial, seq, eol, order, station, emp, time):
    return ("P1", serial, seq, "2023-12-30", eol, "2024-01-03", 1, "MAIN", 1, "ZONE", order, order // 26,
            station, None if emp is None else "C" + emp, emp, time)


UNIT_STATUS = [
    us_row("ZRF24001", 2, "2024-01-02 ", 52, "LOAD", "Ann", t(8)),
    us_row("ZRF24001", 2, "2024-01-02", 182, "BUILT", "Bob", t(10)),
    us_row("ZRF24001", 2, "2024-01-02", 208, "FINAL", None, None),
    us_row("ZRF24002", 1, "2024-01-02", 52, "LOAD", "Ann", t(12)),
    us_row("ZRF24002", 1, "2024-01-02", 182, "BUILT", "Bob", t(9)),
    us_row("ZRF24002", 1, "2024-01-02", 182, "BUILT", "Cy", t(11)),
    us_row("ZRF24003", 3, "2024-01-02", 52, "LOAD", "Ann", t(15)),
    us_row("ZRF24003", 3, "2024-01-02", 208, "FINAL", None, None),
    us_row("ZRF24004", 4, "2024-01-02", 52, "LOAD", "Ann", t(10)),
    us_row("ZRF24004", 4, "2024-01-02", 182, "BUILT", "Bob", t(10)),
    us_row("ZRF24004", 4, "2024-01-02", 208, "FINAL", "Cy", t(11)),
    us_row("CAB24005", 5, "2024-01-02", 52, "LOAD", "Dee", t(9, 30)),
    us_row("CAB24005", 5, "2024-01-02", 182, "BUILT", "Bob", t(9)),
    us_row("ZRF24006", 6, "2024-01-01", 52, "LOAD", "Ann", t(8)),
    us_row("ZRF24007", 7, "junk", 52, "LOAD", "Ann", t(8)),
    us_row("ZRF24008", 8, "2024-01-02", 130, "OTHER", "Ann", t(8)),
]

REQ_COMPS = [
    ("P1", "ZRF24001", 2, 1, "C1", "Engine", 10, "E1  "),
    ("P1", "ZRF24002", 1, 1, "C1", "Engine", 10, "   "),
    ("P1", "ZRF24001", 2, 1, "C2", "GPS", 5, None),
    ("P1", "ZRF24002", 1, 1, "C3", "Seat", 1050, "S1"),
    ("P1", "ZRF24008", 8, 1, "C1", "Engine", 10, "E8"),
    ("P1", "CAB24005", 5, 1, "C3", "Seat", 1050, "   "),
]

CHECKLIST = [
    ("ZRF24001", 1, 1, 7, 1, "WS", "OP 10", 1),
    ("ZRF24001", 1, 2, 8, 1, "WS", "OP 2", 0),
    ("ZRF24002", 1, 3, 9, 1, "WS", "WASH", None),
    ("ZRF24002", 1, 4, 1, 1, "WS", "MISC", 1),
    ("CAB24005", 1, 5, 8, 1, "WS", "OP 2", 0),
    ("CAB24005", 1, 6, 9, 1, "WS", "HOOD", 1),
]


@pytest.fixture(scope="module")
def audit(spark):
    feeds = Feeds(
        unit_status=spark.createDataFrame(UNIT_STATUS, schemas.UNIT_STATUS),
        req_comps=spark.createDataFrame(REQ_COMPS, schemas.REQ_COMPS),
        checklist=spark.createDataFrame(CHECKLIST, schemas.CHECKLIST),
        email_addresses=spark.createDataFrame([], schemas.EMAIL_ADDRESSES),
        tracked_stations=spark.createDataFrame([(s,) for s in ("LOAD", "BUILT", "FINAL")], schemas.TRACKED_STATIONS),
        check_ranks=spark.createDataFrame(
            [("OP 2", 1, True), ("OP 10", 2, True), ("HOOD", 3, False), ("PAINT", 4, False), ("WASH", 9, False)],
            schemas.CHECK_RANKS),
        pinned_components=spark.createDataFrame([("GPS", 999), ("Modem", 998)], schemas.PINNED_COMPONENTS),
    )
    return DayAudit.for_day(feeds, D, CFG)


def cells(df, item, extra=()):
    return {(r[item], r["unit"]): (r["n"],) + tuple(r[e] for e in extra) for r in df.collect()}


def test_tractor_sheet(audit):
    got = cells(audit.tractor_station_matrix(), "work_station_description", ("pct",))
    assert got == {
        ("LOAD", "001"): (1, 75), ("LOAD", "002"): (0, 75), ("LOAD", "003"): (1, 75), ("LOAD", "004"): (1, 75),
        ("BUILT", "001"): (1, 75), ("BUILT", "002"): (2, 75), ("BUILT", "003"): (1, 75), ("BUILT", "004"): (1, 75),
        ("FINAL", "001"): (0, 50), ("FINAL", "002"): (1, 50), ("FINAL", "003"): (0, 50), ("FINAL", "004"): (1, 50),
    }


def test_cab_sheet(audit):
    assert cells(audit.cab_station_matrix(), "work_station_description") == {
        ("LOAD", "005"): (0,), ("BUILT", "005"): (1,)}


def test_component_sheets(audit):
    assert cells(audit.component_matrix("tractor"), "component_descp", ("display_order", "pinned")) == {
        ("Engine", "001"): (1, 10, False), ("Engine", "002"): (0, 10, False),
        ("Seat", "001"): (1, 1050, False), ("Seat", "002"): (1, 1050, False),
        ("GPS", "001"): (1, 999, True), ("GPS", "002"): (1, 999, True),
    }
    assert cells(audit.component_matrix("cab"), "component_descp") == {("Seat", "005"): (0,)}


def test_checklist_sheets(audit):
    assert cells(audit.checklist_matrix("tractor"), "check_description", ("rank",)) == {
        ("OP 2", "001"): (0, 1), ("OP 2", "002"): (1, 1), ("OP 10", "001"): (1, 2), ("OP 10", "002"): (1, 2),
        ("WASH", "001"): (1, 9), ("WASH", "002"): (0, 9),
    }
    assert cells(audit.checklist_matrix("cab"), "check_description") == {("OP 2", "005"): (0,)}


def test_cab_checklist_rows(audit):
    rows = [r.asDict() for r in audit.cab_checklist_rows().collect()]
    assert len(rows) == 1
    r = rows[0]
    assert (r["unit_serial_number"], r["check_description"], r["item_order"], r["status"], r["passed"]) == (
        "005", "OP 2", 1, 0, "1")


def test_late_signoffs(audit):
    rows = sorted((r["unit_serial_number"], r["work_station_description"], r["employee_name"],
                   r["validation_time"].hour, r["validation_time"].minute, r["gate_time"].hour)
                  for r in audit.late.collect())
    assert rows == [("CAB24005", "LOAD", "Dee", 9, 30, 9), ("ZRF24002", "LOAD", "Ann", 12, 0, 11)]


def test_voiding_keeps_rows(audit):
    assert audit.voided.count() == audit.scoped.count() == 13
    assert audit.voided.filter(F.col("is_late") & F.col("employee_name").isNotNull()).count() == 0


def test_exceptions(audit):
    ex = matrix_exceptions(audit)
    assert ex.count() == 9
    assert ex.filter(F.col("unit") == "%").count() == 0


def test_strict_blanks_makes_null_serial_missing(audit):
    strict = DayAudit.for_day(audit.feeds, D, AuditConfig(strict_blanks=True))
    got = cells(strict.component_matrix("tractor"), "component_descp")
    assert got[("GPS", "001")] == (0,)


def test_two_serials_with_one_label_merge(spark, audit):
    extra = spark.createDataFrame([us_row("ZXX24001", 9, "2024-01-02", 52, "LOAD", "Eve", t(7))],
                                  schemas.UNIT_STATUS)
    feeds = audit.feeds.replace(unit_status=audit.feeds.unit_status.unionByName(extra))
    got = cells(DayAudit.for_day(feeds, D, CFG).tractor_station_matrix(), "work_station_description")
    assert got[("LOAD", "001")] == (2,)


def test_empty_day_has_no_sheets(audit):
    empty = DayAudit.for_day(audit.feeds, dt.date(2030, 1, 1), CFG)
    assert all(df.count() == 0 for df in empty.sheets().values())


def test_blank_name_counts_as_signed_unless_strict(spark, audit):
    extra = spark.createDataFrame([us_row("ZRF24009", 9, "2024-01-02", 52, "LOAD", "  ", t(7))],
                                  schemas.UNIT_STATUS)
    feeds = audit.feeds.replace(unit_status=audit.feeds.unit_status.unionByName(extra))
    default = cells(DayAudit.for_day(feeds, D, CFG).tractor_station_matrix(), "work_station_description")
    strict = cells(DayAudit.for_day(feeds, D, AuditConfig(strict_blanks=True)).tractor_station_matrix(),
                   "work_station_description")
    assert default[("LOAD", "009")] == (1,) and strict[("LOAD", "009")] == (0,)
