"""The streaming audits: late sign-offs, station sheets, percentages and family counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eolaudit import config as C
from eolaudit.functions import percent_half_even
from eolaudit.operators import scope
from eolaudit.plans.audit import DAY, STATION_ITEMS, DayAudit


def late_rows(audit: DayAudit) -> DataFrame:
    """Late sign-offs of the touched days."""
    return audit.late


def station_sheets(audit: DayAudit) -> DataFrame:
    """Dense Tractor and Cab sheets of the touched days in long form."""
    sheet = F.when(F.col("family") == "tractor", F.lit(C.SHEET_TRACTOR)).otherwise(F.lit(C.SHEET_CAB))
    return audit.station_dense.select(
        DAY, sheet.alias("sheet"), F.col("work_station_order").alias("item_order"),
        F.col("work_station_description").alias("item"), "unit", "n")


def tractor_pct(audit: DayAudit) -> DataFrame:
    """Completion percentage per tractor station of the touched days."""
    rc = audit.station_row_counts.filter(F.col("family") == "tractor")
    return rc.select(DAY, *STATION_ITEMS, percent_half_even("complete", "cells").alias("pct"))


def family_counts(audit: DayAudit) -> DataFrame:
    """In-scope tractors and cabs and their scoped rows per touched day."""
    return scope.family_counts(audit.scoped, audit.cfg)


RESULTS = {
    "late_signoffs": late_rows,
    "station_sheets": station_sheets,
    "tractor_pct": tractor_pct,
    "family_counts": family_counts,
}
