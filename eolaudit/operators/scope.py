"""Scope sign-offs to report days, find the gate time and void late sign-offs.

Every frame here carries report_date. A sign-off row has one parsed
end-of-line day, so it is in scope on at most one day, and a single-day
report is the all-days plan with a filter on report_date that Catalyst
applies right after the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eolaudit.config import DEFAULT, AuditConfig
from eolaudit.functions import family_of, parse_timestamp
from eolaudit.functions.time import eol_day

SERIAL = "unit_serial_number"
DAY = "report_date"


def day_predicate(c: Column, start: dt.date | None, end: dt.date | None) -> Column:
    """Non-null and within [start, end]; an open end is unbounded."""
    p = c.isNotNull()
    if start is not None:
        p = p & (c >= F.lit(start))
    if end is not None:
        p = p & (c <= F.lit(end))
    return p


def tracked_filter(df: DataFrame, tracked_stations: DataFrame, cfg: AuditConfig = DEFAULT,
                   col: str = "work_station_description") -> DataFrame:
    """Keep rows whose station text exactly equals a tracked station (case and spaces matter).

    A semi-join, so rows are never duplicated; Spark broadcasts the list by its
    size on disk.
    """
    stations = tracked_stations.select(F.col("station_description").alias(col))
    return df.join(stations, col, "left_semi")


def scoped_signoffs(unit_status: DataFrame, tracked_stations: DataFrame,
                    start: dt.date | None = None, end: dt.date | None = None,
                    cfg: AuditConfig = DEFAULT) -> DataFrame:
    """Sign-offs at tracked stations whose parsed end-of-line day is a report day.

    Adds report_date (the parsed end-of-line day) and validation_time (the
    parsed sign-off time); all feed columns stay as given.
    """
    if start is not None and end is not None:
        df = unit_status.join(F.broadcast(report_days(unit_status.sparkSession, start, end)),
                              eol_day("unit_end_of_line_date") == F.col(DAY), "inner")
    else:
        df = unit_status.withColumn(DAY, eol_day("unit_end_of_line_date"))
        df = df.filter(day_predicate(F.col(DAY), start, end))
    df = tracked_filter(df, tracked_stations, cfg)
    return df.withColumn("validation_time", parse_timestamp("validation_date"))


def report_days(spark, start: dt.date, end: dt.date) -> DataFrame:
    """One row per calendar day of [start, end]: a table bounded by the range, not the data.

    Joining the feed to it on the parsed end-of-line day evaluates the parse
    once per row as the join key, where a filter would be pushed below the
    projection and parse the text twice.
    """
    n = (end - start).days + 1
    return spark.range(max(n, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(DAY))


def unit_days(scoped: DataFrame, cfg: AuditConfig = DEFAULT) -> DataFrame:
    """One row per report day and non-null serial: scoped rows, gate time and gate rows.

    The in-scope units and the gate times are both read from this one grouped
    aggregate, so the sign-offs are scanned once for both. It is an aggregate
    rather than a window: partial aggregation combines a unit with a huge
    share of the rows map-side instead of sending them all to one task.
    gate_time is the latest parsed time among the unit's gate rows of the day.
    """
    at_gate = F.coalesce(F.col("work_station_order") == F.lit(cfg.gate_order), F.lit(False))
    return (
        scoped.filter(F.col(SERIAL).isNotNull())
        .groupBy(DAY, SERIAL)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.max(F.when(at_gate, F.col("validation_time"))).alias("gate_time"),
            F.count_if(at_gate).alias("n_gate_rows"),
        )
    )


def family_counts(scoped: DataFrame, cfg: AuditConfig = DEFAULT) -> DataFrame:
    """Per report day: in-scope tractors and cabs and their rows; a day without any serial has zeros."""
    units = scoped.groupBy(DAY, SERIAL).agg(F.count(F.lit(1)).alias("n_rows")).withColumn("family", family_of(SERIAL, cfg))
    t, c = F.col("family") == "tractor", F.col("family") == "cab"
    return units.groupBy(DAY).agg(
        F.count_if(t).alias("tractors"), F.count_if(c).alias("cabs"),
        F.coalesce(F.sum(F.when(t, F.col("n_rows"))), F.lit(0)).cast("bigint").alias("tractor_rows"),
        F.coalesce(F.sum(F.when(c, F.col("n_rows"))), F.lit(0)).cast("bigint").alias("cab_rows"))


def in_scope_units(unit_day: DataFrame, cfg: AuditConfig = DEFAULT) -> DataFrame:
    """Distinct full serials per report day, with family and scoped row count."""
    return unit_day.select(DAY, SERIAL, "n_rows", family_of(SERIAL, cfg).alias("family"))


def gate_timestamp(unit_day: DataFrame) -> DataFrame:
    """Per report day and serial: the latest gate sign-off time and the gate row count."""
    return unit_day.select(DAY, SERIAL, "gate_time", "n_gate_rows")


def flag_late(scoped: DataFrame, unit_day: DataFrame, cfg: AuditConfig = DEFAULT) -> DataFrame:
    """Add gate_time and is_late to every scoped row.

    Late means a station before the gate signed strictly after the unit's gate
    time on the same report day; a tie, a null time or a missing gate is not
    late. Only units with a usable gate time are joined, a table of one row
    per unit and day; adaptive execution splits a skewed unit's partition.
    """
    g = F.lit(cfg.gate_order)
    gates = unit_day.filter(F.col("gate_time").isNotNull()).select(DAY, SERIAL, "gate_time")
    df = scoped.join(gates, [DAY, SERIAL], "left")
    late = (F.col("work_station_order") < g) & (F.col("validation_time") > F.col("gate_time"))
    return df.withColumn("is_late", F.coalesce(late, F.lit(False)))


VOIDED_COLUMNS = ("employee_clock_number", "employee_name", "validation_time")


def void_late(flagged: DataFrame) -> DataFrame:
    """Null the employee and time of late rows; the rows themselves remain."""
    keep = ~F.col("is_late")
    return flagged.withColumns({c: F.when(keep, F.col(c)) for c in VOIDED_COLUMNS})


LATE_COLUMNS = (
    DAY, SERIAL, "sequence", "unit_set_date", "unit_end_of_line_date", "unit_complete_date",
    "zone_description", "work_station_description", "employee_clock_number", "employee_name",
    "validation_time", "gate_time",
)


def late_signoffs(flagged: DataFrame) -> DataFrame:
    """Late rows of both families with the original employee and time."""
    return flagged.filter(F.col("is_late")).select(*LATE_COLUMNS)
