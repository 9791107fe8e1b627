"""Named queries over a folder of feed tables.

Each function takes a SparkSession and the folder holding the tables
(`<root>/<table>.parquet`) and returns a DataFrame; parameters have
documented defaults. Single-day queries take `day`; queries over every day
read the whole feeds.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eolaudit import config as C
from eolaudit.config import DEFAULT, AuditConfig
from eolaudit.functions import (
    family_of, format_run_stamp, parse_timestamp, percent_half_even, row_digest, serial_label,
    str_cast_length, str_first_token, str_strip, str_template, str_title,
)
from eolaudit.functions.time import eol_day
from eolaudit.operators import flags as FL
from eolaudit.operators import scope, traceability
from eolaudit.operators.order import numbered
from eolaudit.plans import followup, workbooks
from eolaudit.plans import reports as R
from eolaudit.plans.audit import DAY, SERIAL, STATION_ITEMS, DayAudit
from eolaudit.plans.outbox import OUTBOX_SCHEMA
from eolaudit.plans.outbox import latest_report as _latest_report
from eolaudit.plans.outbox import report_recipients as _report_recipients
from eolaudit.sources import delimited
from eolaudit.sources.contacts import scan_contacts as _scan_contacts
from eolaudit.sources.tables import Feeds, read_table

# The report day used when a caller gives none, and the run time on it.
REPORT_DAY = dt.date(2026, 5, 27)
# First day scored by the checklist failure model; earlier days train it.
RISK_CUTOFF = dt.date(2026, 5, 1)
REPORT_FOLDER = "/share/reports/NB1/"
DETAILS_PATH = "/share/reports/NB1/Checklist_Details.xlsx"


def _feeds(spark: SparkSession, root: str) -> Feeds:
    return Feeds.load(spark, root)


#: Sign-off columns that decide which units a day covers and when they passed the gate.
UNIT_COLUMNS = (SERIAL, "unit_end_of_line_date", *STATION_ITEMS, "validation_date")
#: With these the station sheets can be counted too.
SHEET_COLUMNS = (*UNIT_COLUMNS, "employee_clock_number", "employee_name")


def _day_audit(spark, root, day, cfg=DEFAULT, columns: tuple[str, ...] | None = None) -> DayAudit:
    """The audit of a day, whose sign-offs carry only the given columns, so that only these are read."""
    feeds = _feeds(spark, root)
    if columns:
        feeds = feeds.replace(unit_status=feeds.unit_status.select(*columns))
    return DayAudit.for_day(feeds, day, cfg)


def _all_days(spark, root, cfg=DEFAULT) -> DayAudit:
    return DayAudit(_feeds(spark, root), None, None, cfg)


# ---- scalar functions over feed values --------------------------------------

def str_strip_values(spark, root):
    """Distinct end-of-line texts and the text with Unicode white space stripped from both ends."""
    us = read_table(spark, root, "unit_status")
    return us.select(F.col("unit_end_of_line_date").alias("value")).distinct().withColumn(
        "stripped", str_strip("value"))


def str_first_token_values(spark, root):
    """Distinct subscription addresses and the text before their first dot."""
    ea = read_table(spark, root, "email_addresses")
    return ea.select("email_address").filter(F.col("email_address").isNotNull()).distinct().withColumn(
        "first_token", str_first_token("email_address"))


def str_title_values(spark, root):
    """Distinct first names of subscriptions, title-cased for the greeting."""
    ea = read_table(spark, root, "email_addresses")
    names = ea.select(str_first_token("email_address").alias("name")).filter(
        F.col("name").isNotNull()).distinct()
    return names.withColumn("title", str_title("name"))


def str_cast_length_values(spark, root):
    """Distinct recorded component serials with their stripped text and its length."""
    rc = read_table(spark, root, "req_comps")
    v = rc.select(F.col("component_serial_number").alias("value")).distinct()
    text, length = str_cast_length("value")
    return v.select("value", text.alias("text"), length.alias("length"))


def str_template_bodies(spark, root, values: dict | None = None):
    """Every mail template rendered with a map of placeholder values."""
    values = {"PERSON_NAME": "Zoë"} if values is None else values
    mt = read_table(spark, root, "message_templates")
    return mt.select("template_id", str_template("body", values).alias("body"))


def parse_timestamp_values(spark, root):
    """Distinct sign-off time texts and their zone-less parsed time."""
    us = read_table(spark, root, "unit_status")
    return us.select(F.col("validation_date").alias("value")).distinct().withColumn(
        "parsed", parse_timestamp("value"))


def timestamp_to_date_values(spark, root):
    """Distinct end-of-line texts and the calendar day they parse to."""
    us = read_table(spark, root, "unit_status")
    return us.select(F.col("unit_end_of_line_date").alias("value")).distinct().withColumn(
        "eol_date", eol_day("value"))


def date_offsets_values(spark, root):
    """Each end-of-line day present, with the day before and after."""
    us = read_table(spark, root, "unit_status")
    days = us.select(eol_day("unit_end_of_line_date").alias("today")).filter(
        F.col("today").isNotNull()).distinct()
    return days.select("today", F.date_sub("today", 1).alias("yesterday"),
                       F.date_add("today", 1).alias("tomorrow"))


def format_run_stamp_values(spark, root, cfg: AuditConfig = DEFAULT):
    """The run name each listed report file time gives, and whether the file carries it."""
    rf = read_table(spark, root, "report_files")
    name = format_run_stamp("modified_at", cfg.run_prefix)
    return rf.select("path", name.alias("run_name"),
                     F.col("file_name").startswith(name).alias("matches"))


def round_half_even_checks(spark, root, cfg: AuditConfig = DEFAULT):
    """Pass percentage of every check over the whole checklist, rounded half to even."""
    cl = read_table(spark, root, "checklist")
    g = cl.filter(F.col("check_description").isNotNull()).groupBy("check_description").agg(
        F.count_if(F.col("status") == cfg.pass_status).alias("passed"),
        F.count("status").alias("recorded"),
    )
    return g.withColumn("pct", percent_half_even("passed", "recorded"))


# ---- sources and sinks ---------------------------------------------------

def scan_delimited_unit_status(spark, root):
    """Sign-off export lines typed into the sign-off schema, named by position."""
    return delimited.scan_delimited(read_table(spark, root, "feed_lines"), "unit_status.txt")


def quarantine_bad_lines(spark, root):
    """Export lines whose field count does not match their feed."""
    lines = delimited.decode_lines(read_table(spark, root, "feed_lines"))
    return delimited.quarantine(lines)


def scan_contacts(spark, root):
    """Name and address pairs of the hand-kept contact lists."""
    return _scan_contacts(read_table(spark, root, "contact_lines"))


def feed_row_counts(spark, root):
    """Row count and emptiness of each input feed; a missing feed has 0 rows."""
    parts = []
    for name in ("unit_status", "req_comps", "checklist", "email_addresses"):
        parts.append(read_table(spark, root, name).agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(name).alias("feed"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("is_empty", F.col("n_rows") == 0)


def report_has_data(spark, root, day: dt.date = REPORT_DAY, cfg: AuditConfig = DEFAULT):
    """Sizes of the day's seven sheets and whether the run writes and mails anything."""
    return R.report_has_data(spark, _day_audit(spark, root, day, cfg, SHEET_COLUMNS), day)


def latest_report(spark, root, prefix: str = DEFAULT.run_prefix):
    """Newest report file per folder whose name starts with the prefix."""
    return _latest_report(read_table(spark, root, "report_files"), prefix)


def report_recipients(spark, root, out_dir: str | None = None, write: bool = True,
                      cfg: AuditConfig = DEFAULT):
    """First name and address of every subscription to the audit.

    Also replaces the contacts file the mailer reads (under out_dir, a fresh
    folder under the session's output root by default) unless write is False.
    """
    rows = _report_recipients(read_table(spark, root, "email_addresses"), cfg)
    if write:
        from eolaudit.session import fresh_dir
        from eolaudit.sources.contacts import write_contacts

        write_contacts(rows, out_dir or fresh_dir(spark, "contacts"))
    return rows


def report_all_days(spark, root, start: dt.date | None = None, end: dt.date | None = None,
                    out_dir: str | None = None, write: bool = True, cfg: AuditConfig = DEFAULT):
    """The six matrices of every report day of the range (all days by default).

    The cells are written partitioned by report_date (under out_dir, a fresh
    folder under the session's output root by default) and read back, so a
    day's cells can be read on their own; write=False returns the plan only.
    """
    cells = R.report_all_days(_feeds(spark, root), start, end, cfg)
    if not write:
        return cells
    from eolaudit.session import fresh_dir

    out = out_dir or fresh_dir(spark, "all-days")
    R.write_all_days(cells, out)
    return spark.read.schema(cells.schema).parquet(out).select(*cells.columns)


# ---- operators over every day --------------------------------------------

def crosstab_count(spark, root, cfg: AuditConfig = DEFAULT):
    """Sparse tractor station crosstab of every day: named sign-offs per station and unit."""
    a = _all_days(spark, root, cfg)
    return a.counted_station_cells().filter(F.col("family") == "tractor").select(DAY, *STATION_ITEMS, "unit", "n")


def fill_absent_cells(spark, root, cfg: AuditConfig = DEFAULT):
    """Dense tractor station grid of every day, absent pairs filled."""
    a = _all_days(spark, root, cfg)
    return a.station_dense.filter(F.col("family") == "tractor").select(
        DAY, *STATION_ITEMS, "unit", "n", "filled")


def matrix_row_counts(spark, root, cfg: AuditConfig = DEFAULT):
    """Complete and total cells per day and tractor station."""
    a = _all_days(spark, root, cfg)
    return a.station_row_counts.filter(F.col("family") == "tractor").select(
        DAY, *STATION_ITEMS, "complete", "cells")


def completion_pct(spark, root, cfg: AuditConfig = DEFAULT):
    """Completion percentage per day and tractor station."""
    a = _all_days(spark, root, cfg)
    rc = a.station_row_counts.filter(F.col("family") == "tractor")
    return rc.select(DAY, *STATION_ITEMS, percent_half_even("complete", "cells").alias("pct"))


def lookup_with_fallback(spark, root, cfg: AuditConfig = DEFAULT):
    """Rank of each (check description, feed order) pair, the feed's order as fallback."""
    f = _feeds(spark, root)
    pairs = f.checklist.groupBy("check_description", "item_order").agg(F.count(F.lit(1)).alias("n_rows"))
    ranked = FL.rank_checks(pairs, f.check_ranks, cfg)
    return ranked.select("check_description", F.col("feed_item_order").alias("item_order"), "ranked",
                         F.col("item_order").alias("order"), "n_rows")


def override_display_order(spark, root, cfg: AuditConfig = DEFAULT):
    """Pinned display order of each (component, feed order) pair and its sort position.

    Pairs with the same new order share a position.
    """
    f = _feeds(spark, root)
    pairs = f.req_comps.select("component_descp", "display_order").distinct()
    o = FL.override_display_order(pairs, f.pinned_components, cfg)
    keys = ["pinned", "display_order", "component_descp"]
    order = [F.asc_nulls_last(k) for k in keys]
    places = numbered(o.select(*keys).distinct(), order, "sort_position").select(
        *[F.col(k).alias(f"_{k}") for k in keys], "sort_position")
    same = reduce(and_, [o[k].eqNullSafe(places[f"_{k}"]) for k in keys])
    return o.join(places, same).select(
        "component_descp", F.col("feed_display_order").alias("display_order"), "pinned",
        F.col("display_order").alias("new_order"), F.col("sort_position").cast("int").alias("sort_position"))


def semi_join_units(spark, root, cfg: AuditConfig = DEFAULT):
    """Per day: in-scope units and the component and checklist rows that belong to them.

    Rows are counted per serial first, then spread to the serial's days, so
    a serial in scope on many days is counted once per day without copying
    its rows.
    """
    a = _all_days(spark, root, cfg)
    f = a.feeds
    comp = f.req_comps.filter(F.col(SERIAL).isNotNull()).groupBy(SERIAL).agg(F.count(F.lit(1)).alias("c"))
    chk = f.checklist.filter(F.col(SERIAL).isNotNull()).groupBy(SERIAL).agg(F.count(F.lit(1)).alias("k"))
    u = a.units.select(DAY, SERIAL).join(comp, SERIAL, "left").join(chk, SERIAL, "left")
    return u.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("units"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("component_rows"),
        F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("checklist_rows"),
    )


def filter_allow_list(spark, root, cfg: AuditConfig = DEFAULT):
    """Each station text of the sign-off feed, whether the tracked list keeps it, and its rows."""
    f = _feeds(spark, root)
    texts = f.unit_status.groupBy("work_station_description").agg(F.count(F.lit(1)).alias("n_rows"))
    kept = scope.tracked_filter(texts, f.tracked_stations, cfg).select(
        "work_station_description", F.lit(True).alias("_t"))
    return texts.join(kept, "work_station_description", "left").select(
        "work_station_description", F.coalesce(F.col("_t"), F.lit(False)).alias("tracked"), "n_rows")


def unit_family_split(spark, root, cfg: AuditConfig = DEFAULT):
    """Rows of each feed split into tractors, cabs and rows without a serial."""
    f = _feeds(spark, root)
    out = None
    for name, df in (("unit_status", f.unit_status), ("req_comps", f.req_comps), ("checklist", f.checklist)):
        fam = family_of(SERIAL, cfg)
        counts = df.agg(
            F.count_if(fam == "tractor").alias("tractor"), F.count_if(fam == "cab").alias("cab"),
            F.count_if(F.col(SERIAL).isNull()).alias("none"),
        ).select(F.lit(name).alias("feed"), F.expr(
            "stack(3, 'tractor', tractor, 'cab', cab, 'none', none) as (family, n_rows)"))
        out = counts if out is None else out.unionByName(counts)
    return out


def serial_labels(spark, root, cfg: AuditConfig = DEFAULT):
    """Every distinct serial of the feeds with its family, short label and presence in the sign-offs."""
    f = _feeds(spark, root)
    s = (f.unit_status.select(SERIAL, F.lit(True).alias("s"))
         .unionByName(f.req_comps.select(SERIAL, F.lit(False).alias("s")))
         .unionByName(f.checklist.select(SERIAL, F.lit(False).alias("s"))))
    g = s.filter(F.col(SERIAL).isNotNull()).groupBy(SERIAL).agg(F.max("s").alias("in_status"))
    return g.select(SERIAL, family_of(SERIAL, cfg).alias("family"), serial_label(SERIAL, cfg).alias("unit"),
                    "in_status")


# ---- single-day tables ---------------------------------------------------

def scoped_signoffs(spark, root, day: dt.date = REPORT_DAY, cfg: AuditConfig = DEFAULT):
    """Sign-offs the report day covers: tracked stations of units finished that day."""
    a = _day_audit(spark, root, day, cfg)
    return a.scoped.select(DAY, SERIAL, "sequence", "unit_end_of_line_date", *STATION_ITEMS,
                           "employee_clock_number", "employee_name", "validation_time")


def in_scope_units(spark, root, day: dt.date = REPORT_DAY, cfg: AuditConfig = DEFAULT):
    """Distinct full serials of the day's scoped sign-offs, with family and row count."""
    return _day_audit(spark, root, day, cfg, UNIT_COLUMNS).units.select(DAY, SERIAL, "family", "n_rows")


def gate_timestamp(spark, root, day: dt.date = REPORT_DAY, cfg: AuditConfig = DEFAULT):
    """Latest roll-off gate sign-off time per in-scope unit of the day."""
    return _day_audit(spark, root, day, cfg, UNIT_COLUMNS).gates.select(DAY, SERIAL, "gate_time", "n_gate_rows")


def voided_signoffs(spark, root, day: dt.date = REPORT_DAY, cfg: AuditConfig = DEFAULT):
    """The day's scoped sign-offs with late ones voided."""
    return _day_audit(spark, root, day, cfg).voided.select(
        DAY, SERIAL, "sequence", *STATION_ITEMS, "employee_clock_number", "employee_name",
        "validation_time", "is_late")


def component_flags(spark, root, day: dt.date = REPORT_DAY, cfg: AuditConfig = DEFAULT):
    """The day's component rows with pinned order, serial length and presence flag."""
    return _day_audit(spark, root, day, cfg, UNIT_COLUMNS).component_flags.select(
        DAY, SERIAL, "family", "unit", "component_descp", "display_order", "pinned",
        "serial_length", "present")


def checklist_flags(spark, root, day: dt.date = REPORT_DAY, cfg: AuditConfig = DEFAULT):
    """The day's checklist rows with rank, list membership and pass flag."""
    return _day_audit(spark, root, day, cfg, UNIT_COLUMNS).checklist_flags.select(
        DAY, SERIAL, "family", "unit", "check_description", "item_order", "ranked", "cab_listed",
        "status", "passed")


def tractor_station_matrix(spark, root, day: dt.date = REPORT_DAY, cfg: AuditConfig = DEFAULT):
    """Tractor sheet: valid sign-offs per tracked station and unit, with completion percentage."""
    return _day_audit(spark, root, day, cfg, SHEET_COLUMNS).tractor_station_matrix()


def cab_station_matrix(spark, root, day: dt.date = REPORT_DAY, cfg: AuditConfig = DEFAULT):
    """Cab sheet: valid sign-offs per tracked station and cab unit."""
    return _day_audit(spark, root, day, cfg, SHEET_COLUMNS).cab_station_matrix()


def tractor_component_matrix(spark, root, day: dt.date = REPORT_DAY, cfg: AuditConfig = DEFAULT):
    """Tractor required-components sheet: recorded serials per component and unit."""
    return _day_audit(spark, root, day, cfg, UNIT_COLUMNS).component_matrix("tractor")


def cab_component_matrix(spark, root, day: dt.date = REPORT_DAY, cfg: AuditConfig = DEFAULT):
    """Cab required-components sheet."""
    return _day_audit(spark, root, day, cfg, UNIT_COLUMNS).component_matrix("cab")


def tractor_checklist_matrix(spark, root, day: dt.date = REPORT_DAY, cfg: AuditConfig = DEFAULT):
    """Tractor checklist sheet: passed checks per ranked check and unit."""
    return _day_audit(spark, root, day, cfg, UNIT_COLUMNS).checklist_matrix("tractor")


def cab_checklist_matrix(spark, root, day: dt.date = REPORT_DAY, cfg: AuditConfig = DEFAULT):
    """Cab checklist sheet: passed cab checks per ranked cab check and unit."""
    return _day_audit(spark, root, day, cfg, UNIT_COLUMNS).checklist_matrix("cab")


def cab_checklist_rows(spark, root, day: dt.date = REPORT_DAY, cfg: AuditConfig = DEFAULT):
    """Cab checklist rows as the original workbook wrote them, nulls replaced by 1."""
    return _day_audit(spark, root, day, cfg, UNIT_COLUMNS).cab_checklist_rows()


def late_signoffs(spark, root, day: dt.date = REPORT_DAY, cfg: AuditConfig = DEFAULT):
    """Late sign-offs sheet: upstream sign-offs after the unit passed the gate."""
    return _day_audit(spark, root, day, cfg).late


def sort_by_sequence(spark, root, day: dt.date = REPORT_DAY, cfg: AuditConfig = DEFAULT):
    """The day's late sign-offs with their position in build-sequence order."""
    late = _day_audit(spark, root, day, cfg).late
    order = [F.asc_nulls_last(c) for c in ("sequence", SERIAL, "validation_time")]
    return numbered(late, order).select(DAY, "position", "sequence", SERIAL, "work_station_description", "validation_time")


def sort_matrix_axes(spark, root, day: dt.date = REPORT_DAY, cfg: AuditConfig = DEFAULT):
    """Display positions of the tractor component sheet's rows and unit columns."""
    cells = _day_audit(spark, root, day, cfg, UNIT_COLUMNS).component_cells.filter(F.col("family") == "tractor")
    keys = ["pinned", "display_order", "component_descp"]
    rows = numbered(cells.select(DAY, *keys).distinct(), [F.asc(k) for k in keys])
    cols = numbered(cells.select(DAY, "unit").distinct(), [F.asc("unit")])
    place = F.col("position").cast("int").alias("position")
    rows = rows.select(DAY, F.lit("row").alias("axis"), F.col("display_order").alias("item_order"), F.col("component_descp").alias("item"), place)
    return rows.unionByName(cols.select(
        DAY, F.lit("column").alias("axis"), F.lit(None).cast("int").alias("item_order"), F.col("unit").alias("item"), place))


def matrix_exceptions(spark, root, day: dt.date = REPORT_DAY, cfg: AuditConfig = DEFAULT):
    """Every zero cell of the day's six matrices and every zero Tractor percentage."""
    return R.matrix_exceptions(_day_audit(spark, root, day, cfg, SHEET_COLUMNS))


def station_matrix_wide(spark, root, day: dt.date = REPORT_DAY, cfg: AuditConfig = DEFAULT):
    """Tractor sheet in presentation form: a row per station with a unit-to-cell map."""
    m = _day_audit(spark, root, day, cfg, SHEET_COLUMNS).tractor_station_matrix()
    return m.groupBy(DAY, *STATION_ITEMS).agg(
        F.first("pct").alias("pct"),
        F.map_from_entries(F.collect_list(F.struct("unit", "n"))).alias("cells"))


# ---- summaries over every report day -------------------------------------

def station_completion_by_month(spark, root, cfg: AuditConfig = DEFAULT):
    """Monthly completion per tractor station, pooling the daily complete and total cells."""
    rc = _all_days(spark, root, cfg).station_row_counts.filter(F.col("family") == "tractor")
    g = rc.groupBy(F.trunc(DAY, "month").alias("month"), *STATION_ITEMS).agg(
        F.count(F.lit(1)).alias("days"), F.sum("complete").alias("complete"), F.sum("cells").alias("cells"))
    return g.withColumn("pct", F.lit(100.0) * F.col("complete") / F.col("cells"))


def late_signoff_rate_by_station(spark, root, cfg: AuditConfig = DEFAULT):
    """Share of scoped sign-offs that were late, per station and family, over all days."""
    v = _all_days(spark, root, cfg).flagged.filter(F.col(SERIAL).isNotNull())
    g = v.groupBy(*STATION_ITEMS, family_of(SERIAL, cfg).alias("family")).agg(
        F.count(F.lit(1)).alias("scoped"), F.count_if("is_late").alias("late"))
    return g.withColumn("late_share", F.col("late") / F.col("scoped"))


def employee_signoff_counts(spark, root, cfg: AuditConfig = DEFAULT):
    """Per day and clock number: valid and late sign-offs and distinct units touched."""
    v = _all_days(spark, root, cfg).flagged.filter(F.col("employee_clock_number").isNotNull())
    return v.groupBy(DAY, "employee_clock_number").agg(
        F.count_if(~F.col("is_late")).alias("valid"), F.count_if("is_late").alias("late"),
        F.countDistinct(SERIAL).alias("units"))


def top_late_signoff_employees(spark, root, k: int = 10, cfg: AuditConfig = DEFAULT):
    """The k employees with the most late sign-offs over all days (ties by clock number).

    A distributed top-k: each partition keeps its best k before the final merge.
    """
    v = _all_days(spark, root, cfg).flagged.filter(F.col("employee_clock_number").isNotNull())
    t = v.groupBy("employee_clock_number").agg(
        F.count_if("is_late").alias("late"), F.count_if(~F.col("is_late")).alias("valid")
    ).filter(F.col("late") > 0)
    top = t.orderBy(F.col("late").desc(), F.col("employee_clock_number").asc()).limit(k)
    w = Window.orderBy(F.col("late").desc(), F.col("employee_clock_number").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "employee_clock_number", "late", "valid")


def units_without_gate(spark, root, cfg: AuditConfig = DEFAULT):
    """In-scope units of each day with no usable gate sign-off time."""
    a = _all_days(spark, root, cfg)
    g = a.gates.filter(F.col("gate_time").isNull())
    return g.join(a.units.select(DAY, SERIAL, "n_rows", "family"), [DAY, SERIAL], "inner").select(
        DAY, SERIAL, "family", F.col("n_gate_rows").alias("gate_rows"), F.col("n_rows").alias("scoped_rows"))


def repeated_signoffs(spark, root, cfg: AuditConfig = DEFAULT):
    """Station cells signed more than once on a day (both sheets)."""
    c = _all_days(spark, root, cfg).counted_station_cells().filter(F.col("n") > 1)
    sheet = F.when(F.col("family") == "tractor", F.lit(C.SHEET_TRACTOR)).otherwise(F.lit(C.SHEET_CAB))
    return c.select(DAY, sheet.alias("sheet"), *STATION_ITEMS, "unit", "n")


def serial_label_collisions(spark, root, cfg: AuditConfig = DEFAULT):
    """Short labels shared by two or more full serials of one family on a day."""
    u = _all_days(spark, root, cfg).units.withColumn("unit", serial_label(SERIAL, cfg))
    g = u.groupBy(DAY, "family", "unit").agg(F.array_sort(F.collect_set(SERIAL)).alias("serials"))
    return g.withColumn("n_serials", F.size("serials").cast("int")).filter(F.col("n_serials") >= 2)


def unit_completion_summary(spark, root, cfg: AuditConfig = DEFAULT):
    """Per unit and day: stations, signed stations, late rows, components and checks."""
    a = _all_days(spark, root, cfg)
    v = a.voided.filter(F.col(SERIAL).isNotNull())
    per_station = v.groupBy(DAY, SERIAL, *STATION_ITEMS).agg(
        F.max(F.col("employee_name").isNotNull()).alias("signed"))
    st = per_station.groupBy(DAY, SERIAL).agg(
        F.count(F.lit(1)).alias("stations"), F.count_if("signed").alias("signed"))
    late = v.groupBy(DAY, SERIAL).agg(F.count_if("is_late").alias("late"))
    comp = a.component_rows.filter(F.col(SERIAL).isNotNull()).groupBy(SERIAL).agg(
        F.count(F.lit(1)).alias("components"), F.count("present").alias("present"))
    chk = a.checklist_rows.filter(FL.in_family_matrix(cfg)).groupBy(SERIAL).agg(
        F.count(F.lit(1)).alias("checks"), F.count_if(F.col("status") == cfg.pass_status).alias("passed"))
    out = (a.units.select(DAY, SERIAL, "family")
           .join(st, [DAY, SERIAL], "left").join(late, [DAY, SERIAL], "left")
           .join(comp, SERIAL, "left").join(chk, SERIAL, "left"))
    counts = ["stations", "signed", "late", "components", "present", "checks", "passed"]
    return out.select(DAY, SERIAL, "family",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def checklist_first_pass_yield(spark, root, cfg: AuditConfig = DEFAULT):
    """Per day and family: share of units whose every listed check passed."""
    a = _all_days(spark, root, cfg)
    per = a.checklist_rows.filter(FL.in_family_matrix(cfg)).groupBy(SERIAL).agg(
        F.min(F.coalesce(F.col("status") == cfg.pass_status, F.lit(False))).alias("all_passed"))
    u = a.units.select(DAY, SERIAL, "family").join(per, SERIAL, "inner")
    g = u.groupBy(DAY, "family").agg(F.count(F.lit(1)).alias("units"), F.count_if("all_passed").alias("all_passed"))
    return g.withColumn("yield", F.col("all_passed") / F.col("units"))


def component_missing_rate(spark, root, cfg: AuditConfig = DEFAULT):
    """How often each required component lacks a recorded serial, per family, over all days."""
    a = _all_days(spark, root, cfg)
    per = a.component_rows.filter(F.col(SERIAL).isNotNull() & F.col("component_descp").isNotNull()).groupBy(
        SERIAL, "component_descp").agg(F.count(F.lit(1)).alias("r"), F.count_if(F.col("serial_length") == 0).alias("m"))
    d = per.join(a.units.select(DAY, SERIAL, "family"), SERIAL, "inner")
    g = d.groupBy("component_descp", "family").agg(
        F.sum("r").cast("bigint").alias("rows"), F.sum("m").cast("bigint").alias("missing"))
    return g.withColumn("missing_share", F.col("missing") / F.col("rows"))


def signoff_lead_times(spark, root, cfg: AuditConfig = DEFAULT):
    """Per unit and day: minutes from the first valid pre-gate sign-off to the gate."""
    a = _all_days(spark, root, cfg)
    first = a.voided.filter((F.col("work_station_order") < cfg.gate_order) & F.col("validation_time").isNotNull()
                            & F.col(SERIAL).isNotNull()).groupBy(DAY, SERIAL).agg(
        F.min("validation_time").alias("first_signoff"))
    g = a.gates.filter(F.col("gate_time").isNotNull()).join(first, [DAY, SERIAL], "inner")
    lead = F.timestamp_diff("MICROSECOND", F.col("first_signoff"), F.col("gate_time")) / F.lit(60_000_000.0)
    return g.select(DAY, SERIAL, "first_signoff", "gate_time", lead.alias("lead_minutes"))


def orphan_component_rows(spark, root):
    """Component rows of units that never appear in the sign-off feed."""
    f = _feeds(spark, root)
    rc = f.req_comps.filter(F.col(SERIAL).isNotNull())
    orphans = rc.join(f.unit_status.select(SERIAL).filter(F.col(SERIAL).isNotNull()).distinct(), SERIAL, "left_anti")
    return orphans.groupBy(SERIAL).agg(F.count(F.lit(1)).alias("n_rows"),
                                       F.countDistinct("component_descp").alias("components"))


def unparseable_dates_audit(spark, root):
    """Non-blank date and time texts of the sign-off feed that do not parse."""
    us = read_table(spark, root, "unit_status")
    long = us.select(F.expr(
        "stack(2, 'unit_end_of_line_date', unit_end_of_line_date, 'validation_date', validation_date)"
        " as (column_name, value)"))
    bad = long.filter(F.col("value").isNotNull() & (str_strip("value") != "") & parse_timestamp("value").isNull())
    return bad.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def duplicate_feed_rows(spark, root):
    """Per feed: rows, distinct rows, repeats and groups of repeated rows."""
    out = None
    for name in ("unit_status", "req_comps", "checklist", "email_addresses"):
        df = read_table(spark, root, name)
        g = df.groupBy(row_digest(df.columns)).agg(F.count(F.lit(1)).alias("_n"))
        s = g.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                  F.count(F.lit(1)).alias("distinct_rows"), F.count_if(F.col("_n") > 1).alias("groups"))
        s = s.select(F.lit(name).alias("feed"), "rows", "distinct_rows",
                     (F.col("rows") - F.col("distinct_rows")).alias("repeated"), "groups")
        out = s if out is None else out.unionByName(s)
    return out


def unit_exception_list(spark, root, cfg: AuditConfig = DEFAULT):
    """Per day, sheet and unit: the zero cells to follow up, in sheet order."""
    a = _all_days(spark, root, cfg)
    zeros = a.matrix_cells().filter(F.col("n") == 0)
    comp_sheets = [C.SHEET_TRACTOR_COMPONENTS, C.SHEET_CAB_COMPONENTS]
    pinned = a.feeds.pinned_components.select(F.col("component_descp").alias("item"),
                                              F.lit(True).alias("pinned")).distinct()
    z = zeros.join(pinned, "item", "left")
    pin = F.when(F.col("sheet").isin(comp_sheets), F.coalesce(F.col("pinned"), F.lit(False))).otherwise(F.lit(False))
    g = z.groupBy(DAY, "sheet", "unit").agg(
        F.array_sort(F.collect_list(F.struct(pin.alias("p"), F.col("item_order").alias("o"), F.col("item").alias("i")))).alias("_c"))
    return g.select(DAY, "sheet", "unit", F.transform("_c", lambda s: s["i"]).alias("items"),
                    F.size("_c").cast("int").alias("n_items"))


def plant_daily_summary(spark, root, cfg: AuditConfig = DEFAULT):
    """Per day and plant: units, sign-offs, late sign-offs and unsigned station rows."""
    v = _all_days(spark, root, cfg).flagged
    return v.groupBy(DAY, "plant_code").agg(
        F.countDistinct(SERIAL).alias("units"), F.count(F.lit(1)).alias("rows"),
        F.count_if("is_late").alias("late"),
        F.count_if(~F.col("is_late") & F.col("employee_name").isNull()).alias("unsigned"))


def recipient_duplicates(spark, root, cfg: AuditConfig = DEFAULT):
    """Addresses that would get the audit more than once (repeats, padding or case)."""
    r = report_recipients(spark, root, write=False, cfg=cfg)
    g = r.groupBy(F.lower(str_strip("email_address")).alias("address")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("email_address").alias("variants"))
    return g.filter(F.col("n_rows") >= 2)


def daily_family_counts(spark, root, cfg: AuditConfig = DEFAULT):
    """Per day: in-scope tractors and cabs and their scoped rows."""
    return scope.family_counts(_all_days(spark, root, cfg).scoped, cfg)


def station_signoff_hours(spark, root, cfg: AuditConfig = DEFAULT):
    """Sign-offs per tracked station and hour of day over the whole feed."""
    f = _feeds(spark, root)
    rows = scope.tracked_filter(f.unit_status, f.tracked_stations, cfg).withColumn(
        "hour", F.hour(parse_timestamp("validation_date"))).filter(F.col("hour").isNotNull())
    return rows.groupBy(*STATION_ITEMS, F.col("hour").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("signoffs"), F.count("employee_name").alias("named"))


def restamped_units(spark, root, cfg: AuditConfig = DEFAULT):
    """Units whose tracked rows carry more than one end-of-line day."""
    f = _feeds(spark, root)
    rows = scope.tracked_filter(f.unit_status, f.tracked_stations, cfg).select(
        SERIAL, eol_day("unit_end_of_line_date").alias("d")).filter(F.col(SERIAL).isNotNull() & F.col("d").isNotNull())
    per_day = rows.groupBy(SERIAL, "d").agg(F.count(F.lit(1)).alias("r"))
    g = per_day.groupBy(SERIAL).agg(F.array_sort(F.collect_list("d")).alias("days"),
                                    F.sum("r").cast("bigint").alias("rows"))
    return g.withColumn("n_days", F.size("days").cast("int")).filter(F.col("n_days") >= 2).select(
        SERIAL, "days", "n_days", "rows")


# ---- follow-up beyond one day's sheets -------------------------------------

def changed_after_run(spark, root, cfg: AuditConfig = DEFAULT):
    """Station cells that each day's scheduled run showed differently from the closed day."""
    return followup.changed_after_run(_all_days(spark, root, cfg))


def station_zero_streaks(spark, root, cfg: AuditConfig = DEFAULT):
    """Runs of a station's successive report days with a missing sign-off."""
    return followup.station_zero_streaks(_all_days(spark, root, cfg))


def signoff_order_violations(spark, root, cfg: AuditConfig = DEFAULT):
    """Sign-offs made after the unit was signed at a station further down the line."""
    return followup.order_violations(_all_days(spark, root, cfg))


def station_wait_times(spark, root, cfg: AuditConfig = DEFAULT):
    """How long units wait for each station's sign-off after their previous one, per month."""
    return followup.station_wait_times(_all_days(spark, root, cfg))


def simultaneous_signoffs(spark, root):
    """Employees who signed two stations or more within the same minute."""
    f = _feeds(spark, root)
    return followup.simultaneous_signoffs(f.unit_status, f.tracked_stations)


def _recorded_components(spark, root):
    return read_table(spark, root, "req_comps").unionByName(read_table(spark, root, "rework_comps"))


def component_serial_duplicates(spark, root):
    """Recorded component serials that stand on two units or more, rework included."""
    return traceability.serial_duplicates(_recorded_components(spark, root))


def recall_groups(spark, root):
    """Units that a part recall must inspect together, as recorded serials link them."""
    return traceability.recall_groups(_recorded_components(spark, root))


def open_component_findings(spark, root, cfg: AuditConfig = DEFAULT):
    """Missing component serials of every day's sheets, and which of them rework has settled."""
    return followup.open_component_findings(_all_days(spark, root, cfg), read_table(spark, root, "rework_comps"))


# ---- jobs that write ----------------------------------------------------

def _daily_run(spark, day, run_ts, cfg, root_dir=None):
    from eolaudit.session import fresh_dir

    run_ts = run_ts or cfg.default_run_ts(day)
    return R.DailyRun(root_dir or fresh_dir(spark, "daily"), day, run_ts, cfg)


def daily_unit_eol_report(spark, root, day: dt.date = REPORT_DAY, run_ts: dt.datetime | None = None,
                          out_dir: str | None = None, folder: str = REPORT_FOLDER,
                          details_path: str = DETAILS_PATH, cfg: AuditConfig = DEFAULT):
    """Run the whole daily audit for a day and return the manifest of written sheets.

    Writes the contacts file, each non-empty sheet, the manifest and, when a
    sheet was written, the outbox, under out_dir (a fresh folder under the
    session's output root by default).
    """
    f = _feeds(spark, root)
    run = _daily_run(spark, day, run_ts, cfg, out_dir)
    return R.daily_unit_eol_report(spark, f, read_table(spark, root, "report_files"),
                                   read_table(spark, root, "message_templates"), run, details_path, folder)


def sink_report_tables(spark, root, day: dt.date = REPORT_DAY, run_ts: dt.datetime | None = None,
                       out_dir: str | None = None, cfg: AuditConfig = DEFAULT):
    """Write the day's non-empty sheets and the manifest; return the manifest read back."""
    run = _daily_run(spark, day, run_ts, cfg, out_dir)
    audit = DayAudit.for_day(_feeds(spark, root), day, cfg).materialized()
    return R.write_sheets(spark, audit, run).select("run_name", "sheet", "path", "n_rows")


def notification_outbox(spark, root, day: dt.date = REPORT_DAY, folder: str = REPORT_FOLDER,
                        details_path: str = DETAILS_PATH, run_ts: dt.datetime | None = None,
                        out_dir: str | None = None, cfg: AuditConfig = DEFAULT):
    """The mail merge of the daily run, read back from the written outbox (empty if no sheet)."""
    run = _daily_run(spark, day, run_ts, cfg, out_dir)
    manifest = daily_unit_eol_report(spark, root, day, run.run_ts, run.root, folder, details_path, cfg)
    if manifest.isEmpty():
        return spark.createDataFrame([], OUTBOX_SCHEMA)
    return spark.read.parquet(run.outbox_path)


def daily_workbooks(spark, root, out_dir: str | None = None, cfg: AuditConfig = DEFAULT):
    """Write every day's workbook as one text file per sheet, and return the lines read back from them."""
    from eolaudit.session import fresh_dir

    out = out_dir or fresh_dir(spark, "workbooks")
    workbooks.write_workbooks(workbooks.workbook_lines(_all_days(spark, root, cfg)), out)
    return workbooks.read_workbooks(spark, out)


def ingest_plant_feeds(spark, root, out_dir: str | None = None):
    """Load raw export lines into the four typed feed tables, quarantine and counts.

    Returns the per-file counts read back from what was written.
    """
    from eolaudit.sources.ingest import ingest

    from eolaudit.session import fresh_dir

    out = out_dir or fresh_dir(spark, "ingest")
    ingest(read_table(spark, root, "feed_lines"), out)
    return spark.read.parquet(f"{out}/counts")


def run_daily_entry(spark, root, today: dt.date = REPORT_DAY, attempts: int = 3,
                    cfg: AuditConfig = DEFAULT):
    """The scheduled entry point: the daily audit for `today` at the set run time, retried.

    The caller's scheduler supplies today; the run time is the configured
    time of day. Returns the manifest of the successful attempt.
    """
    from eolaudit.session import fresh_dir

    out = fresh_dir(spark, "scheduled")
    run_ts = cfg.default_run_ts(today)
    return R.run_with_retries(
        lambda: daily_unit_eol_report(spark, root, today, run_ts, out, cfg=cfg), attempts)


# ---- approximate and learned summaries -----------------------------------

def approx_units_per_day(spark, root, lg_k: int = 12):
    """Approximate distinct units per parsed end-of-line day, any station.

    A mergeable HLL sketch per day: partial sketches are combined map-side,
    so a day holding a large share of rows costs no more than a small one.
    Small days are counted exactly by the sketch's list mode.
    """
    us = read_table(spark, root, "unit_status").select(
        SERIAL, eol_day("unit_end_of_line_date").alias("eol_date")).filter(
        F.col(SERIAL).isNotNull() & F.col("eol_date").isNotNull())
    return us.groupBy("eol_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(SERIAL, lg_k)).alias("units"))


def approx_distinct_signers(spark, root, lg_k: int = 14):
    """Approximate distinct clock numbers signing per plant and month of the sign-off time."""
    us = read_table(spark, root, "unit_status").select(
        "plant_code", "employee_clock_number", parse_timestamp("validation_date").alias("t")).filter(
        F.col("employee_clock_number").isNotNull() & F.col("t").isNotNull())
    return us.groupBy("plant_code", F.trunc(F.to_date("t"), "month").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("employee_clock_number", lg_k)).alias("signers"))


def approx_lead_time_quantiles(spark, root, accuracy: int = 10_000, cfg: AuditConfig = DEFAULT):
    """Approximate median and 90th percentile of lead minutes per month and family."""
    lt = signoff_lead_times(spark, root, cfg).withColumn("family", family_of(SERIAL, cfg))
    g = lt.groupBy(F.trunc(DAY, "month").alias("month"), "family").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("lead_minutes", [0.5, 0.9], accuracy).alias("q"))
    return g.select("month", "family", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def check_failure_risk(spark, root, cutoff: dt.date = RISK_CUTOFF, cfg: AuditConfig = DEFAULT):
    """Failure risk of each ranked check example on or after the cutoff, learned from earlier days."""
    from eolaudit.models.check_risk import check_failure_risk as _risk

    a = _all_days(spark, root, cfg)
    return _risk(a.checklist_rows, a.units.select(DAY, SERIAL), cutoff)


def daily_sheet_sizes(spark, root, cfg: AuditConfig = DEFAULT):
    """Sizes of all seven sheets for every report day, and whether that day's run writes anything."""
    a = _all_days(spark, root, cfg)
    sizes = R.sheet_sizes(a)
    days = a.units.select(DAY).distinct()
    grid = days.select(DAY, F.explode(F.array(*[F.lit(s) for s in C.REPORT_SHEETS])).alias("sheet"))
    out = grid.join(sizes, [DAY, "sheet"], "left").select(
        DAY, "sheet", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"))
    run = out.groupBy(DAY).agg(F.max(F.col("n_rows") > 0).alias("run"))
    return out.join(run, DAY, "inner")
