"""Questions that look beyond one day's sheets: what changed after the run, what lasts, where the line waits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eolaudit.functions import family_of, parse_timestamp, serial_label, str_strip
from eolaudit.operators import matrix, scope
from eolaudit.operators.order import with_previous
from eolaudit.plans.audit import COMPONENT_ITEMS, DAY, GROUP, SERIAL, STATION_ITEMS, DayAudit, sheet_name
from eolaudit.session import staged


def _at(day: str, time: dt.time) -> Column:
    return F.col(day).cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(time.hour), mins=F.lit(time.minute), secs=F.lit(time.second))


def changed_after_run(audit: DayAudit) -> DataFrame:
    """Station cells that the run at the set time showed differently from the closed day.

    What the run saw lacks the names and times signed after it. Both versions, each
    with its own gate times, are counted side by side in one pass over the
    sign-offs. Both have the same cells, because the rows themselves stay.
    """
    cfg = audit.cfg
    seen = ~F.coalesce(F.col("validation_time") > _at(DAY, cfg.run_time), F.lit(False))
    gate = F.col("work_station_order") == cfg.gate_order
    rows = audit.scoped.filter(F.col(SERIAL).isNotNull()).withColumn("seen", seen)
    gates = staged(rows.filter(gate).groupBy(DAY, SERIAL).agg(
        F.max("validation_time").alias("gate_closed"), F.max(F.when(F.col("seen"), F.col("validation_time"))).alias("gate_run")))
    name = F.col("employee_name")
    if cfg.strict_blanks:
        name = F.when(str_strip(name) != "", name)

    def valid(gate_time: str) -> Column:
        late = (F.col("work_station_order") < cfg.gate_order) & (F.col("validation_time") > F.col(gate_time))
        return F.when(~F.coalesce(late, F.lit(False)), name)

    both = F.struct(F.count(F.when(F.col("seen"), valid("gate_run"))).alias("n_run"), F.count(valid("gate_closed")).alias("n_closed"))
    units = rows.join(gates, [DAY, SERIAL], "left").withColumns({"family": family_of(SERIAL, cfg), "unit": serial_label(SERIAL, cfg)})
    cells = matrix.crosstab_cells(units, GROUP, STATION_ITEMS, "unit", both)
    return cells.filter("n.n_run != n.n_closed").select(DAY, sheet_name("station").alias("sheet"), *STATION_ITEMS, "unit", "n.*")


def station_zero_streaks(audit: DayAudit) -> DataFrame:
    """Longest runs of a station's successive days with a missing sign-off on its sheet.

    A station has one row a day here, so its days can be ordered in one task.
    Days on which the sheet lacks the station don't break a run.
    """
    # Filled cells can only be zero if the configuration says so; else the sparse cells are enough.
    cells = audit.station_dense if audit.cfg.absent_value == 0 else audit.station_cells
    station = ["family", *STATION_ITEMS]
    days = cells.groupBy(DAY, *station).agg(F.count_if(F.col("n") == 0).alias("zeros"))
    order = Window.partitionBy(*station).orderBy(DAY)
    # Red days of one streak have equally many days without a zero before them.
    run = days.withColumn("run", F.sum((F.col("zeros") == 0).cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    streaks = run.filter("zeros > 0").groupBy(*station, "run").agg(
        F.min(DAY).alias("first_day"), F.max(DAY).alias("last_day"), F.count("*").alias("days"), F.sum("zeros").alias("zero_cells"))
    return streaks.select(sheet_name("station").alias("sheet"), *STATION_ITEMS, "first_day", "last_day", "days", "zero_cells")


def order_violations(audit: DayAudit) -> DataFrame:
    """Sign-offs whose unit was signed at a station further down the line just before."""
    found = with_previous(audit.scoped).filter("work_station_order < prev_order")
    return found.select(DAY, SERIAL, *STATION_ITEMS, "employee_clock_number", "employee_name", "validation_time", "prev_order", "prev_time")


def station_wait_times(audit: DayAudit) -> DataFrame:
    """Per month and station: how many minutes units waited since their previous sign-off, as exact lower quantiles.

    Waits are counted by value before they are shuffled; late sign-offs don't count.
    """
    minutes = F.timestamp_diff("SECOND", F.col("prev_time"), F.col("validation_time")) / F.lit(60.0)
    waits = with_previous(audit.voided).filter("prev_time IS NOT NULL").select(
        F.trunc(DAY, "month").cast("date").alias("month"), *STATION_ITEMS, minutes.alias("wait"))
    quantile = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY wait)")
    return waits.groupBy("month", *STATION_ITEMS).agg(F.count("*").alias("n"), quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))


def simultaneous_signoffs(unit_status: DataFrame, tracked_stations: DataFrame) -> DataFrame:
    """Employees who signed two stations or more within one minute, over all end-of-line days."""
    time = parse_timestamp("validation_date")
    rows = scope.tracked_filter(unit_status, tracked_stations).select(
        "employee_clock_number", "work_station_order", SERIAL, time.alias("time")).filter(
        "employee_clock_number IS NOT NULL AND work_station_order IS NOT NULL AND time IS NOT NULL")
    minute = F.col("time") - F.make_dt_interval(secs=F.second("time"))
    found = rows.groupBy("employee_clock_number", minute.alias("signed_minute")).agg(
        F.count_distinct("work_station_order").alias("stations"), F.count_distinct(SERIAL).alias("units"), F.count("*").alias("signoffs"))
    return found.filter("stations > 1")


def open_component_findings(audit: DayAudit, rework: DataFrame) -> DataFrame:
    """The component sheets' zero cells, with the cell's value once the rows recorded at rework are added."""
    after = DayAudit(audit.feeds.replace(req_comps=audit.feeds.req_comps.unionByName(rework)), audit.start, audit.end, audit.cfg)
    after.__dict__["unit_day"] = audit.unit_day  # rework doesn't change which units a day covers
    keys = [*GROUP, *COMPONENT_ITEMS, "unit"]
    findings = audit.component_dense.filter("n = 0").select(*keys)
    found = findings.join(after.component_cells.withColumnRenamed("n", "n_after"), keys, "left")
    n_after = F.coalesce("n_after", F.lit(audit.cfg.absent_value).cast("bigint"))
    return found.select(DAY, sheet_name("component").alias("sheet"), "display_order", "component_descp", "unit",
                        n_after.alias("n_after"), (n_after == 0).alias("is_open"))
