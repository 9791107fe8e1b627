"""The completion audit of a report day or a range of days.

DayAudit builds every intermediate table of the audit lazily from the feeds.
Small aggregates that several results share are written out when they are
first asked for; everything else waits until a caller acts on a result.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eolaudit import config as C
from eolaudit.config import DEFAULT, AuditConfig
from eolaudit.functions import family_of, serial_label, str_strip
from eolaudit.operators import flags, matrix, scope
from eolaudit.session import staged
from eolaudit.sources.tables import Feeds

DAY, SERIAL = scope.DAY, scope.SERIAL
GROUP = [DAY, "family"]
STATION_ITEMS = ["work_station_order", "work_station_description"]
COMPONENT_ITEMS = ["pinned", "display_order", "component_descp"]
CHECK_ITEMS = ["rank", "check_description"]


_SHEETS = {
    "station": {"tractor": C.SHEET_TRACTOR, "cab": C.SHEET_CAB},
    "component": {"tractor": C.SHEET_TRACTOR_COMPONENTS, "cab": C.SHEET_CAB_COMPONENTS},
    "checklist": {"tractor": C.SHEET_TRACTOR_CHECKLIST, "cab": C.SHEET_CAB_CHECKLIST},
}


def sheet_name(kind: str) -> Column:
    """The sheet of a row's family in one kind of matrix."""
    names = _SHEETS[kind]
    return F.when(F.col("family") == "tractor", F.lit(names["tractor"])).otherwise(F.lit(names["cab"]))


class DayAudit:
    """All tables of the audit for report days start..end (inclusive).

    start == end is the daily report; None bounds mean every day. Every
    table carries report_date, so each day of a range equals its own
    single-day audit.
    """

    def __init__(self, feeds: Feeds, start: dt.date | None = None, end: dt.date | None = None,
                 cfg: AuditConfig = DEFAULT, cut_lineage: bool = True):
        self.feeds, self.start, self.end, self.cfg = feeds, start, end, cfg
        self.cut_lineage = cut_lineage

    def _cut(self, df: DataFrame) -> DataFrame:
        """Write out a small aggregate that several plans read.

        The in-scope units and the sparse cells are far smaller than the feeds
        and each is read by several later joins (grid, percentages, sheets);
        writing them once to the shared folder keeps the feeds from being scanned
        again for every reader, lets a lost executor recover from the files, and
        shows the planner their real size, so that small ones are broadcast.
        """
        if not self.cut_lineage:
            return df
        return staged(df)

    def materialized(self) -> "DayAudit":
        """The same audit over written-out slices of its days.

        The scoped sign-offs (with gate times and late flags) and the component
        and checklist rows of the in-scope units are written once to the shared
        folder; every sheet is then computed from those slices, so
        the large feeds are scanned once however many sheets are counted and
        written, and a lost executor recomputes from the slices.
        """
        flagged = staged(self.flagged)
        twin = DayAudit(self.feeds, self.start, self.end, self.cfg, self.cut_lineage)
        twin.__dict__["scoped"] = flagged
        twin.__dict__["flagged"] = flagged
        twin.__dict__["unit_day"] = self.unit_day
        serials = twin.units.select(SERIAL)
        twin.__dict__["component_rows"] = staged(
            self.component_rows.join(serials, SERIAL, "left_semi"))
        twin.__dict__["checklist_rows"] = staged(
            self.checklist_rows.join(serials, SERIAL, "left_semi"))
        return twin

    @classmethod
    def for_day(cls, feeds: Feeds, day: dt.date, cfg: AuditConfig = DEFAULT,
                cut_lineage: bool = True) -> "DayAudit":
        """The audit of a single report day."""
        return cls(feeds, day, day, cfg, cut_lineage)

    @property
    def single_day(self) -> bool:
        return self.start is not None and self.start == self.end

    # ---- sign-offs -------------------------------------------------------
    @cached_property
    def scoped(self) -> DataFrame:
        """Scoped sign-offs; for a single day they are written out.

        One day's scoped rows are a small slice of the feed, and both the
        per-unit aggregate and the late flag read them, so writing the slice
        once means the feed is scanned and its texts parsed once, not twice.
        """
        f = self.feeds
        df = scope.scoped_signoffs(f.unit_status, f.tracked_stations, self.start, self.end, self.cfg)
        return self._cut(df) if self.single_day else df

    @cached_property
    def unit_day(self) -> DataFrame:
        return self._cut(scope.unit_days(self.scoped, self.cfg))

    @cached_property
    def units(self) -> DataFrame:
        return scope.in_scope_units(self.unit_day, self.cfg)

    @cached_property
    def gates(self) -> DataFrame:
        return scope.gate_timestamp(self.unit_day)

    @cached_property
    def flagged(self) -> DataFrame:
        return scope.flag_late(self.scoped, self.unit_day, self.cfg)

    @cached_property
    def voided(self) -> DataFrame:
        return scope.void_late(self.flagged)

    @cached_property
    def late(self) -> DataFrame:
        return scope.late_signoffs(self.flagged)

    # ---- station sheets --------------------------------------------------
    @cached_property
    def station_cells(self) -> DataFrame:
        """The sparse station cells, written out for the several tables that read them."""
        return self._cut(self.counted_station_cells())

    def counted_station_cells(self) -> DataFrame:
        """Sparse cells of both station sheets: non-null employee names per cell."""
        rows = self.voided.withColumns({
            "family": family_of(SERIAL, self.cfg), "unit": serial_label(SERIAL, self.cfg),
        })
        name = F.col("employee_name")
        if self.cfg.strict_blanks:
            name = F.when(str_strip(name) != "", name)
        return matrix.crosstab_cells(rows, GROUP, STATION_ITEMS, "unit", F.count(name))

    @cached_property
    def station_dense(self) -> DataFrame:
        return matrix.densify(self.station_cells, GROUP, STATION_ITEMS, "unit", self.cfg.absent_value)

    @cached_property
    def station_row_counts(self) -> DataFrame:
        return matrix.row_counts(self.station_cells, GROUP, STATION_ITEMS, "unit",
                                 self.cfg.complete_value, self.cfg.absent_value)

    def tractor_station_matrix(self) -> DataFrame:
        pct = matrix.completion_pct(
            self.station_row_counts.filter(F.col("family") == "tractor"), GROUP, STATION_ITEMS
        )
        dense = self.station_dense.filter(F.col("family") == "tractor")
        return dense.join(pct, GROUP + STATION_ITEMS, "inner").select(
            DAY, *STATION_ITEMS, "unit", "n", "pct"
        )

    def cab_station_matrix(self) -> DataFrame:
        return self.station_dense.filter(F.col("family") == "cab").select(DAY, *STATION_ITEMS, "unit", "n")

    # ---- component sheets ------------------------------------------------
    @cached_property
    def component_rows(self) -> DataFrame:
        """All component rows with pinned order and presence flags (no day yet)."""
        f = self.feeds
        return flags.component_flags(f.req_comps, f.pinned_components, self.cfg)

    @cached_property
    def component_flags(self) -> DataFrame:
        """Component rows of in-scope units, once per day the unit is in scope."""
        return self.component_rows.join(self.units.select(DAY, SERIAL), SERIAL, "inner")

    def _per_serial_cells(self, rows: DataFrame, items: list[str], value) -> DataFrame:
        """Cells of rows keyed by serial, spread over the days each serial is in scope.

        One day: join the day's units first, so only their rows are counted.
        Several days: count per serial first, then fan the small per-serial
        counts out to the days of that serial. Nearly every row has a serial and
        item of its own, so rows are dealt out by both before they are counted:
        no task keeps the counts of a whole part of the feed in memory, and a
        serial with a huge share of rows is spread over its items.
        """
        units = self.units.select(DAY, SERIAL)
        keys = [SERIAL] + items
        cond = F.lit(True)
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        rows = rows.filter(cond)
        if self.single_day:
            per_day = rows.join(units, SERIAL, "inner")
            counted = per_day.withColumn("_v", value)
        else:
            per_serial = rows.repartition(*keys).groupBy(*keys).agg(F.sum(value).alias("_v"))
            counted = per_serial.join(units, SERIAL, "inner")
        counted = counted.withColumns({
            "family": family_of(SERIAL, self.cfg), "unit": serial_label(SERIAL, self.cfg),
        })
        return self._cut(matrix.crosstab_cells(counted, GROUP, items, "unit", F.sum("_v").cast("bigint")))

    @cached_property
    def component_cells(self) -> DataFrame:
        present = F.when(F.col("present").isNotNull(), F.lit(1)).otherwise(F.lit(0))
        return self._per_serial_cells(self.component_rows, COMPONENT_ITEMS, present)

    @cached_property
    def component_dense(self) -> DataFrame:
        return matrix.densify(self.component_cells, GROUP, COMPONENT_ITEMS, "unit", self.cfg.absent_value)

    def component_matrix(self, family: str) -> DataFrame:
        return self.component_dense.filter(F.col("family") == family).select(
            DAY, *COMPONENT_ITEMS, "unit", "n"
        )

    # ---- checklist sheets ------------------------------------------------
    @cached_property
    def checklist_rows(self) -> DataFrame:
        f = self.feeds
        return flags.checklist_flags(f.checklist, f.check_ranks, self.cfg)

    @cached_property
    def checklist_flags(self) -> DataFrame:
        return self.checklist_rows.join(self.units.select(DAY, SERIAL), SERIAL, "inner")

    @cached_property
    def checklist_cells(self) -> DataFrame:
        rows = self.checklist_rows.filter(flags.in_family_matrix(self.cfg)).withColumn(
            "rank", F.col("item_order")
        )
        passed = F.when(F.col("status") == F.lit(self.cfg.pass_status), F.lit(1)).otherwise(F.lit(0))
        return self._per_serial_cells(rows, CHECK_ITEMS, passed)

    @cached_property
    def checklist_dense(self) -> DataFrame:
        return matrix.densify(self.checklist_cells, GROUP, CHECK_ITEMS, "unit", self.cfg.absent_value)

    def checklist_matrix(self, family: str) -> DataFrame:
        return self.checklist_dense.filter(F.col("family") == family).select(
            DAY, *CHECK_ITEMS, "unit", "n"
        )

    def cab_checklist_rows(self) -> DataFrame:
        """Cab checklist rows as the original sheet wrote them: every null replaced by 1."""
        rows = self.checklist_flags.filter(
            (F.col("family") == "cab") & flags.in_family_matrix(self.cfg)
        )
        out = rows.select(
            DAY,
            F.col("unit").alias(SERIAL),
            "checklist_id", "checklist_item_id", "item_order", "workstation_id",
            "workstation_name", "check_description", "status", "passed",
        )
        ints = ["checklist_id", "item_order", "workstation_id", "status"]
        strs = [SERIAL, "workstation_name", "check_description", "passed"]
        return out.withColumns({
            **{c: F.coalesce(F.col(c), F.lit(1)) for c in ints},
            "checklist_item_id": F.coalesce(F.col("checklist_item_id"), F.lit(1).cast("bigint")),
            **{c: F.coalesce(F.col(c), F.lit("1")) for c in strs},
        })

    # ---- the sheets together --------------------------------------------
    def sheets(self) -> dict[str, DataFrame]:
        """The seven sheets of the daily workbook, in long form."""
        return {
            C.SHEET_TRACTOR: self.tractor_station_matrix(),
            C.SHEET_CAB: self.cab_station_matrix(),
            C.SHEET_TRACTOR_COMPONENTS: self.component_matrix("tractor"),
            C.SHEET_CAB_COMPONENTS: self.component_matrix("cab"),
            C.SHEET_CAB_CHECKLIST: self.checklist_matrix("cab"),
            C.SHEET_TRACTOR_CHECKLIST: self.checklist_matrix("tractor"),
            C.SHEET_LATE: self.late,
        }

    def matrix_cells(self) -> DataFrame:
        """The six matrices as one long table (report_date, sheet, item_order, item, unit, n).

        Each matrix family is densified once for both tractors and cabs, so
        the union holds three densify plans, not six.
        """

        def long(dense: DataFrame, kind: str, order: str, item: str) -> DataFrame:
            return dense.select(
                DAY, sheet_name(kind).alias("sheet"), F.col(order).alias("item_order"),
                F.col(item).alias("item"), "unit", "n",
            )

        return (
            long(self.station_dense, "station", "work_station_order", "work_station_description")
            .unionByName(long(self.component_dense, "component", "display_order", "component_descp"))
            .unionByName(long(self.checklist_dense, "checklist", "rank", "check_description"))
        )

    def matrix_sizes(self) -> DataFrame:
        """Rows of each of the six matrices per day, counted from the sparse cells."""
        kinds = [("station", self.station_cells, STATION_ITEMS), ("component", self.component_cells, COMPONENT_ITEMS),
                 ("checklist", self.checklist_cells, CHECK_ITEMS)]
        sizes = [matrix.grid_sizes(cells, GROUP, items, "unit").select(DAY, sheet_name(kind).alias("sheet"), "n_rows")
                 for kind, cells, items in kinds]
        return reduce(DataFrame.unionByName, sizes)
