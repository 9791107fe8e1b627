"""Audit parameters.

Every constant that shapes a result lives here, so a plant with another gate
station, serial scheme or report code runs the same code with other values.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Sheet names of the daily workbook, in the order the report writes them.
SHEET_TRACTOR = "Tractor"
SHEET_CAB = "Cab"
SHEET_TRACTOR_COMPONENTS = "Tractor_Req_Comps"
SHEET_CAB_COMPONENTS = "Cab_Req_Comps"
SHEET_CAB_CHECKLIST = "Cab_Checklist"
SHEET_TRACTOR_CHECKLIST = "Tractor_Checklist"
SHEET_LATE = "Late_SignOffs"

MATRIX_SHEETS = (
    SHEET_TRACTOR,
    SHEET_CAB,
    SHEET_TRACTOR_COMPONENTS,
    SHEET_CAB_COMPONENTS,
    SHEET_CAB_CHECKLIST,
    SHEET_TRACTOR_CHECKLIST,
)
REPORT_SHEETS = MATRIX_SHEETS + (SHEET_LATE,)

# Text values that the export tools write for "no value"; a field equal to one
# of them (compared before trimming) is read as null.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


@dataclass(frozen=True)
class AuditConfig:
    """Parameters of the completion audit.

    gate_order: work-station order of the roll-off gate; sign-offs at earlier
        stations made after the gate sign-off are late.
    primary_prefix: first character(s) of a tractor serial; others are cabs.
    label_offset: characters dropped from a serial to get its matrix label.
    pass_status: checklist status that counts as passed.
    absent_value: value of a matrix cell whose station and unit have no row.
    complete_value: cell value that counts as complete in the percentage.
    report_code: subscription code of the audit in the address table.
    run_prefix: prefix of the run name and of the report files.
    run_time: time of day of the scheduled run, used when no run time is given.
    subject: subject line of the notification messages.
    template_id: id of the message template the outbox renders.
    strict_blanks: treat null component serials and blank employee names as
        missing instead of present.
    """

    gate_order: int = 182
    primary_prefix: str = "Z"
    label_offset: int = 5
    pass_status: int = 1
    absent_value: int = 1
    complete_value: int = 1
    report_code: str = "UNITEOL"
    run_prefix: str = "Unit_EOL_Report_"
    run_time: dt.time = dt.time(15, 35)
    subject: str = "Unit End Of Line Report"
    template_id: str = "unit_eol"
    strict_blanks: bool = False

    def default_run_ts(self, report_date: dt.date) -> dt.datetime:
        """The scheduled run time on the report day."""
        return dt.datetime.combine(report_date, self.run_time)


DEFAULT = AuditConfig()
