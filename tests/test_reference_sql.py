"""Every query with reference SQL returns the same multiset of rows as DuckDB."""

import pytest

from conftest import scale_dir
from eolaudit import catalog as K
from eolaudit.reference_sql import BY_QUERY
from oracle import compare, duck

QUERIES = {
    "tractor_station_matrix": K.tractor_station_matrix,
    "cab_station_matrix": K.cab_station_matrix,
    "tractor_component_matrix": K.tractor_component_matrix,
    "cab_component_matrix": K.cab_component_matrix,
    "tractor_checklist_matrix": K.tractor_checklist_matrix,
    "cab_checklist_matrix": K.cab_checklist_matrix,
    "cab_checklist_rows": K.cab_checklist_rows,
    "report_all_days": K.report_all_days,
    "crosstab_count": K.crosstab_count,
    "fill_absent_cells": K.fill_absent_cells,
    "matrix_row_counts": K.matrix_row_counts,
    "completion_pct": K.completion_pct,
    "station_completion_by_month": K.station_completion_by_month,
    "matrix_exceptions": K.matrix_exceptions,
    "repeated_signoffs": K.repeated_signoffs,
    "scoped_signoffs": K.scoped_signoffs,
    "in_scope_units": K.in_scope_units,
    "gate_timestamp": K.gate_timestamp,
    "voided_signoffs": K.voided_signoffs,
    "late_signoffs": K.late_signoffs,
    "sort_by_sequence": K.sort_by_sequence,
    "component_flags": K.component_flags,
    "checklist_flags": K.checklist_flags,
    "daily_family_counts": K.daily_family_counts,
    "units_without_gate": K.units_without_gate,
    "late_signoff_rate_by_station": K.late_signoff_rate_by_station,
    "employee_signoff_counts": K.employee_signoff_counts,
    "top_late_signoff_employees": K.top_late_signoff_employees,
    "plant_daily_summary": K.plant_daily_summary,
    "signoff_lead_times": K.signoff_lead_times,
    "serial_label_collisions": K.serial_label_collisions,
    "semi_join_units": K.semi_join_units,
    "checklist_first_pass_yield": K.checklist_first_pass_yield,
    "component_missing_rate": K.component_missing_rate,
    "feed_row_counts": K.feed_row_counts,
    "duplicate_feed_rows": K.duplicate_feed_rows,
    "unit_family_split": K.unit_family_split,
    "serial_labels": K.serial_labels,
    "orphan_component_rows": K.orphan_component_rows,
    "filter_allow_list": K.filter_allow_list,
    "lookup_with_fallback": K.lookup_with_fallback,
    "round_half_even": K.round_half_even_checks,
    "str_strip": K.str_strip_values,
    "str_first_token": K.str_first_token_values,
    "str_cast_length": K.str_cast_length_values,
    "parse_timestamp": K.parse_timestamp_values,
    "timestamp_to_date": K.timestamp_to_date_values,
    "date_offsets": K.date_offsets_values,
    "format_run_stamp": K.format_run_stamp_values,
    "latest_report": K.latest_report,
    "report_recipients": K.report_recipients,
    "recipient_duplicates": K.recipient_duplicates,
    "station_signoff_hours": K.station_signoff_hours,
    "restamped_units": K.restamped_units,
    "unparseable_dates_audit": K.unparseable_dates_audit,
    "scan_contacts": K.scan_contacts,
    "override_display_order": K.override_display_order,
    "report_has_data": K.report_has_data,
    "unit_completion_summary": K.unit_completion_summary,
    "sort_matrix_axes": K.sort_matrix_axes,
    "station_matrix_wide": K.station_matrix_wide,
    "unit_exception_list": K.unit_exception_list,
    "daily_sheet_sizes": K.daily_sheet_sizes,
    "changed_after_run": K.changed_after_run,
    "station_zero_streaks": K.station_zero_streaks,
    "signoff_order_violations": K.signoff_order_violations,
    "station_wait_times": K.station_wait_times,
    "simultaneous_signoffs": K.simultaneous_signoffs,
    "component_serial_duplicates": K.component_serial_duplicates,
    "recall_groups": K.recall_groups,
    "open_component_findings": K.open_component_findings,
}


def test_every_reference_has_a_query():
    assert set(BY_QUERY) == set(QUERIES)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, name, tables):
    root = scale_dir(tables)
    diff = compare(QUERIES[name](spark, root), duck(root), BY_QUERY[name])
    assert diff is None, diff
