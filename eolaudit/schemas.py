"""Explicit schemas of the plant feeds and audit lists.

Columns are named by their position in the headerless exports; types are
fixed here and never inferred, so a day with odd values cannot change them.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L = T.StringType(), T.IntegerType(), T.LongType()


def _struct(cols):
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


UNIT_STATUS = _struct([
    ("plant_code", S), ("unit_serial_number", S), ("sequence", L),
    ("unit_set_date", S), ("unit_end_of_line_date", S), ("unit_complete_date", S),
    ("assembly_line_number", I), ("assembly_line_description", S),
    ("zone_number", I), ("zone_description", S), ("work_station_order", I),
    ("work_station_number", I), ("work_station_description", S),
    ("employee_clock_number", S), ("employee_name", S), ("validation_date", S),
])

REQ_COMPS = _struct([
    ("plant_code", S), ("unit_serial_number", S), ("source_seq", L),
    ("assembly_line_number", I), ("component_code", S), ("component_descp", S),
    ("display_order", I), ("component_serial_number", S),
])

CHECKLIST = _struct([
    ("unit_serial_number", S), ("checklist_id", I), ("checklist_item_id", L),
    ("item_order", I), ("workstation_id", I), ("workstation_name", S),
    ("check_description", S), ("status", I),
])

EMAIL_ADDRESSES = _struct([
    ("plant", S), ("report_code", S), ("email_address", S),
])

TRACKED_STATIONS = _struct([("station_description", S)])
CHECK_RANKS = _struct([("check_description", S), ("rank", I), ("cab", T.BooleanType())])
PINNED_COMPONENTS = _struct([("component_descp", S), ("display_order", I)])

FEED_LINES = _struct([("file_name", S), ("line_no", L), ("raw", T.BinaryType())])
CONTACT_LINES = _struct([("list_name", S), ("line_no", L), ("line", S)])
MESSAGE_TEMPLATES = _struct([("template_id", S), ("body", S)])
REPORT_FILES = _struct([
    ("path", S), ("file_name", S), ("modified_at", T.TimestampNTZType()),
    ("size_bytes", L),
])

# Export file name (last path part) -> (feed table, schema).
EXPORT_FEEDS = {
    "unit_status.txt": ("unit_status", UNIT_STATUS),
    "req_comps.txt": ("req_comps", REQ_COMPS),
    "checklist_summary.txt": ("checklist", CHECKLIST),
    "email_addresses.txt": ("email_addresses", EMAIL_ADDRESSES),
}

TABLES = {
    "unit_status": UNIT_STATUS,
    "req_comps": REQ_COMPS,
    "rework_comps": REQ_COMPS,
    "checklist": CHECKLIST,
    "email_addresses": EMAIL_ADDRESSES,
    "tracked_stations": TRACKED_STATIONS,
    "check_ranks": CHECK_RANKS,
    "pinned_components": PINNED_COMPONENTS,
    "feed_lines": FEED_LINES,
    "contact_lines": CONTACT_LINES,
    "message_templates": MESSAGE_TEMPLATES,
    "report_files": REPORT_FILES,
}
