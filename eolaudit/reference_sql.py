r"""Reference SQL (DuckDB) for the named queries, used as an independent check.

Each constant states what one query returns, written directly in SQL over
the tables registered as views under their own names; the shared steps
(parsing the exported texts, scoping, voiding, densifying) are spelled out
once below and composed into each query. The defaults match the catalog's:
report day 2026-05-27, gate order 182, tractor prefix 'Z', label offset 5.
"""

from __future__ import annotations

DAY = "DATE '2026-05-27'"

# White space stripped from both ends of exported texts (Python's isspace set).
WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
MONTH_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"
ISO = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?: ([0-9]{1,2}):([0-9]{2}):([0-9]{2}))?$"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def _iso(x: str) -> str:
    return rf"regexp_replace({strip(x)}, '{MONTH_FIRST}', '\3-\1-\2 \4:\5:00')"


def _ts_of_iso(i: str) -> str:
    return (f"(CASE WHEN regexp_matches({i}, '{ISO}') AND coalesce(TRY_CAST(nullif(regexp_extract({i}, '{ISO}', 4), '') AS INT), 0) <= 23 "
            f"THEN TRY_CAST({i} AS TIMESTAMP) END)")


def parse(x: str) -> str:
    return _ts_of_iso(_iso(x))


FAMILY = "CASE WHEN starts_with(unit_serial_number, 'Z') THEN 'tractor' WHEN unit_serial_number IS NOT NULL THEN 'cab' END"
UNIT = "substr(unit_serial_number, 6)"


def base(day_filter: str) -> str:
    """Parsed sign-offs, scoped rows, units, gates, flagged and voided rows."""
    return f"""
us_i AS (
  SELECT *, {_iso('unit_end_of_line_date')} AS _eol_i, {_iso('validation_date')} AS _val_i FROM unit_status),
us_p AS (
  SELECT *, CAST({_ts_of_iso('_eol_i')} AS DATE) AS eol_date, {_ts_of_iso('_val_i')} AS validation_time FROM us_i),
scoped AS (
  SELECT eol_date AS report_date, * FROM us_p
  WHERE eol_date IS NOT NULL AND {day_filter}
    AND work_station_description IN (SELECT station_description FROM tracked_stations)),
units AS (
  SELECT report_date, unit_serial_number, {FAMILY} AS family, count(*) AS n_rows
  FROM scoped WHERE unit_serial_number IS NOT NULL GROUP BY ALL),
gates AS (
  SELECT report_date, unit_serial_number,
         max(CASE WHEN work_station_order = 182 THEN validation_time END) AS gate_time,
         count(*) FILTER (WHERE work_station_order = 182) AS n_gate_rows
  FROM scoped WHERE unit_serial_number IS NOT NULL GROUP BY ALL),
flagged AS (
  SELECT s.*, g.gate_time,
         coalesce(s.work_station_order < 182 AND s.validation_time > g.gate_time, false) AS is_late
  FROM scoped s LEFT JOIN gates g
    ON s.report_date = g.report_date AND s.unit_serial_number = g.unit_serial_number),
voided AS (
  SELECT * REPLACE (
    CASE WHEN is_late THEN NULL ELSE employee_clock_number END AS employee_clock_number,
    CASE WHEN is_late THEN NULL ELSE employee_name END AS employee_name,
    CASE WHEN is_late THEN NULL ELSE validation_time END AS validation_time)
  FROM flagged)"""


def matrices() -> str:
    """Cells and dense grids of the station, component and checklist sheets."""
    return f"""
st_cells AS (
  SELECT report_date, {FAMILY} AS family, work_station_order AS item_order, work_station_description AS item,
         false AS pinned, {UNIT} AS unit, count(employee_name) AS n
  FROM voided
  WHERE unit_serial_number IS NOT NULL AND work_station_order IS NOT NULL AND work_station_description IS NOT NULL
  GROUP BY ALL),
comp AS (
  SELECT r.unit_serial_number, r.component_descp, p.display_order IS NOT NULL AS pinned,
         CASE WHEN p.display_order IS NOT NULL THEN p.display_order ELSE r.display_order END AS item_order,
         length({strip("coalesce(r.component_serial_number, 'nan')")}) AS serial_length
  FROM req_comps r LEFT JOIN pinned_components p ON r.component_descp = p.component_descp),
co_cells AS (
  SELECT u.report_date, u.family, c.item_order, c.component_descp AS item, c.pinned,
         substr(c.unit_serial_number, 6) AS unit, count(*) FILTER (WHERE c.serial_length > 0) AS n
  FROM comp c JOIN units u ON c.unit_serial_number = u.unit_serial_number
  WHERE c.item_order IS NOT NULL AND c.component_descp IS NOT NULL
  GROUP BY ALL),
chk AS (
  SELECT c.unit_serial_number, c.status, r.rank, r.check_description, r.cab
  FROM checklist c JOIN check_ranks r ON c.check_description = r.check_description),
ch_cells AS (
  SELECT u.report_date, u.family, c.rank AS item_order, c.check_description AS item, false AS pinned,
         substr(c.unit_serial_number, 6) AS unit, count(*) FILTER (WHERE c.status = 1) AS n
  FROM chk c JOIN units u ON c.unit_serial_number = u.unit_serial_number
  WHERE u.family = 'tractor' OR c.cab
  GROUP BY ALL),
cells AS (
  SELECT 'station' AS kind, * FROM st_cells UNION ALL
  SELECT 'component', * FROM co_cells UNION ALL
  SELECT 'checklist', * FROM ch_cells),
grid_units AS (SELECT DISTINCT kind, report_date, family, unit FROM cells),
grid_items AS (SELECT DISTINCT kind, report_date, family, item_order, item, pinned FROM cells),
dense AS (
  SELECT u.kind, u.report_date, u.family, i.item_order, i.item, i.pinned, u.unit,
         coalesce(c.n, 1) AS n, c.n IS NULL AS filled
  FROM grid_units u
  JOIN grid_items i ON u.kind = i.kind AND u.report_date = i.report_date AND u.family = i.family
  LEFT JOIN cells c ON c.kind = u.kind AND c.report_date = u.report_date AND c.family = u.family
       AND c.item_order = i.item_order AND c.item = i.item AND c.unit = u.unit),
sheets AS (
  SELECT *, CASE kind || '/' || family
      WHEN 'station/tractor' THEN 'Tractor' WHEN 'station/cab' THEN 'Cab'
      WHEN 'component/tractor' THEN 'Tractor_Req_Comps' WHEN 'component/cab' THEN 'Cab_Req_Comps'
      WHEN 'checklist/tractor' THEN 'Tractor_Checklist' ELSE 'Cab_Checklist' END AS sheet
  FROM dense),
st_counts AS (
  SELECT report_date, item_order, item, count(*) FILTER (WHERE n = 1) AS complete, count(*) AS cells
  FROM sheets WHERE sheet = 'Tractor' GROUP BY ALL),
st_pct AS (
  SELECT *, CAST(round_even(complete / cells * 100, 0) AS INTEGER) AS pct FROM st_counts)"""


def one_day(body: str, extra: str = "") -> str:
    ctes = base(f"eol_date = {DAY}") + "," + matrices() + (("," + extra) if extra else "")
    return f"WITH {ctes}\n{body}"


def all_days(body: str, extra: str = "") -> str:
    ctes = base("true") + "," + matrices() + (("," + extra) if extra else "")
    return f"WITH {ctes}\n{body}"


def only_base(body: str, day: bool) -> str:
    return f"WITH {base(f'eol_date = {DAY}' if day else 'true')}\n{body}"


TRACTOR_STATION_MATRIX = one_day("""
SELECT s.report_date, s.item_order AS work_station_order, s.item AS work_station_description, s.unit, s.n, p.pct
FROM sheets s JOIN st_pct p ON s.report_date = p.report_date AND s.item_order = p.item_order AND s.item = p.item
WHERE s.sheet = 'Tractor'""")

CAB_STATION_MATRIX = one_day("""
SELECT report_date, item_order AS work_station_order, item AS work_station_description, unit, n
FROM sheets WHERE sheet = 'Cab'""")

TRACTOR_COMPONENT_MATRIX = one_day("""
SELECT report_date, pinned, item_order AS display_order, item AS component_descp, unit, n
FROM sheets WHERE sheet = 'Tractor_Req_Comps'""")

CAB_COMPONENT_MATRIX = one_day("""
SELECT report_date, pinned, item_order AS display_order, item AS component_descp, unit, n
FROM sheets WHERE sheet = 'Cab_Req_Comps'""")

TRACTOR_CHECKLIST_MATRIX = one_day("""
SELECT report_date, item_order AS rank, item AS check_description, unit, n
FROM sheets WHERE sheet = 'Tractor_Checklist'""")

CAB_CHECKLIST_MATRIX = one_day("""
SELECT report_date, item_order AS rank, item AS check_description, unit, n
FROM sheets WHERE sheet = 'Cab_Checklist'""")

REPORT_ALL_DAYS = all_days("""
SELECT report_date, sheet, item_order, item, unit, n FROM sheets""")

CROSSTAB_COUNT = all_days("""
SELECT report_date, item_order AS work_station_order, item AS work_station_description, unit, n
FROM st_cells WHERE family = 'tractor'""")

FILL_ABSENT_CELLS = all_days("""
SELECT report_date, item_order AS work_station_order, item AS work_station_description, unit, n, filled
FROM sheets WHERE sheet = 'Tractor'""")

MATRIX_ROW_COUNTS = all_days("""
SELECT report_date, item_order AS work_station_order, item AS work_station_description, complete, cells
FROM st_counts""")

COMPLETION_PCT = all_days("""
SELECT report_date, item_order AS work_station_order, item AS work_station_description, pct FROM st_pct""")

STATION_COMPLETION_BY_MONTH = all_days("""
SELECT date_trunc('month', report_date)::DATE AS month, item_order AS work_station_order,
       item AS work_station_description, count(*) AS days, sum(complete)::BIGINT AS complete,
       sum(cells)::BIGINT AS cells, 100.0 * sum(complete) / sum(cells) AS pct
FROM st_counts GROUP BY ALL""")

MATRIX_EXCEPTIONS = one_day("""
SELECT report_date, sheet, item_order, item, unit FROM sheets WHERE n = 0
UNION ALL
SELECT report_date, 'Tractor', item_order, item, '%' FROM st_pct WHERE pct = 0""")

REPEATED_SIGNOFFS = all_days("""
SELECT report_date, sheet, item_order AS work_station_order, item AS work_station_description, unit, n
FROM sheets WHERE kind = 'station' AND n > 1""")

SCOPED_SIGNOFFS = only_base("""
SELECT report_date, unit_serial_number, sequence, unit_end_of_line_date, work_station_order,
       work_station_description, employee_clock_number, employee_name, validation_time
FROM scoped""", True)

IN_SCOPE_UNITS = only_base("""
SELECT report_date, unit_serial_number, family, n_rows FROM units""", True)

GATE_TIMESTAMP = only_base("""
SELECT report_date, unit_serial_number, gate_time, n_gate_rows FROM gates""", True)

VOIDED_SIGNOFFS = only_base("""
SELECT report_date, unit_serial_number, sequence, work_station_order, work_station_description,
       employee_clock_number, employee_name, validation_time, is_late
FROM voided""", True)

LATE_SIGNOFFS = only_base("""
SELECT report_date, unit_serial_number, sequence, unit_set_date, unit_end_of_line_date, unit_complete_date,
       zone_description, work_station_description, employee_clock_number, employee_name, validation_time, gate_time
FROM flagged WHERE is_late""", True)

SORT_BY_SEQUENCE = only_base("""
SELECT report_date,
       row_number() OVER (ORDER BY sequence ASC NULLS LAST, unit_serial_number, validation_time) AS position,
       sequence, unit_serial_number, work_station_description, validation_time
FROM flagged WHERE is_late""", True)

COMPONENT_FLAGS = one_day("""
SELECT u.report_date, r.unit_serial_number, u.family, substr(r.unit_serial_number, 6) AS unit, r.component_descp,
       CASE WHEN p.display_order IS NOT NULL THEN p.display_order ELSE r.display_order END AS display_order,
       p.display_order IS NOT NULL AS pinned,
       length(""" + strip("coalesce(r.component_serial_number, 'nan')") + """) AS serial_length,
       CASE WHEN length(""" + strip("coalesce(r.component_serial_number, 'nan')") + """) > 0 THEN 'Yes' END AS present
FROM req_comps r LEFT JOIN pinned_components p ON r.component_descp = p.component_descp
JOIN units u ON r.unit_serial_number = u.unit_serial_number""")

CHECKLIST_FLAGS = one_day("""
SELECT u.report_date, c.unit_serial_number, u.family, substr(c.unit_serial_number, 6) AS unit, c.check_description,
       CASE WHEN r.rank IS NOT NULL THEN r.rank ELSE c.item_order END AS item_order,
       r.rank IS NOT NULL AS ranked, coalesce(r.cab, false) AS cab_listed, c.status,
       CASE WHEN c.status = 1 THEN 'Yes' END AS passed
FROM checklist c LEFT JOIN check_ranks r ON c.check_description = r.check_description
JOIN units u ON c.unit_serial_number = u.unit_serial_number""")

CAB_CHECKLIST_ROWS = one_day("""
SELECT u.report_date, coalesce(substr(c.unit_serial_number, 6), '1') AS unit_serial_number,
       coalesce(c.checklist_id, 1) AS checklist_id, coalesce(c.checklist_item_id, 1) AS checklist_item_id,
       r.rank AS item_order, coalesce(c.workstation_id, 1) AS workstation_id,
       coalesce(c.workstation_name, '1') AS workstation_name, c.check_description,
       coalesce(c.status, 1) AS status, CASE WHEN c.status = 1 THEN 'Yes' ELSE '1' END AS passed
FROM checklist c JOIN check_ranks r ON c.check_description = r.check_description
JOIN units u ON c.unit_serial_number = u.unit_serial_number
WHERE u.family = 'cab' AND r.cab""")

DAILY_FAMILY_COUNTS = only_base("""
SELECT report_date, count(*) FILTER (WHERE family = 'tractor') AS tractors, count(*) FILTER (WHERE family = 'cab') AS cabs,
       coalesce(sum(CASE WHEN family = 'tractor' THEN n_rows END), 0)::BIGINT AS tractor_rows,
       coalesce(sum(CASE WHEN family = 'cab' THEN n_rows END), 0)::BIGINT AS cab_rows
FROM (SELECT report_date, unit_serial_number, """ + FAMILY + """ AS family, count(*) AS n_rows FROM scoped GROUP BY ALL)
GROUP BY ALL""", False)

UNITS_WITHOUT_GATE = only_base("""
SELECT g.report_date, g.unit_serial_number, u.family, g.n_gate_rows AS gate_rows, u.n_rows AS scoped_rows
FROM gates g JOIN units u ON g.report_date = u.report_date AND g.unit_serial_number = u.unit_serial_number
WHERE g.gate_time IS NULL""", False)

LATE_SIGNOFF_RATE_BY_STATION = only_base(f"""
SELECT work_station_order, work_station_description, {FAMILY} AS family, count(*) AS scoped,
       count(*) FILTER (WHERE is_late) AS late, count(*) FILTER (WHERE is_late) / count(*) AS late_share
FROM flagged WHERE unit_serial_number IS NOT NULL GROUP BY ALL""", False)

EMPLOYEE_SIGNOFF_COUNTS = only_base("""
SELECT report_date, employee_clock_number, count(*) FILTER (WHERE NOT is_late) AS valid, count(*) FILTER (WHERE is_late) AS late,
       count(DISTINCT unit_serial_number) AS units
FROM flagged WHERE employee_clock_number IS NOT NULL GROUP BY ALL""", False)

TOP_LATE_SIGNOFF_EMPLOYEES = only_base("""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY late DESC, employee_clock_number) AS INTEGER) AS rank,
         employee_clock_number, late, valid
  FROM (SELECT employee_clock_number, count(*) FILTER (WHERE is_late) AS late, count(*) FILTER (WHERE NOT is_late) AS valid
        FROM flagged WHERE employee_clock_number IS NOT NULL GROUP BY ALL) t
  WHERE late > 0) r
WHERE rank <= 10""", False)

PLANT_DAILY_SUMMARY = only_base("""
SELECT report_date, plant_code, count(DISTINCT unit_serial_number) AS units, count(*) AS rows,
       count(*) FILTER (WHERE is_late) AS late, count(*) FILTER (WHERE NOT is_late AND employee_name IS NULL) AS unsigned
FROM flagged GROUP BY ALL""", False)

SIGNOFF_LEAD_TIMES = only_base("""
SELECT g.report_date, g.unit_serial_number, f.first_signoff, g.gate_time,
       epoch_us(g.gate_time - f.first_signoff) / 60000000.0 AS lead_minutes
FROM gates g JOIN (
  SELECT report_date, unit_serial_number, min(validation_time) AS first_signoff FROM voided
  WHERE work_station_order < 182 AND validation_time IS NOT NULL AND unit_serial_number IS NOT NULL
  GROUP BY ALL) f ON g.report_date = f.report_date AND g.unit_serial_number = f.unit_serial_number
WHERE g.gate_time IS NOT NULL""", False)

SERIAL_LABEL_COLLISIONS = only_base("""
SELECT report_date, family, substr(unit_serial_number, 6) AS unit,
       list_sort(list(DISTINCT unit_serial_number)) AS serials,
       CAST(count(DISTINCT unit_serial_number) AS INTEGER) AS n_serials
FROM units GROUP BY ALL HAVING count(DISTINCT unit_serial_number) >= 2""", False)

SEMI_JOIN_UNITS = only_base("""
SELECT u.report_date, count(*) AS units,
       coalesce(sum(c.n), 0)::BIGINT AS component_rows, coalesce(sum(k.n), 0)::BIGINT AS checklist_rows
FROM units u
LEFT JOIN (SELECT unit_serial_number, count(*) AS n FROM req_comps GROUP BY ALL) c
  ON u.unit_serial_number = c.unit_serial_number
LEFT JOIN (SELECT unit_serial_number, count(*) AS n FROM checklist GROUP BY ALL) k
  ON u.unit_serial_number = k.unit_serial_number
GROUP BY ALL""", False)

CHECKLIST_FIRST_PASS_YIELD = only_base("""
SELECT u.report_date, u.family, count(*) AS units, count(*) FILTER (WHERE p.all_passed) AS all_passed,
       count(*) FILTER (WHERE p.all_passed) / count(*) AS "yield"
FROM units u JOIN (
  SELECT c.unit_serial_number, bool_and(coalesce(c.status = 1, false)) AS all_passed
  FROM checklist c JOIN check_ranks r ON c.check_description = r.check_description
  WHERE starts_with(c.unit_serial_number, 'Z') OR r.cab
  GROUP BY ALL) p ON u.unit_serial_number = p.unit_serial_number
GROUP BY ALL""", False)

COMPONENT_MISSING_RATE = only_base("""
SELECT r.component_descp, u.family, count(*) AS rows,
       count(*) FILTER (WHERE length(""" + strip("coalesce(r.component_serial_number, 'nan')") + """) = 0) AS missing,
       count(*) FILTER (WHERE length(""" + strip("coalesce(r.component_serial_number, 'nan')") + """) = 0) / count(*) AS missing_share
FROM req_comps r JOIN units u ON r.unit_serial_number = u.unit_serial_number
WHERE r.component_descp IS NOT NULL GROUP BY ALL""", False)

FEED_ROW_COUNTS = """
SELECT 'unit_status' AS feed, count(*) AS n_rows, count(*) = 0 AS is_empty FROM unit_status
UNION ALL SELECT 'req_comps', count(*), count(*) = 0 FROM req_comps
UNION ALL SELECT 'checklist', count(*), count(*) = 0 FROM checklist
UNION ALL SELECT 'email_addresses', count(*), count(*) = 0 FROM email_addresses"""

DUPLICATE_FEED_ROWS = " UNION ALL ".join(
    f"""SELECT '{t}' AS feed, coalesce(sum(n), 0)::BIGINT AS rows, count(*) AS distinct_rows,
       coalesce(sum(n), 0)::BIGINT - count(*) AS repeated, count(*) FILTER (WHERE n > 1) AS groups
FROM (SELECT COLUMNS(*), count(*) AS n FROM {t} GROUP BY ALL) g"""
    for t in ("unit_status", "req_comps", "checklist", "email_addresses"))

UNIT_FAMILY_SPLIT = " UNION ALL ".join(
    f"""SELECT '{t}' AS feed, f.family, count(x.family) AS n_rows
FROM (VALUES ('tractor'), ('cab'), ('none')) f(family)
LEFT JOIN (SELECT coalesce({FAMILY}, 'none') AS family FROM {t}) x ON x.family = f.family
GROUP BY ALL"""
    for t in ("unit_status", "req_comps", "checklist"))

SERIAL_LABELS = f"""
SELECT unit_serial_number, {FAMILY} AS family, {UNIT} AS unit, bool_or(s) AS in_status
FROM (SELECT unit_serial_number, true AS s FROM unit_status
      UNION ALL SELECT unit_serial_number, false FROM req_comps
      UNION ALL SELECT unit_serial_number, false FROM checklist) t
WHERE unit_serial_number IS NOT NULL GROUP BY ALL"""

ORPHAN_COMPONENT_ROWS = """
SELECT unit_serial_number, count(*) AS n_rows, count(DISTINCT component_descp) AS components
FROM req_comps
WHERE unit_serial_number IS NOT NULL
  AND unit_serial_number NOT IN (SELECT unit_serial_number FROM unit_status WHERE unit_serial_number IS NOT NULL)
GROUP BY ALL"""

FILTER_ALLOW_LIST = """
SELECT work_station_description,
       coalesce(work_station_description IN (SELECT station_description FROM tracked_stations), false) AS tracked,
       count(*) AS n_rows
FROM unit_status GROUP BY ALL"""

LOOKUP_WITH_FALLBACK = """
SELECT c.check_description, c.item_order, r.rank IS NOT NULL AS ranked,
       CASE WHEN r.rank IS NOT NULL THEN r.rank ELSE c.item_order END AS "order", count(*) AS n_rows
FROM checklist c LEFT JOIN check_ranks r ON c.check_description = r.check_description
GROUP BY ALL"""

ROUND_HALF_EVEN = """
SELECT check_description, count(*) FILTER (WHERE status = 1) AS passed, count(status) AS recorded,
       CASE WHEN count(status) > 0
            THEN CAST(round_even(count(*) FILTER (WHERE status = 1) / count(status) * 100, 0) AS INTEGER) END AS pct
FROM checklist WHERE check_description IS NOT NULL GROUP BY ALL"""

STR_STRIP = f"""
SELECT DISTINCT unit_end_of_line_date AS value, {strip('unit_end_of_line_date')} AS stripped FROM unit_status"""

STR_FIRST_TOKEN = """
SELECT DISTINCT email_address, split_part(email_address, '.', 1) AS first_token
FROM email_addresses WHERE email_address IS NOT NULL"""

STR_CAST_LENGTH = f"""
SELECT DISTINCT component_serial_number AS value,
       {strip("coalesce(component_serial_number, 'nan')")} AS text,
       CAST(length({strip("coalesce(component_serial_number, 'nan')")}) AS INTEGER) AS length
FROM req_comps"""

PARSE_TIMESTAMP = f"""
SELECT DISTINCT validation_date AS value, {parse('validation_date')} AS parsed FROM unit_status"""

TIMESTAMP_TO_DATE = f"""
SELECT DISTINCT unit_end_of_line_date AS value, CAST({parse('unit_end_of_line_date')} AS DATE) AS eol_date
FROM unit_status"""

DATE_OFFSETS = f"""
SELECT today, CAST(today - INTERVAL 1 DAY AS DATE) AS yesterday, CAST(today + INTERVAL 1 DAY AS DATE) AS tomorrow
FROM (SELECT DISTINCT CAST({parse('unit_end_of_line_date')} AS DATE) AS today FROM unit_status) t
WHERE today IS NOT NULL"""

FORMAT_RUN_STAMP = """
SELECT path, 'Unit_EOL_Report_' || strftime(modified_at, '%Y-%m-%d_%H_%M') AS run_name,
       starts_with(file_name, 'Unit_EOL_Report_' || strftime(modified_at, '%Y-%m-%d_%H_%M')) AS matches
FROM report_files"""

LATEST_REPORT = """
SELECT folder, arg_max(path, (modified_at, path)) AS path, arg_max(file_name, (modified_at, path)) AS file_name,
       max(modified_at) AS modified_at
FROM (SELECT *, regexp_extract(path, '^(.*/)', 1) AS folder FROM report_files
      WHERE starts_with(file_name, 'Unit_EOL_Report_')) t
GROUP BY ALL"""

REPORT_RECIPIENTS = """
SELECT split_part(email_address, '.', 1) AS first_name, email_address
FROM email_addresses
WHERE report_code = 'UNITEOL' AND plant IS NOT NULL AND email_address IS NOT NULL"""

RECIPIENT_DUPLICATES = f"""
SELECT lower({strip('email_address')}) AS address, count(*) AS n_rows, count(DISTINCT email_address) AS variants
FROM email_addresses
WHERE report_code = 'UNITEOL' AND plant IS NOT NULL AND email_address IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2"""

STATION_SIGNOFF_HOURS = f"""
SELECT work_station_order, work_station_description, CAST(hour(t) AS INTEGER) AS hour,
       count(*) AS signoffs, count(employee_name) AS named
FROM (SELECT *, {parse('validation_date')} AS t FROM unit_status
      WHERE work_station_description IN (SELECT station_description FROM tracked_stations)) x
WHERE t IS NOT NULL GROUP BY ALL"""

RESTAMPED_UNITS = f"""
SELECT unit_serial_number, list_sort(list(DISTINCT d)) AS days, CAST(count(DISTINCT d) AS INTEGER) AS n_days,
       count(*) AS rows
FROM (SELECT unit_serial_number, CAST({parse('unit_end_of_line_date')} AS DATE) AS d FROM unit_status
      WHERE work_station_description IN (SELECT station_description FROM tracked_stations)) x
WHERE unit_serial_number IS NOT NULL AND d IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT d) >= 2"""

UNPARSEABLE_DATES_AUDIT = f"""
SELECT column_name, value, count(*) AS n_rows FROM (
  SELECT 'unit_end_of_line_date' AS column_name, unit_end_of_line_date AS value FROM unit_status
  UNION ALL SELECT 'validation_date', validation_date FROM unit_status) t
WHERE value IS NOT NULL AND {strip('value')} <> '' AND {parse('value')} IS NULL
GROUP BY ALL"""

SCAN_CONTACTS = r"""
SELECT list_name, line_no, toks[1] AS name, toks[2] AS email FROM (
  SELECT list_name, line_no,
         regexp_extract_all(line, '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS toks
  FROM contact_lines) t
WHERE len(toks) >= 2"""

OVERRIDE_DISPLAY_ORDER = """
SELECT component_descp, display_order, pinned, new_order,
       CAST(dense_rank() OVER (ORDER BY pinned, new_order NULLS LAST, component_descp NULLS LAST) AS INTEGER) AS sort_position
FROM (SELECT DISTINCT r.component_descp, r.display_order, p.display_order IS NOT NULL AS pinned,
             CASE WHEN p.display_order IS NOT NULL THEN p.display_order ELSE r.display_order END AS new_order
      FROM req_comps r LEFT JOIN pinned_components p ON r.component_descp = p.component_descp) t"""

REPORT_HAS_DATA = one_day(f"""
SELECT {DAY} AS report_date, s.sheet, coalesce(n.n_rows, 0)::BIGINT AS n_rows,
       bool_or(coalesce(n.n_rows, 0) > 0) OVER () AS run
FROM (VALUES ('Tractor'), ('Cab'), ('Tractor_Req_Comps'), ('Cab_Req_Comps'), ('Cab_Checklist'),
             ('Tractor_Checklist'), ('Late_SignOffs')) s(sheet)
LEFT JOIN (SELECT sheet, count(*) AS n_rows FROM sheets GROUP BY ALL
           UNION ALL SELECT 'Late_SignOffs', count(*) FROM flagged WHERE is_late) n ON s.sheet = n.sheet""")

UNIT_COMPLETION_SUMMARY = only_base("""
SELECT u.report_date, u.unit_serial_number, u.family,
       coalesce(st.stations, 0) AS stations, coalesce(st.signed, 0) AS signed, coalesce(l.late, 0) AS late,
       coalesce(c.components, 0) AS components, coalesce(c.present, 0) AS present,
       coalesce(k.checks, 0) AS checks, coalesce(k.passed, 0) AS passed
FROM units u
LEFT JOIN (SELECT report_date, unit_serial_number, count(*) AS stations, count(*) FILTER (WHERE signed) AS signed
           FROM (SELECT report_date, unit_serial_number, work_station_order, work_station_description,
                        bool_or(employee_name IS NOT NULL) AS signed
                 FROM voided GROUP BY ALL) s GROUP BY ALL) st
  ON u.report_date = st.report_date AND u.unit_serial_number = st.unit_serial_number
LEFT JOIN (SELECT report_date, unit_serial_number, count(*) FILTER (WHERE is_late) AS late FROM voided GROUP BY ALL) l
  ON u.report_date = l.report_date AND u.unit_serial_number = l.unit_serial_number
LEFT JOIN (SELECT unit_serial_number, count(*) AS components,
                  count(*) FILTER (WHERE length(""" + strip("coalesce(component_serial_number, 'nan')") + """) > 0) AS present
           FROM req_comps GROUP BY ALL) c ON u.unit_serial_number = c.unit_serial_number
LEFT JOIN (SELECT x.unit_serial_number, count(*) AS checks, count(*) FILTER (WHERE x.status = 1) AS passed
           FROM checklist x JOIN check_ranks r ON x.check_description = r.check_description
           WHERE starts_with(x.unit_serial_number, 'Z') OR r.cab GROUP BY ALL) k
  ON u.unit_serial_number = k.unit_serial_number""", False)

SORT_MATRIX_AXES = one_day("""
SELECT report_date, 'row' AS axis, item_order, item,
       CAST(row_number() OVER (PARTITION BY report_date ORDER BY pinned, item_order, item) AS INTEGER) AS position
FROM (SELECT DISTINCT report_date, pinned, item_order, item FROM sheets WHERE sheet = 'Tractor_Req_Comps') r
UNION ALL
SELECT report_date, 'column', CAST(NULL AS INTEGER), unit,
       CAST(row_number() OVER (PARTITION BY report_date ORDER BY unit) AS INTEGER)
FROM (SELECT DISTINCT report_date, unit FROM sheets WHERE sheet = 'Tractor_Req_Comps') c""")

STATION_MATRIX_WIDE = one_day("""
SELECT s.report_date, s.item_order AS work_station_order, s.item AS work_station_description, p.pct,
       map_from_entries(list(struct_pack(k := s.unit, v := s.n))) AS cells
FROM sheets s JOIN st_pct p ON s.report_date = p.report_date AND s.item_order = p.item_order AND s.item = p.item
WHERE s.sheet = 'Tractor' GROUP BY ALL""")

UNIT_EXCEPTION_LIST = all_days("""
SELECT report_date, sheet, unit,
       list(item ORDER BY CASE WHEN kind = 'component' THEN pinned ELSE false END, item_order, item) AS items,
       CAST(count(*) AS INTEGER) AS n_items
FROM sheets WHERE n = 0 GROUP BY ALL""")

DAILY_SHEET_SIZES = all_days("""
SELECT d.report_date, s.sheet, coalesce(n.n_rows, 0)::BIGINT AS n_rows,
       bool_or(coalesce(n.n_rows, 0) > 0) OVER (PARTITION BY d.report_date) AS run
FROM (SELECT DISTINCT report_date FROM units) d
CROSS JOIN (VALUES ('Tractor'), ('Cab'), ('Tractor_Req_Comps'), ('Cab_Req_Comps'), ('Cab_Checklist'),
             ('Tractor_Checklist'), ('Late_SignOffs')) s(sheet)
LEFT JOIN (SELECT report_date, sheet, count(*) AS n_rows FROM sheets GROUP BY ALL
           UNION ALL SELECT report_date, 'Late_SignOffs', count(*) FROM flagged WHERE is_late GROUP BY ALL) n
  ON n.report_date = d.report_date AND n.sheet = s.sheet""")

# The export that the scheduled run read: what was signed after 15:35 of the day is not there yet.
_AS_SEEN = base("true").replace("flagged AS", "flagged_closed AS").replace("voided AS", "voided_closed AS").replace(
    "FROM flagged)", "FROM flagged_closed)") + """,
seen AS (
  SELECT * REPLACE (CASE WHEN hidden THEN NULL ELSE employee_name END AS employee_name,
                    CASE WHEN hidden THEN NULL ELSE validation_time END AS validation_time)
  FROM (SELECT *, coalesce(validation_time > report_date + INTERVAL '15 hours 35 minutes', false) AS hidden FROM scoped)),
seen_gates AS (
  SELECT report_date, unit_serial_number, max(validation_time) AS gate_time
  FROM seen WHERE work_station_order = 182 GROUP BY ALL),
seen_voided AS (
  SELECT s.* REPLACE (CASE WHEN s.work_station_order < 182 AND s.validation_time > g.gate_time THEN NULL
                           ELSE s.employee_name END AS employee_name)
  FROM seen s LEFT JOIN seen_gates g ON s.report_date = g.report_date AND s.unit_serial_number = g.unit_serial_number)"""


def _station_cells(rows: str) -> str:
    return f"""
  SELECT report_date, CASE WHEN starts_with(unit_serial_number, 'Z') THEN 'Tractor' ELSE 'Cab' END AS sheet,
         work_station_order, work_station_description, {UNIT} AS unit, count(employee_name) AS n
  FROM {rows}
  WHERE unit_serial_number IS NOT NULL AND work_station_order IS NOT NULL AND work_station_description IS NOT NULL
  GROUP BY ALL"""


CHANGED_AFTER_RUN = f"""WITH {_AS_SEEN},
run AS ({_station_cells('seen_voided')}),
closed AS ({_station_cells('voided_closed')})
SELECT report_date, sheet, work_station_order, work_station_description, unit, run.n AS n_run, closed.n AS n_closed
FROM run JOIN closed USING (report_date, sheet, work_station_order, work_station_description, unit)
WHERE run.n <> closed.n"""

STATION_ZERO_STREAKS = all_days("""
SELECT sheet, item_order AS work_station_order, item AS work_station_description, min(report_date) AS first_day,
       max(report_date) AS last_day, count(*) AS days, sum(zeros)::BIGINT AS zero_cells
FROM (SELECT *, row_number() OVER (PARTITION BY sheet, item_order, item ORDER BY report_date)
             - row_number() OVER (PARTITION BY sheet, item_order, item, zeros > 0 ORDER BY report_date) AS run
      FROM station_days)
WHERE zeros > 0 GROUP BY sheet, item_order, item, run""", """
station_days AS (
  SELECT sheet, item_order, item, report_date, count(*) FILTER (WHERE n = 0) AS zeros
  FROM sheets WHERE kind = 'station' GROUP BY ALL)""")


def _previous(rows: str) -> str:
    return f"""
usable AS (
  SELECT * FROM {rows} WHERE unit_serial_number IS NOT NULL AND work_station_order IS NOT NULL AND validation_time IS NOT NULL),
times AS (
  SELECT report_date, unit_serial_number, validation_time, max(work_station_order) AS top FROM usable GROUP BY ALL),
previous AS (
  SELECT *, lag(validation_time) OVER w AS prev_time, lag(top) OVER w AS prev_order FROM times
  WINDOW w AS (PARTITION BY report_date, unit_serial_number ORDER BY validation_time))"""


SIGNOFF_ORDER_VIOLATIONS = f"""WITH {base('true')}, {_previous('scoped')}
SELECT report_date, unit_serial_number, work_station_order, work_station_description, employee_clock_number,
       employee_name, validation_time, prev_order, prev_time
FROM usable JOIN previous USING (report_date, unit_serial_number, validation_time)
WHERE work_station_order < prev_order"""

STATION_WAIT_TIMES = f"""WITH {base('true')}, {_previous('voided')}
SELECT CAST(date_trunc('month', report_date) AS DATE) AS month, work_station_order, work_station_description, count(*) AS n,
       quantile_disc(wait, 0.5) AS p50, quantile_disc(wait, 0.9) AS p90
FROM (SELECT *, date_diff('second', prev_time, validation_time) / 60 AS wait
      FROM usable JOIN previous USING (report_date, unit_serial_number, validation_time) WHERE prev_time IS NOT NULL)
GROUP BY ALL"""

SIMULTANEOUS_SIGNOFFS = f"""
SELECT employee_clock_number, date_trunc('minute', t) AS signed_minute, count(DISTINCT work_station_order) AS stations,
       count(DISTINCT unit_serial_number) AS units, count(*) AS signoffs
FROM (SELECT *, {parse('validation_date')} AS t FROM unit_status
      WHERE work_station_description IN (SELECT station_description FROM tracked_stations))
WHERE employee_clock_number IS NOT NULL AND work_station_order IS NOT NULL AND t IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT work_station_order) > 1"""

COMPONENT_SERIAL_DUPLICATES = f"""
SELECT component_serial, unit_serial_number, n_rows, n_units
FROM (SELECT *, count(*) OVER (PARTITION BY component_serial) AS n_units
      FROM (SELECT {strip('component_serial_number')} AS component_serial, unit_serial_number, count(*) AS n_rows
            FROM (SELECT * FROM req_comps UNION ALL BY NAME SELECT * FROM rework_comps)
            WHERE unit_serial_number IS NOT NULL GROUP BY ALL)
      WHERE component_serial <> '')
WHERE n_units > 1"""

RECALL_GROUPS = f"""
WITH RECURSIVE shared AS ({COMPONENT_SERIAL_DUPLICATES}),
linked AS (SELECT DISTINCT a.unit_serial_number AS unit, b.unit_serial_number AS other
           FROM shared a JOIN shared b USING (component_serial)),
reached AS (SELECT * FROM linked UNION SELECT r.unit, l.other FROM reached r JOIN linked l ON r.other = l.unit),
grouped AS (SELECT unit, min(other) AS group_id, count(*) AS n_units FROM reached GROUP BY unit)
SELECT unit AS unit_serial_number, group_id, n_units, n_serials
FROM grouped JOIN (SELECT group_id, count(DISTINCT component_serial) AS n_serials
                   FROM shared JOIN grouped ON unit = unit_serial_number GROUP BY group_id) USING (group_id)"""

_AFTER_REWORK = """
after_rows AS (
  SELECT r.unit_serial_number, r.component_descp, coalesce(p.display_order, r.display_order) AS item_order,
         length(""" + strip("coalesce(r.component_serial_number, 'nan')") + """) > 0 AS present
  FROM (SELECT * FROM req_comps UNION ALL BY NAME SELECT * FROM rework_comps) r
  LEFT JOIN pinned_components p ON r.component_descp = p.component_descp),
after AS (
  SELECT u.report_date, u.family, a.item_order, a.component_descp AS item, substr(a.unit_serial_number, 6) AS unit,
         count(*) FILTER (WHERE a.present) AS n_after
  FROM after_rows a JOIN units u ON a.unit_serial_number = u.unit_serial_number GROUP BY ALL)"""

OPEN_COMPONENT_FINDINGS = all_days("""
SELECT s.report_date, s.sheet, s.item_order AS display_order, s.item AS component_descp, s.unit, a.n_after, a.n_after = 0 AS is_open
FROM sheets s JOIN after a USING (report_date, family, item_order, item, unit)
WHERE s.kind = 'component' AND s.n = 0""", _AFTER_REWORK)


BY_QUERY = {
    "sort_matrix_axes": SORT_MATRIX_AXES,
    "station_matrix_wide": STATION_MATRIX_WIDE,
    "unit_exception_list": UNIT_EXCEPTION_LIST,
    "daily_sheet_sizes": DAILY_SHEET_SIZES,
    "tractor_station_matrix": TRACTOR_STATION_MATRIX,
    "cab_station_matrix": CAB_STATION_MATRIX,
    "tractor_component_matrix": TRACTOR_COMPONENT_MATRIX,
    "cab_component_matrix": CAB_COMPONENT_MATRIX,
    "tractor_checklist_matrix": TRACTOR_CHECKLIST_MATRIX,
    "cab_checklist_matrix": CAB_CHECKLIST_MATRIX,
    "cab_checklist_rows": CAB_CHECKLIST_ROWS,
    "report_all_days": REPORT_ALL_DAYS,
    "crosstab_count": CROSSTAB_COUNT,
    "fill_absent_cells": FILL_ABSENT_CELLS,
    "matrix_row_counts": MATRIX_ROW_COUNTS,
    "completion_pct": COMPLETION_PCT,
    "station_completion_by_month": STATION_COMPLETION_BY_MONTH,
    "matrix_exceptions": MATRIX_EXCEPTIONS,
    "repeated_signoffs": REPEATED_SIGNOFFS,
    "scoped_signoffs": SCOPED_SIGNOFFS,
    "in_scope_units": IN_SCOPE_UNITS,
    "gate_timestamp": GATE_TIMESTAMP,
    "voided_signoffs": VOIDED_SIGNOFFS,
    "late_signoffs": LATE_SIGNOFFS,
    "sort_by_sequence": SORT_BY_SEQUENCE,
    "component_flags": COMPONENT_FLAGS,
    "checklist_flags": CHECKLIST_FLAGS,
    "daily_family_counts": DAILY_FAMILY_COUNTS,
    "units_without_gate": UNITS_WITHOUT_GATE,
    "late_signoff_rate_by_station": LATE_SIGNOFF_RATE_BY_STATION,
    "employee_signoff_counts": EMPLOYEE_SIGNOFF_COUNTS,
    "top_late_signoff_employees": TOP_LATE_SIGNOFF_EMPLOYEES,
    "plant_daily_summary": PLANT_DAILY_SUMMARY,
    "signoff_lead_times": SIGNOFF_LEAD_TIMES,
    "serial_label_collisions": SERIAL_LABEL_COLLISIONS,
    "semi_join_units": SEMI_JOIN_UNITS,
    "checklist_first_pass_yield": CHECKLIST_FIRST_PASS_YIELD,
    "component_missing_rate": COMPONENT_MISSING_RATE,
    "feed_row_counts": FEED_ROW_COUNTS,
    "duplicate_feed_rows": DUPLICATE_FEED_ROWS,
    "unit_family_split": UNIT_FAMILY_SPLIT,
    "serial_labels": SERIAL_LABELS,
    "orphan_component_rows": ORPHAN_COMPONENT_ROWS,
    "filter_allow_list": FILTER_ALLOW_LIST,
    "lookup_with_fallback": LOOKUP_WITH_FALLBACK,
    "round_half_even": ROUND_HALF_EVEN,
    "str_strip": STR_STRIP,
    "str_first_token": STR_FIRST_TOKEN,
    "str_cast_length": STR_CAST_LENGTH,
    "parse_timestamp": PARSE_TIMESTAMP,
    "timestamp_to_date": TIMESTAMP_TO_DATE,
    "date_offsets": DATE_OFFSETS,
    "format_run_stamp": FORMAT_RUN_STAMP,
    "latest_report": LATEST_REPORT,
    "report_recipients": REPORT_RECIPIENTS,
    "recipient_duplicates": RECIPIENT_DUPLICATES,
    "station_signoff_hours": STATION_SIGNOFF_HOURS,
    "restamped_units": RESTAMPED_UNITS,
    "unparseable_dates_audit": UNPARSEABLE_DATES_AUDIT,
    "scan_contacts": SCAN_CONTACTS,
    "override_display_order": OVERRIDE_DISPLAY_ORDER,
    "report_has_data": REPORT_HAS_DATA,
    "unit_completion_summary": UNIT_COMPLETION_SUMMARY,
    "changed_after_run": CHANGED_AFTER_RUN,
    "station_zero_streaks": STATION_ZERO_STREAKS,
    "signoff_order_violations": SIGNOFF_ORDER_VIOLATIONS,
    "station_wait_times": STATION_WAIT_TIMES,
    "simultaneous_signoffs": SIMULTANEOUS_SIGNOFFS,
    "component_serial_duplicates": COMPONENT_SERIAL_DUPLICATES,
    "recall_groups": RECALL_GROUPS,
    "open_component_findings": OPEN_COMPONENT_FINDINGS,
}
