"""Date and time functions over the exported text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eolaudit.functions.text import _col, str_strip

# Accepted layouts of exported date/time text: ISO 'yyyy-MM-dd' with an
# optional ' HH:mm:ss', and month-first 'MM/dd/yyyy HH:mm'. Month, day and
# hour may have one or two digits; minutes and seconds have two.
MONTH_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"
ISO = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{2}:[0-9]{2})?\z"


def parse_timestamp(c) -> Column:
    """Parse exported date/time text into a zone-less timestamp.

    The text is stripped of Unicode white space, month-first text is rewritten
    to ISO order, and only then cast; anything else (junk, impossible dates,
    blanks, null) gives null instead of an error. Each value is parsed on its
    own, so no row's format affects another's, and a zone-less type means no
    daylight-saving shift can move a wall-clock time.
    """
    s = str_strip(_col(c))
    iso = F.when(s.contains("/"), F.regexp_replace(s, MONTH_FIRST, "$3-$1-$2 $4:$5:00")).otherwise(s)
    return F.when(iso.rlike(ISO), iso.try_cast("timestamp_ntz"))


def timestamp_to_date(c) -> Column:
    """Calendar day of a timestamp (or of exported text, parsed first)."""
    col = _col(c)
    return F.to_date(col)


def eol_day(c) -> Column:
    """Calendar day of an exported end-of-line text, null when it does not parse."""
    return F.to_date(parse_timestamp(c))


def date_offsets(day) -> tuple[Column, Column, Column]:
    """(yesterday, today, tomorrow) around a date, by the calendar."""
    d = _col(day)
    return F.date_sub(d, 1), d, F.date_add(d, 1)


def format_run_stamp(ts, prefix: str) -> Column:
    """Run name: prefix plus the time as 'yyyy-MM-dd_HH_mm' (seconds dropped).

    The parts come from the time's text, so that no session time zone moves them.
    """
    text = _col(ts).cast("string")
    return F.concat(F.lit(prefix), F.regexp_replace(F.substring(text, 1, 16), "[ :]", "_"))
