"""Column functions: text cleaning, date parsing, rounding and templates.

All are built from native Spark expressions, so they stay inside whole-stage
code generation and need no Python worker.
"""

from eolaudit.functions.text import (
    WHITESPACE_CLASS, str_strip, str_first_token, str_title, str_cast_length,
    serial_label, family_of, tokens, row_digest,
)
from eolaudit.functions.time import (
    parse_timestamp, timestamp_to_date, date_offsets, format_run_stamp,
)
from eolaudit.functions.numeric import round_half_even, percent_half_even

__all__ = [
    "WHITESPACE_CLASS", "str_strip", "str_first_token", "str_title", "str_cast_length",
    "serial_label", "family_of", "tokens", "row_digest", "parse_timestamp", "timestamp_to_date",
    "date_offsets", "format_run_stamp", "round_half_even", "percent_half_even",
    
]
