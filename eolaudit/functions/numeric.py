"""Rounding as the completion percentage defines it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eolaudit.functions.text import _col


def round_half_even(x) -> Column:
    """Round a double to the nearest integer, halves to even, as an INT."""
    return F.rint(_col(x).cast("double")).cast("int")


def percent_half_even(part, whole) -> Column:
    """part / whole * 100 in double precision, in that order, rounded half to even.

    The order matters: 23 of 40 gives 57 this way, where 23 * 100 / 40 gives 58.
    Null when whole is 0 or null.
    """
    ratio = F.when(_col(whole) != 0, _col(part).cast("double") / _col(whole).cast("double"))
    return round_half_even(ratio * F.lit(100.0))
