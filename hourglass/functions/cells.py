"""Typing of raw export cells.

Every cell of a time-tracker export arrives as text.  These expressions turn a
cell into a typed value or null; a cell that fails typing never drops its row.
All of them are plain Catalyst expressions, so they run inside whole-stage
codegen and never call Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space characters trimmed from both ends of a cell.
EDGE_SPACE = " \t\n\r\f\u000b"
# Month/day/year with one- or two-digit month and day and a four-digit year.
DATE_MDY = r"^\d{1,2}/\d{1,2}/\d{4}$"
# Spark datetime pattern of the same dates.
DATE_MDY_FORMAT = "M/d/yyyy"
# Clock time HH:MM:SS, two digits each, hour 0-23, minute and second 0-59.
CLOCK_HMS = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"
# Duration H:MM:SS, one or more hour digits, minutes and seconds 0-59; hours not capped at 24.
DURATION_HMS = r"^\d+:[0-5]\d:[0-5]\d$"
# Cell texts that mean "no value" once trimmed.
MISSING_TEXTS = ("", "NA")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_cell(c: Column | str) -> Column:
    """Trim white space; an empty cell or the text ``NA`` becomes null."""
    trimmed = F.btrim(_col(c), F.lit(EDGE_SPACE))
    return F.when(~trimmed.isin(*MISSING_TEXTS), trimmed)


def date_from_text(t: Column) -> Column:
    """Month-first date from an already cleaned cell; see ``parse_date_mdy``."""
    return F.when(t.rlike(DATE_MDY), F.try_to_date(t, DATE_MDY_FORMAT))


def parse_date_mdy(c: Column | str) -> Column:
    """Month-first date (``3/7/2025`` or ``03/07/2025``); anything else is null.

    ISO text, two-digit years, trailing junk and impossible calendar days
    (``2/30/2024``) all give null.  The pattern guard runs first, so the
    datetime parser only sees well-formed text.
    """
    return date_from_text(clean_cell(c))


def is_valid_clock(c: Column | str) -> Column:
    """True when the cell is a valid ``HH:MM:SS`` clock, judged alone."""
    return F.coalesce(clean_cell(c).rlike(CLOCK_HMS), F.lit(False))


def clock_seconds(c: Column | str) -> Column:
    """Seconds after midnight of a valid ``HH:MM:SS`` clock cell, else null."""
    return clock_seconds_from_text(clean_cell(c))


def clock_seconds_from_text(t: Column) -> Column:
    """Seconds after midnight of an already cleaned clock cell, else null."""
    parts = F.split(t, ":")
    secs = (F.element_at(parts, 1).try_cast("int") * 3600 + F.element_at(parts, 2).try_cast("int") * 60
            + F.element_at(parts, 3).try_cast("int"))
    return F.when(t.rlike(CLOCK_HMS), secs)


def parse_timestamp(date_cell: Column | str, clock_cell: Column | str) -> Column:
    """Wall-clock timestamp from a date cell and a clock cell.

    Null when either part fails typing; no time zone is applied.
    """
    return timestamp_from_parts(parse_date_mdy(date_cell), clock_seconds(clock_cell))


def timestamp_from_parts(date: Column, seconds: Column) -> Column:
    """A typed date plus seconds after midnight as a wall-clock timestamp (null if either is null)."""
    return F.timestamp_add("SECOND", seconds, date.cast("timestamp_ntz"))


def parse_duration_seconds(c: Column | str) -> Column:
    """``H:MM:SS`` duration in whole seconds; hours may pass 24.

    Malformed text (``1:30``, ``abc``, ``-00:15:00``, ``1.5``) gives null, as
    does an hour count too large for a 64-bit number of seconds.  The duration
    is never derived from start and end.
    """
    return duration_from_text(clean_cell(c))


def duration_from_text(t: Column) -> Column:
    """Duration seconds of an already cleaned cell; see ``parse_duration_seconds``."""
    parts = F.split(t, ":")
    h = F.element_at(parts, 1).try_cast("long")
    m = F.element_at(parts, 2).try_cast("long")
    s = F.element_at(parts, 3).try_cast("long")
    secs = F.try_add(F.try_multiply(h, F.lit(3600)), m * 60 + s)
    return F.when(t.rlike(DURATION_HMS), secs)
