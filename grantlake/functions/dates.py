"""Lenient date parsing of export text.

Exports carry dates as text in several shapes.  A value is tried against an
explicit list of formats, in order, and the first that parses wins; any other
text, impossible calendar dates (Feb 30) and bare numbers become NULL.
Parsing is zone-free (``timestamp_ntz``), so the result never depends on the
session time zone or daylight-saving gaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantlake.functions.text import _col, clean_text

# Shapes of the accepted formats.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ISO_SPACE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_ISO_T = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
_SLASHED = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"

FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-ddTHH:mm:ss", "M/d/yyyy", "d/M/yyyy")

# The load path: ISO date, ISO date-time with a space, month-first, day-first.
LOAD_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy", "d/M/yyyy")
# Reading for reports and reconciliation also accepts the ISO 'T' form.
READ_FORMATS = FORMATS


def _parse_one(t: Column, fmt: str) -> Column:
    """Parse cleaned text ``t`` in one format; NULL when it does not fit.

    The shape is checked with a pattern and the calendar with a zone-free
    cast, which rejects impossible dates (Feb 30) and times (24:00:00).
    """
    if fmt == "yyyy-MM-dd":
        return F.when(t.rlike(_ISO_DATE), t.try_cast("timestamp_ntz"))
    if fmt == "yyyy-MM-dd HH:mm:ss":
        return F.when(t.rlike(_ISO_SPACE), t.try_cast("timestamp_ntz"))
    if fmt == "yyyy-MM-ddTHH:mm:ss":
        return F.when(t.rlike(_ISO_T), t.try_cast("timestamp_ntz"))
    if fmt == "M/d/yyyy":
        return F.regexp_replace(t, _SLASHED, "$3-$1-$2").try_cast("timestamp_ntz")
    if fmt == "d/M/yyyy":
        return F.regexp_replace(t, _SLASHED, "$3-$2-$1").try_cast("timestamp_ntz")
    raise ValueError(f"unknown date format {fmt!r}")


def _slash_guard(t: Column, parsed: Column, fmt: str) -> Column:
    return F.when(t.rlike(_SLASHED), parsed) if fmt in ("M/d/yyyy", "d/M/yyyy") else parsed


def lenient_timestamp(
    c: Column | str, formats: tuple[str, ...] = READ_FORMATS, *, cleaned: bool = False
) -> Column:
    """Text to TIMESTAMP_NTZ, keeping the time of day (midnight when none).

    ``cleaned=True`` says the input is already stripped with blanks as NULL.
    Year 0 is not a calendar year here and gives NULL.
    """
    t = _col(c) if cleaned else clean_text(c)
    parsed = F.coalesce(*[_slash_guard(t, _parse_one(t, f), f) for f in formats])
    return F.when(~t.rlike(r"^0000-|/0000$"), parsed)


def lenient_date(
    c: Column | str, formats: tuple[str, ...] = LOAD_FORMATS, *, cleaned: bool = False
) -> Column:
    """Text to DATE: the date part of the first format that parses."""
    return lenient_timestamp(c, formats, cleaned=cleaned).cast("date")


def year_of(c: Column | str, formats: tuple[str, ...] = READ_FORMATS, *, cleaned: bool = False) -> Column:
    """Calendar year (BIGINT) of a date-like text, NULL when it does not parse."""
    return F.year(lenient_timestamp(c, formats, cleaned=cleaned)).cast("bigint")
