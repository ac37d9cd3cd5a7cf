"""Normalisation and parsing expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation. Bad input never raises: unreadable numbers and
dates become null (``try_cast`` / ``try_to_date``), which keeps jobs working
under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_text(c: str | Column) -> Column:
    """Trimmed, upper-cased text; null stays null."""
    return F.upper(F.trim(_col(c)))


def norm_county(c: str | Column) -> Column:
    """County name as typed by a reporter, made comparable.

    Trimmed and upper-cased, with a leading ``ST`` or ``ST.`` abbreviation
    written out as ``SAINT``.
    """
    return F.regexp_replace(norm_text(c), r"^ST\.? ", "SAINT ")


def parse_mmddyyyy(c: str | Column) -> Column:
    """Parse ``MMddyyyy`` text, restoring a dropped leading zero.

    Text shorter than eight characters is left-padded with ``0``; longer text
    is not cut. Anything that is not a real calendar date gives null.
    """
    text = _col(c)
    padded = F.when(F.length(text) < 8, F.lpad(text, 8, "0")).otherwise(text)
    clean = F.when(padded.rlike(r"^[0-9]{8}$"), padded)
    return F.try_to_date(clean, "MMddyyyy")


def digits_or_null(c: str | Column) -> Column:
    """Text of digits only, as an int; anything else (or overflow) is null."""
    text = _col(c)
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("int"))


def correction_number(c: str | Column = "correction_no") -> Column:
    """Version number of a record: the correction number, 0 when absent."""
    return F.coalesce(digits_or_null(c), F.lit(0))


def text_to_double(c: str | Column) -> Column:
    """Trimmed text read as a double; null for ``NA``, ``-``, ``NaN``, ``12d``, empty text."""
    text = F.trim(_col(c))
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den``, null when the divisor is zero or null."""
    return F.try_divide(_col(num), _col(den))


def utc_date(c: str | Column, session_time_zone: str) -> Column:
    """Calendar date (UTC) of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(c), session_time_zone))


def area_state(area_name: str | Column) -> Column:
    """State of a labour-force area: the text after its last ``', '``."""
    name = _col(area_name)
    return F.when(name.contains(", "),
                  F.regexp_extract(name, r"^(.*), (.*)$", 2))


def area_key_name(area_name: str | Column) -> Column:
    """Area name made comparable with a normalised county name.

    The part before the last ``', '``, trimmed, without a final ``County``,
    ``Parish`` or ``Borough``, upper-cased, with ``ST.``/``ST`` as ``SAINT``.
    """
    name = _col(area_name)
    head = F.when(name.contains(", "), F.regexp_extract(name, r"^(.*), (.*)$", 1))
    bare = F.regexp_replace(F.trim(head), r"(?i) (county|parish|borough)$", "")
    return F.regexp_replace(F.upper(bare), r"^ST\.? ", "SAINT ")
