"""Lenient parsing of delivered text into typed values.

The raw extracts carry numbers and timestamps as text with occasional junk
(``n/a``, blanks, other date layouts).  Parsing never raises, so the same code
runs with ANSI mode on or off: text that does not match the accepted layout
becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and digits, surrounded by optional white space.
_INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
# Digits, a point and digits; the fraction is truncated away.
_DECIMAL_TEXT = r"^\s*([0-9]+)\.[0-9]+\s*$"
# Wall-clock timestamp text: a date, optionally followed by a time of day.
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: str | Column) -> Column:
    """Text to int: ``01037`` is 1037, `` 5`` is 5, ``4.5`` is 4, junk is NULL.

    Values outside the int range are NULL as well.
    """
    s = _col(c).cast("string")
    digits = (
        F.when(s.rlike(_INTEGER_TEXT), F.regexp_extract(s, _INTEGER_TEXT, 1))
        .when(s.rlike(_DECIMAL_TEXT), F.regexp_extract(s, _DECIMAL_TEXT, 1))
    )
    return digits.try_cast("int")


def wall_clock_ts(c: str | Column) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` to a wall-clock timestamp.

    Any other layout, an impossible date and blank text give NULL.  Values that
    are already timestamps pass through as ``timestamp_ntz``.
    """
    s = _col(c).cast("string")
    return F.when(s.rlike(_TIMESTAMP_TEXT), s.try_cast("timestamp_ntz"))


def calendar_date(c: str | Column) -> Column:
    """The calendar date of a wall-clock timestamp."""
    return _col(c).cast("date")


def month_text(c: str | Column) -> Column:
    """The month of a timestamp or date as ``yyyy-MM``."""
    return F.date_format(_col(c), "yyyy-MM")


def title_case(c: str | Column) -> Column:
    """Title case that splits on spaces only: ``mogi-guacu`` -> ``Mogi-guacu``.

    Each run between spaces gets an upper-case first character and lower-case
    rest; spacing and Unicode form are kept.
    """
    return F.initcap(_col(c))
