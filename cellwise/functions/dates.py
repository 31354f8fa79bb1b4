"""Date and timestamp parsing as whole-column expressions.

Each supported layout is a fixed-width text shape checked with one regular
expression, whose fields are then cut out by position and assembled with
``try_make_timestamp_ntz``.  The result is a ``timestamp_ntz`` that never
depends on the session time zone, impossible calendar values (``02/30``,
hour 13 with AM/PM) give null instead of an error, and everything stays a
JVM expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text shapes of the supported layouts.
SHORT_DATE = r"^\d{2}/\d{2}/\d{2}\z"                                   # MM/dd/yy
US_12H = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)\z"             # MM/dd/yyyy hh:mm:ss AM|PM
US_24H = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}\z"                     # MM/dd/yyyy HH:mm:ss
US_DATE = r"^\d{2}/\d{2}/\d{4}\z"                                      # MM/dd/yyyy
ISO = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"                        # yyyy-MM-dd HH:mm:ss
# Prefix shape a violation ticket date must start with before it is parsed.
US_TIMESTAMP_PREFIX = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}"

# Two-digit years from this value upward belong to the 1900s.
CENTURY_PIVOT = 69


def _int(c: Column, pos: int, length: int) -> Column:
    # try_cast: the optimiser may evaluate a field before the shape guard, so it must never raise.
    return c.substr(pos, length).try_cast("int")


def _make(year: Column, month: Column, day: Column, hour=None, minute=None, second=None) -> Column:
    zero = F.lit(0)
    hour = zero if hour is None else hour
    minute = zero if minute is None else minute
    second = zero if second is None else second
    # make_timestamp treats second 60 as the next minute; text never may.
    ok = second < 60
    return F.when(ok, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def parse_short_date(c: Column) -> Column:
    """``MM/dd/yy`` at midnight; 69-99 mean 19xx and 00-68 mean 20xx."""
    yy = _int(c, 7, 2)
    year = yy + F.when(yy >= CENTURY_PIVOT, 1900).otherwise(2000)
    return F.when(c.rlike(SHORT_DATE), _make(year, _int(c, 1, 2), _int(c, 4, 2)))


def parse_us_12h(c: Column) -> Column:
    """``MM/dd/yyyy hh:mm:ss AM|PM``, fields with or without leading zeros; 12:00:00 AM is midnight, 12:00:00 PM noon."""
    c = F.when(c.rlike(US_12H), c).otherwise(F.regexp_replace(c, r"(?<!\d)(\d)(?!\d)", "0$1"))
    hh = _int(c, 12, 2)
    hour = (hh % 12) + F.when(c.substr(21, 2) == "PM", 12).otherwise(0)
    valid = c.rlike(US_12H) & (hh >= 1) & (hh <= 12)
    return F.when(valid, _make(_int(c, 7, 4), _int(c, 1, 2), _int(c, 4, 2), hour, _int(c, 15, 2), _int(c, 18, 2)))


def parse_us_24h(c: Column) -> Column:
    """``MM/dd/yyyy HH:mm:ss``."""
    return F.when(
        c.rlike(US_24H),
        _make(_int(c, 7, 4), _int(c, 1, 2), _int(c, 4, 2), _int(c, 12, 2), _int(c, 15, 2), _int(c, 18, 2)),
    )


def parse_us_date(c: Column) -> Column:
    """``MM/dd/yyyy`` at midnight."""
    return F.when(c.rlike(US_DATE), _make(_int(c, 7, 4), _int(c, 1, 2), _int(c, 4, 2)))


def parse_iso(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss``."""
    return F.when(
        c.rlike(ISO),
        _make(_int(c, 1, 4), _int(c, 6, 2), _int(c, 9, 2), _int(c, 12, 2), _int(c, 15, 2), _int(c, 18, 2)),
    )


def parse_lenient(c: Column) -> Column:
    """The first of the US 12-hour, US 24-hour, US date and ISO layouts that parses."""
    return F.coalesce(parse_us_12h(c), parse_us_24h(c), parse_us_date(c), parse_iso(c))


def parse_event_time(c: Column, lenient: bool) -> Column:
    """The event-time parser of a profile: strict 12-hour, or lenient."""
    return parse_lenient(c) if lenient else parse_us_12h(c)
