"""Number, money and coordinate parsing as whole-column expressions.

All parsing uses ``try_cast`` so bad text becomes null instead of failing the
job; the ``*_error`` companions tell "missing in the source" apart from
"present but not a number", which the cleaning treats differently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First "lat, lon" pair of a free-text address: digits.digits, a comma, exactly
# one white-space character, a minus sign, digits.digits.
COORDINATE_PATTERN = r"(\d+\.\d+),\s(-\d+\.\d+)"

# What counts as a number: decimal digits with sign, point and exponent, or NaN. Infinity and type suffixes do not.
NUMBER_PATTERN = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?[nN][aA][nN])\s*\z"

MONEY_TYPE = "decimal(18,2)"


def to_double(c: Column) -> Column:
    """Text to double; non-numeric text and NaN become null."""
    d = F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
    return F.nanvl(d, F.lit(None).cast("double"))


def number_error(c: Column) -> Column:
    """True when the text is present but is no number."""
    return c.isNotNull() & ~c.rlike(NUMBER_PATTERN)


def to_double_or_zero(c: Column) -> Column:
    """Text to double with missing (null or NaN) values as 0."""
    return F.coalesce(to_double(c), F.lit(0.0))


def extract_coordinates(c: Column, pattern: str = COORDINATE_PATTERN) -> tuple[Column, Column]:
    """Groups 1 and 2 of the first match of ``pattern``, as doubles.

    Null text, no match, or non-numeric groups give nulls.  With the default
    pattern a southern latitude silently loses its sign.
    """
    lat = to_double(F.nullif(F.regexp_extract(c, pattern, 1), F.lit("")))
    lon = to_double(F.nullif(F.regexp_extract(c, pattern, 2), F.lit("")))
    return lat, lon


def strip_dollars(c: Column) -> Column:
    # A literal replace: every '$' goes, wherever it stands.
    return F.replace(c, F.lit("$"), F.lit(""))


def parse_money(c: Column) -> Column:
    """Money text with every '$' removed, as decimal(18,2); null when missing or no number."""
    return strip_dollars(c).try_cast(MONEY_TYPE)


def money_error(c: Column) -> Column:
    """True when the money text is present but is no number after removing '$'."""
    return c.isNotNull() & parse_money(c).isNull()


def parse_money_or_zero(c: Column) -> Column:
    return F.coalesce(parse_money(c), F.lit(0).cast(MONEY_TYPE))


def strip_blanks(c: Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(F.regexp_replace(c, r"^\s+", ""), r"\s+\z", "")


def norm_label(c: Column) -> Column:
    """A category label stripped and upper-cased; null stays null."""
    return F.upper(strip_blanks(c))
