"""Column functions for raw text: reading values, numbers, tokens, time spans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A plain integer with optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, CR, LF, FF, VT)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def before_first(col: Column, delimiter: str) -> Column:
    """Text up to, not including, the first ``delimiter``; all of it if absent."""
    return F.substring_index(col, delimiter, 1)


def parse_decimal(col: Column) -> Column:
    """Read text as a decimal number; null when it is not one.

    Only sign, digits, fraction and exponent are accepted, so words such as
    ``NaN`` or ``Infinity`` and Java suffixes such as ``1d`` give null.
    """
    return F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))


def parse_integer(col: Column, type_name: str = "bigint") -> Column:
    """Read text as an integer of ``type_name``; null when not one or out of range."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast(type_name))


def reading_value(col: Column) -> Column:
    """Numeric part of a telemetry reading such as ``80.6'kW``; null if none."""
    return parse_decimal(strip_space(before_first(col, "'")))


def finite(col: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def space_tokens(col: Column) -> Column:
    """Split a line at single spaces the way a JVM ``split(" ")`` does.

    Trailing spaces are dropped first; a line of only spaces gives no token,
    the empty line gives one empty token, and leading or doubled spaces give
    empty tokens.  Tabs stay inside tokens; nothing is case-folded.  A null
    line gives no token.
    """
    trimmed = F.rtrim(col)
    nothing = col.isNull() | ((trimmed == F.lit("")) & (col != F.lit("")))
    return F.when(nothing, F.array().cast("array<string>")) \
            .otherwise(F.split(trimmed, " ", -1))


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, both truncated to the minute.

    Works across month ends and may be negative.
    """
    s = F.unix_seconds(F.date_trunc("minute", start))
    e = F.unix_seconds(F.date_trunc("minute", end))
    return ((e - s) / F.lit(60)).cast("int")


def decimal_text(col: Column) -> Column:
    """A double as shortest round-trip decimal text with at least one fraction digit.

    Spark prints doubles in that form except for very large or small
    magnitudes, which it writes with an exponent (``1.0E7``); those are
    rewritten as plain decimals (``10000000.0``).  ``NaN`` and infinities
    keep their names.
    """
    text = col.cast("string")
    sign, first, rest, exponent = (F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i) for i in range(1, 5))
    digits, power = F.concat(first, F.regexp_replace(rest, "^0$", "")), exponent.try_cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, F.lit("0"))
    fraction = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(sign, whole, F.lit("."), F.when(fraction == "", F.lit("0")).otherwise(fraction))
    return F.when(power < 0, small).when(power >= 0, large).otherwise(text)


def row_to_map(cols: list[str]) -> Column:
    """The named columns as a map from column name to the value as text (null stays null)."""
    pairs = []
    for c in cols:
        pairs += [F.lit(c), F.col(c).cast("string")]
    return F.create_map(*pairs)
