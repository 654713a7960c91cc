"""Validity checks and conversions for numeric fields of feed lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign and ASCII digits, nothing else. ``\z`` is the absolute end:
# ``$`` would also accept a trailing carriage return.
PLAIN_LONG_PATTERN = r"^-?[0-9]+\z"
# Optional sign, digits with an optional point (or a point and digits), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Spaces and control characters, U+0000 to U+0020, as Java's number parsers trim them.
EDGE_CONTROL_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+$"


def plain_long(text: Column) -> Column:
    """``text`` as BIGINT when it is a plain signed 64-bit integer, else null."""
    return F.when(text.rlike(PLAIN_LONG_PATTERN), text.try_cast("bigint"))


def strip_control(text: Column) -> Column:
    """Remove leading and trailing spaces and control characters."""
    return F.regexp_replace(text, EDGE_CONTROL_PATTERN, "")


def decimal_number(text: Column) -> Column:
    """``text`` as DOUBLE when, once trimmed, it is a decimal number, else null."""
    trimmed = strip_control(text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def whole_decimal(text: Column, most_digits: int = 18) -> Column:
    """The exact whole number that a decimal text such as ``+5.000e3`` stands for, as a long.

    Null if it isn't decimal, isn't whole or has more than ``most_digits`` digits.
    """
    form = r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\z"

    def part(k: int) -> Column:
        return F.regexp_extract(text, form, k)

    written = F.concat(part(2), part(3))
    leading = F.ltrim(written, F.lit("0"))
    digits = F.rtrim(leading, F.lit("0"))
    exponent = F.when(part(4) == "", F.lit(0).cast("long")).otherwise(part(4).try_cast("long"))
    zeros = exponent - F.length(part(3)) + F.length(leading) - F.length(digits)
    value = F.when(digits == "", F.lit("0")).when(
        (zeros >= 0) & (zeros <= most_digits - F.length(digits)), F.concat(part(1), digits, F.repeat(F.lit("0"), zeros.cast("int"))))
    return F.when(text.rlike(form) & (written != ""), value.try_cast("long"))
