"""Splitting delimited text the way the feeds' producers meant it.

Feed lines are split like Java's ``String.split``: trailing empty fields are
dropped, a line made only of separators has no field at all, and an empty
line has exactly one (empty) field. Spark's ``split`` keeps trailing empty
fields, so the trailing run of separators is removed first, with ``rtrim``
for a one-character separator (no regular expression per row). Only the
separator itself is trimmed: a final carriage return stays part of the last
field.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """Split ``line`` on the literal ``sep``; null stays null."""
    line = F.col(line) if isinstance(line, str) else line
    pattern = re.escape(sep)
    if len(sep) == 1:
        stripped = F.rtrim(line, F.lit(sep))
    else:
        stripped = F.regexp_replace(line, f"(?:{pattern})+\\z", "")
    return (
        F.when(line.isNull(), F.lit(None).cast("array<string>"))
        .when((stripped == "") & (line != ""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def split_lines(message: Column | str) -> Column:
    """Split a message on line feeds, dropping empty pieces after the last one."""
    return split_fields(message, "\n")
