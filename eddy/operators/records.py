"""Parsing feed messages into typed records, with rejected lines kept aside.

Each parser adds the parsed columns and a ``reason`` column to the message
frame: ``reason`` is null for a valid line and a short label otherwise, so
one pass yields both the records (``valid``) and the quarantine
(``rejected``). Lines are split on commas with trailing empty fields dropped.

Feeds deliver at least once: a redelivered message repeats the whole row with
the same ``msg_offset``. :func:`distinct_messages` keeps one copy per offset.
It is an aggregation on the offset, so copies collapse map-side before the
shuffle even when one message is repeated very many times, and the parsing
that follows runs after the shuffle, spread over all its partitions whatever
the layout of the input files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.parsing import decimal_number, plain_long
from eddy.functions.text import split_fields, split_lines


def distinct_messages(messages: DataFrame, key: str = "msg_offset") -> DataFrame:
    """One row per message of an at-least-once feed (copies share ``key`` and are equal).

    In a feed with a ``partition`` or ``chunk`` column, copies share that as well.
    """
    return messages.dropDuplicates([*(c for c in messages.columns if c in ("partition", "chunk")), key])


def _with_value(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as a column that is computed once per row.

    Spark copies a plain expression to wherever its column is used, filters included, so each line would be split and
    matched many times over. It does not copy what ``explode`` returns.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def _reason(line: Column, fields: Column, min_fields: int, checks: list[tuple[Column, str]]) -> Column:
    expr = F.when(line.isNull(), F.lit("null line")).when(
        F.size(fields) < min_fields, F.lit(f"fewer than {min_fields} fields")
    )
    for bad, label in checks:
        expr = expr.when(bad, F.lit(label))
    return expr


def parse_items(messages: DataFrame, line: str = "line") -> DataFrame:
    """Add ``order_id, product_name, price, reason`` from ``id,name,price`` lines.

    Valid lines have 3+ fields and a decimal price (surrounding spaces and
    control characters allowed); the id and name stay exactly as written and
    fields beyond the third are ignored.
    """
    parsed = _with_value(messages, "_fields", split_fields(F.col(line)))
    parsed = _with_value(parsed, "price", decimal_number(F.get("_fields", F.lit(2))))
    return parsed.select(
        *messages.columns,
        F.get(F.col("_fields"), 0).alias("order_id"),
        F.get(F.col("_fields"), 1).alias("product_name"),
        F.col("price"),
        _reason(F.col(line), F.col("_fields"), 3, [(F.col("price").isNull(), "price not a number")])
        .alias("reason"),
    )


def parse_details(messages: DataFrame, line: str = "line") -> DataFrame:
    """Add ``order_id, create_time, address, reason`` from ``id,time,address`` lines.

    All three fields stay text exactly as written; the time is not checked.
    """
    parsed = _with_value(messages, "_fields", split_fields(F.col(line)))
    return parsed.select(
        *messages.columns,
        F.get(F.col("_fields"), 0).alias("order_id"),
        F.get(F.col("_fields"), 1).alias("create_time"),
        F.get(F.col("_fields"), 2).alias("address"),
        _reason(F.col(line), F.col("_fields"), 3, []).alias("reason"),
    )


# The first and the last epoch millisecond of the years 1 to 9999, which a timestamp can hold.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999


def parse_timed_events(messages: DataFrame, line: str = "line") -> DataFrame:
    """Add ``key, epoch_ms, ts, reason`` from ``key,epoch_ms`` lines.

    The time must be a plain signed 64-bit integer (no sign other than a
    leading minus, no spaces); ``ts`` is that many milliseconds after the epoch.
    A time outside the years 1 to 9999 cannot be a timestamp and is rejected.
    """
    parsed = _with_value(messages, "_fields", split_fields(F.col(line)))
    parsed = _with_value(parsed, "_number", plain_long(F.get("_fields", F.lit(1))))
    parsed = parsed.withColumn("epoch_ms", F.when(F.col("_number").between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.col("_number")))
    return parsed.select(
        *messages.columns,
        F.get(F.col("_fields"), 0).alias("key"),
        F.col("epoch_ms"),
        F.timestamp_millis(F.col("epoch_ms")).alias("ts"),
        _reason(F.col(line), F.col("_fields"), 2,
                [(F.col("_number").isNull(), "time not a plain integer"),
                 (F.col("epoch_ms").isNull(), "time out of range")]).alias("reason"),
    )


def valid(parsed: DataFrame) -> DataFrame:
    """The records a parser accepted, without the ``reason`` column."""
    return parsed.filter(F.col("reason").isNull()).drop("reason")


def rejected(parsed: DataFrame) -> DataFrame:
    """The messages a parser rejected, with their ``reason``."""
    return parsed.filter(F.col("reason").isNotNull())


def quarantined(parsed: DataFrame, feed: str) -> DataFrame:
    """The quarantine rows of one parsed feed: ``feed, msg_offset, line, reason``."""
    return rejected(parsed).select(F.lit(feed).alias("feed"), "msg_offset", "line", "reason")


def message_lines(messages: DataFrame, value: str = "line") -> DataFrame:
    """One row per line of a multi-line message, with ``pos`` counting from 0.

    Messages split on line feeds; empty pieces after the last line feed are
    dropped. A null message yields one null line so that it can be rejected.
    """
    pieces = F.when(F.col(value).isNull(), F.array(F.lit(None).cast("string"))).otherwise(
        split_lines(F.col(value))
    )
    others = [c for c in messages.columns if c != value]
    return messages.select(*others, F.posexplode(pieces).alias("pos", value)).withColumn(
        "pos", F.col("pos").cast("int")
    )


def tokenize(lines: DataFrame, line: str = "line", sep: str = ",", word: str = "word",
             pos: str = "pos") -> DataFrame:
    """One row per token of each line, with its position from 0 (other columns kept).

    Splitting follows :func:`eddy.functions.text.split_fields`: no trimming,
    case folding or normalisation; a line of separators has no token.
    """
    others = [c for c in lines.columns if c != line]
    return lines.select(*others, F.posexplode(split_fields(F.col(line), sep)).alias(pos, word)).withColumn(
        pos, F.col(pos).cast("int")
    )
