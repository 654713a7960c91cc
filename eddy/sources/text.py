"""Text files read line by line, numbered in file order without a single task.

A line ends at a line feed, a carriage return or both together (Hadoop's
line reader rule), and the ending is removed. Lines are numbered from 1 in
file order: each input split is identified by its file and start offset, the
splits' line counts are prefix-summed over the small table of splits, and
each line adds its position inside the split. No step gathers the file into
one task or onto the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _with_split_position(df: DataFrame) -> DataFrame:
    return df.select(
        F.input_file_name().alias("_file"),
        F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )


def number_lines(positioned: DataFrame, first_line_no: int | F.Column = 1) -> DataFrame:
    """Number lines of a frame carrying ``_file``, ``_block``, ``_pos`` and ``line``.

    Files are taken in path order; inside a file, splits in offset order.
    """
    splits = positioned.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first_pos")
    )
    # One row per input split: this window is over a table the size of the
    # split list, not of the data.
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_lines_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = positioned.join(splits, ["_file", "_block"])
    return numbered.select(
        (F.lit(first_line_no) + F.col("_lines_before") + F.col("_pos") - F.col("_first_pos"))
        .cast("bigint").alias("line_no"),
        "line",
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file (or folder of them) as ``line_no BIGINT, line STRING``."""
    return number_lines(_with_split_position(spark.read.text(path)))


def read_lines_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the text files that land in folder ``path``, one row per line.

    Rows carry ``_file``, ``_block`` and ``_pos`` so that a micro-batch can
    be numbered with :func:`number_lines`, offset by the lines already seen.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _with_split_position(reader.text(path))
