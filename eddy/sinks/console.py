"""Printing results, the way the jobs report them to an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def print_rows(df: DataFrame, n: int | None = None) -> None:
    """Print every row of a batch result, or the first ``n``, one partition at a time."""
    print(*df.columns, sep="\t")
    for row in (df if n is None else df.limit(n)).toLocalIterator():
        print(*row, sep="\t")


def console_stream(df: DataFrame, output_mode: str = "append",
                   checkpoint: str | None = None) -> StreamingQuery:
    """Print every row of every micro-batch of a streaming result."""
    writer = df.writeStream.foreachBatch(lambda batch, _: print_rows(batch)).outputMode(output_mode)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
