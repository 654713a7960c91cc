"""Appending rows to a database table over JDBC.

Connection settings always come from the caller. A plain insert has no key:
if a write (or a micro-batch) is retried after a partial failure, rows may be
inserted twice. Use a keyed merge table where that matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Insert every row of ``df`` into ``table`` (created if absent)."""
    df.write.jdbc(url=url, table=table, mode="append", properties=properties)


def append_jdbc_stream(df: DataFrame, url: str, table: str, properties: dict[str, str],
                       checkpoint: str) -> StreamingQuery:
    """Insert each micro-batch of a streaming result into ``table``."""
    def write(batch: DataFrame, _batch_id: int) -> None:
        append_jdbc(batch, url, table, properties)

    return df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start()
