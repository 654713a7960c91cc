"""Newline-delimited text from a TCP socket, as a stream of ``value`` rows.

A socket source cannot replay after a failure; resumable jobs should read a
replayable source (files, Kafka) instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines sent to ``host:port``."""
    return (
        spark.readStream.format("socket").option("host", host).option("port", port).load()
    )
