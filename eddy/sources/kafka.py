"""Kafka topics as streams (or batches) of string messages.

The Kafka connector jar must be on the classpath; these functions only build
the reader. Messages are read from the earliest offset; a message value may
hold several newline-separated records, which :func:`eddy.operators.records.message_lines`
splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_options(brokers: str, topic: str, group_id: str | None = None,
                  starting_offsets: str = "earliest") -> dict[str, str]:
    """Reader options for one topic, read from ``starting_offsets``."""
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    if group_id:
        options["groupIdPrefix"] = group_id
    return options


def read_kafka(spark: SparkSession, brokers: str, topic: str, group_id: str | None = None,
               stream: bool = True) -> DataFrame:
    """Messages of ``topic`` as ``partition, msg_offset, logged_at, line`` (value decoded as UTF-8).

    Offsets repeat between partitions; only both together tell messages apart.
    """
    reader = spark.readStream if stream else spark.read
    raw = reader.format("kafka").options(**kafka_options(brokers, topic, group_id)).load()
    return raw.select(
        "partition",
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("logged_at"),
        F.col("value").cast("string").alias("line"),
    )
