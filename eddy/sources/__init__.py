"""Readers: parquet feed tables, text files, Kafka topics, sockets and counters."""

from eddy.sources.tables import read_table, read_table_stream, table_path
from eddy.sources.text import read_lines, read_lines_stream, number_lines
from eddy.sources.kafka import kafka_options, read_kafka
from eddy.sources.socket import read_socket
from eddy.sources.sequence import counter_sequence, counter_stream

__all__ = [
    "read_table",
    "read_table_stream",
    "table_path",
    "read_lines",
    "read_lines_stream",
    "number_lines",
    "kafka_options",
    "read_kafka",
    "read_socket",
    "counter_sequence",
    "counter_stream",
]
