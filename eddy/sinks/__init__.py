"""Writers: console, JDBC, day-partitioned tables and keyed merge tables."""

from eddy.sinks.console import print_rows, console_stream
from eddy.sinks.jdbc import append_jdbc, append_jdbc_stream
from eddy.sinks.tables import overwrite_partitions, merge_latest, read_latest, write_table

__all__ = [
    "print_rows",
    "console_stream",
    "append_jdbc",
    "append_jdbc_stream",
    "overwrite_partitions",
    "merge_latest",
    "read_latest",
    "write_table",
]
