"""eddy: keyed stream analytics as plain Spark DataFrame functions.

The package parses delimited feed records, pairs and joins order streams,
keeps running totals and word counts, aggregates over tumbling, sliding,
session and count windows, traces watermarks and sets late rows aside.
Every operator is a ``DataFrame -> DataFrame`` function that Catalyst plans;
streaming variants run on Structured Streaming with Spark's own state store.

Subpackages:

* ``functions`` - column expressions (splitting, number checks, clock text).
* ``sources``   - table, text, Kafka, socket and sequence readers.
* ``sinks``     - console, JDBC, partitioned-table and keyed-merge writers.
* ``operators`` - the reusable operators (parsing, joins, scans, windows,
  lateness, sketches).
* ``plans``     - complete batch jobs over a folder of feed tables.
* ``streaming`` - the same jobs on live streams, resumable from checkpoints.
"""

__version__ = "0.1.0"
