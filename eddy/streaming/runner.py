"""Running live jobs under one root folder.

Every live job keeps its checkpoint (offsets, commits, state) and its
output side by side under a root on the shared file system. Restarting a job
with the same root resumes from the checkpoint: nothing is lost or counted
twice. By default a job processes everything available and stops, which is
how bounded input is replayed; with an ``interval`` it goes on with new input
until it is stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from time import monotonic

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.session import is_directory, list_names, new_scratch_path
from eddy.sources.tables import read_table_stream

DEFAULT_TRIGGER = "10 seconds"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
_SPARK_STATE = "org.apache.spark.sql.execution.streaming.state"
#: Spark's state stores: on executors' heap, or in RocksDB, which spills to disk and checkpoints changes only.
STORES = {
    "memory": {PROVIDER: f"{_SPARK_STATE}.HDFSBackedStateStoreProvider"},
    "rocksdb": {PROVIDER: f"{_SPARK_STATE}.RocksDBStateStoreProvider", CHANGELOG: "true"},
}


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


@contextmanager
def state_store(spark: SparkSession, store: str | None) -> Iterator[None]:
    """Queries started inside use ``store``, a name of :data:`STORES`; None leaves the session's choice."""
    settings = STORES[store] if store else {}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def to_parquet(df: DataFrame, root: str, output_mode: str = "append", available_now: bool = True,
               interval: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Append the stream to the parquet table ``root/out`` (exactly once, via its log)."""
    writer = (df.writeStream.format("parquet").outputMode(output_mode)
              .option("path", f"{root}/out").option("checkpointLocation", f"{root}/checkpoint"))
    return _trigger(writer, available_now, interval).start()


def to_batches(df: DataFrame, root: str, handle: Callable[[DataFrame, int], None],
               output_mode: str = "append", available_now: bool = True,
               interval: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Hand every micro-batch and its id to ``handle`` (which must be repeat-safe)."""
    writer = (df.writeStream.foreachBatch(handle).outputMode(output_mode)
              .option("checkpointLocation", f"{root}/checkpoint"))
    return _trigger(writer, available_now, interval).start()


def finish(*queries: StreamingQuery, seconds: float | None = None) -> None:
    """Wait until all queries end, raising the first error; stop them after ``seconds`` or an interrupt."""
    end = None if seconds is None else monotonic() + seconds
    try:
        while any(q.isActive for q in queries) and (end is None or monotonic() < end):
            for query in queries:
                query.awaitTermination(0.2)
        for query in queries:
            if query.exception() is not None:
                raise RuntimeError(str(query.exception()))
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def read_output(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a table written by a stream; an empty stream leaves an empty table."""
    if is_directory(spark, path):
        return spark.read.parquet(path)
    if schema is None:
        raise FileNotFoundError(path)
    return spark.createDataFrame([], schema)


def batch_path(root: str, name: str, batch_id: int) -> str:
    """Folder holding the output ``name`` of micro-batch ``batch_id``."""
    return f"{root}/{name}/batch_id={batch_id}"


class LiveRun:
    """Where and how a live job runs.

    ``root`` holds its checkpoint and tables (by default a new folder), ``max_files`` bounds the new files
    of a micro-batch. With an ``interval`` such as ``"10 seconds"`` the job goes on until it is
    interrupted, or for ``seconds``. ``store`` names Spark's state store. ``show`` gets every
    micro-batch's new results, to print them for example.
    """

    def __init__(self, spark: SparkSession, data_dir: str, name: str, root: str | None = None, max_files: int | None = None,
                 interval: str | None = None, seconds: float | None = None, store: str | None = None,
                 show: Callable[[DataFrame], None] | None = None) -> None:
        self.spark, self.data_dir, self.root = spark, data_dir, root or new_scratch_path(spark, name)
        self.max_files, self.interval, self.seconds, self.store, self.show = max_files, interval, seconds, store, show

    def feed(self, table: str, *columns: str) -> DataFrame:
        """The files of a feed table as a stream."""
        return read_table_stream(self.spark, self.data_dir, table, self.max_files).select(*columns or "*")

    def emit(self, rows: DataFrame, batch_id: int, name: str = "out") -> DataFrame:
        """Write a micro-batch's results to ``root/name``, in place of an earlier attempt, and show them."""
        path = batch_path(self.root, name, batch_id)
        rows.write.mode("overwrite").parquet(path)
        written = rows.sparkSession.read.schema(rows.schema).parquet(path)
        if self.show and name != "quarantine":
            self.show(written)
        return written

    def start(self, df: DataFrame, handle: Callable[[DataFrame, int], object], output_mode: str = "append",
              part: str | None = None) -> StreamingQuery:
        """Begin to run ``handle`` on every micro-batch; ``part`` keeps the checkpoints of several streams apart."""
        root = f"{self.root}/{part}" if part else self.root

        def step(batch: DataFrame, batch_id: int) -> None:
            handle(batch, batch_id)

        with state_store(self.spark, self.store):
            return to_batches(df, root, step, output_mode, self.interval is None, self.interval or DEFAULT_TRIGGER)

    def batches(self, df: DataFrame, handle: Callable[[DataFrame, int], object], output_mode: str = "append",
                rejects: DataFrame | None = None) -> None:
        """Run ``handle`` on every micro-batch to the end, and write ``rejects``, if any, to the table ``quarantine``."""
        queries = [self.start(df, handle, output_mode)]
        if rejects is not None:
            queries.append(self.start(rejects, lambda rows, batch_id: self.emit(rows, batch_id, "quarantine"), part="rejects"))
        finish(*queries, seconds=self.seconds)

    def last_batch(self) -> int | None:
        """The last micro-batch that Spark has committed."""
        return max((int(name) for name in list_names(self.spark, f"{self.root}/checkpoint/commits") if name.isdigit()), default=None)

    def output(self, schema: str, name: str = "out") -> DataFrame:
        """All results of committed micro-batches in ``root/name``, with the columns of ``schema``."""
        last = self.last_batch()
        if last is None or not is_directory(self.spark, f"{self.root}/{name}"):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, batch_id int").parquet(f"{self.root}/{name}")
        return rows.filter(F.col("batch_id") <= last).drop("batch_id")

    def newest_updates(self, schema: str, key: list[str], name: str = "out") -> DataFrame:
        """The newest row of every ``key`` in the updates that an update-mode stream has written."""
        last = self.last_batch()
        if last is None:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, batch_id int").parquet(f"{self.root}/{name}").filter(F.col("batch_id") <= last)
        others = [c for c in rows.columns if c not in (*key, "batch_id")]
        newest = rows.groupBy(*key).agg(F.max_by(F.struct(*others), "batch_id").alias("_row"))
        return newest.select(*key, *[f"_row.{c}" for c in others]).select(*[c for c in rows.columns if c != "batch_id"])
