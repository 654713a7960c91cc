"""Tables that micro-batch handlers carry from one batch to the next.

* :class:`Carried` is a small table that every batch writes anew.
* :class:`KeyedTable` has one row per key, dealt to buckets by a hash of the key. A batch
  reads and rewrites only the buckets that its own keys fall into.

A batch reads what the batch before it left and writes under its own id, so a repeated batch finds
the same input and replaces its own output. Once a batch begins, the one before it is final, and
tables that only earlier batches needed are removed if the same handler wrote them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.session import remove_folder
from eddy.streaming.runner import batch_path


class Carried:
    """A table ``name`` under ``root`` that each micro-batch replaces."""

    def __init__(self, root: str, name: str, schema: str) -> None:
        self.root, self.name, self.schema = root, name, schema
        self._written: list[int] = []

    def after(self, spark: SparkSession, batch_id: int | None) -> DataFrame:
        """What batch ``batch_id`` left; nothing before the first batch."""
        if batch_id is None or batch_id < 0:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(batch_path(self.root, self.name, batch_id))

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Write the table of ``batch_id`` and remove those that no repeated batch can need."""
        rows.write.mode("overwrite").parquet(batch_path(self.root, self.name, batch_id))
        for old in [b for b in self._written if b < batch_id - 1]:
            remove_folder(rows.sparkSession, batch_path(self.root, self.name, old))
            self._written.remove(old)
        if batch_id not in self._written:
            self._written.append(batch_id)


class KeyedTable:
    """One row per ``key`` with the columns of ``schema``, in buckets under ``root/name``.

    There are as many buckets as shuffle partitions when the first batch writes; the number then
    stays. The index, one row per bucket, tells which batch wrote the bucket last.
    """

    def __init__(self, root: str, name: str, key: str, schema: str) -> None:
        self.path, self.key, self.schema = f"{root}/{name}", key, schema
        self._index = Carried(self.path, "index", "bucket int, written_by long")
        self._written: set[int] = set()

    def _written_by(self, spark: SparkSession, batch_id: int | None) -> dict[int, int | None]:
        rows = self._index.after(spark, batch_id).collect()
        n = len(rows) or int(spark.conf.get("spark.sql.shuffle.partitions"))
        return dict.fromkeys(range(n)) | {r.bucket: r.written_by for r in rows}

    def _bucket(self, n: int):
        return F.pmod(F.xxhash64(self.key), F.lit(n)).cast("int")

    def _read(self, spark: SparkSession, written_by: dict[int, int | None]) -> DataFrame:
        filled = {bucket: batch for bucket, batch in written_by.items() if batch is not None}
        if not filled:
            return spark.createDataFrame([], self.schema)
        paths = [batch_path(self.path, "rows", batch) for batch in sorted(set(filled.values()))]
        rows = (spark.read.schema(f"{self.schema}, batch_id long, _bucket int").option("basePath", f"{self.path}/rows").parquet(*paths))
        newest = F.struct("batch_id", "_bucket").isin(*[F.struct(F.lit(batch).cast("long"), F.lit(bucket)) for bucket, batch in filled.items()])
        return rows.filter(newest).drop("batch_id", "_bucket")

    def open(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """All stored rows of the buckets that the keys of ``rows`` fall into."""
        written_by = self._written_by(rows.sparkSession, batch_id - 1)
        touched = {r[0] for r in rows.select(self._bucket(len(written_by))).distinct().collect()}
        self._opened = (batch_id, written_by, touched)
        return self._read(rows.sparkSession, {b: written_by[b] for b in touched})

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Replace the opened buckets by ``rows``, which holds all their rows, changed or not."""
        opened, written_by, touched = self._opened
        if opened != batch_id:
            raise ValueError(f"batch {batch_id} writes buckets that batch {opened} opened")
        spark, n = rows.sparkSession, len(written_by)
        if touched:
            (rows.withColumn("_bucket", self._bucket(n))
             .repartition("_bucket").write.mode("overwrite").partitionBy("_bucket").parquet(batch_path(self.path, "rows", batch_id)))
            self._written.add(batch_id)
        index = written_by | dict.fromkeys(touched, batch_id)
        self._index.write(batch_id, spark.createDataFrame(list(index.items()), "bucket int, written_by long").coalesce(1))
        # If this batch is repeated it reads the buckets as they were before it.
        needed = {*written_by.values(), *index.values()}
        for old in self._written - needed:
            remove_folder(spark, batch_path(self.path, "rows", old))
        self._written &= needed

    def after(self, spark: SparkSession, batch_id: int | None) -> DataFrame:
        """The whole table as batch ``batch_id`` left it."""
        return self._read(spark, self._written_by(spark, batch_id))
