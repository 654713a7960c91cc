"""Parquet result tables: day-partitioned replacement and keyed merges.

* :func:`overwrite_partitions` replaces only the partitions present in the
  new data (dynamic partition overwrite), so re-running a job for some days
  leaves the other days untouched.
* :func:`merge_latest` keeps one current row per key. Each merge writes a new
  numbered version folder from the previous version plus the new rows,
  keeping per key the row with the greatest ranking struct. Writing version
  ``n`` twice (a retried batch) gives the same folder, and merging the same
  rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "version="


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as parquet at ``path`` and return the written table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols)
     .parquet(path))


def _versions(spark: SparkSession, path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if name.startswith(VERSION_PREFIX) and fs.exists(done):
            found.append(int(name[len(VERSION_PREFIX):]))
    return sorted(found)


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of a merge table, or None when there is none."""
    versions = _versions(spark, path)
    if not versions:
        return None
    return spark.read.parquet(f"{path}/{VERSION_PREFIX}{versions[-1]}")


def merge_latest(new_rows: DataFrame, path: str, key: list[str], rank: Column,
                 version: int | None = None) -> int:
    """Merge ``new_rows`` into the keyed table at ``path``; return the version written.

    Per key the row with the greatest ``rank`` wins. ``version`` pins the
    version number (a micro-batch id); it merges onto the newest version below it.
    """
    spark = new_rows.sparkSession
    versions = _versions(spark, path)
    if version is None:
        version = (versions[-1] + 1) if versions else 0
    base_versions = [v for v in versions if v < version]
    columns = new_rows.columns
    rows = new_rows.withColumn("_rank", rank)
    if base_versions:
        base = spark.read.parquet(f"{path}/{VERSION_PREFIX}{base_versions[-1]}")
        rows = base.select(*columns, "_rank").unionByName(rows.select(*columns, "_rank"))
    others = [c for c in columns if c not in key]
    merged = rows.groupBy(*key).agg(
        F.max_by(F.struct(*others, "_rank"), F.col("_rank")).alias("_row")
    ).select(*key, *[F.col(f"_row.{c}").alias(c) for c in others], F.col("_row._rank").alias("_rank"))
    merged.write.mode("overwrite").parquet(f"{path}/{VERSION_PREFIX}{version}")
    return version
