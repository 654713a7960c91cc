"""Line dedup: runs of lines that repeat across a corpus are kept where they stand first.

Every place where a line stands starts a suffix of its document. Suffixes are ranked by prefix
doubling, as for a suffix array: ranks by their first line, joined with the ranks one line on,
give ranks by the first two lines, and so on to four and eight. Each step is a count and a join over
the places that still repeat; all others leave. Suffixes that share their first n lines form one
longest-common-prefix interval, which two overlapping ranks name. The first suffix of an
interval stays, and its n lines go from all others. Overlapping runs make up the maximal ones.

Only intervals just long enough to hold ``min_words`` words are looked up, from both ends of
every repeated stretch: they cover each longer run, so no more steps are needed than these take.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.session import new_scratch_path, scratch_folder
from eddy.sinks.tables import write_table
from eddy.sources import read_table

MIN_WORDS = 50
#: Where a line stands: the document's id, a hash of its text, and the line's number from 0.
DOCUMENT = ["_doc", "_text"]
PLACE = [*DOCUMENT, "line"]


def _document() -> dict[str, Column]:
    return {"_doc": F.coalesce("doc_id", F.lit(-(1 << 63))), "_text": F.xxhash64("text")}


def _stretches(places: DataFrame) -> DataFrame:
    """Add ``stretch``, the same number for lines of a document that follow each other without a gap."""
    return places.withColumn("stretch", F.col("line") - F.row_number().over(Window.partitionBy(*DOCUMENT).orderBy("line")))


def _short_runs(words: list[int], least: int) -> list[tuple[int, int]]:
    """Start and length of the shortest runs from each line on, and up to each line, that hold ``least`` words."""
    total = np.concatenate([[0], np.cumsum(words)])
    starts, ends = np.arange(len(words)), np.arange(1, len(words) + 1)
    until = np.searchsorted(total, total[:-1] + least)
    since = np.searchsorted(total, total[1:] - least, side="right") - 1
    runs = np.concatenate([np.stack([starts, until], 1)[until <= len(words)], np.stack([since, ends], 1)[since >= 0]])
    return [(a, b - a) for a, b in np.unique(runs, axis=0).tolist()]


def _runs_udf(least: int) -> Column:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("n", pa.int32())]))

    @F.arrow_udf("array<struct<start int, n int>>")
    def runs(words: pa.Array) -> pa.Array:
        return pa.array([[{"start": a, "n": n} for a, n in _short_runs(w, least)] for w in words.to_pylist()], kind)

    return runs


def _ranked(places: DataFrame, by: list[str], path: str) -> DataFrame:
    """Rank places by the columns ``by``, in their order; places that are alone in them are left out."""
    classes = places.groupBy(*by).count().filter("count > 1").orderBy(*by)
    ranks = write_table(classes.select(*by, F.monotonically_increasing_id().alias("rank")), f"{path}-classes")
    return write_table(places.join(ranks, by).drop(*by), path)


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of lines that an earlier place repeats: ``_doc, _text, removed`` with the first and last line of each.

    Places are in the order of document id, then line. A run holds ``min_words`` words or more, which
    are separated by spaces and U+0009 to U+000D. Empty lines may be part of runs.
    """
    spark = docs.sparkSession
    with scratch_folder(spark, "line-dedup") as path:
        return write_table(_repeated_runs(docs, min_words, path), new_scratch_path(spark, "repeated-runs"))


def _repeated_runs(docs: DataFrame, min_words: int, path: str) -> DataFrame:
    line = F.col("text_line")
    lines = write_table(
        docs.select(*[c.alias(n) for n, c in _document().items()], F.posexplode(F.split("text", "\n")).alias("line", "text_line"))
        .select(*PLACE, F.xxhash64(line).alias("id"), F.hash(line).alias("id2"), F.regexp_count(line, F.lit(r"[^ \t-\r]+")).alias("words")),
        f"{path}/lines")
    # Rows that agree in id and text are one document, whose lines count once.
    repeated = _stretches(_ranked(lines, ["id", "id2"], f"{path}/repeated").dropDuplicates(PLACE))
    stretches = (repeated.groupBy(*DOCUMENT, "stretch").agg(F.sort_array(F.collect_list(F.struct("line", "words", "rank"))).alias("lines"))
                 .filter(F.aggregate("lines", F.lit(0), lambda n, x: n + x["words"]) >= min_words))
    stretches = write_table(stretches.select(*DOCUMENT, "lines"), f"{path}/stretches")
    runs = write_table(
        stretches.select(*DOCUMENT, F.col("lines")[0]["line"].alias("first"), F.explode(_runs_udf(min_words)("lines.words")).alias("run"))
        .select(*DOCUMENT, (F.col("first") + F.col("run.start")).alias("line"), F.col("run.n").alias("n")), f"{path}/runs")
    ranks = stretches.select(*DOCUMENT, F.explode("lines").alias("x")).select(*DOCUMENT, "x.line", "x.rank")

    longest, size, copies = runs.agg(F.max("n")).first()[0] or 0, 1, []
    while size <= longest:
        # Runs of size to 2 * size - 1 lines: the first and the last ``size`` of them tell them apart.
        last = ranks.select(*DOCUMENT, "line", F.col("rank").alias("last"))
        named = (runs.filter(F.col("n").between(size, 2 * size - 1)).join(ranks, PLACE)
                 .withColumns({"start": F.col("line"), "line": F.col("line") + F.col("n") - size}).join(last, PLACE)
                 .select(*DOCUMENT, "start", "n", "rank", "last"))
        intervals = named.groupBy("n", "rank", "last").agg(F.min(F.struct(*DOCUMENT, "start")).alias("first"), F.count("*").alias("c")).filter("c > 1")
        copies.append(named.join(intervals, ["n", "rank", "last"]).filter(F.struct(*DOCUMENT, "start") != F.col("first"))
                      .select(*DOCUMENT, "start", "n"))
        if 2 * size <= longest:
            following = last.withColumns({"line": F.col("line") - size, "following": F.col("last")}).drop("last")
            pairs = ranks.withColumnRenamed("rank", "leading").join(following, PLACE)
            ranks = _ranked(pairs, ["leading", "following"], f"{path}/ranks-{2 * size}")
        size *= 2
    if not copies:
        copies = [runs.select(*DOCUMENT, F.col("line").alias("start"), "n")]
    found = copies[0]
    for more in copies[1:]:
        found = found.unionByName(more)
    gone = found.select(*DOCUMENT, F.explode(F.sequence("start", F.expr("start + n - 1"))).alias("line")).distinct()
    return (_stretches(gone).groupBy(*DOCUMENT, "stretch").agg(F.min("line").alias("first"), F.max("line").alias("last"))
            .groupBy(*DOCUMENT).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("removed")))


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents (doc_id, text, ...) without runs of lines that an earlier document or place has, and ``removed``.

    ``removed`` lists the first and last number of the lines that went, from 0; it is null where all stay, and then the text
    is as before. Texts that lose all their lines are empty. Rows that agree in id and text are treated alike. A null id
    comes first, null texts stay null, and an older column ``removed`` is replaced.
    """
    runs = repeated_runs(docs, min_words)
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.exists("removed", lambda run: i.between(run["first"], run["last"])))
    # The runs are far smaller than the texts, which need no sorting for a hash join.
    return (docs.drop("removed").withColumns(_document()).join(runs.hint("shuffle_hash"), DOCUMENT, "left")
            .withColumn("text", F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))).drop(*DOCUMENT))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without later copies of runs of lines, and which lines went."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
