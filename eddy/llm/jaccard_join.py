"""N-gram Jaccard join: documents whose sets of word shingles overlap by a given share, exactly.

The Jaccard distance of sets is a metric, so a pivot's distances tell which documents can be close to each
other. Unrelated texts all have distance 1, where no pivot tells them apart; documents therefore first
meet in regions of sets that have one of their rarest shingles in common, as any close pair does. Most texts have
enough shingles of their own to meet nobody, however large the corpus. From there the join goes region by region:

1. Small regions are compared pair by pair.
2. Of a larger one, the set that meets most others is the pivot. Sets close to it are linked to it, and so among themselves.
3. Every set differs from the pivot in some shingles. One that is not close to the pivot shares such differences with all
   sets close to it, and they are more than about half of those that the other one has.
4. So the region splits by rare differences into smaller ones, without the pivot. Sets close to the
   pivot go along only within a window: those that the triangle inequality lets be close to one that is not.
   The smaller regions are treated in the same way.

Links to pivots replace all pairs within a group, and connect the same documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.llm.bit_filter import bit_filter, may_hold
from eddy.llm.components import components
from eddy.llm.shingles import PARITY_WORDS, parities, rare_shingles, set_keys, shingle_sets
from eddy.llm.words import slices
from eddy.session import freed_shuffles, new_scratch_path, remove_folder, scratch_folder
from eddy.sinks.tables import write_table
from eddy.sources import read_table

#: Sets of a region that are compared pair by pair.
SMALL = 32


def _by_parts(docs: DataFrame, schema: str, step) -> DataFrame:
    """Apply ``step(doc_ids, texts)`` to parts of (doc_id, text), whose working arrays stay small."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slices(batch["text"]):
                yield step(batch["doc_id"].slice(done, len(texts)), texts)
                done += len(texts)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _codes(n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Numbers that rise with the size of a set and mostly tell sets apart."""
    return (np.minimum(n, (1 << 24) - 1) << 39) | (key & ((1 << 39) - 1))


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per document its set's size, keys and code."""
    def step(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        sets = shingle_sets(texts, size)
        n, (key, key2) = np.diff(sets.first), set_keys(sets)
        return pa.RecordBatch.from_arrays([doc_ids, *map(pa.array, (n, key, key2, _codes(n, key)))], ["doc_id", "n_shingles", "key", "key2", "code"])

    return _by_parts(docs, "doc_id long, n_shingles long, key long, key2 long, code long", step)


def _shared_shingles(docs: DataFrame, size: int, wanted: np.ndarray) -> DataFrame:
    """``shingle, n`` for shingles of several sets, from documents whose id the filter ``wanted`` may hold."""
    def step(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        sets = shingle_sets(texts.filter(pa.array(may_hold(wanted, doc_ids.to_numpy()))), size)
        found, n = np.unique(sets.hashes, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["shingle", "n"])

    return _by_parts(docs, "shingle long, n long", step).groupBy("shingle").agg(F.sum("n").alias("n")).filter("n > 1")


def _regions(docs: DataFrame, size: int, percent: int, wanted: np.ndarray, often: list[np.ndarray]) -> DataFrame:
    """``region, code`` for the rarest shingles of the sets of documents whose id the filter ``wanted`` may hold."""
    def step(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        sets = shingle_sets(texts.filter(pa.array(may_hold(wanted, doc_ids.to_numpy()))), size)
        rare = rare_shingles(sets, percent, often)
        code = np.repeat(_codes(np.diff(sets.first), set_keys(sets)[0]), np.diff(rare.first))
        return pa.RecordBatch.from_arrays([pa.array(rare.hashes.view(np.int64)), pa.array(code)], ["region", "code"])

    return _by_parts(docs, "region long, code long", step)


def _sets(docs: DataFrame, size: int, wanted: np.ndarray) -> DataFrame:
    """Keys, size, parities and all shingles of the sets of documents whose id the filter ``wanted`` may hold."""
    def step(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        there = pa.array(may_hold(wanted, doc_ids.to_numpy()))
        doc_ids, texts = doc_ids.filter(there), texts.filter(there)
        sets = shingle_sets(texts, size)
        lists = pa.ListArray.from_arrays(pa.array(sets.first, pa.int32()), pa.array(sets.hashes.view(np.int64)))
        bits = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * PARITY_WORDS, pa.int32()), pa.array(parities(sets)))
        return pa.RecordBatch.from_arrays([doc_ids, *map(pa.array, (*set_keys(sets), np.diff(sets.first))), bits, lists],
                                          ["doc_id", "key", "key2", "n", "parities", "shingles"])

    return _by_parts(docs, "doc_id long, key long, key2 long, n long, parities array<long>, shingles array<long>", step)


def _stored_sets(docs: DataFrame, met: DataFrame, size: int, path: str) -> DataFrame:
    """One row for each set of ``met`` (set, doc_id, key, key2) with its size, parities and shingles.

    Each set comes from the document that stands for it. Only where that row is repeated are its copies dropped
    afterwards, as this shuffles whole sets.
    """
    columns = ["set", "n", "parities", "shingles"]
    found = write_table(_sets(docs, size, bit_filter(met.select("doc_id"))).join(met, ["doc_id", "key", "key2"]).select(columns), f"{path}/shingles")
    again = write_table(found.groupBy("set").count().filter("count > 1").select("set"), f"{path}/repeated")
    if not again.limit(1).count():
        return found
    once = found.join(again, "set", "left_anti").union(found.join(again, "set", "left_semi").dropDuplicates(["set"]))
    return write_table(once, f"{path}/shingles-once")


def _possible(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Pairs without those that differ in too many parities to be close. Pairs with a pivot stay, as regions need their differences."""
    one = shingles.select("set", "n", "parities")
    other = shingles.select(F.col("set").alias("pivot"), F.col("n").alias("other_n"), F.col("parities").alias("other_parities"))
    differ = sum((F.bit_count(F.get("parities", F.lit(i)).bitwiseXOR(F.get("other_parities", F.lit(i)))) for i in range(PARITY_WORDS)), F.lit(0))
    kept = F.col("by_pivot") | (differ * (100 + percent) <= (F.col("n") + F.col("other_n")) * (100 - percent))
    return pairs.join(one, "set").join(other, "pivot").filter(kept).select("set", "pivot", "by_pivot")


def _first_pairs(docs: DataFrame, sets: DataFrame, size: int, percent: int, path: str) -> DataFrame:
    """Pairs of sets that share one of their rarest shingles: all pairs of small regions, those with the pivot of large ones."""
    wanted = bit_filter(sets.select("doc_id"))
    shared = write_table(_shared_shingles(docs, size, wanted), f"{path}/shared")
    often = [bit_filter(shared.filter(F.col("n") > least).select("shingle")) for least in (1, SMALL // 8, SMALL)]
    parts = _regions(docs, size, percent, wanted, often)
    # A code can stand for several sets of one size; all of them go on.
    members = write_table(parts.distinct().join(sets.select("code", "set"), "code").select("region", "set"), f"{path}/members")
    sizes = write_table(members.groupBy("region").agg(F.count("*").alias("n")).filter("n > 1"), f"{path}/sizes")
    small = members.join(sizes.filter(F.col("n") <= SMALL), "region").select("region", "set")
    each = (small.join(small.withColumnRenamed("set", "pivot"), "region").filter("set > pivot")
            .select("set", "pivot", F.lit(False).alias("by_pivot")))
    large = write_table(members.join(sizes.filter(F.col("n") > SMALL), "region"), f"{path}/large")
    met = write_table(large.groupBy("set").agg(F.sum("n").alias("met")), f"{path}/met")
    pivots = write_table(large.join(met, "set").groupBy("region").agg(F.max(F.struct("met", "set")).alias("most"))
                         .select("region", F.col("most.set").alias("pivot")), f"{path}/pivots")
    beside = large.join(pivots, "region").filter("set != pivot").select("set", "pivot", F.lit(True).alias("by_pivot"))
    return write_table(each.union(beside).groupBy("set", "pivot").agg(F.max("by_pivot").alias("by_pivot")), f"{path}/pairs-0")


def _next_pairs(compared: DataFrame, percent: int, path: str) -> DataFrame:
    """Pairs that may be close although one of them is not close to the pivot that both were compared with."""
    again = compared.filter("by_pivot")
    # Close to the pivot at d, a set may be close to one at e only if e - d is within the allowed distance.
    nearest = write_table(again.filter("not close").groupBy("pivot").agg(F.min("distance").alias("nearest")), f"{path}-nearest")
    window = again.join(nearest, "pivot").filter(f"not close or distance >= nearest - {1 - percent / 100 + 1e-9}")
    differences = window.select("pivot", "set", "close", "distance", "n", "more", F.size("differs").alias("d"), F.explode("differs").alias("shingle"))
    often = write_table(differences.groupBy("pivot", "shingle").agg(F.count("*").alias("often"), F.min("close").alias("all_close"))
                        .filter("often > 1 and not all_close").select("pivot", "shingle", "often"), f"{path}-often")
    # The rarest differences come first, and those that nobody shares before them. A close pair shares one of
    # the first ones of both sets: all but the number that they must share, and 1.
    alone = F.col("d") - F.count("*").over(Window.partitionBy("pivot", "set"))
    rank = alone + F.row_number().over(Window.partitionBy("pivot", "set").orderBy("often", "shingle"))
    # Beside a set that is not close to the pivot, more than half are shared. The set itself may share less with one that is close.
    half = F.col("d") - F.floor((F.col("d") - (100 - percent) / (100 + percent) * F.greatest("more", F.lit(0))) / 2 - 1e-9)
    first = F.when(F.col("close"), half).otherwise(F.floor(F.col("n") * (100 - percent) / percent) + 1)
    members = write_table(
        differences.join(often, ["pivot", "shingle"]).withColumns({"rank": rank, "half": half, "first": first}).filter("rank <= first")
        .select(F.xxhash64("pivot", "shingle").alias("region"), "set", "close", "distance", (F.col("rank") <= F.col("half")).alias("in_half")),
        f"{path}-members")
    regions = write_table(
        members.groupBy("region").agg(F.count_if("close").alias("n_close"), F.count_if(~F.col("close")).alias("n_open"),
                                      F.count_if(F.col("in_half") & ~F.col("close")).alias("n_half"),
                                      F.min(F.struct("distance", "set")).alias("nearest"))
        .select("region", (F.col("n_close") > 0).alias("mixed"), F.col("nearest.set").alias("pivot"),
                F.when(F.col("n_close") == 0, F.col("n_half")).when(F.col("n_open") > 0, F.col("n_close") + F.col("n_open")).otherwise(0).alias("size"))
        .filter("size > 1"), f"{path}-regions")
    meeting = members.join(regions, "region").filter("mixed or in_half")
    small = meeting.filter(F.col("size") <= SMALL).select("region", "set", "close", "distance", "in_half")
    other = small.select("region", *[F.col(c).alias(f"other_{c}") for c in ("set", "close", "distance", "in_half")])
    each = (small.join(other, "region")
            .filter("set > other_set and not (close and other_close) and (close or other_close or in_half and other_in_half)")
            .filter(f"abs(distance - other_distance) <= {1 - percent / 100 + 1e-9}")
            .select("set", F.col("other_set").alias("pivot"), F.lit(False).alias("by_pivot")))
    large = meeting.filter(F.col("size") > SMALL).filter("set != pivot").select("set", "pivot", F.lit(True).alias("by_pivot"))
    return write_table(each.union(large).groupBy("set", "pivot").agg(F.max("by_pivot").alias("by_pivot")), path)


def link_sets(docs: DataFrame, sets: DataFrame, size: int, percent: int, path: str) -> DataFrame:
    """Links (high, low) that connect all ``sets`` (set, doc_id, key, key2, code) overlapping by ``percent`` or more."""
    pairs = _first_pairs(docs, sets, size, percent, path)
    # Later regions hold no other sets than the first ones.
    met = write_table(pairs.select("set").union(pairs.select("pivot")).distinct().join(sets.drop("code"), "set"), f"{path}/compared-sets")
    found = _stored_sets(docs, met, size, path)
    shingles = found.select("set", "shingles")

    links, turn = None, 0
    while pairs.limit(1).count():
        n, others = F.size("shingles"), F.size("others")
        union = n + others - F.col("shared")
        differs = F.when(F.col("by_pivot"), F.concat(F.array_except("shingles", "others"), F.array_except("others", "shingles")))
        # Pairs are small beside the sets, so they are stored first: sets then move once, to their pivot.
        possible = write_table(_possible(pairs, found, percent), f"{path}/possible-{turn}")
        pivots = write_table(possible.select("pivot").distinct(), f"{path}/pivots-{turn}")
        of_pivot = shingles.withColumnsRenamed({"set": "pivot", "shingles": "others"}).join(pivots, "pivot", "left_semi")
        compared = write_table(
            shingles.join(possible, "set").join(of_pivot, "pivot").withColumn("shared", F.size(F.array_intersect("shingles", "others")))
            .select("set", "pivot", "by_pivot", n.alias("n"), (n - others).alias("more"), (100 * F.col("shared") >= percent * union).alias("close"),
                    (1 - F.col("shared") / union).alias("distance"), differs.alias("differs")), f"{path}/compared-{turn}")
        close = write_table(compared.filter("close").select(F.greatest("set", "pivot").alias("high"), F.least("set", "pivot").alias("low")),
                            f"{path}/links-{turn}")
        links = close if links is None else links.union(close)
        pairs = _next_pairs(compared, percent, f"{path}/pairs-{turn + 1}")
        for done in (f"compared-{turn}", *[f"pairs-{turn + 1}-{part}" for part in ("nearest", "often", "members", "regions")]):
            remove_folder(docs.sparkSession, f"{path}/{done}")
        turn += 1
    return links if links is not None else pairs.select(F.col("set").alias("high"), F.col("pivot").alias("low"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document (doc_id, text).

    Two documents link when their sets of ``size``-word shingles, A-Z in lower case, overlap by ``percent`` of their union
    or more; a component is all that links connect, named by its least id. A text with fewer words has them all as its one shingle.
    Null texts and texts without words link with nothing. Rows with a null id link like others; their
    component is null if it has no other row.
    """
    spark = docs.sparkSession
    with freed_shuffles(spark), scratch_folder(spark, "jaccard-join") as path:
        return write_table(_components_of(docs, size, percent, path), new_scratch_path(spark, "near-duplicates"))


def _components_of(docs: DataFrame, size: int, percent: int, path: str) -> DataFrame:
    signed = write_table(_signatures(docs, size), f"{path}/signed")
    keys = ["key", "key2"]
    distinct = signed.filter("n_shingles > 0").groupBy(*keys).agg(F.min("code").alias("code"), F.min("doc_id").alias("doc_id"))
    sets = write_table(distinct.orderBy("code").withColumn("set", F.monotonically_increasing_id()), f"{path}/sets")
    # An id that is null for all rows of a set still leads to its text.
    found = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id"), "text")
    links = link_sets(found, sets.withColumn("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63)))), size, percent, path)
    roots = components(links, f"{path}/components")
    grouped = write_table(sets.select("set", *keys, "doc_id").join(roots, F.col("set") == F.col("node"), "left")
                          .select(*keys, "doc_id", F.coalesce("root", "set").alias("root")), f"{path}/grouped")
    least = write_table(grouped.groupBy("root").agg(F.min("doc_id").alias("component_id")), f"{path}/least")
    named = write_table(grouped.join(least, "root").select(*keys, "component_id"), f"{path}/named")
    whole = signed.select("doc_id", "n_shingles", *keys)
    return (whole.filter("n_shingles > 0").join(named, keys).select("doc_id", "n_shingles", "component_id")
            .union(whole.filter("n_shingles = 0").select("doc_id", "n_shingles", "doc_id")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of every document by three-word shingles that overlap by 90 percent."""
    return near_duplicates(read_table(spark, data_dir, "documents"), size=3, percent=90)
