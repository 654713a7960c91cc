"""How far the sources of each language differ in their words, and which words set a source apart.

Terms are counted by sorting: pointers to the starts of all words in a slice of texts are sorted by the
bytes that follow, eight at a time, so that equal words come to lie side by side. The length of such a
run counts a term's occurrences, and the documents in it its document frequency. Slices are
sorted inside Spark tasks; Spark adds up their counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.llm.words import LOWER, slices, utf8
from eddy.operators.topk import top_k
from eddy.session import new_scratch_path
from eddy.sinks.tables import write_table
from eddy.sources import read_table

#: A-Z, a-z and every byte of characters beyond ASCII.
LETTERS = np.array([b > 127 or chr(b).isalpha() for b in range(256)])
SLICE_BYTES = 1 << 23
#: Words equal in so many bytes are compared whole.
DEEPEST = 64
#: Cells of the matrix of terms and sources that one task compares.
CELLS = 1 << 22


def word_pointers(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends in texts that lie end to end."""
    inside = np.concatenate([[False], LETTERS[data], [False]])
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    # A word that touches the next text's first word stays apart from it.
    edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    starts[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def sort_pointers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A stable order of the words by their bytes, and a flag on the first of each run of equal words.

    Words hold no zero bytes, so zeros mark their ends.
    """
    n = len(starts)
    order, first = np.arange(n), np.zeros(n, bool)
    first[:1] = True
    padded = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(DEEPEST + 8, np.uint8)]), 8)
    tied = np.arange(n)
    for depth in range(0, DEEPEST, 8):
        if not len(tied):
            return order, first
        words = order[tied]
        left = ends[words] - starts[words] - depth
        eight = np.where(np.arange(8) < left[:, None], padded[np.minimum(starts[words] + depth, len(data))], 0).astype(np.uint8)
        key = eight.view(">u8").ravel().astype(np.uint64)
        run = np.cumsum(first)[tied]
        by = np.lexsort((key, run)) if depth else np.argsort(key, kind="stable")
        order[tied], key, left = words[by], key[by], left[by]
        first[tied[1:]] |= (key[1:] != key[:-1])
        run = np.cumsum(first)[tied]
        goes_on = np.bincount(run, left > 8)[run] > 0
        tied = tied[goes_on & (np.bincount(run)[run] > 1)]
    if len(tied):
        run = np.cumsum(first)[tied]
        whole = [(r, data[starts[w]:ends[w]].tobytes()) for r, w in zip(run.tolist(), order[tied].tolist(), strict=True)]
        by = sorted(range(len(whole)), key=whole.__getitem__)
        order[tied] = order[tied][by]
        first[tied[1:]] |= np.array([whole[a] != whole[b] for a, b in zip(by[1:], by[:-1], strict=True)], bool)
    return order, first


def _count_slice(texts: pa.Array, group: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Group, term, occurrences and documents of every term of every group in one slice."""
    by_group = np.argsort(group, kind="stable")
    data, bounds = utf8(texts.take(pa.array(by_group)))
    data, group = LOWER[data], group[by_group]
    starts, ends = word_pointers(data, bounds)
    order, first = sort_pointers(data, starts, ends)
    doc = np.searchsorted(bounds, starts[order], side="right") - 1
    # Texts lie in the order of their groups, so a run holds one stretch per group.
    new_doc = first.copy()
    new_doc[1:] |= doc[1:] != doc[:-1]
    new_group = first.copy()
    new_group[1:] |= group[doc[1:]] != group[doc[:-1]]
    at = np.flatnonzero(new_group)
    n = np.diff(np.append(at, len(order)))
    docs = np.add.reduceat(new_doc.astype(np.int64), at) if len(at) else n
    word = order[at]
    lengths = ends[word] - starts[word]
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    letters = data[np.arange(offsets[-1]) + np.repeat(starts[word] - offsets[:-1], lengths)]
    terms = pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)])
    return group[doc[at]], terms, n, docs


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: a term's occurrences and documents in every source of every language.

    ``docs`` has ``lang, source, text``, without nulls in the first two.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slices(batch["text"], SLICE_BYTES):
                lang, source = (batch[c].slice(done, len(texts)).dictionary_encode() for c in ("lang", "source"))
                done += len(texts)
                n_sources = len(source.dictionary)
                group = lang.indices.to_numpy().astype(np.int64) * n_sources + source.indices.to_numpy()
                group, terms, n, in_docs = _count_slice(texts, group)
                yield pa.RecordBatch.from_arrays(
                    [lang.dictionary.take(pa.array(group // n_sources)), source.dictionary.take(pa.array(group % n_sources)),
                     terms.cast(pa.string()), pa.array(n), pa.array(in_docs)], ["lang", "source", "term", "n", "docs"])

    parts = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: str, total: str, terms: str, added: int) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus one; exact for counts of any size."""
    return F.expr(f"1 + (cast(1000000000 as decimal(10,0)) * cast({n} + {added} as decimal(19,0))) "
                  f"div cast({total} + {added} * {terms} as decimal(19,0))")


def _distances(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Summed share differences between all sources of a language, over one block of its terms.

    Sources without a term have the share that ``sources`` gives for a count of zero.
    """
    names = sources["source"].combine_chunks()
    row = terms["term"].combine_chunks().dictionary_encode()
    n_rows = len(row.dictionary)
    shares = np.tile(sources["share"].to_numpy(), (n_rows, 1))
    column = pa.compute.index_in(terms["source"].combine_chunks(), names).to_numpy(zero_copy_only=False)
    shares[row.indices.to_numpy(zero_copy_only=False), column] = terms["share"].to_numpy()
    value = np.array([np.abs(shares - shares[:, [k]]).sum(axis=0) for k in range(len(names))], np.int64)
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = pa.repeat(sources["lang"][0], len(a))
    return pa.table({"lang": lang, "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": pa.array(value[a, b])})


def source_divergence(docs: DataFrame, path: str, least_docs: int = 30, added: int = 5, top: int = 50) -> DataFrame:
    """Compare the sources of each language by the terms that at least ``least_docs`` of its documents have.

    ``docs`` has ``text, lang, source``; null counts as empty in each. Returns ``lang, source, part, item, value,
    rank``. Part ``pair`` gives the summed share difference to every other source of the
    language (0 without terms), part ``term`` the ``top`` terms that the source has more often than
    its language, by the difference. Shares are billionths, ``added`` being added to every count. Ranks
    go by falling value, then by the item's bytes. Each row counts as a document.
    """
    named = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    of_term = Window.partitionBy("lang", "term")
    kept = write_table(
        count_terms(named)
        .withColumn("lang_docs", F.sum("docs").over(of_term)).filter(F.col("lang_docs") >= least_docs)
        .withColumn("lang_n", F.sum("n").over(of_term))
        .withColumn("is_first", F.row_number().over(of_term.orderBy("source")) == 1)
        .select("lang", "source", "term", "n", "lang_n", "is_first"), path)

    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("is_first").alias("terms"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = F.lit(0).cast("long")
    groups = (named.select("lang", "source").distinct()
              .join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .select("lang", "source", *[F.coalesce(c, zero).alias(c) for c in ("total", "lang_total", "terms")])
              .withColumn("blocks", F.ceil(F.col("terms") * F.count("*").over(Window.partitionBy("lang")) / CELLS))
              .withColumn("blocks", F.greatest("blocks", F.lit(1))))
    shared = (kept.join(groups, ["lang", "source"])
              .withColumn("share", _share("n", "total", "terms", added))
              .withColumn("lang_share", _share("lang_n", "lang_total", "terms", added)))

    ahead = shared.filter("share > lang_share").select("lang", "source", F.col("term").alias("item"),
                                                       (F.col("share") - F.col("lang_share")).alias("value"))
    order = [F.desc("value"), F.asc("item")]
    best = top_k(ahead, ["lang", "source"], order, top, ["item"])

    empty_share = F.when(F.col("terms") > 0, _share("0", "total", "terms", added)).otherwise(0)
    block = F.pmod(F.xxhash64("term"), F.col("blocks")).alias("block")
    all_blocks = groups.select("lang", "source", empty_share.alias("share"),
                               F.explode(F.sequence(zero, F.col("blocks") - 1)).alias("block"))
    pairs = (shared.select("lang", block, "source", "term", "share").groupBy("lang", "block")
             .cogroup(all_blocks.groupBy("lang", "block"))
             .applyInArrow(_distances, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)))
    return (ranked.withColumn("part", F.lit("pair")).unionByName(best.withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sources of all documents."""
    return source_divergence(read_table(spark, data_dir, "documents"), new_scratch_path(spark, "source-divergence"))
