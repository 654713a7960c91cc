"""URL filter: host and path rules, and two character language models for all other URLs.

The URLs that a rule decides teach the models: one learns the accepted ones, the
other the rejected ones. Each predicts a character from up to ``ORDER`` characters
before it, mixing the estimate of every context length with that of the next shorter
one, so a context that was never seen falls back to the longest that was. A URL's
score is the mean log-likelihood difference per character, and the threshold is set
on decided URLs that the models have not counted.

Frequent runs of characters are held in memory. The counts of all others stay in a table, and
blocks of URLs are joined with those that they need.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.bit_filter import bit_filter, may_hold
from eddy.llm.calibration import best_cut
from eddy.llm.gram_counts import all_classes, count_arrays, gram_counts, places
from eddy.llm.words import by_slices, mix, slices, utf8
from eddy.session import new_scratch_path
from eddy.sinks.tables import write_table
from eddy.sources import read_table

ORDER = 5
#: Most runs of each length that are held in memory. Beyond that many characters, the counts of runs rarer
#: than one in ``MOST_RUNS`` are looked up in a table.
MOST_RUNS = 1 << 20
#: Bytes of URLs that are scored together where rare runs are looked up.
BLOCK_BYTES = 1 << 18
#: Weight of the shorter context's estimate, in characters.
SMOOTHING = 2.0
BINS_PER_NAT = 200

#: Verdict and rule: a host, then the start of a path.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


class UrlModel(NamedTuple):
    """Known runs of characters by hash, their counts for [rejected, accepted] URLs, and the threshold.

    The last column of ``counts`` belongs to all other runs and is 0; ``characters`` counts each class as a whole.
    ``rare`` is the table of counted runs that are not among ``known``, if there are any.
    """

    known: np.ndarray
    counts: np.ndarray
    characters: np.ndarray
    threshold: float
    rare: DataFrame | None = None


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) after the first ``://`` and the path behind it, else two empty texts."""
    at = F.instr(url, "://")
    rest = F.coalesce(F.when(at > 0, url.substr(at + 3, F.length(url))), F.lit(""))
    host = F.regexp_extract(rest, "^([^/?#]*)", 1)
    return (F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: tuple = RULES) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or nulls. Of equally long rules, the first in the alphabet wins."""
    rule = verdict = F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: (-len(r[1]), r[1]), reverse=True):
        name, _, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _runs(urls: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For lengths 1 to ``ORDER + 1``, the places of characters with a run of that length before and with them, and its hash."""
    data, bounds = utf8(urls)
    into = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    run = np.zeros(len(data), np.uint64)
    for k in range(ORDER + 1):
        # Adding the characters from the last to the first gives a run the same hash wherever it ends.
        run[k:] = mix(run[k:] + data[:max(len(data) - k, 0)].astype(np.uint64) + np.uint64((k + 1) << 32))
        at = np.flatnonzero(into >= k)
        yield at, run[at]


def _scores(urls: pa.Array, model: UrlModel, *rare: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The score of every URL; ``rare`` adds runs that ``model`` doesn't hold, with counts like its own."""
    lengths = np.diff(utf8(urls)[1])
    row = np.repeat(np.arange(len(urls)), lengths)
    p = np.full((2, len(row)), 1 / 256)
    context = np.repeat(model.characters[:, None], len(row), axis=1)
    for at, run in _runs(urls):
        seen = sum(counts[:, places(known, run)] for known, counts in ((model.known, model.counts), *rare))
        p[:, at] = (seen + SMOOTHING * p[:, at]) / (context[:, at] + SMOOTHING)
        # A run is the next longer context of the character behind it.
        context[:, 1:][:, at[at < len(row) - 1]] = seen[:, at < len(row) - 1]
    rejected, accepted = np.log(p)
    return np.bincount(row, accepted - rejected, minlength=len(urls)) / np.maximum(lengths, 1)


def url_score(model: UrlModel) -> Column:
    """A function for a URL column: mean log-likelihood difference per character, 0 for null and empty URLs.

    Only for models that hold all their runs; :func:`with_scores` takes any.
    """
    if model.rare is not None:
        raise ValueError("the model has rare runs in a table; use with_scores")

    @F.arrow_udf("double")
    def score(urls: pa.Array) -> pa.Array:
        return by_slices(urls, pa.float64(), lambda part: pa.array(_scores(part, model)))

    return score


def _padded(known: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return known, np.pad(counts, ((0, 0), (0, 1)))


def _rare_runs(blocks: DataFrame, held: UrlModel, rare: DataFrame) -> DataFrame:
    """``block, gram, n0, n1``: the rows of ``rare`` that the URLs of each block (url, block) need."""
    wanted = bit_filter(rare.select("gram"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for urls in slices(batch["url"]):
                block = np.repeat(batch["block"].slice(done, len(urls)).to_numpy(), np.diff(utf8(urls)[1]))
                done += len(urls)
                for at, run in _runs(urls):
                    there = may_hold(wanted, run) & (places(held.known, run) == len(held.known))
                    found = pa.table([pa.array(block[at[there]]), pa.array(run[there].view(np.int64))], ["block", "gram"])
                    yield from found.group_by(["block", "gram"]).aggregate([]).to_batches()

    return blocks.select("url", "block").mapInArrow(runs, "block long, gram long").join(rare, "gram")


def with_scores(rows: DataFrame, model: UrlModel) -> DataFrame:
    """Add ``score`` to rows with a ``url``: mean log-likelihood difference per character, 0 for null and empty URLs."""
    held = model._replace(rare=None)
    if model.rare is None:
        return rows.withColumn("score", url_score(held)("url"))
    urls = write_table(rows.filter("url != ''").select("url").distinct(), new_scratch_path(rows.sparkSession, "scored-urls"))
    size = urls.agg(F.sum(F.octet_length("url"))).first()[0] or 0
    blocks = urls.withColumn("block", F.pmod(F.xxhash64("url"), F.lit(size // BLOCK_BYTES + 1)))

    def score(asked: pa.Table, counted: pa.Table) -> pa.Table:
        rare = _padded(*count_arrays(counted, 2))
        parts = [part for chunk in asked["url"].chunks for part in slices(chunk)]
        return pa.table([pa.chunked_array(parts, pa.string()), pa.array(np.concatenate([_scores(part, held, rare) for part in parts]))], ["url", "score"])

    scored = (blocks.groupBy("block").cogroup(_rare_runs(blocks, held, model.rare).groupBy("block"))
              .applyInArrow(score, "url string, score double"))
    return rows.join(scored, "url", "left").select(*rows.columns, F.coalesce("score", F.lit(0.0)).alias("score"))


def fit_url_model(decided: DataFrame, most_runs: int = MOST_RUNS) -> UrlModel:
    """Count both models on all of ``decided`` (url, accepted), but for a fifth that sets the threshold."""
    split = decided.withColumn("_held", F.pmod(F.xxhash64("url"), F.lit(5)) == 0)
    counted = split.filter(~F.col("_held")).select("url", "accepted")

    def grams(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for kind, urls in enumerate((batch["url"].filter(pc.invert(batch["accepted"])), batch["url"].filter(batch["accepted"]))):
            for part in slices(urls):
                yield from ((kind, run) for _, run in _runs(part))

    size = F.octet_length("url")
    characters = np.array(counted.agg(*[F.coalesce(F.sum(F.when(F.col("accepted") == good, size)), F.lit(0)) for good in (False, True)]).first(), np.int64)
    runs = write_table(gram_counts(counted, 2, grams), new_scratch_path(decided.sparkSession, "url-runs"))
    frequent = all_classes(2) >= characters.sum() / most_runs
    rare = runs.filter(~frequent)
    model = UrlModel(*_padded(*count_arrays(runs.filter(frequent).toArrow(), 2)), characters, -np.inf, None if rare.isEmpty() else rare)
    # Scores per character lie within a few nats, so there are some thousand bins at most.
    bins = (with_scores(split.filter("_held").select("url", "accepted"), model).select("accepted", F.floor(F.col("score") * BINS_PER_NAT).alias("bin"))
            .groupBy("bin").agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")).toArrow())
    return model._replace(threshold=best_cut(bins["bin"].to_numpy() / BINS_PER_NAT, bins["good"].to_numpy(), bins["bad"].to_numpy()))


def filter_urls(pages: DataFrame, rules: tuple = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` of every page; a rule decides before the models do."""
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.select("*", rule.alias("rule"), verdict.alias("_decided"))
    model = fit_url_model(ruled.filter("_decided is not null").select("url", (F.col("_decided") == "allow").alias("accepted")))
    scored = with_scores(ruled, model)
    judged = F.when(F.col("score") >= model.threshold, "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("_decided", judged).alias("verdict"), "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    return filter_urls(read_table(spark, data_dir, "pages"))
