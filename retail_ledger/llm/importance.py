"""Quality selection by importance resampling.

Two generative models of hashed word n-grams are counted: one of target texts known to be
good, one of the whole raw corpus.  A document's log weight is the log ratio of its
probability under the two.  Adding Gumbel noise to the log weights and taking the ``k``
largest keys draws ``k`` documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_ledger.llm.words import NOT_SPACE, find_words, mix, text_slices

BUCKETS = 1 << 16


def _ngrams(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and the row of each; a word said twice in a row is one kind of pair."""
    words = find_words(part.column("text"), NOT_SPACE)
    one = words.hashes()
    two = mix(one[:-1] * np.uint64(3) ^ one[1:]) if len(one) > 1 else one[:0]
    two[one[:-1] == one[1:]] = 0
    counts = np.diff(words.bounds)
    paired = np.ones(len(two), bool)
    ends = words.bounds[1:-1]
    paired[ends[(ends > 0) & (ends < len(one))] - 1] = False  # a pair doesn't span two texts
    row = np.repeat(np.arange(len(counts)), counts)
    rows = np.concatenate([row, row[:-1][paired] if len(row) else row])
    return np.concatenate([one, two[paired]]) % np.uint64(BUCKETS), rows


def count_ngrams(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts: tasks count their own rows, then sum up."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                total += np.bincount(_ngrams(part)[0].astype(np.int64), minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    rows = texts.select("text").mapInArrow(scan, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(BUCKETS)
    total[rows["bucket"]] = rows["n"]
    return total


@dataclass(frozen=True)
class WeightModel:
    """``ratio`` has the log ratio of target to raw probability for each bucket."""

    ratio: np.ndarray

    @staticmethod
    def fit(target: np.ndarray, raw: np.ndarray, prior: float = 20.0) -> WeightModel:
        """``prior`` draws rare buckets of the target model towards the raw model."""
        base = (raw + 0.5) / (raw.sum() + 0.5 * BUCKETS)
        scale = prior * BUCKETS
        return WeightModel(np.log((target + scale * base) / (target.sum() + scale) / base))


def weigh(docs: DataFrame, model: WeightModel, evidence: int = 200) -> DataFrame:
    """``doc_id, log_weight`` of every document; 0 for a text without words.

    The sum over a text's n-grams is scaled down to ``evidence`` n-grams where it has more,
    so a long document isn't chosen or rejected for its length.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                buckets, rows = _ngrams(part)
                n = np.bincount(rows, minlength=part.num_rows)
                total = np.bincount(rows, model.ratio[buckets.astype(np.int64)], minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(total * np.minimum(1, evidence / np.maximum(n, 1)))], ["doc_id", "log_weight"]
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, "doc_id long, log_weight double")


def _cutoff(keys: DataFrame, k: int, few: int = 10_000) -> tuple[float, int]:
    """The ``k``-th largest ``key`` and the largest ``doc_id`` taken among its ties.

    Counts over ever narrower ranges find it, so that no task sorts all rows: each pass
    keeps the one of 1,000 equal ranges that holds the ``k``-th key.
    """
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    left, inside = k, keys
    while True:
        step = (high - low) / 1000
        counts = {r["part"]: r["n"] for r in inside.groupBy(F.floor((F.col("key") - low) / (step or 1.0)).alias("part")).agg(F.count("*").alias("n")).collect()}
        for part in sorted(counts, reverse=True):
            if counts[part] >= left:
                break
            left -= counts[part]
        inside = inside.where(F.floor((F.col("key") - low) / (step or 1.0)) == part)
        if counts[part] <= few or not step:
            last = inside.orderBy(F.desc("key"), "doc_id").limit(left).agg(F.min(F.struct("key", (-F.col("doc_id")).alias("id"))).alias("last")).first()["last"]
            return last["key"], -last["id"]
        low, high = inside.agg(F.min("key"), F.max("key")).first()


def resample(weights: DataFrame, k: int, seed: int = 1) -> DataFrame:
    """Draw ``k`` rows of ``doc_id, log_weight`` without replacement by the Gumbel top-k rule.

    The noise follows from ``doc_id`` and ``seed``, so a repeated run draws the same rows.
    Returns ``doc_id, log_weight, key``; all rows where ``k`` is at least their number.
    """
    even = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keys = weights.withColumn("key", F.col("log_weight") - F.log(-F.log(even)))
    if k <= 0:
        return keys.limit(0)
    keys = keys.checkpoint()
    if k >= keys.count():
        return keys
    key, doc_id = _cutoff(keys, k)
    return keys.where((F.col("key") > key) | ((F.col("key") == key) & (F.col("doc_id") <= doc_id)))


def _some_good(labels: DataFrame, most: int) -> DataFrame:
    """Ids of all documents labelled as good, or about ``most`` of them by a hash of the id."""
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    return good.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) * F.lit(good.count()) < F.lit(most << 20))


def select_quality(
    docs: DataFrame, labels: DataFrame, floor: float = -9.0, prior: float = 20.0, seed: int = 1, most_good: int = 50_000
) -> DataFrame:
    """Draw the documents that resemble those labelled as good.

    ``docs`` has a unique ``doc_id`` and ``text``, ``labels`` has ``doc_id, quality`` (1 is
    good).  The sample is as large as the number of documents with a log weight of ``floor``
    or more, so it holds nearly all but junk.  A null or empty text weighs 0 and counts as
    neutral.  ``prior`` (see :meth:`WeightModel.fit`) suits corpora of millions of words; smaller
    ones need less.  The target model learns from about ``most_good`` good documents at most, so
    that their ids can be broadcast and no text is shuffled; the raw model counts all texts.
    Without good labels every weight is 0 and all documents stay.  Returns
    ``doc_id, log_weight, key`` of the drawn documents.
    """
    good = docs.join(F.broadcast(_some_good(labels, most_good)), "doc_id", "left_semi")
    weights = weigh(docs, WeightModel.fit(count_ngrams(good), count_ngrams(docs), prior)).checkpoint()
    return resample(weights, weights.where(F.col("log_weight") >= floor).count(), seed)
