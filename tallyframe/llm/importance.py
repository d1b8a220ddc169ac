"""Choose good documents by importance resampling.

Two generative models of hashed word n-grams are counted: one over the whole
table (raw) and one over known good documents (target). A document's importance
is the log ratio of its probability under the two. Adding Gumbel noise to the
log weights and keeping the k largest sums draws k documents without
replacement, each in proportion to its importance.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.chunks import few_at_a_time
from tallyframe.llm.common import number_rows, saved

BUCKETS = 10_000
SAMPLE = 20_000  # most labelled documents read for the target model and the cut
_TOKEN = re.compile(r"\w+|[^\w\s]+")


class _Hashes(dict):
    """Remembers tokens' hashes; forgets them all when there are too many."""

    def __missing__(self, token: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[token] = found = zlib.crc32(token.encode())
        return found


def ngram_buckets(text: str, hashes: dict[str, int], buckets: int) -> np.ndarray:
    """Bucket of each word and punctuation token and of each pair of neighbours.

    All pairs of two equal tokens share a bucket, so that texts that repeat one
    word are alike, whatever the word.
    """
    one = np.array([hashes[token] for token in _TOKEN.findall(text.lower())], np.uint64)
    two = one[:-1] * np.uint64(0x9E3779B1) + one[1:] * np.uint64(0x85EBCA77) >> np.uint64(16)
    two[one[:-1] == one[1:]] = 0
    return (np.concatenate([one, two]) % np.uint64(buckets)).astype(np.int64)


def ngram_counts(docs: DataFrame, text_col: str, target_col: str,
                 buckets: int = BUCKETS) -> DataFrame:
    """Rows ``(bucket, raw, target)``: n-grams of all texts and of those marked as target."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = _Hashes(), np.zeros((2, buckets), np.int64)
        for batch in batches:
            marks = iter(batch.column(1).to_pylist())
            for texts in few_at_a_time(batch.column(0)):
                for text in texts:
                    found = np.bincount(ngram_buckets(text or "", hashes, buckets),
                                        minlength=buckets)
                    counts[0] += found
                    if next(marks):
                        counts[1] += found
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])],
            names=["bucket", "raw", "target"])

    counted = docs.select(text_col, target_col).mapInArrow(
        run, "bucket long, raw long, target long")
    return counted.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))


def log_ratios(counts: DataFrame, buckets: int = BUCKETS, prior: float = 5.0) -> np.ndarray:
    """Log of target over raw probability for each bucket.

    ``prior`` n-grams that follow the raw model are added to each bucket's
    target count, so that buckets too rare to judge have a ratio near 1.
    """
    raw, target = np.zeros(buckets), np.zeros(buckets)
    for bucket, n, good in counts.collect():  # one small row for each bucket
        raw[bucket], target[bucket] = n, good
    expected = raw * (target.sum() / max(raw.sum(), 1))
    return np.log((target + prior) / (expected + prior))


def log_weights(docs: DataFrame, ratios: np.ndarray, row: str, text_col: str) -> DataFrame:
    """Rows ``(row, log_weight)``: the sum of a text's log ratios, 0 without tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for batch in batches:
            weights = [float(ratios[ngram_buckets(text.as_py() or "", hashes, len(ratios))].sum())
                       for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights, pa.float64())],
                                             names=["row", "log_weight"])

    return docs.select(row, text_col).mapInArrow(run, "row long, log_weight double")


def best_cut(good: np.ndarray, bad: np.ndarray) -> float:
    """The value that best parts good from bad scores, in the middle of its gap."""
    if not len(good) or not len(bad):
        return -np.inf
    scores = np.unique(np.concatenate([good, bad]))
    lost = np.searchsorted(np.sort(good), scores) / len(good)  # good ones below each score
    passed = 1 - np.searchsorted(np.sort(bad), scores) / len(bad)
    best = int(np.argmin(lost + passed))
    return float(scores[best] + scores[max(best - 1, 0)]) / 2


def kth_largest(scores: DataFrame, column: str, k: int) -> float:
    """The k-th largest value, found by counting ever finer intervals.

    Each pass reads one small row for each of 1,000 intervals. Nulls don't count.
    """
    low, high = scores.agg(F.min(column), F.max(column)).first()
    if low is None or k < 1:
        return np.inf
    while low < high:
        width = (high - low) / 1000
        part = F.least(F.floor((F.col(column) - low) / width), F.lit(999))
        rows = (scores.where(F.col(column).between(low, high)).groupBy(part.alias("part"))
                .agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"),
                     F.max(column).alias("high")).orderBy(F.desc("part")).collect())
        for interval in rows:
            if k <= interval["n"]:
                break
            k -= interval["n"]
        if (interval["low"], interval["high"]) == (low, high):
            break
        low, high = interval["low"], interval["high"]
    return low


def resample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             label_col: str = "quality", buckets: int = BUCKETS, sample: int = SAMPLE,
             seed: int = 11) -> DataFrame:
    """One row per document: ``(id, log_weight, kept)``.

    The target model comes from documents labelled 1 among at most ``sample``
    labelled ones, chosen by a hash of their id; the raw model from all
    documents. k is the number of documents whose log weight is above the value
    that best parts the sample's 1s from its 0s (all, if either is missing).
    Null and empty texts have log weight 0. Repeated rows have equal weights
    and noise of their own. The result is the same on every run.
    """
    docs, row = number_rows(docs.select(id_col, text_col), id_col)
    weights = _draw(docs, row, labels, id_col, text_col, label_col, buckets, sample, seed)
    return docs.select(row, id_col).join(weights, row).select(id_col, "log_weight", "kept")


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              label_col: str = "quality", buckets: int = BUCKETS, sample: int = SAMPLE,
              seed: int = 11) -> DataFrame:
    """The rows of ``docs`` that ``resample`` keeps, with all their columns."""
    docs, row = number_rows(docs, id_col)
    weights = _draw(docs, row, labels, id_col, text_col, label_col, buckets, sample, seed)
    return docs.join(weights.where("kept").select(row), row, "left_semi").drop(row)


def _draw(docs: DataFrame, row: str, labels: DataFrame, id_col: str, text_col: str,
          label_col: str, buckets: int, sample: int, seed: int) -> DataFrame:
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
              .orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(sample))
    chosen = saved(chosen)
    texts = docs.select(row, F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = texts.join(F.broadcast(chosen), "id", "left").withColumn(
        "target", F.coalesce(F.col("label") == 1, F.lit(False)))
    ratios = log_ratios(ngram_counts(marked, "text", "target", buckets), buckets)
    noise = -F.log(-F.log((F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(2**40)) + 0.5) / 2**40))
    weights = saved(log_weights(texts, ratios, row, "text").withColumn(
        "key", F.col("log_weight") + noise))
    # One row for each labelled document, however often its id is repeated.
    known = (texts.select(F.col(row).alias("row"), "id").join(F.broadcast(chosen), "id")
             .join(weights, "row").groupBy("id").agg(
                 F.max("label").alias("label"), F.max("log_weight").alias("log_weight")).toPandas())
    scores = known["log_weight"].to_numpy(float)
    cut = best_cut(scores[known["label"] == 1], scores[known["label"] != 1])
    k = weights.where(F.col("log_weight") > float(cut)).count()
    least = kth_largest(weights, "key", k)
    return weights.select(F.col("row").alias(row), "log_weight",
                                     (F.col("key") >= float(least)).alias("kept"))
