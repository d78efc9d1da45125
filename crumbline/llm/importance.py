"""Select documents that resemble a target: importance resampling on hashed n-grams.

Two generative models, of the target texts and of all texts, are counted over hashed words and word
pairs. A document's weight is the ratio of its probabilities under them. Documents are sampled
without replacement, in proportion to their weights, by adding Gumbel noise to the logarithms and
taking the largest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbline.llm.words import Words, blocks, split_words, window_hashes, window_starts
from crumbline.session import settle

BUCKETS = 1 << 20
PART = 1 << 13
# Labelled documents that are used at most; they are sent to every executor.
MAX_LABELLED = 1_000_000
# Expected target count that outweighs the assumption of equal frequency.
SMOOTHING = 1.0


def ngram_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket and text of every word and every pair of neighbouring words."""
    owner, pairs = words.owner(), window_starts(words, 2)
    grams = np.append(words.hashes, window_hashes(words.hashes, 2)[pairs])
    return (grams % np.uint64(BUCKETS)).astype(np.int64), np.append(owner, owner[pairs])


def count_ngrams(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """N-gram counts by bucket: of the texts where ``target`` is true, and of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), dtype=np.int64)
        for block in blocks(batches, "text"):
            buckets, owner = ngram_buckets(split_words(block.column("text"), lower=True))
            target = block.column("target").to_numpy(zero_copy_only=False)[owner]
            totals += np.stack([np.bincount(buckets[target], minlength=BUCKETS),
                                np.bincount(buckets, minlength=BUCKETS)])
        parts = totals.reshape(-1, PART)
        filled = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(
            [parts[i].tobytes() for i in filled], pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_py(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(
            [s.tobytes() for s in sums.values()], pa.binary())], ["part", "counts"])

    schema = "part bigint, counts binary"
    totals = np.zeros((2 * BUCKETS // PART, PART), dtype=np.int64)
    for row in docs.mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).toLocalIterator():
        totals[row["part"]] = np.frombuffer(row["counts"], np.int64)
    target, everything = totals.reshape(2, BUCKETS)
    return target, everything


def log_weights(docs: DataFrame, target: np.ndarray, everything: np.ndarray,
                smoothing: float = SMOOTHING) -> DataFrame:
    """``doc_id`` and ``log_weight``, the log-probability ratio of target and all texts.

    Each document is judged by the others: its own n-grams are taken out of the counts, or those
    that only it has would speak for it if it is a target document, and against it if not.
    """
    scale = target.sum() / max(1, everything.sum())
    counts = docs.sparkSession.sparkContext.broadcast((target, everything))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_target, of_all = counts.value
        for block in blocks(batches, "text"):
            buckets, owner = ngram_buckets(split_words(block.column("text"), lower=True))
            distinct, own = np.unique(owner * BUCKETS + buckets, return_counts=True)
            owner, buckets = np.divmod(distinct, BUCKETS)
            is_target = block.column("target").to_numpy(zero_copy_only=False)[owner]
            ratio = np.log((of_target[buckets] - own * is_target + smoothing)
                           / (scale * (of_all[buckets] - own) + smoothing))
            weights = np.bincount(owner, own * ratio, minlength=block.num_rows)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(weights)], ["doc_id", "log_weight"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(score, f"doc_id {id_type}, log_weight double")


def kth_largest(values: DataFrame, column: str, k: int, few: int = 10_000) -> float:
    """The k-th largest value, found by narrowing a range of 1,000 bins at a time."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    above = 0
    while low < high:
        width = (high - low) / 1000
        inside = values.where((F.col(column) >= low) & (F.col(column) <= high))
        if width <= 0 or low + width == low:
            break
        bins = inside.groupBy(F.least(F.floor((F.col(column) - low) / width), F.lit(999)).alias("bin")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(bins.collect(), key=lambda r: -r["bin"]):
            if above + row["n"] >= k:
                low, high, n = row["low"], row["high"], row["n"]
                break
            above += row["n"]
        if n <= few:
            left = values.where((F.col(column) >= low) & (F.col(column) <= high)).select(column).collect()
            return sorted((r[0] for r in left), reverse=True)[k - above - 1]
    return low


def resample(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
             share: float | None = None, seed: int = 1) -> DataFrame:
    """``doc_id``, ``log_weight``, ``draw`` (with noise) and ``kept`` of every document.

    ``labels`` has ``doc_id`` and ``target``. Of the documents, ``share`` are kept; by default the
    share of target documents among the labelled ones, or all if there are no labels. At most
    MAX_LABELLED labels, taken by hash, are used. Null and empty texts weigh 1, so their logarithm
    is 0. Equal seeds give equal samples; rows that repeat an id share its noise.
    """
    chosen = settle(labels.where("doc_id is not null and target is not null").groupBy("doc_id").agg(
        F.bool_and("target").alias("target")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED))
    if share is None:
        share = chosen.agg(F.avg(F.col("target").cast("double"))).first()[0]
        share = 1.0 if share is None else share
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    wanted = F.broadcast(chosen.where("target").select(F.col("doc_id").alias("_id")))
    flagged = texts.join(wanted, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", "text", F.col("_id").isNotNull().alias("target"))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) + 0.5) / float(1 << 53)
    drawn = settle(log_weights(flagged, *count_ngrams(flagged.drop("doc_id"))).withColumn(
        "draw", F.col("log_weight") - F.ln(-F.ln(uniform))))
    k = round(share * drawn.count())
    cut = kth_largest(drawn, "draw", k) if k else float("inf")
    return drawn.withColumn("kept", F.col("draw") >= cut)
