"""Find benchmark passages in training texts with suffix arrays.

Every block of texts is a shard with its own suffix array: word positions sorted by the words
that follow. All suffixes of the benchmark items are binary-searched in it at once, which gives
every verbatim occurrence; overlapping occurrences join into the longest matches. Positions
whose first two words begin no benchmark suffix are left out of the array, as no search can end
there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbline.llm.words import ALPHANUMERIC, blocks, split_words, window_hashes

WINDOW = 13
# Benchmark text that is searched for, and sent to the executors, at a time.
QUERY_BYTES = 8 << 20


@dataclass
class Suffixes:
    """Benchmark suffixes cut to the window: word hashes (0 beyond the end), length, item."""

    words: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    names: list[str]


def item_suffixes(names: list[str], texts: list[str | None], window: int) -> Suffixes:
    """Suffixes of at least ``window`` words of each item; a shorter item is its own only one."""
    found = split_words(pa.array(texts, pa.large_string()), ALPHANUMERIC, lower=True)
    starts, lengths, items = [], [], []
    for item, (low, high) in enumerate(zip(found.first[:-1], found.first[1:], strict=True)):
        if high > low:
            size = min(window, high - low)
            own = np.arange(low, high - size + 1)
            starts.append(own)
            lengths.append(np.full(len(own), size))
            items.append(np.full(len(own), item))

    def join(parts: list[np.ndarray]) -> np.ndarray:
        return np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)

    return Suffixes(prefixes(found.hashes, join(starts), join(lengths), window),
                    join(lengths), join(items), names)


def prefixes(hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, window: int) -> np.ndarray:
    """The first ``window`` words from each start, one row each; 0 beyond ``lengths``."""
    padded = np.append(hashes, np.zeros(window, dtype=np.uint64))
    rows = padded[starts[:, None] + np.arange(window)]
    rows[np.arange(window) >= lengths[:, None]] = 0
    return rows


def search(array: np.ndarray, suffixes: Suffixes, after: bool) -> np.ndarray:
    """Binary search of all suffixes at once in sorted rows: the number of rows that are less
    than each one, or with ``after`` those that begin with it too."""
    low = np.zeros(len(suffixes.lengths), dtype=np.int64)
    high = np.full(len(suffixes.lengths), len(array))
    width = np.arange(array.shape[1])
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        rows, wanted = array[middle], suffixes.words[open_]
        differs = (rows != wanted) & (width < suffixes.lengths[open_, None])
        at = differs.argmax(axis=1)[:, None]
        equal = ~differs.any(axis=1)
        less = np.take_along_axis(rows, at, 1) < np.take_along_axis(wanted, at, 1)
        beyond = np.where(equal, after, less[:, 0])
        low[open_] = np.where(beyond, middle + 1, low[open_])
        high[open_] = np.where(beyond, high[open_], middle)
    return low


def occurrences(hashes: np.ndarray, first: np.ndarray,
                suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word position, length and item of every place where a benchmark suffix occurs."""
    window = suffixes.words.shape[1]
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(hashes))
    candidate = np.isin(hashes, suffixes.words[suffixes.lengths == 1, 0])
    long = suffixes.words[suffixes.lengths > 1]
    if len(long) and len(hashes) > 1:
        starts = np.unique(window_hashes(long[:, :2].ravel(), 2)[::2])
        pairs = window_hashes(hashes, 2)
        slot = np.minimum(np.searchsorted(starts, pairs), len(starts) - 1)
        candidate[:-1] |= (starts[slot] == pairs) & (left[:-1] > 1)
    positions = np.flatnonzero(candidate)
    rows = prefixes(hashes, positions, left[positions], window)
    order = np.lexsort(rows.T[::-1])
    array, positions = rows[order], positions[order]
    low, high = search(array, suffixes, after=False), search(array, suffixes, after=True)
    counts = high - low
    query = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(query)) - np.repeat(np.cumsum(counts) - counts, counts)
    return positions[low[query] + within], suffixes.lengths[query], suffixes.items[query]


def match_block(batch: pa.RecordBatch, suffixes: Suffixes) -> pa.RecordBatch:
    """Add a block of documents' matches to their columns ``matches`` and ``items``."""
    words = split_words(batch.column("text"), ALPHANUMERIC, lower=True)
    starts, lengths, items = occurrences(words.hashes, words.first, suffixes)
    cover = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + lengths, -1)
    hit = np.cumsum(cover)[:-1] > 0
    owner = np.searchsorted(words.first, starts, side="right") - 1
    matches, names = batch.column("matches").to_pylist(), batch.column("items").to_pylist()
    pairs = np.unique(np.stack([owner, items]), axis=1) if len(owner) else np.zeros((2, 0), np.int64)
    for row, item in pairs.T.tolist():
        names[row].append(suffixes.names[item])
    for row in np.unique(owner).tolist():
        own = np.zeros(words.first[row + 1] - words.first[row] + 2, dtype=np.int8)
        own[1:-1] = hit[words.first[row]:words.first[row + 1]]
        for match in matches[row]:
            own[match["start"] + 1:match["end"] + 1] = 1
        edges = np.flatnonzero(np.diff(own)).reshape(-1, 2).tolist()
        matches[row] = [{"start": start, "end": end} for start, end in edges]
    columns = {name: batch.column(name) for name in batch.schema.names}
    columns["n_words"] = pa.array(np.diff(words.first), pa.int64())
    columns["matches"] = pa.array(matches, batch.schema.field("matches").type)
    columns["items"] = pa.array(names, batch.schema.field("items").type)
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def query_blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[tuple[list, list]]:
    """Benchmark items in blocks of about QUERY_BYTES of text."""
    names, texts, size = [], [], 0
    for row in benchmark.select(F.col(item_id).cast("string"), text).toLocalIterator():
        names.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= QUERY_BYTES:
            yield names, texts
            names, texts, size = [], [], 0
    if names:
        yield names, texts


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                      item_id: str = "item_id", item_text: str = "text",
                      window: int = WINDOW) -> DataFrame:
    """Where benchmark items occur in each document.

    Words are runs of letters and digits, A-Z in lower case. A match is a run of words that are
    covered by occurrences of ``window`` consecutive words of an item, or of a whole item that has
    fewer. Columns: ``document`` (all columns of the input), ``n_words``, ``matches`` (``start``,
    ``end`` in words, end exclusive) and ``items``, the ids of the items that occur. A null or empty
    text has no words; null items never occur.
    """
    found = docs.select(
        F.struct("*").alias("document"), F.col(text).cast("string").alias("text"),
        F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<struct<start: bigint, end: bigint>>").alias("matches"),
        F.array().cast("array<string>").alias("items"))
    context, schema = docs.sparkSession.sparkContext, found.schema
    searched = False
    for names, texts in query_blocks(benchmark, item_id, item_text):
        suffixes = context.broadcast(item_suffixes(names, texts, window))

        def match(batches: Iterator[pa.RecordBatch], suffixes=suffixes) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, "text"):
                yield match_block(block, suffixes.value)

        found, searched = found.mapInArrow(match, schema), True
    if not searched:
        nothing = docs.sparkSession.createDataFrame([(None, None)], "item string, text string")
        return benchmark_matches(docs, nothing, text, "item", "text", window)
    return found.drop("text")


def judge_matches(matches: DataFrame, one_in: int = 20) -> DataFrame:
    """Add ``n_hit`` (matched words) and ``contaminated``: some word is matched, and at least
    one in ``one_in`` of all words."""
    n_hit = F.aggregate("matches", F.lit(0).cast("bigint"), lambda n, m: n + m["end"] - m["start"])
    return matches.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents, with all their columns, that hold no notable part of a benchmark item."""
    judged = judge_matches(benchmark_matches(docs, benchmark, **options))
    return judged.where(~F.col("contaminated")).select("document.*")
