"""Link documents with nearly the same word shingles: an exact set-similarity join.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold. The
join follows the prefix principle: with shingles ordered by rarity, two linked sets share one
among the first few of each. Work is skipped wherever a relation between sets allows it:

* Equal sets are one set.
* A shingle that only one set has can match nothing. Most documents have more of these than
  their prefix is long and leave the join at once; for the others the shared shingles, which
  are all that an intersection can hold, stand for the whole set.
* Index lists carry each shingle's position in its set and the set's size, so that entries whose
  remaining shingles cannot reach the threshold are skipped.
* Sets in a list are first compared with a few leading sets. A set that links with one takes
  over its answer, the component; only sets outside their list's main component are compared
  with the rest of it, by sketches that bound how many shingles two sets share. A large group of
  near copies therefore never forms all its pairs.

Shingles are compared by 48-bit hashes; see :func:`shingle_sets`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crumbline.llm.components import connected_components
from crumbline.llm.words import Words, blocks, mix, split_words, window_hashes
from crumbline.session import settle

SHINGLE = 5
PERCENT = 80
LEADERS = 8
# 64-bit words of a set's sketch. Sketches of 512 bits tell near copies of up to some 800 shingles apart;
# longer sets are compared in full.
SKETCH = 8
# Shingles that one index task holds at a time.
BUCKET_SHINGLES = 2_000_000


def shingle_sets(words: Words, size: int = SHINGLE) -> list[np.ndarray]:
    """The sorted distinct shingle hashes, of 48 bits, of each text in a block.

    A text with fewer than ``size`` words has the whole sequence as its only shingle.
    """
    windows = window_hashes(words.hashes, size) >> np.uint64(16)
    sets = []
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if high - low >= size:
            sets.append(np.unique(windows[low:high - size + 1]))
        elif high > low:
            sets.append(window_hashes(words.hashes[low:high], high - low) >> np.uint64(16))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def fingerprint(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of a shingle set: equal sets, and only these, share it."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))
               .astype(np.int64)[0])


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``size`` and ``node``, the fingerprint, of each document's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            sets = shingle_sets(split_words(block.column("text"), lower=True))
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id"), block.column("text_key"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([fingerprint(s) if len(s) else None for s in sets], pa.int64()),
            ], ["doc_id", "text_key", "size", "node"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {id_type}, text_key bigint, size bigint, node bigint")


def index_parts(docs: DataFrame, buckets: int) -> DataFrame:
    """All sets' shingles, dealt into buckets: one row per block of texts and bucket.

    Equal sets of a block are sent once. Arrays are packed, as a row for every shingle would
    cost several times the space.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            sets = {fingerprint(s): s for s in
                    shingle_sets(split_words(block.column("text"), lower=True)) if len(s)}
            if not sets:
                continue
            nodes = np.fromiter(sets, np.int64, len(sets))
            sizes = np.array([len(s) for s in sets.values()], dtype=np.uint32)
            shingles, owners = np.concatenate(list(sets.values())), np.repeat(np.arange(len(sets)), sizes)
            bucket = (shingles % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            shingles, owners, bucket = shingles[order], owners[order], bucket[order]
            filled, starts = np.unique(bucket, return_index=True)
            rows = []
            for part, low, high in zip(filled.tolist(), starts, [*starts[1:], len(order)], strict=True):
                own, steps = np.unique(owners[low:high], return_counts=True)
                rows.append({
                    "bucket": part, "nodes": nodes[own].tobytes(), "sizes": sizes[own].tobytes(),
                    "counts": steps.astype(np.uint32).tobytes(),
                    "low": (shingles[low:high] & np.uint64(0xFFFFFFFF)).astype(np.uint32).tobytes(),
                    "high": (shingles[low:high] >> np.uint64(32)).astype(np.uint16).tobytes()})
            yield pa.RecordBatch.from_pylist(rows, schema=PARTS)

    return docs.mapInArrow(run, "bucket bigint, nodes binary, sizes binary, counts binary, "
                                "low binary, high binary")


PARTS = pa.schema([("bucket", pa.int64())] + [
    (name, pa.binary()) for name in ("nodes", "sizes", "counts", "low", "high")])
SHARED = pa.schema([("node", pa.int64()), ("size", pa.int64()), ("shingles", pa.list_(pa.int64())),
                    ("frequency", pa.list_(pa.int64()))])


def shared_shingles(parts: list[dict]) -> pa.RecordBatch:
    """Of one bucket's shingles, those that several sets have, with their number, by set."""
    def joined(name: str, kind: type) -> np.ndarray:
        return np.concatenate([np.frombuffer(part[name], dtype=kind) for part in parts])

    nodes, sizes = joined("nodes", np.int64), joined("sizes", np.uint32)
    owners = np.repeat(np.arange(len(nodes)), joined("counts", np.uint32))
    known, first, same = np.unique(nodes, return_index=True, return_inverse=True)
    owners = same[owners]
    shingles = joined("low", np.uint32).astype(np.int64) | (joined("high", np.uint16).astype(np.int64) << 32)
    order = np.lexsort((owners, shingles))
    shingles, owners = shingles[order], owners[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
    shingles, owners = shingles[new], owners[new]
    starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
    counts = np.diff(np.append(starts, len(shingles)))
    frequency = np.repeat(counts, counts)
    order = np.flatnonzero(frequency > 1)
    order = order[np.argsort(owners[order], kind="stable")]
    owners = owners[order]
    filled, starts = np.unique(owners, return_index=True)
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    return pa.RecordBatch.from_arrays([
        pa.array(known[filled]), pa.array(sizes[first[filled]].astype(np.int64)),
        pa.ListArray.from_arrays(offsets, pa.array(shingles[order])),
        pa.ListArray.from_arrays(offsets, pa.array(frequency[order]))], schema=SHARED)


def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply :func:`shared_shingles` to each bucket of rows sorted by bucket."""
    held, bucket = [], None
    for batch in batches:
        for row in batch.to_pylist():
            if held and row["bucket"] != bucket:
                yield shared_shingles(held)
                held = []
            bucket = row["bucket"]
            held.append(row)
    if held:
        yield shared_shingles(held)


def needed(a: Column, b: Column, percent: int) -> Column:
    """Common shingles that two sets of these sizes need to link."""
    return F.ceil(percent * (a + b) / (100 + percent))


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of sets that reach the threshold."""
    left = sets.select(F.col("node").alias("a"), F.col("size").alias("size_a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("size").alias("size_b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(left, "a").join(right, "b").select(
        "a", "b", "size_a", "size_b", common.alias("common")).where(
        100 * F.col("common") >= percent * (F.col("size_a") + F.col("size_b") - F.col("common"))
    ).select("a", "b")


def sketches(sets: DataFrame) -> DataFrame:
    """``node`` and the parities of its shared shingles by hash, as ``SKETCH`` columns of 64 bits each.

    Two sets differ in at least as many shingles as their sketches in bits.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, bits = batch.column("shingles"), 64 * SKETCH
            owners = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            places = owners * bits + (lists.flatten().to_numpy() & (bits - 1))
            odd = np.bincount(places, minlength=len(lists) * bits).astype(np.uint8) & 1
            parts = np.packbits(odd).view(np.int64).reshape(len(lists), SKETCH)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), *(pa.array(part) for part in parts.T.copy())], ["node", *names])

    names = [f"sketch_{number}" for number in range(SKETCH)]
    return sets.select("node", "shingles").mapInArrow(
        run, ", ".join(["node bigint", *(f"{name} bigint" for name in names)]))


def may_link(x: str, y: str, percent: int) -> Column:
    """Whether positions, sizes and sketches of two index entries leave room for a link.

    Shingles that only one of the sets has count as differences, and so do the bits in which the
    sketches of the others differ.
    """
    both = F.col(f"{x}.size") + F.col(f"{y}.size")
    unlike = F.col(f"{x}.unique") + F.col(f"{y}.unique") + sum(
        F.bit_count(F.col(f"{x}.sketch_{number}").bitwiseXOR(F.col(f"{y}.sketch_{number}")))
        for number in range(SKETCH))
    return (F.least(f"{x}.left", f"{y}.left") >= needed(F.col(f"{x}.size"), F.col(f"{y}.size"), percent)) & (
        (100 + percent) * unlike <= (100 - percent) * both)


def linked_sets(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Edges (``a``, ``b``) that connect all sets that links connect.

    ``sets``: ``node``, ``size``, ``shingles`` (the shared ones, rarest first).
    """
    unique = F.col("size") - F.size("shingles")
    prefix = F.col("size") - F.ceil(percent * F.col("size") / 100) + 1 - unique
    entries = settle(sets.select(
        "node", "size", unique.alias("unique"),
        F.posexplode(F.slice("shingles", F.lit(1), prefix.cast("int"))).alias("at", "shingle")).select(
        "shingle", "node", "size", "unique", (F.col("size") - F.col("unique") - F.col("at")).alias("left")))

    leaders = [F.min_by("node", F.xxhash64("node", F.lit(seed))) for seed in range(LEADERS)]
    led = entries.groupBy("shingle").agg(
        F.array_distinct(F.array(*leaders)).alias("leaders"), F.count("*").alias("n")).where("n > 1")
    stars = entries.join(settle(led), "shingle").select(
        F.col("node").alias("x"), F.explode("leaders").alias("y")).where("x != y").select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    edges = settle(verified(stars, sets, percent))

    # What is still apart in some list: every set outside the list's main component meets all others.
    labels = connected_components(edges)
    placed = settle(entries.join(labels, "node", "left").select(
        "shingle", "node", "size", "unique", "left", F.coalesce("component", "node").alias("component")))
    split = settle(placed.groupBy("shingle").agg(
        F.min("component").alias("least"), F.max("component").alias("most"),
        F.mode("component").alias("main")).where("least != most").select("shingle", "main"))
    apart = settle(placed.join(split, "shingle"))
    sketched = settle(sketches(sets.join(apart.select("node").distinct(), "node", "left_semi")))
    apart = apart.join(sketched, "node")
    rest = apart.where("component != main").alias("x").join(apart.alias("y"), (
        F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
        & may_link("x", "y", percent))
    rest = rest.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    return edges.unionAll(verified(rest, sets, percent))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text), ``n_shingles`` and ``component_id``.

    Words are separated by ASCII white space, A-Z in lower case. ``component_id`` is the smallest
    id among the documents that links reach, the document included. A null, empty or blank text
    has no shingles and links with nothing. Rows that repeat an id are documents of their own.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"),
                        F.xxhash64(text).alias("text_key"))
    described = settle(describe(texts))
    total = described.agg(F.sum("size")).first()[0] or 0
    buckets = 64 + total // BUCKET_SHINGLES
    parts = index_parts(texts, buckets).repartition("bucket").sortWithinPartitions("bucket")
    shared = parts.mapInArrow(
        count_buckets, "node bigint, size bigint, shingles array<bigint>, frequency array<bigint>")
    # Only sets with too few shingles of their own to fill the prefix can link.
    ordered = F.transform(
        F.array_sort(F.arrays_zip(F.flatten(F.collect_list("frequency")).alias("frequency"),
                                  F.flatten(F.collect_list("shingles")).alias("shingle"))),
        lambda entry: entry["shingle"])
    reach = F.ceil(percent * F.col("size") / 100)
    sets = settle(shared.groupBy("node", "size").agg(
        F.sum(F.size("shingles")).alias("n_shared"), ordered.alias("shingles")).where(
        F.col("n_shared") >= reach).drop("n_shared"))
    labels = connected_components(linked_sets(sets, percent))

    placed = settle(described.join(labels, "node", "left").select(
        "doc_id", "text_key", F.col("size").alias("n_shingles"),
        F.coalesce("component", "node").alias("component")))
    smallest = settle(placed.where("component is not null").groupBy("component").agg(
        F.min("doc_id").alias("component_id")))
    return placed.join(smallest, "component", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, with all their columns, without those that links connect to a smaller id.

    Of rows that repeat that smallest id with linked texts, one stays.
    """
    found = near_duplicates(docs, doc_id, text).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"),
                         (F.col("n_shingles") > 0).alias("_linkable")).distinct()
    rows = docs.select(F.struct("*").alias("document"))
    kept = rows.join(found, F.col("document")[doc_id].eqNullSafe(F.col("_id"))
                     & (F.xxhash64(F.col("document")[text]) == F.col("_key")))
    single = kept.where("_linkable").groupBy("_id", "_key").agg(F.first("document").alias("document"))
    return single.select("document.*").unionAll(kept.where("not _linkable").select("document.*"))
