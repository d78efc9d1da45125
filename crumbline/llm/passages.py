"""Remove passages that repeat across or within documents: seed and extend.

Every window of 20 words has an anchor, the smallest of its 8-word hashes, so equal windows meet
at equal anchors. Documents are joined on anchors only, about one for seven words. A seed carries
fingerprints of the windows that surround its anchor; the windows in which two seeds agree are the
match extended both ways from the anchor. Runs of repeated windows join into maximal repeats.

The first occurrence of a window, by document id and position, stays. Repeats within a block of
texts are found before the join, so that however often a passage occurs, a block sends it once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbline.llm.words import blocks, mix, split_words, window_hashes, window_starts

WINDOW = 20
SEED = 8
PRINT_BYTES = 5
NO_ID = (1 << 63) - 1

SEEDS = pa.schema([
    ("anchor", pa.int64()), ("doc", pa.int64()), ("text_key", pa.int64()), ("start", pa.int32()),
    ("offset", pa.int32()), ("run", pa.int32()), ("prints", pa.binary())])
REPEATS = pa.schema([("doc", pa.int64()), ("text_key", pa.int64()), ("start", pa.int32()), ("run", pa.int32())])


def later_copies(windows: np.ndarray, *place: np.ndarray) -> np.ndarray:
    """Which windows have an equal one at an earlier place. ``place`` is compared in order."""
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    shared = np.zeros(len(windows), dtype=bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    order = np.flatnonzero(shared)
    order = order[np.lexsort([*(p[order] for p in reversed(place)), windows[order]])]
    repeated = np.zeros(len(windows), dtype=bool)
    if len(order):
        begins = np.append(True, windows[order[1:]] != windows[order[:-1]])
        first = order[np.maximum.accumulate(np.where(begins, np.arange(len(order)), 0))]
        repeated[order] = np.any([p[order] != p[first] for p in place], axis=0)
    return repeated


def runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the runs that begin where ``breaks`` is true."""
    starts = np.flatnonzero(breaks)
    return starts, np.diff(np.append(starts, len(breaks)))


def block_seeds(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Seeds of a block of texts, and the repeats found within it (``run`` over 0)."""
    words = split_words(block.column("text"))
    starts = window_starts(words, WINDOW)
    if not len(starts):
        return
    grams = window_hashes(words.hashes, SEED)
    anchor, offset = grams[starts], np.zeros(len(starts), dtype=np.int32)
    for k in range(1, WINDOW - SEED + 1):
        other = grams[starts + k]
        smaller = other < anchor
        anchor = np.where(smaller, other, anchor)
        offset[smaller] = k
    windows = window_hashes(words.hashes, WINDOW)[starts]
    owner = words.owner()[starts]
    doc = block.column("doc").to_numpy()[owner]
    key = block.column("text_key").to_numpy()[owner]
    place = (starts - words.first[owner]).astype(np.int32)
    repeated = later_copies(windows, doc, key, place)
    follows = np.append(False, (starts[1:] == starts[:-1] + 1) & (owner[1:] == owner[:-1])
                        & (repeated[1:] == repeated[:-1]))
    moved = np.append(True, np.diff(starts + offset) != 0)
    first, length = runs(~follows | (moved & ~repeated))
    seed = ~repeated[first]
    # Fingerprints of 40 bits, those of one seed in a row.
    packed = (windows[~repeated] >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :PRINT_BYTES]
    sizes = np.where(seed, length, 0) * PRINT_BYTES
    bounds = np.append(0, np.cumsum(sizes)).astype(np.int32)
    prints = pa.Array.from_buffers(pa.binary(), len(first), [
        None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(packed.tobytes())])
    # Repeats travel with the seeds, spread by their place.
    spread = np.where(seed, anchor[first], mix((key[first] + place[first]).astype(np.uint64)))
    yield pa.RecordBatch.from_arrays([
        pa.array(spread.astype(np.int64)), pa.array(doc[first]), pa.array(key[first]), pa.array(place[first]),
        pa.array(offset[first]), pa.array(np.where(seed, 0, length).astype(np.int32)), prints], schema=SEEDS)


def extended(seeds: pa.Table) -> pa.RecordBatch:
    """Repeats among the seeds of whole anchor groups, and those passed on."""
    anchor, doc, key, start, offset, run = (
        seeds.column(i).to_numpy() for i in range(6))
    prints = seeds.column("prints").combine_chunks()
    prints = prints.chunk(0) if isinstance(prints, pa.ChunkedArray) else prints
    bounds = np.frombuffer(prints.buffers()[1], np.int32)[prints.offset:prints.offset + len(prints) + 1]
    raw = np.frombuffer(prints.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]].reshape(-1, PRINT_BYTES)
    counts = np.diff(bounds) // PRINT_BYTES
    windows = np.zeros((len(raw), 8), dtype=np.uint8)
    windows[:, :PRINT_BYTES] = raw
    owner = np.repeat(np.arange(len(counts)), counts)
    within = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)).astype(np.int32)
    # A window is told apart by its anchor, its place around it and its fingerprint.
    around = (offset[owner] - within + WINDOW).astype(np.uint64) << np.uint64(8 * PRINT_BYTES)
    windows = mix((windows.view("<u8").ravel() | around) ^ anchor[owner].view(np.uint64))
    place = start[owner] + within
    repeated = later_copies(windows, doc[owner], key[owner], place)
    hit = np.flatnonzero(repeated)
    first, length = runs(np.append(True, (np.diff(hit) != 1) | (np.diff(owner[hit]) != 0))[:len(hit)])
    hit, passed = hit[first], run > 0
    return pa.RecordBatch.from_arrays([
        pa.array(np.append(doc[owner[hit]], doc[passed])), pa.array(np.append(key[owner[hit]], key[passed])),
        pa.array(np.append(place[hit], start[passed]).astype(np.int32)),
        pa.array(np.append(length, run[passed]).astype(np.int32))], schema=REPEATS)


def extend_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply :func:`extended` to rows sorted by anchor, never cutting an anchor's group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors = batch.column("anchor").to_numpy()
        last = int(np.searchsorted(anchors, anchors[-1]))
        if last or (held and held[-1].column("anchor")[-1].as_py() != anchors[0]):
            yield extended(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        held.append(batch.slice(last))
    if held:
        yield extended(pa.Table.from_batches(held))


def keep_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the repeats out of each text; what stays is joined by single spaces."""
    for batch in batches:
        for block in blocks([batch], "text"):
            words = split_words(block.column("text"))
            data, texts, removed = words.data.tobytes(), [], []
            ids, repeats = block.column("doc_id"), block.column("repeats").to_pylist()
            for i, (low, high) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                cover = np.zeros(high - low + 1, dtype=np.int32)
                for repeat in repeats[i] or ():
                    cover[repeat["start"]] += 1
                    cover[repeat["start"] + repeat["run"] - 1 + WINDOW] -= 1
                stays = np.flatnonzero(np.cumsum(cover[:-1]) == 0) + low
                removed.append(int(high - low - len(stays)))
                texts.append(b" ".join([data[a:b] for a, b in zip(
                    words.starts[stays].tolist(), words.ends[stays].tolist(), strict=True)]))
            yield pa.RecordBatch.from_arrays([
                ids, pa.array(texts, pa.binary()).cast(pa.string()), pa.array(np.diff(words.first), pa.int64()),
                pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``text`` without its repeated passages, ``n_words`` before and ``n_removed``.

    Words are separated by ASCII white space and compared as they are. Every word of a window of
    20 words that also starts earlier (smaller id, or same document and earlier start) is removed.
    Windows are judged on the input, not on what is left. A null text has no words; a null id
    comes after all others. Of several texts under one id, the order is fixed but arbitrary; rows
    that repeat both are one occurrence.
    """
    texts = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"),
        F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64(text).alias("text_key"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            yield from block_seeds(block)

    seeds = texts.select("doc", "text_key", "text").mapInArrow(
        find, "anchor bigint, doc bigint, text_key bigint, start int, offset int, run int, prints binary")
    repeats = seeds.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        extend_groups, "doc bigint, text_key bigint, start int, run int").groupBy("doc", "text_key").agg(
        F.collect_list(F.struct("start", "run")).alias("repeats"))
    found = texts.join(repeats, ["doc", "text_key"], "left").select("doc_id", "text", "repeats")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return found.mapInArrow(keep_first, f"doc_id {id_type}, text string, n_words bigint, n_removed bigint")
