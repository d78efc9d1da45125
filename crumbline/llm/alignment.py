"""Which tokens of two tokenizers cover the same text, and how common each pairing is.

The tokens of a text end at certain bytes. Where both tokenizers end a token, a group of corresponding
tokens ends. Within a group, tokens whose bytes overlap are linked. :func:`align` finds the links by
diagonal runs: while both lists of ends agree at the current shift between their indexes, it compares
ever longer stretches at once; where they differ, it steps through the group and takes the new shift.

Both tokenizers start a token at a space after a visible character, so texts are aligned word by word,
each distinct word of a batch once, as one long list of ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crumbline.llm import tokens, words

# An id pair is one number: the first tokenizer's id above so many bits, the second's below.
PAIR_BITS = 32
BLOCK_BYTES = 2 << 20


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all pairs of tokens that overlap, in order.

    The tokens of each list adjoin, are not empty, and end at the given places; both lists start at
    one place and end at another.
    """
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    list_a, list_b = ends_a.tolist(), ends_b.tolist()
    i = j = 0
    while i < len(list_a):
        # Probe the diagonal: double the stretch while all of it agrees, then halve it to the end.
        start, step, grows = i, 1, True
        while step and i < len(list_a):
            stretch = list_a[i:i + step]
            if stretch == list_b[j:j + step]:
                i, j = i + len(stretch), j + len(stretch)
            else:
                grows = False
            step = 2 * step if grows else step // 2
        if i > start:
            found_a.append(np.arange(start, i))
            found_b.append(np.arange(start, i) + (j - i))
        # Step through one irregular group, until both lists end a token again.
        group_a, group_b = [], []
        while i < len(list_a):
            group_a.append(i)
            group_b.append(j)
            end_a, end_b = list_a[i], list_b[j]
            i += end_a <= end_b
            j += end_b <= end_a
            if end_a == end_b:
                break
        found_a.append(group_a)
        found_b.append(group_b)
    return np.concatenate(found_a).astype(np.int64), np.concatenate(found_b).astype(np.int64)


def _ends(found: tokens.Tokens, token_bytes: pa.Array) -> np.ndarray:
    return np.cumsum(pc.binary_length(token_bytes).to_numpy()[found.ids])


def _pick(found: tokens.Tokens, which: np.ndarray) -> tokens.Tokens:
    """The tokens of some texts only."""
    return tokens.Tokens(found.ids[tokens.spread(found.first, which)].astype(np.int64),
                         tokens.lists(np.diff(found.first)[which]))


def _joined(first: np.ndarray, values: pa.Array, by: str) -> pa.Array:
    """The texts ``values`` joined list by list."""
    return pc.binary_join(pa.LargeListArray.from_arrays(first, values), pa.scalar(by, values.type))


def align_block(texts: pa.Array, model_a: tokens.Tokenizer, model_b: tokens.Tokenizer) -> dict[str, pa.Array]:
    """The columns that :func:`align_texts` adds, for one block of texts."""
    parts = tokens.cut(pc.binary_join_element_wise("", texts, " "))
    a, b = model_a.encode(parts.distinct), model_b.encode(pc.utf8_slice_codeunits(parts.distinct, 1))
    written = parts.distinct.cast(pa.large_binary())
    same = [np.asarray(pc.equal(tokens.joined_bytes(found, model.token_bytes), written))
            for found, model in ((a, model_a), (b, model_b))]
    # A text with a part that either tokenizer spells differently is left out as a whole.
    right = same[0] & same[1]
    wrong = np.append(0, np.cumsum(~right[parts.which]))[parts.first]
    sizes = np.where(np.diff(wrong) == 0, np.diff(parts.first), 0)
    kept = np.repeat(np.diff(wrong) == 0, np.diff(parts.first))
    which, first = (np.cumsum(right) - 1)[parts.which[kept]], tokens.lists(sizes)
    a, b = (_pick(found, np.flatnonzero(right)) for found in (a, b))

    ends_a, ends_b = _ends(a, model_a.token_bytes), _ends(b, model_b.token_bytes)
    link_a, link_b = align(ends_a, ends_b)
    link_first = np.searchsorted(link_a, a.first)
    closing = np.flatnonzero(ends_a[link_a] == ends_b[link_b])
    group_first = np.searchsorted(closing, link_first)
    groups = pc.binary_join_element_wise(*(
        _joined(np.append(0, link[closing] + 1), pa.array(found.ids).cast(pa.large_string()), ",")
        for link, found in ((link_a, a), (link_b, b))), pa.scalar("|", pa.large_string()))
    groups = _joined(group_first, groups, ";")

    pairs, pair = np.unique(a.ids[link_a] << PAIR_BITS | b.ids[link_b], return_inverse=True)
    # Each text's different pairs, with the number of its links that have them.
    owner = np.repeat(np.arange(len(texts)), np.diff(np.append(0, np.cumsum(np.diff(link_first)[which]))[first]))
    held, times = np.unique(owner * max(len(pairs), 1) + pair[tokens.spread(link_first, which)], return_counts=True)
    owner, pair = np.divmod(held, max(len(pairs), 1))
    places = np.searchsorted(owner, np.arange(len(texts) + 1))

    def total(part_first: np.ndarray) -> pa.Array:
        return pa.array(np.diff(np.append(0, np.cumsum(np.diff(part_first)[which]))[first]))

    def packed(values: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [
            None, pa.py_buffer(places * 4), pa.py_buffer(values.astype(np.int32))]).cast(pa.binary())

    # The block's own table of pairs lies with its first text.
    table = pa.StructArray.from_arrays(
        [pa.array(pairs), pa.array(np.bincount(pair, minlength=len(pairs)))], ["pair", "texts"])
    return {
        "n_a": total(a.first), "n_b": total(b.first), "n_groups": total(group_first), "n_links": total(link_first),
        "groups": _joined(first, groups.take(pa.array(which)), ";").cast(pa.string()),
        "pair": packed(pair), "times": packed(times),
        "pairs": pa.ListArray.from_arrays(
            np.append(0, np.full(len(texts), len(pairs))).astype(np.int32), table)}


ADDED = ("n_a long, n_b long, n_groups long, n_links long, groups string, pair binary, times binary, "
         "pairs array<struct<pair: long, texts: long>>, block long")


def align_texts(docs: DataFrame, byte_file: str, piece_file: str, text: str = "text") -> DataFrame:
    """Replace each text by its tokens' alignment under two tokenizers, given by their files.

    ``n_a`` and ``n_b`` count the tokens, ``n_groups`` and ``n_links`` the groups and links. ``groups``
    lists the ids of each group, ``a1,a2|b1;a3|b2,b3``. The other columns serve :func:`score_links`.
    Texts are read with a space before them. Null and empty texts, and those that either tokenizer
    changes, have no tokens. Input columns that have the name of an added one are left out.
    """
    added = StructType.fromDDL(ADDED)
    rest = docs.drop(text, *added.names)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = tokens.byte_tokenizer(byte_file, plain_specials=True), tokens.piece_tokenizer(piece_file)
        block = TaskContext.get().partitionId() << 32
        for batch in words.blocks(batches, text, BLOCK_BYTES):
            found = align_block(batch.column(text), *models)
            found["block"] = pa.array(np.full(batch.num_rows, block))
            columns = {name: batch.column(name) for name in batch.schema.names if name != text}
            yield pa.RecordBatch.from_pydict(columns | found)
            block += 1

    return docs.select(*rest.columns, text).mapInArrow(aligned, StructType(rest.schema.fields + added.fields))


def score_links(aligned: DataFrame) -> DataFrame:
    """Add how common each text's links are in the corpus.

    A pair's count is the number of texts that link its two ids. ``count_sum`` adds up the counts of a
    text's links; ``n_best`` counts those links whose pair is the most frequent of its first id, ties
    included. The input must be stored: it is read twice. Counts are first taken within blocks of texts
    and return to them as one table a block, so a frequent pair costs one row a block.
    """
    pairs = aligned.select(F.col("block").alias("_block"), F.posexplode("pairs").alias("place", "found")).select(
        "_block", "place", "found.pair", "found.texts")
    same_first = Window.partitionBy(F.shiftright("pair", PAIR_BITS))
    counts = pairs.groupBy("pair").agg(F.sum("texts").alias("count")).select(
        F.col("pair").alias("_pair"), "count", (F.col("count") == F.max("count").over(same_first)).alias("best"))
    known = pairs.join(counts, F.col("pair") == F.col("_pair")).select("_block", "place", "count", "best")
    texts = aligned.drop("pairs")
    rest = texts.drop("pair", "times", "block")
    names = rest.columns

    def score(block: pa.Table, table: pa.Table) -> pa.Table:
        order = np.argsort(table["place"].to_numpy())
        count, best = table["count"].to_numpy()[order], table["best"].to_numpy()[order]
        sums, bests = [], []
        for pair, times in zip(block["pair"], block["times"]):
            pair, times = (np.frombuffer(value.as_buffer(), np.int32) for value in (pair, times))
            sums.append(int(count[pair] @ times.astype(np.int64)) if len(pair) else 0)
            bests.append(int(times[best[pair]].sum()) if len(pair) else 0)
        return block.select(names).append_column("n_best", pa.array(bests, pa.int64())).append_column(
            "count_sum", pa.array(sums, pa.int64()))

    schema = StructType(rest.schema.fields).add("n_best", "long").add("count_sum", "long")
    return texts.groupBy("block").cogroup(known.groupBy("_block")).applyInArrow(score, schema)
