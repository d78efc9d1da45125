"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots, each filled with one block of words from one source. The
points of the van der Corput sequence are mapped through the sources' cumulative shares, so
that every stretch of the sequence holds each source close to its share. A source's n-th slot
takes the n-th block of its documents, which are put in a random but repeatable order first;
a source that contributes more than it has starts again from its beginning.

No step gathers a source in one task: ranks and running totals are computed in buckets of
about the square root of the row count and put together through one total per bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from crumbline.llm.text import bind, words
from crumbline.operators.joins import broadcast_if_small
from crumbline.session import settle

WEIGHTS = (3, 1, 2)
CELLS = 1024


def bucket_totals(df: DataFrame, group: str, bucket: str, value: str) -> DataFrame:
    """``value`` summed per bucket of each group."""
    return df.groupBy(group, bucket).agg(F.sum(value).alias(value))


def running_total(df: DataFrame, totals: DataFrame, group: str, bucket: str, order: list[str],
                  value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of ``group`` before each row.

    Rows are ordered by ``bucket``, then ``order``. ``totals`` has the :func:`bucket_totals`:
    only these are gathered for a group; the rows themselves meet only those of their bucket.
    """
    before = W.partitionBy(group).orderBy(bucket).rowsBetween(W.unboundedPreceding, -1)
    inside = W.partitionBy(group, bucket).orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    offsets = totals.select(
        F.col(group).alias("_of_group"), F.col(bucket).alias("_of_bucket"),
        F.coalesce(F.sum(value).over(before), F.lit(0)).alias("_offset"))
    joined = df.join(offsets, df[group].eqNullSafe(offsets["_of_group"])
                     & (df[bucket] == offsets["_of_bucket"]))
    return joined.withColumn(
        name, F.col("_offset") + F.coalesce(F.sum(value).over(inside), F.lit(0))
    ).drop("_of_group", "_of_bucket", "_offset")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Words each source is to contribute: one row per source, null included.

    ``sizes`` has ``source`` and ``size`` (words). Sources take the weights in turn, by code
    point, null last. Together they contribute ``share`` times all words; none contributes
    more than ``most`` times its own, and what that leaves over goes to the others by weight.
    Targets are therefore min(most * size, level * weight) for one common level, which is the
    largest of the levels reached when the sources that run out first are taken out in turn.
    Added: ``from_share`` and ``to_share``, the source's part of the unit interval.
    """
    everything = W.partitionBy()
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    by_ratio = W.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    capped = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "*", F.get(F.array(*map(F.lit, map(float, weights))), turn).alias("weight"),
        (most * F.col("source_size")).alias("_cap"))
    spent = F.coalesce(F.sum("_cap").over(by_ratio.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_ratio.rowsBetween(0, W.unboundedFollowing))
    total = share * F.sum("source_size").over(everything)
    levelled = capped.select("*", ((total - spent) / left).alias("_level"))
    target = F.least("_cap", F.max("_level").over(everything) * F.col("weight"))
    targeted = levelled.select("source", "source_size", "weight", target.alias("target"))
    upto = F.sum("target").over(by_name.rowsBetween(W.unboundedPreceding, 0))
    whole = F.nullif(F.sum("target").over(everything), F.lit(0.0))
    return targeted.select("*", ((upto - F.col("target")) / whole).alias("from_share"),
                           (upto / whole).alias("to_share"))


def van_der_corput(n: Column) -> Column:
    """The n-th point of the sequence: the binary digits of n mirrored at the point."""
    digits = F.bin(n)
    return F.conv(F.reverse(digits), 2, 10).cast("double") / F.pow(F.lit(2.0), F.length(digits))


def slots(targets: DataFrame, count: int) -> DataFrame:
    """``count`` slots of the schedule: ``slot``, its ``source`` and ``block``, its rank there."""
    spark = targets.sparkSession
    points = spark.range(count).select(F.col("id").alias("slot"),
                                       van_der_corput(F.col("id")).alias("_point"))
    points = points.select("*", F.floor(F.col("_point") * CELLS).alias("_cell"))
    # A source spans some cells of the unit interval; slots and sources meet by cell.
    cells = targets.where("target > 0").select(
        F.col("source").alias("slot_source"), "from_share", "to_share",
        F.explode(F.sequence(F.floor(F.col("from_share") * CELLS),
                             F.floor(F.col("to_share") * CELLS))).alias("_cell"))
    dealt = points.join(cells, "_cell").where(
        (F.col("_point") >= F.col("from_share")) & (F.col("_point") < F.col("to_share"))).select(
        "slot", "slot_source", F.lit(1).alias("_one"),
        F.floor(F.col("slot") / max(1, math.isqrt(count))).alias("_chunk"))
    return running_total(dealt, bucket_totals(dealt, "slot_source", "_chunk", "_one"),
                         "slot_source", "_chunk", ["slot"], "_one", "slot_block").select(
        "slot", "slot_source", "slot_block")


def cut_pieces(text: Column, pieces: Column) -> Column:
    """Add ``cut`` to each of a document's pieces: its words, with the white space after each."""
    # The text starts with its first word. It is taken apart once, however many pieces it has.
    spaced = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), 0)
    return bind(spaced, lambda found: F.transform(pieces, lambda piece: piece.withField("cut", F.array_join(
        F.slice(found, (piece["from_word"] + 1).cast("int"), (piece["to_word"] - piece["from_word"]).cast("int")), ""))))


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
        block_words: int = 1024, seed: int = 1, with_text: bool = False) -> DataFrame:
    """The mix as pieces of documents, ordered by ``slot``, then ``place``.

    Columns: ``doc_id``, ``source``, ``size`` (words of the document), ``source_size``,
    ``target`` (of its source), ``slot``, ``place`` (first word within its source's part of the mix),
    ``from_word`` and ``to_word`` (end exclusive), ``piece`` (number of the piece within the
    document) and, if ``with_text``, ``document``: all columns of the input, as a struct,
    with the text cut to the piece's words (white space between them kept).
    ``row`` tells documents with equal ids apart.

    A document of which nothing is taken, such as a null or empty one, gives one row with a
    null slot and no words. Blocks that the sequence has not reached at its end close the mix,
    so each source gives its target, rounded to a word. Equal seeds give equal mixes.
    """
    # The documents' columns stay apart until the end, so that their texts can be left behind.
    own = {name: f"_own_{place}" for place, name in enumerate(docs.columns)} if with_text else {}
    rows = max(1, docs.count())
    buckets = math.isqrt(rows - 1) + 1
    sized = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"),
        F.size(words(F.col(text))).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(doc_id)).alias("_order"),
        *(F.col(f"`{name}`").alias(column) for name, column in own.items()))
    sized = sized.withColumn("_bucket", F.pmod("_order", F.lit(buckets)))
    totals = settle(bucket_totals(sized, "source", "_bucket", "size"))
    targets = settle(source_targets(totals, weights, share, most))
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    count = math.ceil(total / block_words)

    placed = running_total(sized, totals, "source", "_bucket", ["_order", "doc_id", "size"], "size", "_start")
    facts = targets.select(F.col("source").alias("_source"), "source_size", "target")
    placed = placed.join(facts, placed["source"].eqNullSafe(facts["_source"])).drop("_source")
    # Each pass over a source lays its documents out once more; words past the target drop out.
    goal = F.round("target").cast("long")
    passes = F.transform(F.sequence(F.lit(0), F.lit(math.ceil(most) - 1)), lambda p: F.struct(
        (F.col("_start") + p * F.col("source_size")).alias("low"),
        F.least(goal, F.col("_start") + p * F.col("source_size") + F.col("size")).alias("high")))
    pieces = F.flatten(F.transform(F.filter(passes, lambda p: p["low"] < p["high"]), lambda p: F.transform(
        F.sequence(F.floor(p["low"] / block_words), F.floor((p["high"] - 1) / block_words)),
        lambda b: F.struct(
            b.alias("block"),
            F.greatest(p["low"], b * block_words).alias("place"),
            (F.greatest(p["low"], b * block_words) - p["low"]).alias("from_word"),
            (F.least(p["high"], (b + 1) * block_words) - p["low"]).alias("to_word")))))
    if with_text:
        # Each piece takes its own words along, not the whole document.
        pieces = cut_pieces(F.col(own[text]), pieces)
        own[text], whole = "cut", own[text]
        placed = placed.withColumn("_pieces", pieces).drop(whole)
    else:
        placed = placed.withColumn("_pieces", pieces)
    placed = placed.select("*", F.posexplode_outer("_pieces").alias("piece", "_piece")).drop("_pieces").select(
        "*", "_piece.*").drop("_piece")
    # A slot is a few bytes, so up to a million of them go to the texts instead of the other way round.
    schedule = slots(targets, count)
    if with_text:
        schedule = broadcast_if_small(settle(schedule))
    mixed = placed.join(schedule, placed["source"].eqNullSafe(schedule["slot_source"])
                        & (placed["block"] == schedule["slot_block"]), "left")
    late = F.when(F.col("block").isNotNull(), count + F.col("block"))
    return mixed.select(
        "doc_id", "source", "size", "source_size", "target",
        F.coalesce("slot", late).alias("slot"), "place",
        F.coalesce("from_word", F.lit(0)).alias("from_word"),
        F.coalesce("to_word", F.lit(0)).alias("to_word"),
        "piece", F.struct("_order", "_start").alias("row"), *(
            [F.struct(*(F.col(column).alias(name) for name, column in own.items())).alias("document")] if with_text else []))


def taken_words(pieces: DataFrame) -> DataFrame:
    """Per document, the words that the mix takes, repeats counted, as ``taken``."""
    return pieces.groupBy("doc_id", "row", "size", "source_size", "target", "source").agg(
        F.sum(F.col("to_word") - F.col("from_word")).alias("taken")).drop("row")


def mixed_texts(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mix itself: one row per piece, to be read by ``slot``, then ``source`` and ``place``.

    Rows have the documents' columns, with ``text`` cut to the piece's words (white space
    between them kept), and ``mix_slot``, ``mix_place``, ``mix_words``.
    """
    pieces = mix(docs, text=text, with_text=True, **options).where(F.col("to_word") > 0)
    return pieces.select(
        "document", F.col("slot").alias("mix_slot"),
        F.col("place").alias("mix_place"), (F.col("to_word") - F.col("from_word")).alias("mix_words"),
    ).select("document.*", "mix_slot", "mix_place", "mix_words")
