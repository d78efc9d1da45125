"""Remove lines that nearly repeat an earlier line: an exact set-similarity join of lines.

A line is the set of its distinct words. Its words are ordered by rarity, and only the first few,
which any line similar enough must share, enter the index. Entries meet only where both lines'
lengths, the words left after the shared one and short sketches of all words still allow the
threshold; the survivors are verified on 64-bit hashes of all their words. All steps are DataFrame
functions.

Lines with equal sets are one entry, so frequent lines cost no more than others. Sets are numbered
in document order, and those in long index lists are first compared with the earliest set of each.
Most members of a large family of edited lines are settled there; only sets without such a match
meet all earlier entries. Rarity is counted over all lines in a fixed number of hash buckets; any fixed order gives
the same matches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crumbline.llm.text import bind
from crumbline.operators.joins import broadcast_if_small
from crumbline.session import settle, shared_dir, store

PERCENT = 80
BUCKETS = 1 << 18
PLACE = ("doc_id", "text_key", "line")
# Sets of this many words have a sketch of 256 bits as well. Two unlike sets differ in about 32 of 64
# bits, which smaller sets may not at the threshold.
LONG = 80
# Index lists of this many sets are long.
LONG_LIST = 64
SKETCHES = ("sketch", "part_1", "part_2", "part_3")


def line_sets(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``doc_id``, ``text_key``, ``line`` (from 0) and ``tokens``, the 64-bit hashes of its
    distinct words, for each line that has a word."""
    lowered = spaced = F.lower(text)
    other_blank = F.lit(False)
    for blank in "\t\v\f\r":
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
        other_blank |= F.contains(F.col(text), F.lit(blank))
    # Looking for a character is much faster than replacing it, and few texts need that.
    spaced = F.when(other_blank, spaced).otherwise(lowered)
    lines = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"),
                        F.posexplode(F.split(spaced, "\n")).alias("line", "content"))
    # Splitting at one plain character needs no pattern matching.
    found = F.array_remove(F.split("content", " "), "")
    tokens = F.sort_array(F.array_distinct(F.transform(found, lambda word: F.xxhash64(word))))
    return lines.select(*PLACE, tokens.alias("tokens")).where(F.size("tokens") > 0)


def rarity_levels(lines: DataFrame) -> Column:
    """Frequency of the words of each hash bucket, as a power of two, in the upper half of a long.

    The levels are the result of a subquery: one array of fixed length, which never enters the plan's text.
    """
    counts = lines.select(F.explode("tokens").alias("token")).groupBy(
        F.col("token").bitwiseAND(F.lit(BUCKETS - 1)).alias("id")).count()
    level = F.shiftleft(F.length(F.bin(F.coalesce("count", F.lit(0)))).cast("long"), 32)
    every = lines.sparkSession.range(BUCKETS).join(counts, "id", "left")
    return every.agg(F.array_sort(F.collect_list(F.struct("id", level.alias("level"))))["level"]).scalar()


def distinct_sets(lines: DataFrame, levels: Column, percent: int) -> DataFrame:
    """One row for each distinct set: its first place, ``size``, ``sketch`` and ``prefix``.

    ``number`` follows the order of first places. Each bit of ``sketch`` is the parity of the words
    that hash to it, so two sets differ in at least as many words as their sketches in bits.
    Three ``part`` columns hold the same for three quarters of the words, if the set is long; with
    ``sketch`` they give the last quarter.
    """
    # The order takes half of a word's hash. Words that share it only add pairs to verify.
    ordered = bind(F.col("levels"), lambda table: F.sort_array(F.transform(
        "tokens", lambda token: F.get(table, token.bitwiseAND(F.lit(BUCKETS - 1)).cast("int"))
        + token.bitwiseAND(F.lit((1 << 32) - 1)))))
    size = F.size("tokens")

    def parity(tokens: Column) -> Column:
        return F.reduce(tokens, F.lit(0).cast("long"), lambda bits, token: bits.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), token.bitwiseAND(F.lit(63)).cast("int"))))

    def part(number: int) -> Column:
        return F.when(size >= LONG, parity(F.filter(
            "tokens", lambda token: F.shiftright(token, 6).bitwiseAND(F.lit(3)) == number)))

    length = (size - F.ceil(percent * size / 100) + 1).cast("int")
    # A subquery cannot stand inside a function of arrays, but a column with its result can.
    places = lines.select("*", levels.alias("levels")).select(F.xxhash64("tokens").alias("key"), F.struct(
        *PLACE, size.alias("size"), parity(F.col("tokens")).alias("sketch"),
        *(part(number).alias(f"part_{number}") for number in (1, 2, 3)),
        F.slice(ordered, F.lit(1), length).alias("prefix")).alias("place"))
    sets = places.groupBy("key").agg(F.min("place").alias("first")).select("first.*")
    return sets.orderBy(*PLACE).withColumn("number", F.monotonically_increasing_id())


def may_match(x: str, y: str, percent: int) -> Column:
    """Whether sizes, remaining words and sketches of two index entries allow the threshold."""
    def of(name: str) -> tuple[Column, Column]:
        return F.col(f"{x}.{name}"), F.col(f"{y}.{name}")

    both = F.col(f"{x}.size") + F.col(f"{y}.size")
    whole, *parts = (a.bitwiseXOR(b) for a, b in map(of, SKETCHES))
    last = whole.bitwiseXOR(parts[0]).bitwiseXOR(parts[1]).bitwiseXOR(parts[2])
    unlike = F.greatest(F.bit_count(whole), sum(map(F.bit_count, parts), F.bit_count(last)))
    return ((100 * F.least(*of("size")) >= percent * F.greatest(*of("size")))
            & ((100 + percent) * F.least(*of("rest")) >= percent * both)
            & ((100 + percent) * unlike <= (100 - percent) * both))


def verified(pairs: DataFrame, sets: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """``number`` of each set ``x`` that reaches the threshold with its ``y`` in one of the pairs."""
    pairs = settle(pairs.distinct())
    members = pairs.select(F.col("x").alias("number")).union(pairs.select("y")).distinct()
    places = settle(sets.select("number", *PLACE).join(broadcast_if_small(members), "number"))
    found = broadcast_if_small(places).alias("place")
    tokens = settle(lines.alias("of").join(found, (
        F.col("of.text_key") == F.col("place.text_key")) & (F.col("of.line") == F.col("place.line"))
        & F.col("of.doc_id").eqNullSafe(F.col("place.doc_id"))).select("number", "tokens").distinct())
    of_x = tokens.select(F.col("number").alias("x"), F.col("tokens").alias("of_x"))
    of_y = tokens.select(F.col("number").alias("y"), F.col("tokens").alias("of_y"))
    common = F.size(F.array_intersect("of_x", "of_y"))
    return pairs.join(of_x, "x").join(of_y, "y").where(
        (100 + percent) * common >= percent * (F.size("of_x") + F.size("of_y"))).select(
        F.col("x").alias("number")).distinct()


def later_sets(sets: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """``number`` of each set that reaches the threshold with an earlier one."""
    entries = sets.select("number", "size", *SKETCHES, F.posexplode("prefix").alias("at", "token")).select(
        "token", "number", "size", *SKETCHES, (F.col("size") - F.col("at")).alias("rest"))
    entry = F.struct("number", "size", *SKETCHES, "rest")
    # Each task brings a list down to its earliest entry before lists meet; then every entry looks at that one.
    leading = entries.groupBy("token").agg(F.count(F.lit(1)).alias("sets"), F.min(entry).alias("first")).where(
        F.col("sets") >= LONG_LIST).select("token", "first.*")
    led = entries.alias("x").join(broadcast_if_small(settle(leading)).alias("y"), (
        F.col("x.token") == F.col("y.token")) & (F.col("x.number") > F.col("y.number")) & may_match("x", "y", percent))
    settled = settle(verified(led.select(
        F.col("x.number").alias("x"), F.col("y.number").alias("y")), sets, lines, percent))

    # An outer join stays above the shuffle by token, which both sides of the next join then share.
    entries = entries.repartition("token")
    known = broadcast_if_small(settled).select("number", F.lit(True).alias("known"))
    open_entries = entries.join(known, "number", "left").where("known is null").alias("x")
    pairs = open_entries.join(entries.alias("y"), (F.col("x.token") == F.col("y.token")) & (
        F.col("x.number") > F.col("y.number")) & may_match("x", "y", percent))
    return settled.union(verified(pairs.select(
        F.col("x.number").alias("x"), F.col("y.number").alias("y")), sets, lines, percent))


def judge_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``text_key``, ``line`` and ``repeats`` for each line that has a word.

    A line repeats if an earlier one (smaller id, or same document and earlier line) has a Jaccard
    similarity of at least ``percent`` in their distinct words, in lower case. Lines are judged
    on the input, whether or not the earlier one stays. Null ids come first; rows that repeat both
    id and text are one document.
    """
    path = f"{shared_dir(docs.sparkSession)}/lines-{uuid.uuid4().hex}"
    lines = store(line_sets(docs, doc_id, text), f"{path}/all")
    sets = store(distinct_sets(lines, rarity_levels(lines), percent), f"{path}/sets")
    later = settle(later_sets(sets, lines, percent))
    # A line stays if it is the first of its set and no earlier set is similar.
    new = sets.join(broadcast_if_small(later), "number", "left_anti").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("line").alias("_line"))
    return lines.join(new, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
                      & (F.col("line") == F.col("_line")), "left").select(*PLACE, F.col("_line").isNull().alias("repeats"))


def cut_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       percent: int = PERCENT) -> DataFrame:
    """Each row of ``docs`` as ``document``, with ``kept``, its text without the lines that repeat earlier ones.

    ``n_lines`` counts its lines with words and ``n_removed`` those cut. Lines without words stay.
    """
    judged = judge_lines(docs, doc_id, text, percent).groupBy("doc_id", "text_key").agg(
        F.count(F.lit(1)).alias("_lines"), F.collect_set(F.when(F.col("repeats"), F.col("line"))).alias("_cut"))
    rows = docs.select(F.struct("*").alias("document"), F.xxhash64(text).alias("_key"))
    marked = rows.join(
        judged.select(F.col("doc_id").alias("_id"), "text_key", "_lines", "_cut"),
        F.col("document")[doc_id].eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("text_key")), "left")
    whole = F.col("document")[text]
    kept = F.array_join(F.filter(F.split(whole, "\n"), lambda _, i: ~F.array_contains("_cut", i)), "\n")
    return marked.select(
        "document", F.when(F.size("_cut") > 0, kept).otherwise(whole).alias("kept"),
        F.coalesce("_lines", F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("_cut"), F.lit(0)).cast("long").alias("n_removed"))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        percent: int = PERCENT) -> DataFrame:
    """The documents, with all their columns, without the lines that repeat earlier ones.

    A document that loses all its words is dropped; one that had none, such as a null or empty
    text, stays as it is.
    """
    left = cut_repeated_lines(docs, doc_id, text, percent).where("n_removed < n_lines or n_lines = 0")
    return left.select(F.col("document").withField(text, F.col("kept")).alias("document")).select("document.*")
