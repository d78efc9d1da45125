"""Text quality rules: a threshold table compiled into one projection.

Every measure is a built-in column expression over the whole text, so the rules run inside
the scan stage: no shuffle and no user functions. :data:`RULES` is the threshold table; a
document is kept when each of its measures lies within the bounds.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crumbline.llm.text import bind, words

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that it for on was be with as by are from at or this an a "
    "de la le les des et en un une que qui dans pour par sur au du est pas avec "
    "der die und das den von zu mit ist ein eine nicht auf im für dem sich auch "
    "el los las y del se por con no una su lo como más"
).split()

SYMBOLS = "#*$%&|<>"
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """Bounds, both inclusive, for one measure; ``None`` leaves a side open."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None

    def holds(self) -> Column:
        value, checks = F.col(self.measure), []
        if self.at_least is not None:
            checks.append(value >= self.at_least)
        if self.at_most is not None:
            checks.append(value <= self.at_most)
        return reduce(Column.__and__, checks, F.lit(True))


# Rules that reject a document whatever else is said about it.
BASE_RULES = (
    Rule("n_words", at_least=20),
    Rule("repeat_percent", at_most=30),
)

# Wider bounds that only text unlike prose in the four languages leaves.
RULES = (
    Rule("mean_word_length", at_least=2, at_most=15),
    Rule("symbols_per_word", at_most=0.3),
    Rule("stop_word_ratio", at_least=0.02),
    Rule("duplicate_line_ratio", at_most=0.5),
)


def repeated_words(word_list: Column, window: int = WINDOW) -> Column:
    """Words that lie in a window of ``window`` words found twice or more in the list.

    Windows are compared by a 64-bit hash. Their hashes are sorted with their positions;
    equal neighbours give the repeated windows, whose overlapping spans are then added up.
    """
    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda at, i: F.least(
                F.lit(window), F.coalesce(F.get(starts, i + 1) - at, F.lit(window)))),
            F.lit(0), lambda total, n: total + n)

    def repeated_starts(entries: Column) -> Column:
        def same(i: Column, entry: Column) -> Column:
            return F.coalesce(F.get(entries, i)["hash"] == entry["hash"], F.lit(False))

        return F.array_sort(F.transform(
            F.filter(entries, lambda e, i: same(i - 1, e) | same(i + 1, e)),
            lambda e: e["start"]))

    def count(hashes: Column) -> Column:
        located = F.array_sort(F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            bind(located, lambda entries: bind(repeated_starts(entries), covered)))

    def windows(word_hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(word_hashes) - window + 1),
                           lambda i: F.xxhash64(F.slice(word_hashes, i, window)))

    return F.when(F.size(word_list) <= window, 0).otherwise(
        bind(F.transform(word_list, lambda w: F.xxhash64(w)), lambda hashes: bind(windows(hashes), count)))


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: its columns as the struct ``document``, and its measures.

    Counts: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_lines``
    (lines that hold a word), ``n_dup_lines`` (such lines equal to an earlier one),
    ``n_repeat_words`` (words in repeated windows) and ``n_stop_words``. Ratios derived from
    them: ``repeat_percent``, ``mean_word_length``, ``symbols_per_word``, ``stop_word_ratio``,
    ``duplicate_line_ratio``. A null or empty text counts as no words; its ratios are 0.
    """
    content = F.coalesce(F.col("document")[text], F.lit(""))
    known = [*STOP_WORDS, *(w.capitalize() for w in STOP_WORDS)]
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(F.struct("*").alias("document")).select(
        "document", words(content).alias("words"), lines.alias("lines"))
    counted = split.select(
        "document",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length(content) - F.length(F.translate(content, SYMBOLS, ""))).cast("long")
        .alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: w.isin(known))).cast("long").alias("n_stop_words"),
    )

    def ratio(part: str, whole: str, scale: int = 1) -> Column:
        return F.when(F.col(whole) == 0, 0.0).otherwise(scale * F.col(part) / F.col(whole))

    return counted.select(
        "*",
        ratio("n_repeat_words", "n_words", 100).alias("repeat_percent"),
        ratio("word_chars", "n_words").alias("mean_word_length"),
        ratio("n_symbols", "n_words").alias("symbols_per_word"),
        # One more stop word than found: a short text without any is no evidence.
        F.when(F.col("n_words") == 0, 0.0).otherwise(
            (F.col("n_stop_words") + 1) / F.col("n_words")).alias("stop_word_ratio"),
        ratio("n_dup_lines", "n_lines").alias("duplicate_line_ratio"),
    )


def all_hold(rules: tuple[Rule, ...]) -> Column:
    """The verdict of a threshold table as one boolean expression."""
    return reduce(Column.__and__, (rule.holds() for rule in rules), F.lit(True))


def judge(docs: DataFrame, text: str = "text", base_rules: tuple[Rule, ...] = BASE_RULES,
          rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The :func:`measures` of each document with ``base_failed`` and ``kept``."""
    return measures(docs, text).select(
        "*", (~all_hold(base_rules)).alias("base_failed"),
        (all_hold(base_rules) & all_hold(rules)).alias("kept"))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents, with all their columns, that pass every rule."""
    return judge(docs, text).where("kept").select("document.*")
