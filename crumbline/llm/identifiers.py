"""Find personal identifiers in texts, also where they are disguised.

E-mail addresses, IP addresses, card numbers and phone numbers are looked for twice: in the
text as written, and in a normalised copy in which look-alike characters, spelled digits and
"at"/"dot" disguises are undone. The normalised copy keeps, for every character, the part of
the source that it stands for, so all spans are given in characters of the source text.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Letters of other scripts that look like Latin ones, and the Latin ones below them.
LOOKALIKES = dict(zip(
    "аеорсхуіјѕԁһкмтвАВЕНКМОРСТХІЈЅοαιυνρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "aeopcxyijsdhkmtbABEHKMOPCTXIJSoaiuvpABEZHIKMNOPTYX", strict=True))

# Digits from zero to nine in English, French, German and Spanish.
SPELLED = {word: str(value) for value, names in enumerate((
    "zero zéro null cero", "one un eins uno", "two deux zwei dos", "three trois drei tres",
    "four quatre vier cuatro", "five cinq fünf cinco", "six sechs seis",
    "seven sept sieben siete", "eight huit acht ocho", "nine neuf neun nueve",
)) for word in names.split()}

_DIGIT = "|".join(sorted(SPELLED, key=len, reverse=True))
_STEP = rf"(?:(?:{_DIGIT})\b|[0-9]|dot\b|plus\b)"
# Four spelled digits or more in a row, digits and "dot" allowed between them.
SPELLED_RUN = re.compile(rf"\b(?:plus[ -]+)?(?:(?:{_DIGIT})\b)(?:[ -]{{1,3}}{_STEP}){{3,}}", re.I)
STEP = re.compile(rf"([ -]*)(?:({_DIGIT}|dot|plus)\b|([0-9]))", re.I)
# Gaps are bounded, so that long runs of blanks take linear time.
_GAP = r"[ \t]{0,3}"
_OPEN, _CLOSE = rf"{_GAP}[(\[{{<]{_GAP}", rf"{_GAP}[)\]}}>]{_GAP}"
_DOT = rf"(?:{_OPEN}(?:dot|\.){_CLOSE}|[ \t]{{1,3}}dot[ \t]{{1,3}})"
_HOST = r"[A-Za-z0-9-]{1,63}"
DISGUISED_AT = re.compile(
    rf"(?:{_OPEN}(?:at|@){_CLOSE}|[ \t]{{1,3}}at[ \t]{{1,3}}(?={_HOST}{_DOT})|{_GAP}@{_GAP})"
    rf"(?={_HOST}(?:{_DOT}|\.)[A-Za-z0-9])", re.I)
DISGUISED_DOT = re.compile(rf"(?<=[A-Za-z0-9]){_DOT}(?=[A-Za-z0-9])", re.I)
INVISIBLE = "­​‌‍⁠﻿"
UNUSUAL = re.compile(f"[{''.join(LOOKALIKES)}{INVISIBLE}！-～٠-٩۰-۹"
                     "०-९\U0001d7ce-\U0001d7ff]")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                            ("disguised", pa.bool_())]))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses: every one surrounds exactly one ``@``."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield start, free
        at = text.find("@", at + 1)


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def identifiers(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of each kind in a text as written. Matches that fail their check are dropped."""
    found = {"email": list(emails(text)), "ip": [], "card": [], "phone": []}
    for match in IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found["ip"].append(match.span())
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found["card"].append(match.span())
    if "+" in text:
        for match in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
                found["phone"].append(match.span())
    return found


class Normalised:
    """A rewritten text whose characters remember their source spans."""

    def __init__(self, text: str):
        self.text = text
        self.starts = self.ends = None

    def rewrite(self, changes: Iterable[tuple[int, int, str]]) -> None:
        """Replace spans, given in order, by other text."""
        parts, starts, ends, done = [], [], [], 0
        source_start = self.starts or range(len(self.text))
        source_end = self.ends or range(1, len(self.text) + 1)
        for start, end, new in changes:
            parts += [self.text[done:start], new]
            starts += source_start[done:start]
            ends += source_end[done:start]
            starts += [source_start[start]] * len(new)
            ends += [source_end[end - 1]] * len(new)
            done = end
        if done:
            parts.append(self.text[done:])
            starts += source_start[done:]
            ends += source_end[done:]
            self.text, self.starts, self.ends = "".join(parts), starts, ends

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        return (self.starts[start], self.ends[end - 1]) if self.starts else (start, end)


def plain_character(c: str) -> str:
    """The ASCII character that an unusual one stands for; empty for an invisible one."""
    if c in INVISIBLE:
        return ""
    if c in LOOKALIKES:
        return LOOKALIKES[c]
    digit = unicodedata.digit(c, None)
    return str(digit) if digit is not None else chr(ord(c) - 0xFEE0)


def spelled_digits(text: str) -> Iterator[tuple[int, int, str]]:
    """Changes that write runs of spelled digits, "dot" and "plus" as characters."""
    for run in SPELLED_RUN.finditer(text):
        for step in STEP.finditer(text, run.start(), run.end()):
            word = (step[2] or "").lower()
            new = {"dot": ".", "plus": "+"}.get(word) or SPELLED.get(word) or step[3]
            yield step.start(), step.end(), new


def normalise(text: str) -> Normalised | None:
    """The text with its disguises undone, or None if it has none."""
    plain = Normalised(text)
    if not text.isascii():
        plain.rewrite((m.start(), m.end(), plain_character(m[0])) for m in UNUSUAL.finditer(text))
    plain.rewrite(spelled_digits(plain.text))
    plain.rewrite((m.start(), m.end(), "@") for m in DISGUISED_AT.finditer(plain.text) if m[0] != "@")
    if "@" in plain.text:
        plain.rewrite((m.start(), m.end(), ".") for m in DISGUISED_DOT.finditer(plain.text))
    return plain if plain.starts else None


def find_spans(text: str | None) -> list[dict]:
    """All identifiers of a text, by kind, then start. A null text has none.

    A disguised one is left out only if it lies inside an open one of its kind. Where it reaches
    further, the open one is a part of it, and both are given.
    """
    text = text or ""
    written, plain = identifiers(text), normalise(text)
    hidden = identifiers(plain.text) if plain else {}
    spans = []
    for kind in KINDS:
        own = [(start, end, False) for start, end in written[kind]]
        for start, end in hidden.get(kind, ()):
            start, end = plain.source_span(start, end)
            if not any(s <= start and end <= e for s, e in written[kind]):
                own.append((start, end, True))
        spans += [{"kind": kind, "start": s, "end": e, "disguised": d} for s, e, d in sorted(own)]
    return spans


def find_identifiers(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of ``kind``, ``start``, ``end``
    (characters of the text, end exclusive) and ``disguised``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [find_spans(value.as_py()) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, SPANS)], ["doc_id", "spans"])

    kept = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return kept.mapInArrow(
        find, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, "
        "spans array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>")
