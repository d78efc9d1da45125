"""Column expressions that type JSON values read as text.

A JSON field read into a string column keeps its raw text: ``"4711"`` and ``4711``
both become ``4711``, ``1200.0`` stays ``1200.0``, and the bare tokens NaN, Infinity
and -Infinity come back wrapped in quotes. These helpers turn such text into typed
values without raising, so a malformed value only nulls its own field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crumbline.schemas import (
    CRUMB_FIELDS,
    CRUMB_TEXT_SCHEMA,
    CRUMB_TYPED_SCHEMA,
    DOUBLE_FIELDS,
    INTEGER_FIELDS,
)

# Options passed to every ``from_json`` whose corrupt-record flag is read. Most are the
# defaults, but Spark prunes a ``from_json`` without options down to the single field a
# query reads, and a pruned parse no longer flags type errors in the other fields; with
# options set, every parse keeps its whole schema wherever the optimizer moves it.
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
                "allowSingleQuotes": "false"}


def read_json(text: Column, schema) -> Column:
    """``from_json`` with the whole schema parsed in every use (see ``JSON_OPTIONS``)."""
    return F.from_json(text, schema, JSON_OPTIONS)


_MARK = "<end of the text>"

# Text the JSON reader produces for the bare non-numeric number tokens.
_BARE_SPECIAL = r'^"(NaN|Infinity|-Infinity)"$'


def whole_long(text: Column) -> Column:
    """Integer value of numeric text whose value is whole, else null.

    Accepts ``4711``, ``" 4711 "``, ``1200.0`` and ``1.2e3``; ``12.5``, ``NaN``,
    booleans and nested values give null.
    """
    trimmed = F.trim(text)
    as_decimal = trimmed.try_cast("decimal(38,18)")
    # A cast to decimal rounds, so digits after the point are looked at themselves.
    fraction = trimmed.rlike(r"^[^eE]*\.[0-9]*[1-9][0-9]*$")
    return F.coalesce(
        trimmed.try_cast("bigint"),
        F.when((as_decimal == F.floor(as_decimal)) & ~fraction, as_decimal.try_cast("bigint")),
    )


def finite_or_infinite_double(text: Column) -> Column:
    """Double value of numeric text; NaN and non-numbers give null.

    The bare tokens Infinity and -Infinity keep their values.
    """
    unquoted = F.regexp_replace(text, r'^"(-?Infinity)"$', "$1")
    value = F.trim(unquoted).try_cast("double")
    return F.when(~F.isnan(value), value)


def service_day_text(text: Column, record: Column) -> Column:
    """Text of the ``OPD_DATE`` field of the JSON object ``record``; other types give null.

    The reader gives numbers, booleans and nested values as text too. A day stamp holds a colon and
    starts with a digit, so only text unlike one is looked up in the record itself.
    """
    like = text.contains(":") & ~text.startswith("{") & ~text.startswith("[")
    quoted = record.rlike(r'"OPD_DATE"\s*:\s*"')
    return F.when(like, text).when(~text.rlike(_BARE_SPECIAL) & quoted, text)


def typed_crumb_columns(record: Column, text: Column) -> list[Column]:
    """The ten breadcrumb fields of a text-typed record struct read from ``text``, typed."""
    columns = []
    for name in CRUMB_FIELDS:
        raw = record.getField(name)
        if name in INTEGER_FIELDS:
            typed = whole_long(raw)
        elif name in DOUBLE_FIELDS:
            typed = finite_or_infinite_double(raw)
        else:
            typed = service_day_text(raw, text)
        columns.append(typed.alias(name))
    return columns


def _wrapped_in(text: Column, first: str, last: str) -> Column:
    # The plain prefix and suffix test settles almost every row; only text with
    # surrounding white space goes through the (much slower) regular expression.
    pattern = rf"^\s*\{first}[\s\S]*\{last}\s*$"
    return F.coalesce(
        F.when(text.startswith(first) & text.endswith(last), F.lit(True))
        .otherwise(text.rlike(pattern)),
        F.lit(False),
    )


def is_one_json_value(text: Column) -> Column:
    """True when the text is one JSON value and nothing else.

    The reader stops after the first value and ignores what follows. So the text is read as the first
    of two elements of an array: it must leave the second one, a mark, in its place.
    """
    elements = read_json(F.concat(F.lit("["), text, F.lit(f',"{_MARK}"]')), "array<string>")
    return F.coalesce((F.size(elements) == 2) & (F.get(elements, F.lit(1)) == _MARK), F.lit(False))


def _is_whole(text: Column, first: str, last: str) -> Column:
    # The value ends at the first closing sign at the latest if it is the text's last character;
    # only text with another one is read for what may follow the value. That rare test is the body of a
    # function over an array, which keeps its code out of the code that runs for every row.
    closed = text.startswith(first) & (
        F.octet_length(F.substring_index(text, last, 1)) + 1 == F.octet_length(text))
    return F.when(closed, F.lit(True)).otherwise(F.exists(F.array(text), lambda value: F.when(
        _wrapped_in(value, first, last), is_one_json_value(value)).otherwise(F.lit(False))))


def is_json_object_text(text: Column) -> Column:
    """True when the text looks like a JSON object, white space around it aside, that nothing follows."""
    return _is_whole(text, "{", "}")


def is_json_array_text(text: Column) -> Column:
    """True when the text looks like a JSON array, white space around it aside, that nothing follows."""
    return _is_whole(text, "[", "]")


def parse_crumb_objects(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``decodable`` and the ten typed breadcrumb fields parsed from ``text_col``.

    Most payloads hold plain numbers, which the JSON reader types natively and fast. A
    record that does not fit the native types (numbers sent as text, whole numbers
    written as floats, NaN in an integer field, ...) is flagged by the reader, and only
    such records are parsed a second time with every field read as text and typed by
    the rules of :func:`typed_crumb_columns`. Each parse is its own projection, so
    Spark evaluates it once per row. The second one yields an array of one record or none: typing it
    inside array functions keeps that long code apart from what runs for every row, which would
    otherwise be too long to be compiled.
    """
    text = F.col(text_col)
    fast = df.select(
        "*",
        read_json(text, CRUMB_TYPED_SCHEMA).alias("_fast"),
        is_json_object_text(text).alias("_object_text"),
    )
    fast_ok = F.col("_object_text") & F.col("_fast").isNotNull() & F.col("_fast._corrupt_record").isNull()
    slow = fast.select("*", F.when(F.col("_object_text") & ~fast_ok, F.array(
        read_json(text, CRUMB_TEXT_SCHEMA))).alias("_slow"))

    def record(columns: list[Column]) -> Column:
        return F.struct(*[column.alias(name) for column, name in zip(columns, CRUMB_FIELDS)])

    readable = F.filter("_slow", lambda found: found.isNotNull() & found["_corrupt_record"].isNull())
    retyped = F.transform(readable, lambda found: record(typed_crumb_columns(found, text)))
    typed = slow.select(*df.columns, F.when(fast_ok, record(_native_columns(F.col("_fast"), text))).otherwise(
        F.get(retyped, F.lit(0))).alias("_record"))
    return typed.select(
        *[c for c in df.columns if c != text_col] + [text_col],
        F.col("_record").isNotNull().alias("decodable"),
        *[F.col("_record")[name].alias(name) for name in CRUMB_FIELDS],
    )


def _native_columns(record: Column, text: Column) -> list[Column]:
    """Fields of a natively typed record; NaN becomes null."""
    out = []
    for name in CRUMB_FIELDS:
        value = record.getField(name)
        if name in DOUBLE_FIELDS:
            value = F.when(~F.isnan(value), value)
        elif name not in INTEGER_FIELDS:
            value = service_day_text(value, text)
        out.append(value)
    return out
