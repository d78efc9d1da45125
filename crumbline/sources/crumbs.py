"""Breadcrumb sources: fetched JSON files and the breadcrumb message stream.

Both give the same typed raw record: the ten breadcrumb fields plus where the record
came from (``source`` is ``file`` or ``message``, ``source_id`` the path or message id,
``pos`` the element position within a file).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbline.functions.parse import (
    is_json_array_text,
    is_json_object_text,
    parse_crumb_objects,
    read_json,
)
from crumbline.schemas import CRUMB_FIELDS, CRUMB_TEXT_SCHEMA
from crumbline.sources.tables import keep_where

def scan_crumb_files(files: DataFrame) -> DataFrame:
    """Parse fetched breadcrumb files into one row per object, or per rejected file.

    Only paths ending in ``.json`` count (case matters). A body is a JSON array, whose
    object elements each give a record (other elements are skipped), or one object.
    A body that is not valid JSON, or neither an array nor an object, gives a single
    row with ``reject_reason`` set and null fields.

    Columns: ``file_path``, ``pos``, ``reject_reason``, then the ten typed fields.
    """
    body = F.col("body")
    object_body = is_json_object_text(body)
    # A single-object body must parse on its own; an array body is checked by the
    # array parse, whose elements come back as canonical JSON text.
    readable_object = object_body & read_json(body, CRUMB_TEXT_SCHEMA).getField(
        "_corrupt_record").isNull()
    elements = (
        F.when(is_json_array_text(body), read_json(body, "array<string>"))
        .when(readable_object, F.array(body))
    )
    # The reject flag is computed before the explode, so the exploded rows do not
    # carry the whole element array along.
    staged = (
        files.where(F.col("file_path").endswith(".json"))
        .select("file_path", elements.alias("elements"))
        .select("file_path", "elements", F.col("elements").isNull().alias("unreadable"))
    )
    exploded = staged.select(
        "file_path",
        "unreadable",
        F.posexplode_outer("elements").alias("pos", "element"),
    )
    objects = exploded.where(
        F.col("unreadable") | F.coalesce(F.col("element").startswith("{"), F.lit(False)))
    parsed = parse_crumb_objects(objects, "element")
    reason = F.when(F.col("unreadable"), F.lit("invalid_json"))
    return parsed.select(
        "file_path",
        F.when(~F.col("unreadable"), F.col("pos")).alias("pos"),
        reason.alias("reject_reason"),
        *[F.when(~F.col("unreadable"), F.col(name)).alias(name) for name in CRUMB_FIELDS],
    )


def file_records(files: DataFrame) -> DataFrame:
    """Typed raw records of readable breadcrumb files: ``file_path`` and the ten fields."""
    return keep_where(scan_crumb_files(files), F.col("reject_reason").isNull()).select(
        "file_path", "pos", *CRUMB_FIELDS)


def rejected_files(files: DataFrame) -> DataFrame:
    """Paths of ``.json`` breadcrumb files whose body cannot be read."""
    return (
        keep_where(scan_crumb_files(files), F.col("reject_reason").isNotNull())
        .select("file_path", "reject_reason")
        .distinct()
    )


def decode_crumb_messages(messages: DataFrame) -> DataFrame:
    """Decode breadcrumb messages, one row per distinct ``msg_id``.

    A payload decodes when it is one JSON object (bare NaN and Infinity count as
    numbers). Columns: ``msg_id``, ``publish_time``, ``decodable`` and the ten typed
    fields (null when not decodable). Redelivered copies share an id and are equal
    rows, so they decode to equal rows and a ``distinct`` over the decoded columns keeps
    exactly one per id. It runs as a hash aggregation that is partial on every task, so
    even an id repeated a great many times reaches its reducer only once per task.
    """
    return decode_distinct_messages(messages).distinct()


def decode_distinct_messages(messages: DataFrame) -> DataFrame:
    """:func:`decode_crumb_messages` for messages that hold no id twice; no row is moved."""
    parsed = parse_crumb_objects(messages.select("msg_id", "publish_time", "payload"),
                                 "payload")
    return parsed.select("msg_id", "publish_time", "decodable", *CRUMB_FIELDS)


def undecodable_crumb_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload is not one JSON object, each id once, payload unchanged."""
    parsed = parse_crumb_objects(messages.select("msg_id", "publish_time", "payload"),
                                 "payload")
    return (keep_where(parsed, ~F.col("decodable"))
            .select("msg_id", "publish_time", "payload").distinct())


def message_records(messages: DataFrame) -> DataFrame:
    """Typed raw records of decodable breadcrumb messages, one per distinct id."""
    return keep_where(decode_crumb_messages(messages), F.col("decodable")).select(
        "msg_id", "publish_time", *CRUMB_FIELDS)


def raw_records(files: DataFrame | None, messages: DataFrame | None) -> DataFrame:
    """All typed raw records of both sources, tagged with their origin."""
    parts = []
    if files is not None:
        parts.append(
            file_records(files).select(
                F.lit("file").alias("source"),
                F.col("file_path").alias("source_id"),
                F.col("pos").cast("bigint").alias("pos"),
                *CRUMB_FIELDS,
            )
        )
    if messages is not None:
        parts.append(
            message_records(messages).select(
                F.lit("message").alias("source"),
                F.col("msg_id").cast("string").alias("source_id"),
                F.lit(0).cast("bigint").alias("pos"),
                *CRUMB_FIELDS,
            )
        )
    if not parts:
        raise ValueError("at least one breadcrumb source is needed")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def arrived_records(files: DataFrame, messages: DataFrame) -> DataFrame:
    """All typed raw records with ``arrived``: the date of their message's publication or of their
    file's last change."""
    dates = files.select(F.col("file_path").alias("_path"), F.to_date("modified_at").alias("arrived"))
    from_files = file_records(files).join(dates, F.col("file_path") == F.col("_path"))
    from_messages = message_records(messages).withColumn("arrived", F.to_date("publish_time"))
    return from_files.select("arrived", *CRUMB_FIELDS).unionByName(from_messages.select("arrived", *CRUMB_FIELDS))
