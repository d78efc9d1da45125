"""Write payloads to WARC archives and read them back as a chunked record table.

A payload longer than a chunk becomes a response record and continuation records, so no step
after its source row holds it whole: chunks are rows, and digests are carried from chunk to
chunk. Archives are written and read by Spark's text source, which commits them atomically and
reaches whatever storage the session reaches.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
VERSION = b"WARC/1.1"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\n\r\n"


def base32_sha1(digest: bytes) -> str:
    """A SHA-1 digest as WARC writes it."""
    return base64.b32encode(digest).decode()


def chunks(payload: bytes, size: int) -> Iterator[bytes]:
    """Cut a payload into parts of at most ``size`` bytes, one at least.

    The version line that starts a record is cut wherever it occurs, so that readers which
    look for it find record starts only.
    """
    start = 0
    while True:
        end = min(start + size, len(payload))
        if (mark := payload.find(VERSION, start, end + len(VERSION) - 1)) >= 0:
            end = min(end, mark + len(VERSION) - 3)
        yield payload[start:end]
        start = end
        if start >= len(payload):
            return


def record(headers: dict[str, object], block: bytes) -> bytes:
    """One record after its version line's start, without the line end that closes it."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    head = "\r\n".join(["", *lines, f"Content-Length: {len(block)}", "", ""]).encode()
    return VERSION + head + block + b"\r\n"


def page_records(page_id: object, url: str | None, payload: bytes, first: object,
                 is_first: bool, date: str, size: int) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response and its continuations."""
    origin = f"<urn:page:{page_id}#{uuid.uuid4().hex}>"
    common = {
        "WARC-Date": date,
        # Escaped so that a url can neither end its line nor look like a version line.
        "WARC-Target-URI": url and "".join(
            c if c > " " else f"%{ord(c):02X}" for c in url.replace("WARC/", "WARC%2F")),
        "WARC-Payload-Digest": "sha1:" + base32_sha1(hashlib.sha1(payload).digest()),
    }
    http = {"Content-Type": "application/http;msgtype=response"}
    if not is_first:
        yield record({"WARC-Type": "revisit", "WARC-Record-ID": origin, **common, **http,
                      "WARC-Refers-To": f"<urn:page:{first}>",
                      "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                      "Payload-Length": len(payload)}, HTTP_HEAD)
        return
    parts, number, done = chunks(payload, size), 1, 0
    part = next(parts)
    while part is not None:
        following, done = next(parts, None), done + len(part)
        segment = {} if number == 1 and following is None else {
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": None if following is not None else done + len(HTTP_HEAD)}
        if number == 1:
            yield record({"WARC-Type": "response", "WARC-Record-ID": origin, **common, **http,
                          **segment}, HTTP_HEAD + part)
        else:
            yield record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
                          "WARC-Date": date, "WARC-Segment-Origin-ID": origin, **segment}, part)
        part, number = following, number + 1


def write_archive(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url",
                  payload: str = "html", revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES,
                  date: str = "2000-01-01T00:00:00Z") -> None:
    """Write one WARC record per page to compressed archives in the new folder ``path``.

    Text payloads are written in UTF-8; a null payload is empty. Of pages whose payloads are
    equal and have at least ``revisit_bytes`` bytes, the one with the smallest id is a response
    and the others revisit it.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    firsts = rows.groupBy(F.col("digest").alias("_digest")).agg(F.min("page_id").alias("first"))
    placed = rows.join(firsts, F.col("digest") == F.col("_digest")).select(
        "page_id", "url", "payload", "first",
        (F.octet_length("payload") < revisit_bytes).alias("small"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                is_first = row["small"] or row["page_id"] == row["first"]
                parts = page_records(row["page_id"], row["url"], row["payload"], row["first"],
                                     is_first, date, chunk_bytes)
                yield pa.RecordBatch.from_arrays([pa.array(list(parts), pa.binary())], ["value"])

    placed.mapInArrow(encode, "value binary").select(F.col("value").cast("string")).write.text(
        path, compression="gzip", lineSep="\r\n")


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The archives in ``path`` as a chunk table.

    Columns: ``record_id``, ``chunk`` (from 1), ``last``, ``record_type``, ``refers_to``,
    ``stated_digest``, ``stated_bytes`` (revisits only) and ``data``, the part of the payload. The
    type and what follows it are null for continuations.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(0):
                head, _, rest = value.as_py().partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n") if ": " in line)
                if "WARC-Type" not in fields:
                    continue
                block = rest[:int(fields["Content-Length"])]
                first = fields["WARC-Type"] != "continuation"
                data = block.partition(b"\r\n\r\n")[2] if first else block
                segment = fields.get("WARC-Segment-Number")
                rows.append({
                    "record_id": fields["WARC-Record-ID" if first else "WARC-Segment-Origin-ID"],
                    "chunk": int(segment or 1),
                    "last": segment is None or "WARC-Segment-Total-Length" in fields,
                    "record_type": fields["WARC-Type"] if first else None,
                    "refers_to": fields.get("WARC-Refers-To"),
                    "stated_digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None,
                    "stated_bytes": int(fields["Payload-Length"]) if "Payload-Length" in fields else None,
                    "data": data})
            yield pa.RecordBatch.from_pylist(rows, schema=CHUNKS)

    # Each row runs from one record's version line to the next one's.
    records = spark.read.text(path, lineSep=VERSION.decode()).select(F.col("value").cast("binary"))
    return records.mapInArrow(parse, "record_id string, chunk int, last boolean, record_type string, "
                              "refers_to string, stated_digest string, stated_bytes bigint, data binary")


CHUNKS = pa.schema([
    ("record_id", pa.string()), ("chunk", pa.int32()), ("last", pa.bool_()), ("record_type", pa.string()),
    ("refers_to", pa.string()), ("stated_digest", pa.string()), ("stated_bytes", pa.int64()),
    ("data", pa.binary())])
RECORDS = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_())])


def digest_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold chunks, in order of record and chunk, into one row per record."""
    first, digest, size = None, hashlib.sha1(), 0
    for batch in batches:
        done = []
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            if row["chunk"] == 1:
                first, digest, size = row, hashlib.sha1(), 0
            digest.update(row["data"])
            size += len(row["data"])
            if row["last"] and first and first["record_id"] == row["record_id"]:
                found, revisit = base32_sha1(digest.digest()), first["record_type"] == "revisit"
                done.append({
                    "record_id": first["record_id"], "record_type": first["record_type"],
                    "refers_to": first["refers_to"],
                    "payload_bytes": first["stated_bytes"] if revisit else size,
                    "payload_digest": first["stated_digest"] if revisit else found,
                    "intact": revisit or found == first["stated_digest"]})
        yield pa.RecordBatch.from_pylist(done, schema=RECORDS)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived payload, with length and digest taken from its chunks.

    ``intact`` tells whether the digest equals the one that the archive states. A revisit has
    no payload of its own; its length and digest are those stated. Only payloads of several
    chunks are shuffled, to bring these together in order.
    """
    table = read_chunks(spark, path)
    alone = (F.col("chunk") == 1) & F.col("last")
    together = table.where(~alone).repartition("record_id").sortWithinPartitions("record_id", "chunk")
    schema = ("record_id string, record_type string, refers_to string, payload_bytes bigint, "
              "payload_digest string, intact boolean")
    return table.where(alone).mapInArrow(digest_records, schema).unionAll(
        together.mapInArrow(digest_records, schema))
