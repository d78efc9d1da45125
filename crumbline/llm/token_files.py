"""Token ids of a corpus in compressed binary files that give quick access to single documents.

Documents lie in order of their ids. A file (a shard) holds, in this order:

- a mark of eight bytes, the SHA-256 of the dictionary that its documents need, and the file's
  place in the order of all: two numbers of four bytes each;
- each document's token ids, little-endian, as a zstandard frame of its own;
- an index in Arrow's stream format: document id, place and length of the frame, number of tokens;
- the index's length in eight bytes, and a line end.

One dictionary, trained on the corpus's own id arrays, serves all files, so that short documents
compress as well as long ones and are still read on their own.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Collection, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crumbline.llm import tokens, words
from crumbline.session import shared_dir, store

MARK = b"TOKENS01"
HEAD_BYTES = len(MARK) + 32 + 8
SHARD_BYTES = 16 << 20
DICTIONARY_BYTES = 112_640
# The dictionary is trained on so many whole documents of at most so many bytes of ids.
SAMPLE_DOCUMENTS = 2_000
SAMPLE_BYTES = 16_384


def encode(docs: DataFrame, tokenizer: str, end_id: int | None = None, width: int = 2,
           text: str = "text") -> DataFrame:
    """Replace each text by ``ids``: little-endian numbers of ``width`` bytes, ``end_id`` last.

    A null text is empty. ``tokenizer`` is the path of a tokenizers file that tasks can read.
    """
    end = [] if end_id is None else [end_id]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = tokens.byte_tokenizer(tokenizer)
        for batch in words.blocks(batches, text):
            found = tokens.encode_texts(model, batch.column(text))
            ids = np.insert(found.ids, np.repeat(found.first[1:], len(end)), np.tile(end, batch.num_rows))
            places = (found.first + np.arange(len(found.first)) * len(end)) * width
            yield batch.drop_columns([text]).append_column("ids", pa.Array.from_buffers(
                pa.large_binary(), batch.num_rows,
                [None, pa.py_buffer(places), pa.py_buffer(ids.astype(f"<u{width}"))]).cast(pa.binary()))

    rest = docs.drop(text)
    return docs.select(*rest.columns, text).mapInArrow(encoded, rest.schema.add("ids", "binary"))


def train_dictionary(encoded: DataFrame) -> bytes:
    """A zstandard dictionary for id arrays, or no bytes if there are too few to train on.

    ``SAMPLE_DOCUMENTS`` different documents of at most ``SAMPLE_BYTES``, the first by a hash of their
    ids, bound the sample whatever the size of the corpus.
    """
    short = encoded.where(F.octet_length("ids") <= SAMPLE_BYTES).select(F.xxhash64("ids").alias("hash"), "ids")
    hashes = [row["hash"] for row in short.select("hash").distinct().orderBy("hash").limit(SAMPLE_DOCUMENTS).collect()]
    sample = short.where(F.col("hash") <= max(hashes, default=0)).dropDuplicates(["hash"]).sort("hash").collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [bytes(row["ids"]) for row in sample]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _shared(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _write_bytes(value: DataFrame, path: str) -> None:
    """Write each row's bytes to a file of its own, with a line end. Spark's text source writes a
    string's bytes as they are, and commits only whole tasks."""
    value.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None,
                      width: int = 2, doc_id: str = "doc_id", text: str = "text",
                      shard_bytes: int = SHARD_BYTES) -> None:
    """Write the token ids of all texts to the new folder ``path``.

    Documents are ordered by id, those without one first; rows that repeat an id are all kept, in
    order of their token ids. ``width`` is 2 for vocabularies of up to 65,536 ids, else 4. A file ends
    with the document that brings it to ``shard_bytes``.
    """
    spark = docs.sparkSession
    encoded = store(encode(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")),
                           tokenizer, end_id, width), f"{shared_dir(spark)}/token-ids-{uuid.uuid4().hex}")
    dictionary = train_dictionary(encoded)
    _write_bytes(spark.createDataFrame([(bytearray(dictionary),)], "value binary"), f"{path}/dictionary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(dict_data=_shared(dictionary))
        head = MARK + hashlib.sha256(dictionary).digest() + TaskContext.get().partitionId().to_bytes(4, "little")
        documents, size, number = [], 0, 0
        for batch in batches:
            for name, ids in zip(batch.column("id"), batch.column("ids")):
                frame = packer.compress(ids.as_buffer())
                documents.append((name, frame, len(ids.as_buffer()) // width))
                size += len(frame)
                if size >= shard_bytes:
                    yield _shard(head + number.to_bytes(4, "little"), documents)
                    documents, size, number = [], 0, number + 1
        if documents:
            yield _shard(head + number.to_bytes(4, "little"), documents)

    _write_bytes(encoded.repartitionByRange("id").sortWithinPartitions("id", "ids").mapInArrow(
        pack, "value binary"), f"{path}/shards")


def _shard(head: bytes, documents: list[tuple[pa.Scalar, bytes, int]]) -> pa.RecordBatch:
    names, frames, counts = zip(*documents)
    lengths = [len(frame) for frame in frames]
    index = pa.table({"id": pa.array([name.as_py() for name in names], names[0].type), "length": lengths,
                      "place": HEAD_BYTES + tokens.lists(lengths)[:-1], "n_tokens": counts})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, index.schema) as writer:
        writer.write_table(index)
    tail = sink.getvalue().to_pybytes()
    value = b"".join([head, *frames, tail, len(tail).to_bytes(8, "little")])
    return pa.RecordBatch.from_arrays([pa.array([value], pa.binary())], ["value"])


def read_index(shard: BinaryIO) -> pa.Table:
    """The index of an open file: ``id``, ``length``, ``place`` and ``n_tokens`` of each document."""
    end = shard.seek(-9, 2)
    size = int.from_bytes(shard.read(8), "little")
    shard.seek(end - size)
    return pa.ipc.open_stream(shard.read(size)).read_all()


def read_ids(shard: BinaryIO, places: pa.Table, dictionary: bytes, width: int = 2) -> Iterator[np.ndarray]:
    """Token ids of some documents of an open file, given their rows of its index.

    Only their own bytes are read. A dictionary other than the one written with is refused.
    """
    shard.seek(0)
    head = shard.read(HEAD_BYTES)
    if not head.startswith(MARK + hashlib.sha256(dictionary).digest()):
        raise ValueError("this file needs another dictionary")
    unpacker = zstandard.ZstdDecompressor(dict_data=_shared(dictionary))
    for place, length in zip(places["place"].to_pylist(), places["length"].to_pylist()):
        shard.seek(place)
        yield np.frombuffer(unpacker.decompress(shard.read(length)), f"<u{width}")


def read_dictionary(spark: SparkSession, path: str) -> bytes:
    """The dictionary of the token files in ``path``."""
    rows = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/dictionary")
    return bytes(rows.first()["content"])[:-1]


def read_token_files(spark: SparkSession, path: str, width: int = 2, id_type: str = "long") -> DataFrame:
    """The documents in ``path``: ``id``, ``start`` (token ids of all documents before it),
    ``n_tokens`` and ``ids``, little-endian numbers of 32 bits."""
    dictionary = read_dictionary(spark, path)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/shards").select("content")

    def place(content: pa.Scalar) -> tuple[BinaryIO, int]:
        """An open file and its place in the order of all."""
        shard = pa.BufferReader(content.as_buffer())
        shard.seek(HEAD_BYTES - 8)
        return shard, int.from_bytes(shard.read(4), "little") << 32 | int.from_bytes(shard.read(4), "little")

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (value for batch in batches for value in batch.column(0)):
            shard, number = place(content)
            yield pa.RecordBatch.from_pylist([
                {"shard": number, "total": sum(read_index(shard)["n_tokens"].to_pylist())}])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (value for batch in batches for value in batch.column(0)):
            shard, number = place(content)
            index, before = read_index(shard), 0
            for some in index.to_batches(max_chunksize=200):
                rows = pa.Table.from_batches([some])
                counts = rows["n_tokens"].to_numpy()
                ids = [found.astype("<u4").tobytes() for found in read_ids(shard, rows, dictionary, width)]
                yield pa.RecordBatch.from_arrays([
                    some.column("id"), pa.array(np.full(len(ids), number)),
                    pa.array(before + tokens.lists(counts)[:-1]), pa.array(counts), pa.array(ids, pa.binary())],
                    ["id", "shard", "start", "n_tokens", "ids"])
                before += int(counts.sum())

    # One row a file of some megabytes: few enough to add up in one task and to send to all.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.mapInArrow(totals, "shard long, total long").select(
        F.col("shard").alias("_shard"), F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    found = files.mapInArrow(documents, f"id {id_type}, shard long, start long, n_tokens long, ids binary")
    return found.join(F.broadcast(starts), F.col("shard") == F.col("_shard")).select(
        "id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")
