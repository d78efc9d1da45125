"""Token files: every document's ids come back whole, in order, with their places."""

import glob
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from crumbline.llm import queries, token_files, tokens

VOCABULARY = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
PIECES = ["a", "Word", " ", "  ", "\n", "\t", "é", "и", "中", "“", "<|endoftext|>", "'s", "12", "\x00", "×", "́",
          ".", ",", ")", "\r\n", " ", "▁", "😀", "ñ", "The"]


def mixed_texts(count: int) -> list[str]:
    """Texts of characters that meet the tokenizers' rules in odd ways."""
    chance = random.Random(5)
    return ["".join(chance.choice(PIECES) for _ in range(chance.randrange(30))) for _ in range(count)]


@pytest.mark.parametrize("plain", [False, True])
def test_parts_give_the_ids_of_whole_texts(plain):
    texts = mixed_texts(20_000)
    tokenizer = tokens.byte_tokenizer(VOCABULARY, plain)
    found = tokens.encode_texts(tokenizer, pa.array([*texts, None]))
    whole = [e.ids for e in tokenizer.model.encode_batch(texts, add_special_tokens=False)]
    assert [found.ids[a:b].tolist() for a, b in zip(found.first, found.first[1:])] == [*whole, []]


def expected(rows):
    """Start, number and checksum of each row's ids, in order of document id."""
    model, start = Tokenizer.from_file(VOCABULARY), 0
    for doc_id, text in rows:
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_query_equals_plain_encoding(spark, odd_docs, tmp_path):
    odd_docs.where("doc_id is not null").write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted((r.doc_id, r.text) for r in odd_docs.collect() if r.doc_id is not None)
    found = queries.token_ids(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == list(expected(rows))


def test_small_files_keep_order_and_repeated_ids(spark, odd_docs, tmp_path):
    docs = odd_docs.unionAll(odd_docs.where("doc_id < 5"))
    token_files.write_token_files(docs, f"{tmp_path}/out", VOCABULARY, width=4, shard_bytes=300)
    found = token_files.read_token_files(spark, f"{tmp_path}/out", width=4).orderBy("start", "n_tokens").collect()
    assert len(glob.glob(f"{tmp_path}/out/shards/part-*")) > 10
    assert [r.id is None for r in found].count(True) == 1 and found[0].id is None
    assert [r.id for r in found[1:]] == sorted(r.doc_id for r in docs.collect() if r.doc_id is not None)
    start = 0
    for row in found:
        assert (row.start, len(row.ids)) == (start, 4 * row.n_tokens)
        start += row.n_tokens


def test_one_document_is_read_alone(spark, tmp_path):
    texts = mixed_texts(300)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    token_files.write_token_files(docs, f"{tmp_path}/out", VOCABULARY, end_id=7)
    dictionary = token_files.read_dictionary(spark, f"{tmp_path}/out")
    (name,) = glob.glob(f"{tmp_path}/out/shards/part-*")
    with open(name, "rb") as shard:
        index = token_files.read_index(shard)
        (ids,) = token_files.read_ids(shard, index.slice(123, 1), dictionary)
        with pytest.raises(ValueError):
            next(token_files.read_ids(shard, index, dictionary + b"x"))
    model = Tokenizer.from_file(VOCABULARY)
    assert ids.tolist() == [*model.encode(texts[123], add_special_tokens=False).ids, 7]


def test_empty_table_gives_no_documents(spark, odd_docs, tmp_path):
    token_files.write_token_files(odd_docs.limit(0), f"{tmp_path}/out", VOCABULARY)
    assert token_files.read_token_files(spark, f"{tmp_path}/out").count() == 0
