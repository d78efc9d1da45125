"""Token alignment against a plain comparison of all token pairs."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crumbline.llm import alignment, queries, tokens

FILES = os.environ["TOKENIZER_DIR"]


def test_align_finds_all_overlaps():
    chance = random.Random(3)
    for _ in range(500):
        size, few = chance.randrange(1, 60), chance.random()
        ends = [[e for e in range(1, size) if chance.random() < few or e % 7 == 0] + [size] for _ in range(2)]
        if chance.random() < 0.2:
            ends[1] = ends[0]
        starts = [[0, *e[:-1]] for e in ends]
        expected = [(i, j) for i in range(len(ends[0])) for j in range(len(ends[1]))
                    if starts[0][i] < ends[1][j] and starts[1][j] < ends[0][i]]
        found = alignment.align(*(np.array(e) for e in ends))
        assert list(zip(*(f.tolist() for f in found))) == expected


def spans(ids, token_bytes):
    """Bytes and places of tokens, one by one."""
    values, start, found = token_bytes.to_pylist(), 0, []
    for i in ids:
        found.append((start, start + len(values[i]), i))
        start += len(values[i])
    return b"".join(values[i] for i in ids), found


def plain_rows(rows):
    """The expected result, from whole texts and all pairs of tokens nearby."""
    model = Tokenizer.from_file(f"{FILES}/byte_bpe_50k.json")
    model.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=f"{FILES}/piece_bpe_32k.model")
    bytes_a = tokens.byte_tokenizer(f"{FILES}/byte_bpe_50k.json", True).token_bytes
    bytes_b = tokens.piece_tokenizer(f"{FILES}/piece_bpe_32k.model").token_bytes
    texts = {}
    for doc_id, text in rows:
        a, b, groups, links = [], [], [], []
        if text:
            joined_a, a = spans(model.encode(" " + text, add_special_tokens=False).ids, bytes_a)
            joined_b, b = spans(pieces.encode(text), bytes_b)
            if not joined_a == joined_b == (" " + text).encode():
                a, b = [], []
        start = 0
        for end in sorted({t[1] for t in a} & {t[1] for t in b}):
            both = [[t for t in side if start <= t[0] and t[1] <= end] for side in (a, b)]
            groups.append("|".join(",".join(str(t[2]) for t in side) for side in both))
            links += [(x[2], y[2]) for x in both[0] for y in both[1] if x[0] < y[1] and y[0] < x[1]]
            start = end
            a, b = a[len(both[0]):], b[len(both[1]):]
        texts[doc_id] = groups, links
    counts = Counter(pair for _, links in texts.values() for pair in set(links))
    best = defaultdict(int)
    for (a, _), count in counts.items():
        best[a] = max(best[a], count)
    for doc_id, (groups, links) in texts.items():
        sides = [[len(side.split(",")) for side in group.split("|")] for group in groups]
        yield (doc_id, sum(s[0] for s in sides), sum(s[1] for s in sides), len(groups), len(links),
               sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
               hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")


def test_query_equals_plain_alignment(spark, tmp_path):
    chance = random.Random(9)
    some = ["the", "antintes", "heinan.", "é", "и", "中", "“x”", "<|endoftext|>", "<s>", "'s", "123", "×", "\n", "\t",
            "▁", "ﬁ", "Å", "😀", "\x00", "naïve,", ""]
    rows = [(k, " ".join(chance.choice(some[:13] if k % 3 else some) for _ in range(chance.randrange(40))))
            for k in range(400)]
    rows += [(1000, None), (1001, ""), (1002, " "), (1003, "  two  spaces  "), (1004, "word " * 2_000), (1005, "x" * 3_000),
             (1006, rows[5][1])]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = {row.doc_id: tuple(row) for row in queries.token_links(spark, str(tmp_path)).collect()}
    expected = {row[0]: row for row in plain_rows(rows)}
    assert found == expected
    assert sum(row[1] == 0 for row in expected.values()) > 3 and found[1004][1] > 2_000


def test_empty_table_and_clashing_columns(spark, odd_docs, tmp_path):
    files = f"{FILES}/byte_bpe_50k.json", f"{FILES}/piece_bpe_32k.model"
    docs = odd_docs.withColumnRenamed("n_words", "groups")
    aligned = alignment.align_texts(docs, *files).checkpoint()
    found = alignment.score_links(aligned)
    assert found.columns == ["doc_id", "source", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    assert found.count() == docs.count()
    assert alignment.score_links(alignment.align_texts(docs.limit(0), *files)).count() == 0
