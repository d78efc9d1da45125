import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from crumbline.llm import queries, repeated_lines


def brute_force(rows):
    """Per document, the lines that an earlier line resembles."""
    lines = []
    for doc_id, text in sorted(rows):
        for i, line in enumerate((text or "").split("\n")):
            lowered = re.sub("[A-Z]", lambda m: m[0].lower(), line)
            if found := set(re.findall(r"[^\x20\x09-\x0D]+", lowered)):
                lines.append((doc_id, i, found))
    return {(d, i): any(100 * len(s & t) >= 80 * len(s | t) for _, _, t in lines[:at])
            for at, (d, i, s) in enumerate(lines)}


@pytest.mark.parametrize("long_list", [2, repeated_lines.LONG_LIST])
def test_judged_lines_equal_brute_force(spark, monkeypatch, long_list):
    """Made-up lines: edited copies around the threshold."""
    monkeypatch.setattr(repeated_lines, "LONG_LIST", long_list)
    chance, rows = random.Random(2), []
    bases = [[f"w{chance.randrange(50)}" for _ in range(n)] for n in (1, 3, 4, 5, 9, 10, 20, 40)]
    bases += [[f"long{i}" for i in range(n)] for n in (47, 52, 90)]
    for i in range(60):
        lines = []
        for _ in range(chance.randrange(5)):
            line = list(chance.choice(bases))
            for _ in range(chance.randrange(4) * (1 + len(line) // 20)):
                line[chance.randrange(len(line))] = f"n{chance.randrange(300)}"
            lines.append(chance.choice(["\t", "\r ", " ", " "]).join(line))
        rows.append((i, "\n".join([*lines, " "])))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {(r["doc_id"], r["line"]): r["repeats"] for r in repeated_lines.judge_lines(docs).collect()}
    assert found == brute_force(rows)


def test_words_with_equal_short_hashes_differ(spark):
    """Two made-up ids with the same 32-bit hash, alone and in lines that are similar only if they are equal."""
    one, other = "id131688", "id352241"
    assert spark.range(1).select(F.hash(F.lit(one)) == F.hash(F.lit(other))).first()[0]
    rows = [(1, f"{one}\na b c d {one}"), (2, f"{other}\na b c d {other} e")]
    judged = repeated_lines.judge_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r["repeats"] for r in judged] == [False] * 4


def test_texts_lose_repeated_lines(spark, odd_docs):
    docs = spark.createDataFrame([(1, "a b c\n\nd e", "x"), (2, "d  E\nnew line", "x"), (3, "A b c", "x"), (4, None, "x")],
                                 "doc_id long, text string, line string")
    kept = repeated_lines.drop_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {1: "a b c\n\nd e", 2: "new line", 4: None}
    assert {100, 101, 102} <= {r["doc_id"] for r in repeated_lines.drop_repeated_lines(odd_docs).collect()}
    assert repeated_lines.drop_repeated_lines(odd_docs.limit(0)).count() == 0


def test_query_reports_the_text_that_stays(spark, scratch_dir):
    """Made-up texts; the last two lose every line and have none."""
    rows = [(1, "a b c\n\nd e"), (2, "d  E\nnew line"), (3, "A b c"), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in queries.lines_without_repeats(spark, scratch_dir).collect()}
    digest = [sha256(text.encode()).hexdigest() for text in (rows[0][1], "new line", "")]
    assert found == {1: (2, 0, digest[0]), 2: (2, 1, digest[1]), 3: (1, 1, digest[2]), 4: (0, 0, None)}
