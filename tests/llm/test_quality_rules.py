import re
from collections import Counter

from crumbline.llm import quality_rules


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated),
        "base_failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words)}


def test_measures_equal_brute_force(odd_docs):
    judged = quality_rules.judge(odd_docs).collect()
    assert len(judged) == odd_docs.count()
    for row in judged:
        expected = brute_force(row["document"]["text"])
        assert {name: row[name] for name in expected} == expected
        assert not (row["kept"] and row["base_failed"])


def test_prose_stays_and_junk_goes(spark):
    prose = " ".join(f"the house {i} is on a street {i} of the old town" for i in range(9))
    junk = " ".join(f"buy{i}### now$$$ cheap{i}%%%" for i in range(20))
    docs = spark.createDataFrame([(1, prose, "x"), (2, junk, "x"), (3, None, "x")],
                                 "doc_id long, text string, kept string")
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert [row["doc_id"] for row in kept.collect()] == [1]


def test_empty_table(odd_docs):
    assert quality_rules.keep_good(odd_docs.limit(0)).count() == 0
