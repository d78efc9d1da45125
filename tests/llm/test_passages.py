import random
import re

from crumbline.llm import passages


def brute_force(rows):
    order = sorted(range(len(rows)), key=lambda i: rows[i][0])
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    seen, result = set(), {}
    for i in order:
        cut = set()
        for start in range(len(words[i]) - 19):
            window = tuple(words[i][start:start + 20])
            if window in seen:
                cut |= set(range(start, start + 20))
            seen.add(window)
        result[rows[i][0]] = (len(words[i]), len(cut), " ".join(w for k, w in enumerate(words[i]) if k not in cut))
    return result


def test_texts_equal_brute_force(spark, monkeypatch):
    """Made-up texts that share passages of about the window's length."""
    chance = random.Random(11)
    shared = [[chance.choice("abcdefgh") for _ in range(n)] for n in (19, 20, 21, 35, 60, 400)]
    rows = []
    for i in range(120):
        parts = [f"é{chance.randrange(9**6)}" for _ in range(chance.randrange(30))]
        for _ in range(chance.randrange(3)):
            parts += chance.choice(shared) + [f"u{chance.randrange(9**6)}"]
        rows.append((i, "  ".join(parts)))
    rows += [(200, None), (201, ""), (202, "a " * 3000), (203, rows[5][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in passages.remove_repeats(docs).collect()}
    assert found == brute_force(rows)


def test_odd_rows(odd_docs):
    assert passages.remove_repeats(odd_docs.union(odd_docs)).count() == 2 * odd_docs.count()
    once = {str(r) for r in passages.remove_repeats(odd_docs).collect()}
    assert {str(r) for r in passages.remove_repeats(odd_docs.union(odd_docs)).collect()} == once
    assert passages.remove_repeats(odd_docs.limit(0)).count() == 0
