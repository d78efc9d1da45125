import random
import re

from crumbline.llm import decontamination


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(text, items):
    words, hit, names = words_of(text), set(), set()
    for name, item in items:
        own = words_of(item)
        size = min(13, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                names.add(name)
    return len(words), len(hit), sorted(names)


def test_matches_equal_brute_force(spark, odd_docs, monkeypatch):
    chance, texts = random.Random(3), [r["text"] for r in odd_docs.where("length(text) > 99").collect()]
    items = [(str(i), " ".join(words_of(t)[5:5 + chance.randrange(1, 40)])) for i, t in enumerate(texts[:20])]
    items += [("null", None), ("none", "--"), ("word", "Naïve"), ("absent", "qqq " * 20)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for limit in (1 << 20, 200):
        monkeypatch.setattr(decontamination, "QUERY_BYTES", limit)
        found = decontamination.judge_matches(
            decontamination.benchmark_matches(odd_docs, benchmark)).collect()
        assert len(found) == odd_docs.count()
        for row in found:
            n_words, n_hit, names = brute_force(row["document"]["text"], items)
            assert (row["n_words"], row["n_hit"], sorted(set(row["items"]))) == (n_words, n_hit, names)
            assert row["contaminated"] == (n_hit > 0 and 20 * n_hit >= n_words)


def test_only_affected_documents_go(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, f"before {passage} after", "x"), (2, passage[:40], "x"), (3, None, "x")],
                                 "doc_id long, text string, items string")
    benchmark = spark.createDataFrame([("a", passage)], "item_id string, text string")
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3]
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == 3
    assert decontamination.drop_contaminated(docs.limit(0), benchmark).count() == 0
