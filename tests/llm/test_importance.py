import random

from crumbline.llm import importance


def test_held_out_documents_are_told_apart(spark):
    """Made-up texts: a tenth of the documents holds words that no target document has."""
    chance, rows = random.Random(4), []
    for i in range(1500):
        words = [f"w{chance.randrange(200)}" for _ in range(60)]
        if i % 10 == 0:
            words[::6] = [chance.choice(["vile", "nasty"]) for _ in words[::6]]
        rows.append((i, " ".join(words), i % 10 != 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, target boolean").repartition(3)
    found = importance.resample(docs, docs.where("doc_id < 900").select("doc_id", "target")).collect()
    held_out = [r["kept"] == (r["doc_id"] % 10 != 0) for r in found if r["doc_id"] >= 900]
    assert sum(held_out) / len(held_out) > 0.95
    assert sum(r["kept"] for r in found) == 1350


def test_kth_largest(spark):
    chance = random.Random(1)
    values = [chance.gauss(0, 3) for _ in range(500)] + [7.0] * 50
    table = spark.createDataFrame([(v,) for v in values], "x double")
    for k in (1, 40, 300, 550):
        assert importance.kth_largest(table, "x", k, few=5) == sorted(values, reverse=True)[k - 1]


def test_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([(1, True), (2, False), (2, True), (None, True)], "doc_id long, target boolean")
    found = importance.resample(odd_docs, labels)
    assert found.count() == odd_docs.count()
    assert found.where("doc_id = 100").first()["log_weight"] == 0
    assert importance.resample(odd_docs, labels.limit(0)).where("kept").count() == odd_docs.where("doc_id is not null").count() + 1
    assert importance.resample(odd_docs.limit(0), labels).count() == 0
