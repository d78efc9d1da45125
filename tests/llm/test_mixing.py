import pytest

from crumbline.llm import mixing


def brute_force_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Share out by weight; what exceeds a source's limit goes to the others, again and again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left = dict.fromkeys(sizes, 0.0), share * sum(sizes.values())
    while left > 1e-9:
        open_ = [s for s in sizes if target[s] < most * sizes[s] - 1e-9]
        if not open_:
            break
        whole, spare = sum(weight[s] for s in open_), 0.0
        for s in open_:
            target[s] += left * weight[s] / whole
            if target[s] > most * sizes[s]:
                spare += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
        left = spare
    return target


def test_targets_and_taken_words(odd_docs):
    taken = mixing.taken_words(mixing.mix(odd_docs, block_words=16)).collect()
    assert len(taken) == odd_docs.count()
    sizes = {}
    for row in taken:
        sizes[row["source"]] = sizes.get(row["source"], 0) + row["size"]
    targets = brute_force_targets(sizes)
    for source, size in sizes.items():
        own = [row for row in taken if row["source"] == source]
        assert all(row["source_size"] == size for row in own)
        assert all(row["target"] == pytest.approx(targets[source]) for row in own)
        assert sum(row["taken"] for row in own) == pytest.approx(targets[source], abs=1)
    assert all(row["taken"] <= 2 * row["size"] for row in taken)


def test_equal_seeds_give_equal_mixes(odd_docs):
    def run(docs):
        return sorted(map(str, mixing.mix(docs, block_words=16).drop("row").collect()))

    assert run(odd_docs) == run(odd_docs.repartition(3))


def test_stretches_hold_the_shares(spark):
    docs = spark.range(400).selectExpr("id as doc_id", "repeat('w ', 100) as text",
                                       "if(id % 2 = 0, 'a', 'b') as source")
    pieces = mixing.mix(docs, weights=(3, 1), share=1.0, block_words=100).where("to_word > 0")
    early = pieces.where("slot < 40").groupBy("source").agg({"*": "count"}).collect()
    words = {row[0]: row[1] for row in early}
    assert words["a"] / sum(words.values()) == pytest.approx(0.75, abs=0.08)


def test_texts_of_the_mix(spark):
    text = " One  two\nthree four five "
    docs = spark.createDataFrame([(1, text, "a", "own"), (2, None, "a", None)],
                                 "doc_id long, text string, source string, slot string")
    rows = mixing.mixed_texts(docs, share=1.0, block_words=2).orderBy("mix_place").collect()
    assert "".join(row["text"] for row in rows) == text.lstrip()
    assert [row["mix_words"] for row in rows] == [2, 2, 1]
    assert {row["slot"] for row in rows} == {"own"}


def test_empty_table(odd_docs):
    assert mixing.mix(odd_docs.limit(0)).count() == 0
    assert mixing.mixed_texts(odd_docs.limit(0)).count() == 0


def test_piece_carries_only_its_own_words(spark):
    """A long document in many pieces would otherwise be moved once for each of them."""
    docs = spark.createDataFrame([(1, "a b  c d e", "s")], "doc_id long, text string, source string")
    rows = mixing.mix(docs, share=1.0, block_words=2, with_text=True).orderBy("place").collect()
    assert [row.document.text for row in rows] == ["a b  ", "c d ", "e"]
    assert {tuple(row.document.asDict()) for row in rows} == {("doc_id", "text", "source")}
