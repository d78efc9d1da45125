import random
import re

import pytest

from crumbline.llm import similarity
from crumbline.llm.components import connected_components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """Union of all linked pairs; the smallest id of each component."""
    sets, parent = [shingles(text) for _, text in rows], list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                parent[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return sorted((doc_id, len(sets[i]), least[root(i)]) for i, (doc_id, _) in enumerate(rows))


def edited_copies(seed):
    """Made-up texts: groups of copies with a few words changed, around the threshold."""
    chance, texts = random.Random(seed), []
    passage = [f"p{i}" for i in range(30)]
    for group in range(12):
        base = [f"g{group}w{chance.randrange(60)}" for _ in range(chance.choice([4, 5, 9, 40, 150]))]
        for _ in range(chance.choice([1, 2, 5, 25])):
            copy = list(base)
            for _ in range(chance.randrange(0, 2 + len(base) // 30)):
                copy[chance.randrange(len(copy))] = f"n{chance.randrange(999)}"
            if chance.random() < 0.3:
                copy = passage + copy
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("leaders", [1, similarity.LEADERS])
def test_components_equal_brute_force(spark, monkeypatch, leaders):
    """With one leading set a list, more links are left to the comparison by sketches."""
    monkeypatch.setattr(similarity, "LEADERS", leaders)
    texts = edited_copies(5) + [None, "", " ", "one", "One", "a b c d", "a b c d e"]
    rows = list(enumerate(texts))
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = similarity.near_duplicates(docs).drop("text_key").collect()
    assert sorted(map(tuple, found)) == brute_force(rows)


def test_one_of_each_group_stays(spark, odd_docs):
    kept = similarity.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [row["doc_id"] for row in kept.collect()]
    assert 0 in ids and 103 not in ids and {100, 101, 102, None} <= set(ids)
    assert len(ids) == odd_docs.count() - 1
    assert similarity.keep_one_of_each(odd_docs.limit(0)).count() == 0


def test_long_chains_are_one_component(spark):
    edges = spark.range(60).selectExpr("id as a", "id + 1 as b").union(
        spark.createDataFrame([(100, 101)], "a long, b long"))
    found = {row["node"]: row["component"] for row in connected_components(edges).collect()}
    assert set(found.values()) == {0, 100}
    assert len(found) == 63
