"""Small document tables with odd rows."""

import random

import pytest

SCHEMA = "doc_id long, text string, source string, n_words string"


def random_texts(count: int, seed: int, vocabulary: int = 12) -> list[str]:
    """Texts over few words, so that passages repeat; with odd spacing and letter case."""
    chance = random.Random(seed)
    names = ["The", "the", "of", "é", "naïve", "x-1", "42", "a.b", "Zug", "и", "end.", "--"][:vocabulary]
    return ["".join(chance.choice(names) + chance.choice([" ", " ", "  ", "\n", "\t"])
                    for _ in range(chance.randrange(1, 90))) for _ in range(count)]


@pytest.fixture()
def odd_docs(spark):
    """Documents with null, empty, blank, repeated and very long texts, and a null id.

    The column n_words belongs to the input and clashes with a measure of several operators.
    """
    texts = random_texts(40, seed=7)
    rows = [(i, text, f"s{i % 3}", "own") for i, text in enumerate(texts)]
    rows += [(100, None, "s1", None), (101, "", None, ""), (102, " \n\t", None, "x"),
             (103, texts[0], "s0", "x"), (104, "word " * 30_000, "s2", "x"), (105, "one", None, "x"),
             (106, texts[3] + texts[4], "s1", "x"), (None, "no id here", "s1", "x")]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)
