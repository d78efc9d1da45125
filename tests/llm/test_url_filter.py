import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crumbline.llm import url_filter


def verdicts(spark, urls):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {row["page_id"]: row for row in url_filter.judge_urls(pages).collect()}


def test_parts_and_rules(spark):
    urls = ["HTTP://WWW.Example.COM/en/a?b=/x#y", "x://example.com/en/", "a://b.example.com/en/p://q",
            "a://notexample.com/en/", "a://x.net/fr/1", "a://x.net/fr", "a://com", "com/en/", None, ""]
    found = verdicts(spark, urls)
    assert [(r["host"], r["path"], r["rule"]) for r in (found[i] for i in range(len(urls)))] == [
        ("www.example.com", "/en/a", "www.example.com/en/"), ("example.com", "/en/", "example.com/en/"),
        ("b.example.com", "/en/p://q", "example.com/en/"), ("notexample.com", "/en/", "com/"),
        ("x.net", "/fr/1", "net/fr/"), ("x.net", "/fr", None), ("com", "", None),
        ("", "", None), ("", "", None), ("", "", None)]
    assert [found[i]["verdict"] for i in range(5)] == ["allow", "block", "block", "allow", "block"]
    assert all(found[i]["verdict"] == "allow" for i in (7, 8, 9))


def test_model_separates_unseen_urls(spark):
    """The urls are made up: good and bad ones differ in their words, not in host rules."""
    good = [f"http://garden{i}.com/flowers/{i}" for i in range(300)]
    bad = [f"http://casino{i}.net/es/jackpot-{i}" for i in range(300)]
    new = [f"http://garden{i}.org/flowers/{i}" for i in range(20)] + [
        f"http://casino{i}.org/es/jackpot-{i}" for i in range(20)]
    found = verdicts(spark, good + bad + new)
    right = [found[600 + i]["verdict"] == ("allow" if i < 20 else "block") for i in range(40)]
    assert sum(right) >= 36


def test_scores_equal_exact_counts(spark):
    """Made-up urls of random letters, which hold tens of thousands of distinct strings."""
    chance = random.Random(4)
    urls = ["http://{}.{}/{}".format("".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=12)), end,
                                     "".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=25)))
            for end in ("com", "net/es", "org") for _ in range(300)]
    held_out = {r["url"] for r in spark.createDataFrame([(url,) for url in urls], "url string").where(
        F.pmod(F.xxhash64("url"), F.lit(5)) == 0).collect()}
    counts = {"com": Counter(), "net": Counter()}
    for url in urls:
        side, padded = url[20:23], f"^^^^{url}$"
        if side in counts and url not in held_out:
            counts[side].update(padded[at - n:at + 1] for at in range(4, len(padded)) for n in range(5))

    def log_probability(seen, text):
        p = (seen[text[-1]] + 1) / (sum(seen.values()) / 5 + 256)
        for n in range(1, 5):
            count = seen[text[-n - 1:]]
            p = (count + 2 * p) / (max(count, seen[text[-n - 1:-1]]) + 2)
        return math.log(p)

    found = verdicts(spark, urls)
    for i, url in enumerate(urls):
        grams = [f"^^^^{url}$"[at:at + 5] for at in range(len(url) + 1)]
        ratios = [log_probability(counts["com"], g) - log_probability(counts["net"], g) for g in grams]
        assert found[i]["score"] == pytest.approx(sum(ratios) / len(ratios), abs=1e-9)


def test_empty_table(spark):
    assert verdicts(spark, []) == {}
