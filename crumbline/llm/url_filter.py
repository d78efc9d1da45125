"""Judge urls by host and path rules, and by a character language model where none fits.

Two smoothed variable-order Markov models are counted from the urls that rules accept and
reject. A url without a rule is allowed when the mean log-likelihood ratio of its characters
under the two models reaches a threshold, calibrated on labelled urls that the models have
not seen. Every string is counted on its own, in a table that grows with the urls. A character's
ratio depends on it and the few characters before it only, so it is worked out once for each
distinct string and then joined with the urls.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crumbline.llm.text import ascii_lower, bind
from crumbline.operators.joins import broadcast_if_small
from crumbline.session import settle

# Characters before one that its probability depends on.
ORDER = 4
# Weight of a shorter context's estimate against the counts of a longer one.
SMOOTHING = 2.0


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks a host with all its subdomains, below a path prefix."""

    host: str
    path: str
    allow: bool

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (
    UrlRule("com", "/", allow=True),
    UrlRule("example.com", "/en/", allow=False),
    UrlRule("www.example.com", "/en/", allow=True),
    UrlRule("net", "/es/", allow=False),
    UrlRule("net", "/fr/", allow=False),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case.

    Empty for a null url or one without ``://``.
    """
    return ascii_lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where the host is undefined."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def character_grams(url: Column) -> Column:
    """Each character of a url, behind the ORDER characters before it. Letter case and digits'
    values are ignored."""
    plain = F.translate(F.lower(F.coalesce(url, F.lit(""))), "123456789", "0" * 9)
    return bind(F.concat(F.lit("^" * ORDER), plain, F.lit("$")), lambda padded: F.transform(
        F.sequence(F.lit(1), F.length(padded) - ORDER),
        lambda at: F.substring(padded, at, F.lit(ORDER + 1))))


def log_ratios(grams: DataFrame, good: int, bad: int) -> DataFrame:
    """``gram`` and ``ratio``, the log-likelihood ratio of its last character, accepted against
    rejected.

    ``grams`` has how often accepted (``good``) and rejected (``bad``) urls hold each; the numbers
    are their sums. The estimate for each context length starts from that of the next shorter one,
    which decides alone where the longer context was never seen.
    """
    lengths = range(1, ORDER + 1)
    ends = [F.substring("gram", ORDER + 2 - n, n) for n in lengths]
    contexts = [F.substring("gram", ORDER + 1 - n, n) for n in lengths]
    shorter = settle(grams.where("good + bad > 0").select(F.explode(F.array(*ends)).alias("part"), "good", "bad")
                     .groupBy("part").agg(F.sum("good").alias("part_good"), F.sum("bad").alias("part_bad")))
    parts = grams.select("*", F.posexplode(F.array(*ends, *contexts)).alias("slot", "part"))
    found = parts.join(broadcast_if_small(shorter), "part", "left").groupBy("gram", "good", "bad").agg(*(
        F.coalesce(F.max(F.when(F.col("slot") == slot, F.col(f"part_{side}"))), F.lit(0)).alias(f"{side}_{slot}")
        for side in ("good", "bad") for slot in range(2 * ORDER)))

    def log_probability(side: str, total: int) -> Column:
        seen = [F.col(f"{side}_{slot}") for slot in range(ORDER)] + [F.col(side)]
        p = (seen[0] + 1) / F.lit(float(total + 256))
        for n in lengths:
            context = F.col(f"{side}_{ORDER + n - 1}")
            p = (seen[n] + SMOOTHING * p) / (F.greatest(context, seen[n]) + SMOOTHING)
        return F.ln(p)

    return found.select("gram", (log_probability("good", good) - log_probability("bad", bad)).alias("ratio"))


def judge_urls(pages: DataFrame, page_id: str = "page_id", url: str = "url",
               rules: Sequence[UrlRule] = RULES, sure: float = 0.99) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every url.

    Of the rules that fit a url the longest decides; ``rule`` is null if there is none. Then
    ``verdict`` is "allow" when ``score`` reaches a threshold set on held-out labelled urls:
    halfway between the score that a share ``sure`` of the accepted ones reach and the one that
    as many of the rejected ones do not exceed. Without a host, or without labelled urls on
    both sides, there is no evidence and the verdict is "allow".
    """
    by_length = sorted(rules, key=lambda rule: len(str(rule)), reverse=True)
    parts = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"),
                         url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    host, path = F.col("host"), F.col("path")
    fitting = [(rule, rule.fits(host, path)) for rule in by_length]
    ruled = settle(parts.select(
        "*", F.coalesce(*(F.when(fits, str(rule)) for rule, fits in fitting), F.lit(None)).alias("rule"),
        F.coalesce(*(F.when(fits, rule.allow) for rule, fits in fitting), F.lit(None)).alias("accepted"),
        F.monotonically_increasing_id().alias("row")))
    held_out = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    characters = ruled.select("row", F.when(~held_out, F.col("accepted")).alias("accepted"),
                              F.explode(character_grams(F.col("url"))).alias("gram"))
    grams = settle(characters.groupBy("gram").agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")))
    good, bad = (total or 0 for total in grams.agg(F.sum("good"), F.sum("bad")).first())
    ratios = broadcast_if_small(settle(log_ratios(grams, good, bad)))
    scores = characters.join(ratios, "gram").groupBy("row").agg(F.avg("ratio").alias("score"))
    scored = settle(ruled.join(scores, "row"))
    low, high = scored.where(held_out).agg(
        F.percentile_approx(F.when(F.col("accepted"), F.col("score")), 1 - sure, 10000),
        F.percentile_approx(F.when(~F.col("accepted"), F.col("score")), sure, 10000)).first()
    trained = good and bad and None not in (low, high)
    by_model = (F.col("score") >= (low + high) / 2) | (host == "") if trained else F.lit(True)
    return scored.select(
        "page_id", "host", "path", "rule",
        F.when(F.coalesce("accepted", by_model), "allow").otherwise("block").alias("verdict"), "score")
