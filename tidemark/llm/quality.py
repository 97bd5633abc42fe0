"""Judge text quality by weak supervision.

Simple rules vote good, bad or abstain on every document. How often each rule
votes each way, on good and on bad texts, is estimated from the votes alone, by
expectation-maximisation, and a document's quality is the posterior probability
that it is good. A bad vote that good texts hardly ever get therefore weighs more
than good votes that nearly all texts get.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import bound, saved, words

#: Rules: name, when they vote bad, when they vote good; they abstain otherwise.
#: ``n_words`` and the others are columns of ``text_features``.
RULES = (
    ("length", "n_words < 20", "n_words >= 100"),
    ("symbols", "n_symbols > 0.2 * n_words", "n_symbols <= 0.02 * n_words"),
    ("lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines = 0 and n_lines > 2"),
    ("repeats", "n_repeat_words > 0.3 * n_words", "n_repeat_words < 0.1 * n_words"),
    ("capitals", "n_capitals > 0.4 * word_chars", "n_capitals < 0.1 * word_chars"),
    ("shouting", "n_marks > 0.2 * n_words", "n_marks < 0.02 * n_words"),
    ("word_length", "word_chars > 12 * n_words or word_chars < 2 * n_words", "word_chars between 3 * n_words and 8 * n_words"),
)
ROUNDS = 15
VOTES = (-1, 0, 1)
#: Shares of bad votes, abstentions and good votes that the estimation starts from.
ON_GOOD, ON_BAD = {-1: 0.02, 0: 0.28, 1: 0.7}, {-1: 0.3, 0: 0.2, 1: 0.5}
#: Rules are made so that good texts get at most this share of bad votes, and bad texts at least that.
MOST_ON_GOOD, LEAST_ON_BAD = 0.005, 0.1


#: Bits that hold a window's position beside its hash. Positions in longer texts take a number of their own, which is slower.
PLACE_BITS = 24


def _repeated_words(tokens: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more, the first one included."""

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda x, i: F.least(F.coalesce(F.get(places, i + 1) - x, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def twins(hashes: Column) -> Column:
        # Sorting hashes that carry their position brings equal windows together; the whole hashes are then compared.
        place = lambda packed: packed.bitwiseAND((1 << PLACE_BITS) - 1).cast("int")
        packed = F.transform(hashes, lambda h, i: h.bitwiseAND(-1 << PLACE_BITS).bitwiseOR(i.cast("long")))
        apart = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
        near = bound(
            F.when(F.size(hashes) <= 1 << PLACE_BITS, F.transform(F.sort_array(packed), place))
            .otherwise(F.transform(F.sort_array(apart), lambda window: window["place"])),
            lambda places: F.transform(places, lambda p, i: F.when(
                (F.get(hashes, p) == F.get(hashes, F.get(places, i - 1)))
                | (F.get(hashes, p) == F.get(hashes, F.get(places, i + 1))), p)),
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), bound(F.sort_array(F.array_compact(near)), covered)
        ).otherwise(0)

    last = F.size(tokens) - 2
    windows = F.transform(F.slice(tokens, 1, F.greatest(last, F.lit(0))), lambda w, i: F.xxhash64(
        w, F.get(tokens, i + 1), F.get(tokens, i + 2)))
    return F.when(last > 1, bound(windows, twins)).otherwise(0)


def text_features(docs: DataFrame) -> DataFrame:
    """Counts per document over its whole text; all 0 for a null text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    number = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    in_words = bound(words(text), lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), _repeated_words(w).alias("n_repeat_words"),
    ))
    in_lines = bound(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        lambda lines: F.struct(
            F.size(lines).alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines")
        ),
    )
    counted = docs.select(
        "doc_id", in_words.alias("_words"), in_lines.alias("_lines"),
        number(r"[#*$%&|<>]+").alias("n_symbols"), number(r"\p{Lu}+").alias("n_capitals"), number(r"[!?]+").alias("n_marks"),
    ).select("doc_id", "_words.*", "_lines.*", "n_symbols", "n_capitals", "n_marks")
    return counted.select("doc_id", *[F.col(c).cast("long").alias(c) for c in counted.columns[1:]])


def _posterior(share_good: float, rates: dict[str, tuple[dict, dict]]) -> Column:
    """Probability that a document is good, from its votes (1 good, -1 bad, 0 abstains)."""
    weight = lambda rule, v: F.lit(math.log(rates[rule][0][v] / rates[rule][1][v]))
    odds = reduce(add, [
        F.when(F.col(f"vote_{rule}") > 0, weight(rule, 1)).when(F.col(f"vote_{rule}") < 0, weight(rule, -1)).otherwise(weight(rule, 0))
        for rule in rates
    ])
    return 1 / (1 + F.exp(-(odds + math.log(share_good / (1 - share_good)))))


def _rates(counts: dict[int, float], start: dict[int, float], least: float, most: float) -> dict[int, float]:
    """How often a rule votes each way, with ten votes added at the start values and bad votes held between bounds."""
    total = sum(counts.values()) + 10
    rates = {v: (counts[v] + 10 * start[v]) / total for v in VOTES}
    bad = min(most, max(least, rates[-1]))
    return {v: bad if v < 0 else rates[v] * (1 - bad) / (1 - rates[-1]) for v in VOTES}


def failed_base() -> Column:
    """Under 50 words, or over half of them repeated."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judged(docs: DataFrame) -> DataFrame:
    """Features, votes and ``quality``, the posterior probability of being good, per document.

    The votes of all documents count that pass the base rules; the others are
    rejected anyway, and would pass for the only kind of bad text. Votes are
    gathered by voting pattern, of which there are at most 3 to the number of
    rules, so every round of the estimation reads a small table. An empty table
    gives no rows.
    """
    votes = [
        F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0).alias(f"vote_{rule}") for rule, bad, good in RULES
    ]
    voted = saved(text_features(docs).select("*", *votes), "votes")
    names = [rule for rule, _, _ in RULES]
    patterns = saved(voted.where(~failed_base()).groupBy(*[f"vote_{n}" for n in names]).agg(F.count("*").alias("n")), "patterns")
    share_good, rates = 0.8, dict.fromkeys(names, (ON_GOOD, ON_BAD))
    for _ in range(ROUNDS):
        good = _posterior(share_good, rates)
        weighed = patterns.select("*", (good * F.col("n")).alias("good"), ((1 - good) * F.col("n")).alias("bad"))
        sums = weighed.agg(
            F.sum("good").alias("good"), F.sum("n").alias("n"),
            *[F.sum(F.when(F.col(f"vote_{n}") == v, F.col(kind)).otherwise(0.0)).alias(f"{n} {v} {kind}")
              for n in names for v in VOTES for kind in ("good", "bad")],
        ).first()
        if not sums["n"]:
            break
        # Bounds keep a rule from being believed blindly or against its meaning.
        share_good = min(0.95, max(0.5, sums["good"] / sums["n"]))
        rates = {n: (
            _rates({v: sums[f"{n} {v} good"] for v in VOTES}, ON_GOOD, 0.0, MOST_ON_GOOD),
            _rates({v: sums[f"{n} {v} bad"] for v in VOTES}, ON_BAD, LEAST_ON_BAD, 1.0),
        ) for n in names}
    return voted.withColumn("quality", _posterior(share_good, rates))


def with_verdicts(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``judged`` with ``base_failed`` (under 50 words, or over half of them repeated) and ``kept``."""
    return judged(docs).withColumn("base_failed", failed_base()).withColumn("kept", ~failed_base() & (F.col("quality") >= least))
