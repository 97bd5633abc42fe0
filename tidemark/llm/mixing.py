"""Mix sources so that each contributes a target share of words.

Every document of a source has the same expected number of copies, the source's
target over its size. Systematic sampling turns that into whole copies: the
expected copies are summed up along the source's documents, one random offset
is added, and a document is emitted once for each whole number its stretch of
the sum crosses. A few offsets are drawn and the best one for the source is kept. Documents are lined up by size, so that the words taken come
out near the target even when a few documents are very long.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import numbered, saved, words

#: Weights of the sources in code point order, repeating.
WEIGHTS = (1, 2, 3)
#: A document is repeated at most so often.
MAX_COPIES = 3
#: Random offsets tried per source; the one whose words come nearest to the target is used.
OFFSETS = 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Per source its size, first position and target words.

    The targets share all words by weight. No target exceeds ``MAX_COPIES``
    times its source's size; what is cut off is shared again among the others.
    """
    per_source = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("position").alias("first")
    )
    ranked = numbered(per_source.withColumn("_last", F.col("source").isNull()), ["_last", "source"], "rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    limit = (MAX_COPIES * F.col("source_size")).cast("double")
    table = saved(ranked.select("source", "source_size", "first", weight.alias("weight"), limit.alias("limit")), "targets")
    total = table.agg(F.sum("source_size")).first()[0] or 0
    per_weight, before = 0.0, -1.0
    while per_weight > before:  # what one unit of weight gets; grows until no further source is at its limit
        full = F.col("weight") * per_weight >= F.col("limit")
        cut, free = table.agg(
            F.sum(F.when(full, F.col("limit")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        before, per_weight = per_weight, (total - cut) / free if free else per_weight
    return table.select(
        "source", "source_size", "first", F.least("limit", F.col("weight") * per_weight).alias("target")
    )


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 17) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target and the copies to take.

    A null source is a source of its own, sorted last; a null text has no
    words. Rows equal in doc_id, source and size are one entry with their number
    in ``rows``, and each of them gets the same copies. Reruns agree.
    """
    sizes = saved(
        docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))
        .groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows"))
        .withColumn("tie", F.xxhash64("doc_id", F.lit(seed))),
        "sizes",
    )
    placed = numbered(sizes, ["source", "size", "tie", "doc_id"])
    targets = source_targets(placed.withColumn("size", F.col("size") * F.col("rows")), weights)
    targets = targets.withColumnRenamed("source", "_source")
    copies = F.col("target") / F.greatest("source_size", F.lit(1))
    start = (F.col("position") - F.col("first")) * copies
    draw = random.Random(seed)
    taken = {f"_taken{i}": F.floor(start + copies + u) - F.floor(start + u) for i in range(OFFSETS) for u in [draw.random()]}
    drawn = placed.join(targets, placed["source"].eqNullSafe(targets["_source"])).withColumns(taken)
    misses = drawn.groupBy("_source").agg(*[
        F.abs(F.sum(F.col(c) * F.col("size") * F.col("rows")) - F.any_value("target")).alias(c) for c in taken
    ])
    nearest = misses.select(F.col("_source").alias("_of"), F.array_position(
        F.array(*taken), F.least(*taken)).cast("int").alias("_nearest"))
    return (
        drawn.join(nearest, drawn["_source"].eqNullSafe(nearest["_of"]))
        .withColumn("copies", F.element_at(F.array(*taken), F.col("_nearest")))
        .select("doc_id", "source", "size", "rows", "source_size", "target", "copies")
    )


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 17) -> DataFrame:
    """The documents of the mix, each repeated as often as the plan takes it, with their columns."""
    plan = mix_plan(docs, weights, seed).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"),
        F.col("copies").cast("int").alias("_copies"),
    )
    sized = docs.withColumn("_words", F.size(words(F.col("text"))).cast("long"))
    same = (
        sized["doc_id"].eqNullSafe(plan["_id"]) & sized["source"].eqNullSafe(plan["_source"])
        & (sized["_words"] == plan["_size"])
    )
    return (
        sized.join(plan, same)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*[docs[c] for c in docs.columns])
    )
