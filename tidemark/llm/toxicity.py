"""Score texts for toxicity with gradient-boosted trees over a few dense features.

The lexicon of abusive words is drawn from labelled texts, in whatever
languages they are. Features are its density, how near its words stand to a
second person, capitals, punctuation and disguised spelling. An isotonic
regression on texts the trees haven't seen turns their output into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import saved

#: Labelled texts used for fitting at most, about.
SAMPLE = 20_000
#: Words in the lexicon at most, and how much likelier a toxic text has to hold them than another.
LEXICON, TIMES = 500, 8
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tus usted vos".split())
#: Words before and after one of the lexicon that count as near.
NEAR = 3

FEATURES = ("length", "density", "distinct", "weight", "addressed", "capitals", "marks", "disguised")

_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"[^\W\d_][0-9@$*][^\W\d_]|([^\W\d_])\1\1")
#: Whether a character is a capital; there are none from here on.
_CAPITAL = np.array([chr(code).isupper() for code in range(0x1F200)])


def n_capitals(text: str) -> int:
    """The number of capitals in a whole text."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    return int(np.count_nonzero(_CAPITAL.take(codes, mode="clip")))


def lexicon_of(labelled: DataFrame) -> dict[str, float]:
    """Words that mark toxic texts with their weights, from rows of (text, toxic)."""
    sizes = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not sizes[0] or not sizes[1]:
        return {}
    toxic, clean = sizes
    times = (F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("clean") + 0.5) / (clean + 1))
    found = (
        labelled.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
        .where("length(word) > 2").groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
        .where(F.col("toxic") >= max(3, 0.004 * toxic)).withColumn("times", times).where(F.col("times") >= TIMES)
        .orderBy(F.desc(F.col("toxic") * F.log("times")), "word").limit(LEXICON)
    )
    return {r["word"]: math.log(r["times"]) for r in found.collect()}


def features(text: str | None, lexicon: dict[str, float]) -> tuple[float, ...]:
    """The features of a whole text; all 0 for null or empty."""
    text = text or ""
    words = _WORD.findall(text.lower())
    n = max(1, len(words))
    hits = lexicon.keys() & set(words)
    count = weight = addressed = 0
    if hits:
        places = [i for i, w in enumerate(words) if w in hits]
        count, weight = len(places), sum(lexicon[w] for w in hits)
        addressed = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in places)
    return (
        math.log1p(len(words)), count / n, len(hits), weight, addressed / n,
        n_capitals(text) / max(1, len(text)),
        (text.count("!") + text.count("?")) / n, sum(1 for _ in _DISGUISED.finditer(text)) / n,
    )


def with_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``docs`` with the features in place of their text."""
    kept = [f for f in docs.schema if f.name != "text"]

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([features(t, lexicon) for t in batch["text"]], columns=FEATURES, dtype="float64", index=batch.index)
            yield pd.concat([batch[[f.name for f in kept]], found], axis=1)

    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"{name} double" for name in FEATURES]
    return docs.mapInPandas(add, ", ".join(types))


class ToxicityModel:
    """Lexicon, trees and calibration; without labels of both kinds every text scores 0."""

    def __init__(self, lexicon: dict[str, float], trees: PipelineModel | None = None, calibration=None):
        self.lexicon, self.trees, self.calibration = lexicon, trees, calibration

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
        """Learn from ``labels`` (doc_id, toxic) of ``docs``: about ``sample`` of them, chosen by a hash of doc_id."""
        labels = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        share = sample / max(1, labels.count())
        draw = lambda seed: F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) / 1_000_000
        drawn = labels.where(draw(1) < share)  # some 16 bytes for each of the sample
        rows = saved(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), "toxic-sample")
        for_trees = draw(2) < 0.75
        lexicon = lexicon_of(rows.where(for_trees))
        if not lexicon:
            return cls({})
        known = saved(with_features(rows, lexicon).withColumn("toxic", F.col("toxic").cast("double")), "toxic-features").coalesce(4)
        trees = Pipeline(stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=1),
        ]).fit(known.where(for_trees))
        rest = cls._raw(trees, known.where(~for_trees))
        if rest.select("toxic").distinct().count() < 2:
            return cls(lexicon, trees)
        return cls(lexicon, trees, IsotonicRegression(labelCol="toxic", featuresCol="raw", predictionCol="score").fit(rest))

    @staticmethod
    def _raw(trees: PipelineModel, table: DataFrame) -> DataFrame:
        return trees.transform(table).withColumn("raw", vector_to_array("probability")[1])

    def scored(self, docs: DataFrame) -> DataFrame:
        """Per document doc_id and ``score``, the probability that its whole text is toxic."""
        docs = docs.select("doc_id", "text")
        if self.trees is None:
            return docs.select("doc_id", F.lit(0.0).alias("score"))
        rated = self._raw(self.trees, with_features(docs, self.lexicon))
        if self.calibration is None:
            return rated.select("doc_id", F.col("raw").alias("score"))
        return self.calibration.transform(rated).select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))
