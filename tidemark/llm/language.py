"""Tell the language of whole texts with a recurrent network over their bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.byte_network import WINDOW, ByteNetwork

#: What a text without any letter is given.
UNKNOWN = "und"
#: Labelled excerpts drawn per language for training, and the windows of bytes in each.
SAMPLE, WINDOWS = 1500, 2
#: Texts are read in groups of about so many bytes.
GROUP_BYTES = 4_000_000


def fit_language(labelled: DataFrame, sample: int = SAMPLE) -> tuple[list[str], ByteNetwork | None]:
    """Train on rows of (doc_id, text, lang): the languages found, sorted, and the network.

    About ``sample`` rows per language are drawn by a hash of doc_id, however
    many there are, and an excerpt from anywhere in the text is taken of each.
    Rows without a language or text are left out; without any row there is no network.
    """
    usable = labelled.where("lang is not null and text rlike '\\\\p{L}'")
    # One count per language.
    counts = {r["lang"]: r["n"] for r in labelled.where("lang is not null").groupBy("lang").agg(F.count("*").alias("n")).collect()}
    share = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) / 1_000_000
    part = F.lit(0.0)
    for lang, n in counts.items():
        part = F.when(F.col("lang") == lang, min(1.0, sample / n)).otherwise(part)
    place = F.pmod(F.xxhash64("doc_id", F.lit(4)), F.greatest(F.length("text") - WINDOW * WINDOWS, F.lit(1))).cast("int")
    rows = usable.where(share < part).select("lang", F.substring("text", place + 1, F.lit(WINDOW * WINDOWS)).alias("text")).toPandas()
    if rows.empty:
        return [], None
    rows = rows.sort_values(["lang", "text"])
    langs = sorted(rows["lang"].unique())
    windows, labels = [], []
    for lang, text in zip(rows["lang"], rows["text"]):
        data = text.encode("utf-8", "replace")
        for i in range(0, min(len(data), WINDOW * WINDOWS), WINDOW):
            windows.append(np.frombuffer(data[i : i + WINDOW].ljust(WINDOW), dtype=np.uint8))
            labels.append(langs.index(lang))
    labels = np.array(labels)
    # Every language weighs the same: windows of rare ones are repeated.
    largest = np.bincount(labels).max()
    even = np.concatenate([np.resize(np.flatnonzero(labels == i), largest) for i in range(len(langs))])
    network = ByteNetwork.random(len(langs))
    network.train(np.stack(windows)[even], labels[even])
    return langs, network


def identify_language(docs: DataFrame, langs: list[str], network: ByteNetwork | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the mean probability of that language over the whole text.

    A text that is null or has no letter gets ``und`` and score 0. Columns of
    these two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            known = np.array([t is not None and any(map(str.isalpha, t)) for t in texts], dtype=bool) & (network is not None)
            out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=range(len(texts)))
            places, group, size = [], [], 0
            for i in [*np.flatnonzero(known), None]:
                if group and (i is None or size > GROUP_BYTES):
                    shares = network.pooled(group)
                    best = shares.argmax(axis=1)
                    out.loc[places, "lang_pred"] = [langs[b] for b in best]
                    out.loc[places, "score"] = np.clip(shares[np.arange(len(best)), best], 0, 1)
                    places, group, size = [], [], 0
                if i is not None:
                    places.append(i)
                    group.append(texts.iat[i].encode("utf-8", "replace"))
                    size += len(group[-1])
            yield out

    # Marked so, the network reads each text once, even where a filter on its result follows.
    found = F.pandas_udf(predict, "lang_pred string, score double").asNondeterministic()
    return docs.withColumn("_found", found("text")).select(
        *[docs[c] for c in docs.columns], "_found.lang_pred", "_found.score")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from its id alone."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
