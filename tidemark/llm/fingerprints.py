"""Fingerprints of texts by MinHash, and the texts of a table that are like given ones.

A text's shingles are numbered by many random linear functions modulo 2**64,
each a permutation of the numbers below it, and 16 bits of the smallest number
under each are kept. The share of places in which two fingerprints agree estimates the Jaccard
similarity of the texts' shingles, within about 0.1.

To search, signatures are cut into bands. Texts that share a band are joined
and their similarity is verified on all their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, DoubleType

from tidemark.llm.common import saved
from tidemark.llm.near_duplicates import shingle_set

#: Permutations of a fingerprint, and how many of them make a band.
#: 25 bands miss a text of similarity 0.8 with probability 5e-5, a closer one less often.
PLACES, BAND = 125, 5
#: Similarity from which a text counts as like another one.
ALIKE = 0.8
#: Shingles numbered at a time.
STEP = 1024

_FACTORS, _TERMS = np.random.default_rng(12).integers(0, 2**64, (2, PLACES), dtype=np.uint64)
_FACTORS |= np.uint64(1)  # odd factors make permutations


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The fingerprint of a set of hashed shingles; that of an empty set is all ones."""
    least = np.full(PLACES, 2**64 - 1, dtype=np.uint64)
    for start in range(0, len(shingles), STEP):
        numbers = shingles[start : start + STEP, None] * _FACTORS
        numbers += _TERMS
        np.minimum(least, numbers.min(axis=0), out=least)
    return (least & np.uint64(0xFFFF)).astype(np.uint16)


@pandas_udf(BinaryType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of each whole text, by its shingles of five words (a shorter text is one shingle).

    Equal texts have equal fingerprints. A null text, and one without words, has that of no shingles.
    """
    return texts.map(lambda text: minhash(shingle_set(text)).tobytes())


@pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """The share of places in which two fingerprints agree, 0 if one is missing."""
    blank = bytes(2 * PLACES)
    table = lambda side: np.frombuffer(b"".join(x or blank for x in side), dtype=np.uint16).reshape(-1, PLACES)
    share = (table(left) == table(right)).mean(axis=1)
    return pd.Series(np.where(left.isna() | right.isna(), 0.0, share))


def _bands(prints: Column) -> Column:
    """One key for each band of a fingerprint."""
    size = 2 * BAND
    return F.transform(F.sequence(F.lit(0), F.lit(PLACES // BAND - 1)),
                       lambda i: F.xxhash64(i, F.substring(prints, i * size + 1, F.lit(size))))


def _verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs with the similarity of their texts, if it suffices."""
    for batch in batches:
        shares = []
        for asked, text in zip(batch["asked_text"], batch["text"]):
            a, b = shingle_set(asked), shingle_set(text)
            both = len(np.intersect1d(a, b, assume_unique=True))
            shares.append(both / (len(a) + len(b) - both))
        batch["similarity"] = shares
        yield batch.loc[batch["similarity"] >= ALIKE, ["query_text_id", "text_id", "similarity"]]


def texts_alike(docs: DataFrame, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For each text of ``queries`` (doc_id, text), the texts of ``docs`` that are like it.

    Equal texts are compared once. Returned are the pairs (query_text_id,
    text_id, similarity) of different texts, named by their smallest doc_id,
    and the members (doc_id, text_id) of all texts of both tables, which hold the copies.
    ``queries`` are meant to be some rows of ``docs``. Rows without doc_id, and
    texts without words, are left out. Both tables may be empty.
    """
    every = saved(
        docs.select("doc_id", "text").where("doc_id is not null").withColumns(
            {"same": F.sha2("text", 256), "fingerprint": fingerprint("text")}
        ).where(F.col("fingerprint") != F.lit(minhash(np.empty(0, np.uint64)).tobytes())).drop("text"), "fingerprints",
    )
    texts = saved(every.groupBy("same").agg(F.min("doc_id").alias("text_id"), F.first("fingerprint").alias("fingerprint")), "texts")
    members = every.join(texts, "same").select("doc_id", "text_id")
    asked = queries.select("doc_id").distinct().join(members, "doc_id").select("text_id").distinct()
    keys = texts.select("text_id", F.explode(_bands(F.col("fingerprint"))).alias("band"))
    pairs = saved(
        keys.join(asked, "text_id").withColumnRenamed("text_id", "query_text_id").join(keys, "band")
        .where("query_text_id <> text_id").select("query_text_id", "text_id").distinct(), "pairs",
    )
    whole = docs.select(F.col("doc_id").alias("text_id"), "text").dropDuplicates(["text_id"])
    found = (
        pairs.join(whole, "text_id")
        .join(whole.toDF("query_text_id", "asked_text"), "query_text_id")
        .mapInPandas(_verified, "query_text_id long, text_id long, similarity double")
    )
    return found, members
