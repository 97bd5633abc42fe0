"""Turn a table of documents into token ids for training a language model.

Every stage takes what the one before kept. Texts without a language go, one
document of each group of near duplicates stays, secrets are blotted out,
sources are mixed by weight, and the texts are encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe
from tidemark.llm.common import saved
from tidemark.llm.language import UNKNOWN, fit_language, identify_language
from tidemark.llm.mixing import mixed
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.secret_scan import redacted, scan_secrets


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are in no language; ``lang`` is filled in where it was missing.

    If no text has a ``lang`` to learn from, only texts without any letter go.
    """
    langs, network = fit_language(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, langs, network).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group, once if its row is repeated.

    Rows without a doc_id get keys of their own, behind all ids; one of them stays
    if no row of its group has an id. Different texts under one doc_id that is kept stay.
    """
    keyed = docs.withColumn("_key", F.col("doc_id"))
    if not docs.where("doc_id is null").isEmpty():
        # Stored, as a row's key has to be the same each time it is read.
        own = F.lit(2**63 - 1) - F.monotonically_increasing_id()
        keyed = saved(docs.withColumn("_key", F.coalesce("doc_id", own)), "keyed")
    fates = saved(
        near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text")).groupBy(F.col("doc_id").alias("_key"))
        .agg(F.every("kept").alias("kept"), (F.count("*") > 1).alias("repeated")),
        "fates",
    )
    single = keyed.join(fates.where("repeated or not kept"), "_key", "left_anti")
    if fates.where("repeated and kept").isEmpty():
        # All texts are shuffled once instead of twice.
        return single.select(*docs.columns)
    repeated = keyed.join(fates.where("repeated and kept"), "_key", "left_semi").dropDuplicates(["_key", "text"])
    return single.select(*docs.columns).union(repeated.select(*docs.columns))


def blot_out_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; all documents stay."""
    clean = scan_secrets(docs, into="_secrets").withColumn("text", redacted(F.col("text"), F.col("_secrets")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its share of words."""
    return mixed(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text."""
    return bpe.encoded(docs, bpe.rank_file())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", blot_out_secrets),
    ("mix", mix_sources),
    ("encode", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each written out before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
