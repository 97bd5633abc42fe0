"""The text operators applied to a folder of tables: jobs of ``(spark, folder)``."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe
from tidemark.llm.language import fit_language, fold, identify_language
from tidemark.llm.licenses import scan_licences
from tidemark.llm.mixing import mix_plan
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.quality import with_verdicts
from tidemark.llm.search import search
from tidemark.llm.secret_scan import RULES, scan_secrets
from tidemark.llm.toxicity import ToxicityModel
from tidemark.llm.training_order import write_training_order
from tidemark.plans.settings import run_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, counts and places of the secrets in its text."""
    kinds = F.array(*[F.lit(rule.kind) for rule in RULES])
    spell = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["rule"] + 1), s["start"], s["end"])), ","
    )
    of = lambda place: F.size(F.filter("secrets", lambda s: s["rule"] == place)).cast("long")
    return scan_secrets(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", of(0).alias("n_assign"), of(1).alias("n_access"), of(2).alias("n_hex"),
        F.sha2(spell(F.filter("secrets", lambda s: s["rule"] < 3)), 256).alias("base_sha256"),
        spell(F.col("secrets")).alias("spans"),
    )


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the counts its quality is judged by, and whether it is kept."""
    return with_verdicts(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its source's target and the words that the mix takes from it."""
    plan = mix_plan(documents(spark, folder))
    return plan.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("rows")))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def find_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the licences named in its text and where."""
    return scan_licences(documents(spark, folder)).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of its token ids, and digests of the ids and of the text decoded from them."""
    ranks = bpe.rank_file()

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = bpe.encoding(ranks)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = bpe.encode(encoding, text)
                rows.append((
                    len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                    hashlib.sha256(encoding.decode_bytes(ids)).hexdigest(),
                ))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return documents(spark, folder).select("doc_id", "text").mapInPandas(digests, schema)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the group of near duplicates it belongs to, and whether it stands for the group."""
    return near_duplicates(documents(spark, folder), width=2)


def predict_language(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the language its text is in; a quarter of the documents is held out from training."""
    docs = documents(spark, folder)
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    langs, network = fit_language(docs.where(~held_out).select("doc_id", "text", "lang"))
    return identify_language(docs.select("doc_id", "text"), langs, network).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how likely its text is toxic; a fifth of the documents is held out from training."""
    docs = documents(spark, folder)
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    return ToxicityModel.fit(docs, labels).scored(docs).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def search_similar(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth document, the ten documents that score best for all words of its text."""
    docs = documents(spark, folder)
    return search(docs, docs.where("doc_id % 100 = 0").select(F.col("doc_id").alias("query_id"), "text"))


def order_for_training(spark: SparkSession, folder: str) -> DataFrame:
    """Write all texts as records in training order; returns where each record is."""
    written = write_training_order(documents(spark, folder), run_dir(spark, "training-order"), bpe.rank_file())
    return written.select("slot", "shard", "doc_id", "part", "n_tokens")
