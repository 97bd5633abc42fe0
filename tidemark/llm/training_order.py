"""Write token sequences in the order in which training reads them.

Texts are encoded with a byte-level BPE vocabulary and cut into records of one
width. A keyed Feistel permutation gives every record its slot in the training
order without any sort or stored permutation. One partition per shard then
writes the same number of slots each, so a reader finds slot n at once and can stop
and resume anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import bpe

#: Tokens in a record, and records in a shard.
WIDTH, PER_SHARD = 1024, 16384
ROUNDS = 4


def _scrambled(x: np.ndarray, key: int, half: int) -> np.ndarray:
    """A Feistel permutation of the numbers below 2 ** (2 * half)."""
    mask = np.uint64((1 << half) - 1)
    left, right = x >> np.uint64(half), x & mask
    for turn in range(ROUNDS):
        mixed = (right + np.uint64((key * 2654435761 + turn) % 2**32 + 1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
    return (left << np.uint64(half)) | right


def permuted(places: np.ndarray, size: int, key: int) -> np.ndarray:
    """A permutation of the numbers 0 to size - 1, drawn by ``key``.

    The Feistel network permutes a slightly larger power of 4; a number that
    falls outside is put through again until it lands inside.
    """
    half = max(1, ((max(size, 2) - 1).bit_length() + 1) // 2)
    slots = _scrambled(places.astype(np.uint64), key, half)
    while (outside := slots >= np.uint64(size)).any():
        slots[outside] = _scrambled(slots[outside], key, half)
    return slots.astype(np.int64)


def write_training_order(
    docs: DataFrame, path: str, ranks: bytes, key: int = 1, width: int = WIDTH, per_shard: int = PER_SHARD
) -> DataFrame:
    """Write the records of all texts to ``path`` and return it as a table.

    Columns: shard, slot, doc_id, part (of the text), n_tokens, tokens (``width``
    token ids of 2 bytes each, the lower byte first, filled up with 0). Shard s
    holds the slots from s * per_shard on, in order. Null and empty texts have no
    record. ``ranks`` is a rank file's content, of at most 65,536 tokens.

    ``docs`` has to be a stored table: its records are numbered in the order of
    its files. Texts are encoded once to count the records and again to write
    them, so that no ids are stored in between. The same files, read under the
    same settings, give the same order for a ``key``.
    """
    spark = docs.sparkSession

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = bpe.encoding(ranks)
        for batch in batches:
            n = sum(-(-len(bpe.encode(encoding, text)) // width) for text in batch["text"])
            yield pd.DataFrame({"origin": batch["origin"].iloc[:1], "n": n})

    texts = docs.select("doc_id", "text", F.spark_partition_id().alias("origin"))
    # One number per input partition.
    counts = dict(texts.select("text", "origin").mapInPandas(count, "origin int, n long").groupBy("origin").agg(F.sum("n")).collect())
    starts, total = {}, 0
    for origin in sorted(counts):
        starts[origin] = total
        total += counts[origin]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, place = bpe.encoding(ranks), None
        for batch in batches:
            for start in range(0, len(batch), bpe.TEXTS_AT_ONCE):
                rows = []
                for doc_id, text, origin in batch.iloc[start : start + bpe.TEXTS_AT_ONCE].itertuples(index=False):
                    place = starts[origin] if place is None else place
                    ids = np.array(bpe.encode(encoding, text), dtype="<u2")
                    for part, first in enumerate(range(0, len(ids), width)):
                        here = ids[first : first + width]
                        rows.append((doc_id, part, len(here), here.tobytes().ljust(2 * width, b"\x00")))
                if rows:
                    out = pd.DataFrame(rows, columns=["doc_id", "part", "n_tokens", "tokens"])
                    out["slot"] = permuted(np.arange(place, place + len(rows)), total, key)
                    out["shard"] = out["slot"] // per_shard
                    place += len(rows)
                    yield out

    records = texts.mapInPandas(cut, "shard long, slot long, doc_id long, part int, n_tokens int, tokens binary")
    shards = max(1, -(-total // per_shard))
    (records.repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("slot")
     .write.option("compression", "zstd").partitionBy("shard").parquet(path))
    return spark.read.schema(records.schema).parquet(path)
