"""Encode whole texts with a byte-level BPE vocabulary and decode the ids again.

The tiktoken library does the encoding, from a local file of ranks. Long texts
are first cut where the split pattern can never join both sides, between a
character and the white space after it, so that memory stays bounded and the
ids are those of the whole text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame

#: How the vocabulary's texts are split before merging; no token reaches across two matches.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts are cut into pieces of about so many characters.
PIECE_CHARS = 100_000
TEXTS_AT_ONCE = 256

_BOUNDARY = re.compile(r"(?<=[^\W_])(?=[ \n])")


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The content of a rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content, built once per Python process."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={}
    )


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """The text in pieces of ``size`` characters or more, cut only at safe boundaries."""
    start = 0
    while len(text) - start > size and (cut := _BOUNDARY.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(bpe: tiktoken.Encoding, text: str | None) -> list[int]:
    """The ids of a whole text; none for null or empty."""
    if not text:
        return []
    if len(text) <= PIECE_CHARS:
        return bpe.encode_ordinary(text)
    return [i for piece in pieces(text) for i in bpe.encode_ordinary(piece)]


def encoded(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Rows (doc_id, n_tokens, ids) of ``docs``; a null or empty text has no ids. ``ranks`` is a rank file's content."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = encoding(ranks)
        for batch in batches:
            # Ids take more room than texts, so they are passed on for a few texts at a time.
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[start : start + TEXTS_AT_ONCE]
                ids = [np.array(encode(bpe, text), dtype=np.int32) for text in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "n_tokens": [len(i) for i in ids], "ids": ids})

    return docs.select("doc_id", "text").mapInPandas(add, "doc_id long, n_tokens long, ids array<int>")


def decoded(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """The texts (doc_id, data) of ``encoded`` rows, as raw bytes; these are those of the encoded text exactly."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = encoding(ranks)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "data": [bpe.decode_bytes(list(ids)) for ids in batch["ids"]]})

    return tokens.select("doc_id", "ids").mapInPandas(add, "doc_id long, data binary")
