"""Exact top-k search by BM25 over an inverted index in shards.

Each shard of documents has its own index: for every word the documents that
hold it and how often. The few words that very many documents hold are kept as rows of a
matrix, so that one product scores them for many queries at once. For each other word
of a query, the documents that hold it are read. Results are then looked for only in
blocks of documents whose best one reaches the query's k-th best score so far, which is
carried from shard to shard. The shards' results are merged; as all use statistics of
the whole corpus, the outcome is that of one large index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import saved
from tidemark.llm.near_duplicates import word_hashes

K1, B = 1.2, 0.75
#: The most documents in a shard and in a block, and queries in a group.
SHARD, BLOCK, GROUP = 8192, 16, 512
#: Postings from which a shard takes no further document, and the mean of words in a group of queries.
SHARD_POSTINGS, GROUP_WORDS = 3_000_000, 200_000
#: The most words kept as rows of the matrix, and the share of a shard's documents that must hold them.
FREQUENT, FREQUENT_SHARE = 256, 1 / 32
#: Queries scored by one product, and shards that one task searches in turn.
AT_ONCE, SHARDS_IN_TURN = 64, 2


def _packed(**arrays: np.ndarray) -> bytes:
    """The arrays compressed, as Spark holds several copies of a row on its way to a task."""
    out = pa.BufferOutputStream()
    table = pa.record_batch([pa.array([a]) for a in arrays.values()], names=list(arrays))
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(table)
    return out.getvalue().to_pybytes()


def _unpacked(packed: bytes | pa.Buffer) -> dict[str, np.ndarray]:
    batch = pa.ipc.open_stream(packed).read_next_batch()
    return {name: batch[name][0].values.to_numpy() for name in batch.schema.names}


def _small(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max()))


def _index(ids: list, counted: list[tuple[np.ndarray, np.ndarray]], lengths: list[int]) -> bytes:
    """A shard's index; ``counted`` has each document's distinct words and their counts.

    Documents with the same most frequent word, so mostly of one language, lie side by side, the
    short before the long: like documents share blocks, so that few blocks hold a query's best.
    """
    order = np.lexsort((lengths, [w[np.argmax(c)] for w, c in counted]))
    ids, counted, lengths = ([column[i] for i in order] for column in (ids, counted, lengths))
    words = np.concatenate([w for w, _ in counted])
    order = np.argsort(words, kind="stable")
    words = words[order]
    first = np.append(np.flatnonzero(np.append(True, words[1:] != words[:-1])), len(words))
    terms, held = words[first[:-1]], np.diff(first).astype(np.uint16)
    del words  # As below in ``opened``, few arrays of all postings at a time.
    doc = np.repeat(np.arange(len(ids), dtype=np.uint16), [len(w) for w, _ in counted])[order]
    count = np.concatenate([_small(c) for _, c in counted])[order]
    del order
    return _packed(ids=np.array(ids, dtype=np.int64), lengths=np.array(lengths, dtype=np.int32), terms=terms, held=held, doc=doc, count=count)


def build_index(docs: DataFrame) -> DataFrame:
    """Shards of ``docs`` (doc_id, text): n_docs, n_words and the packed index. Rows without doc_id or words are left out."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, counted, lengths, postings = [], [], [], 0
        shard = lambda: pd.DataFrame({"n_docs": [len(ids)], "n_words": [sum(lengths)], "index": [_index(ids, counted, lengths)]})
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = word_hashes(text)
                if len(words):
                    ids.append(doc_id)
                    lengths.append(len(words))
                    words, counts = np.unique(words, return_counts=True)
                    counted.append((words, _small(counts)))
                    postings += len(words)
                if len(ids) == SHARD or postings >= SHARD_POSTINGS:
                    yield shard()
                    ids, counted, lengths, postings = [], [], [], 0
        if ids:
            yield shard()

    return docs.where("doc_id is not null").select("doc_id", "text").mapInPandas(build, "n_docs long, n_words long, index binary")


def opened(packed: bytes | pa.Buffer, mean_length: float) -> dict[str, np.ndarray]:
    """A shard's index with what its postings add to a score, and the same as a matrix for frequent words."""
    index = _unpacked(packed)
    doc, held, n_docs = index["doc"], index.pop("held").astype(np.int32), len(index["ids"])
    first = index["first"] = np.append(0, np.cumsum(held)).astype(np.int32)
    # In place, as each array of all postings counts when several tasks share a machine's memory.
    worth = index["worth"] = index.pop("count").astype(np.float64)
    below = (K1 * (1 - B + B * index["lengths"] / mean_length))[doc]
    below += worth
    worth *= K1 + 1
    worth /= below
    frequent = np.flatnonzero(held > n_docs * FREQUENT_SHARE)
    frequent = frequent[np.argsort(-held[frequent], kind="stable")[:FREQUENT]]
    index["row"] = np.full(len(held), -1, dtype=np.int32)
    index["row"][frequent] = np.arange(len(frequent))
    index["matrix"] = np.zeros((len(frequent), -(-n_docs // BLOCK) * BLOCK))
    for row, word in enumerate(frequent):
        here = slice(first[word], first[word + 1])
        index["matrix"][row, doc[here]] = worth[here]
    return index


def _kth(scores: np.ndarray, k: int) -> float:
    return np.partition(scores, -k)[-k] if len(scores) >= k else 0.0


def search_shard(
    index: dict[str, np.ndarray], queries: list[tuple[np.ndarray, np.ndarray]], k: int, floors: np.ndarray | None = None
) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """For each query (its distinct words and their weights) the k best doc_ids of an ``opened`` shard, their scores, and how many blocks were looked into.

    Ties go to the smaller doc_id. Documents without a query word, or surely below the query's floor, are left out.
    """
    floors = np.zeros(len(queries)) if floors is None else floors
    known, row, found = np.zeros((len(queries), len(index["matrix"]))), index["row"], []
    for i, (terms, weights) in enumerate(queries):
        places = np.searchsorted(index["terms"], terms)
        held = index["terms"][np.minimum(places, len(row) - 1)] == terms
        places, weights = places[held], weights[held]
        order = np.argsort(places)
        found.append((places[order], weights[order]))
        frequent = row[places] >= 0
        known[i, row[places[frequent]]] = weights[frequent]
    return [_best(index, scores, *words, k, floor) for scores, words, floor in zip(known @ index["matrix"], found, floors)]


def _best(
    index: dict[str, np.ndarray], scores: np.ndarray, places: np.ndarray, weights: np.ndarray, k: int, floor: float
) -> tuple[np.ndarray, np.ndarray, int]:
    """One query's result; ``scores`` has what its frequent words add to each document."""
    row = index["row"][places]
    rare = np.flatnonzero(row < 0)
    begins = index["first"][places[rare]]
    sizes = index["first"][places[rare] + 1] - begins
    at = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    doc, added = index["doc"][at], np.repeat(weights[rare], sizes) * index["worth"][at]
    scores = scores + np.bincount(doc, added, len(scores))
    # The k-th best block's best document is no better than the k-th best document.
    highest = scores.reshape(-1, BLOCK).max(axis=1)
    blocks = np.flatnonzero((highest >= max(floor, _kth(highest, k)) * (1 - 1e-12)) & (highest > 0))
    near = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
    limit = max(floor, _kth(scores[near], k)) * (1 - 1e-12)
    near = near[(scores[near] >= limit) & (scores[near] > 0)]
    # Summed up anew word by word, equal texts have equal scores in whichever shard they are.
    column = np.full(len(scores), -1)
    column[near] = np.arange(len(near))
    hit, often = np.flatnonzero(column[doc] >= 0), np.flatnonzero(row >= 0)
    word = np.append(np.repeat(rare, sizes)[hit], np.repeat(often, len(near)))
    to = np.append(column[doc[hit]], np.tile(column[near], len(often)))
    added = np.append(added[hit], index["matrix"][row[often][:, None], near] * weights[often, None])
    order = np.argsort(word, kind="stable")
    exact = np.bincount(to[order], added[order], len(near))
    return *_first(index["ids"][near], exact, k), len(blocks)


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    best = np.lexsort((ids, -scores))[:k]
    return ids[best], scores[best]


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For every query its k best documents: query_id, doc_id, rank (from 1) and score.

    ``queries`` has query_id and text. Every distinct word of a query's
    text counts, weighted by inverse document frequency. Ties go to the smaller
    doc_id. Queries without a word that any document holds, or null, have no result.
    """
    shards = saved(build_index(docs), "search-index", rows_per_file=1)
    n_docs, n_words, n_shards = shards.agg(F.sum("n_docs"), F.sum("n_words"), F.count("*")).first()
    mean_length = (n_words or 1) / (n_docs or 1)

    def asked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [np.unique(word_hashes(t)) for t in batch["text"]]
            yield pd.DataFrame({
                "query_id": np.repeat(batch["query_id"].to_numpy(), [len(w) for w in words]),
                "term": np.concatenate([np.empty(0, dtype=np.uint64), *words]).view(np.int64),
            })

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for packed in batch["index"]:
                index = _unpacked(packed)
                yield pd.DataFrame({"term": index["terms"].view(np.int64), "held": index["held"].astype(np.int64)})

    wanted = queries.where("query_id is not null").select("query_id", "text").mapInPandas(asked, "query_id long, term long")
    held = shards.select("index").mapInPandas(frequencies, "term long, held long").groupBy("term").agg(F.sum("held").alias("held"))
    idf = F.log(1 + (n_docs - F.col("held") + 0.5) / (F.col("held") + 0.5)) if n_docs else F.lit(0.0)
    chosen = saved(
        wanted.join(held, "term").groupBy("query_id")
        .agg(F.sort_array(F.collect_list(F.struct("term", idf.alias("weight")))).alias("words")),
        "query-words",
    )
    n_queries, n_asked = chosen.agg(F.count("*"), F.coalesce(F.sum(F.size("words")), F.lit(0))).first()
    groups = max(1, -(-n_queries // GROUP), -(-n_asked // GROUP_WORDS))
    grouped = saved(
        chosen.groupBy(F.pmod(F.xxhash64("query_id"), F.lit(groups)).alias("group"))
        .agg(F.collect_list(F.struct("query_id", "words")).alias("queries"))
        .select(
            "group",
            F.col("queries.query_id").alias("query_ids"),
            F.transform("queries", lambda q: F.size(q["words"])).alias("sizes"),
            F.flatten(F.transform("queries", lambda q: q["words"]["term"])).alias("terms"),
            F.flatten(F.transform("queries", lambda q: q["words"]["weight"])).alias("weights"),
        ),
        "query-groups", rows_per_file=1,
    )

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, none = {}, (np.empty(0, dtype=np.int64), np.empty(0))
        for batch in batches:
            for row in range(batch.num_rows):
                query_ids, sizes, terms, weights = (
                    batch[name][row].values.to_numpy() for name in ("query_ids", "sizes", "terms", "weights")
                )
                index, ends, terms = opened(batch["index"][row].as_buffer(), mean_length), np.cumsum(sizes), terms.view(np.uint64)
                asked = [(terms[e - n : e], weights[e - n : e]) for e, n in zip(ends, sizes)]
                so_far = [best.get(q, none) for q in query_ids]
                floors = np.array([scores[-1] if len(scores) == k else 0.0 for _, scores in so_far])
                for start in range(0, len(asked), AT_ONCE):
                    part = slice(start, start + AT_ONCE)
                    for q, (ids, scores), (more, theirs, _) in zip(
                        query_ids[part], so_far[part], search_shard(index, asked[part], k, floors[part])
                    ):
                        best[q] = _first(np.append(ids, more), np.append(scores, theirs), k)
                del index  # Before the next one is opened.
        if best:
            ids, scores = zip(*best.values())
            yield pa.RecordBatch.from_pydict({
                "query_id": np.repeat(list(best), [len(i) for i in ids]), "doc_id": np.concatenate(ids), "score": np.concatenate(scores)})

    # Every shard answers every group of queries. Both are stored, so pairing them up copies neither to disk again.
    # With one group in each partition, a task holds few indexes at once.
    tasks = shards.select("index").coalesce(-(-n_shards // SHARDS_IN_TURN) or 1).hint("shuffle_replicate_nl").crossJoin(
        grouped.repartitionByRange(groups, "group"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (
        tasks.mapInArrow(answer, "query_id long, doc_id long, score double")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "doc_id", "rank", "score")
    )
