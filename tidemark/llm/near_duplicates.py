"""Find near duplicates by MinHash, with sequential Bayesian verification.

Documents with equal sets of word shingles count as one. Sets that agree in a
band of their MinHash signatures are candidates. Of a candidate pair's
signatures, batch after batch is compared; the pair is dropped as soon as the
posterior probability that it is similar enough falls below the chosen miss
probability. Pairs that survive are verified on their full shingle sets.

A bucket of a band may hold a large part of all documents, so its pairs are
never written out. First every member is compared with the bucket's smallest
one. Most members of a real group of copies are then in one component. What
remains are the members outside it, which are compared with the others in
blocks of bounded size.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import saved
from tidemark.llm.components import connected_components

#: Words in a shingle, and the Jaccard similarity in percent that links two documents.
WIDTH, PERCENT = 5, 80
#: 26 bands of 5 hashes miss a pair of similarity 0.8 with probability 3e-5, a closer one less often.
BANDS, ROWS = 26, 5
#: Hashes compared at a time, and the probability of dropping a similar pair by them.
BATCH, MISS = 26, 1e-4
#: Members compared at a time: outsiders of a bucket's main component, and any members.
OUTSIDERS, MEMBERS = 128, 512
#: A bucket is large if it has more than this share of all members, so there are fewer large ones than its inverse.
LARGE = 1e-4

_HASHES = BANDS * ROWS
_FACTORS = np.random.default_rng(11).integers(1, 2**32, (2, _HASHES), dtype=np.uint64).astype(np.uint32)
_GAPS = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and those of its inverse."""
    steps = np.full((2, size), 1, dtype=np.uint64)
    steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 2**64)
    return tuple(np.multiply.accumulate(steps, axis=1))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of every word of a whole text, in order; A-Z are lower-cased, white space of ASCII parts words."""
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_GAPS[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _powers(1 << max(18, (len(data) + 1).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * inverse[starts])


def shingle_set(text: str | None, width: int = WIDTH) -> np.ndarray:
    """The distinct shingles of a whole text as sorted 64-bit hashes.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(width, len(hashes))
    joined = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        joined = _mixed(joined * np.uint64(_BASE) + hashes[i : i + len(joined)])
    return np.unique(joined)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the shingles."""
    lowest = np.full(_HASHES, 2**32 - 1, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    for i in range(0, len(short), 4096):
        lowest = np.minimum(lowest, (short[i : i + 4096] * _FACTORS[0] + _FACTORS[1]).min(axis=0))
    return lowest


def _sketches(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    salt = np.arange(1, BANDS + 1, dtype=np.uint64)
    for batch in batches:
        rows = []
        for text in batch["text"]:
            shingles = shingle_set(text, width)
            lowest = signature(shingles)
            keys = salt
            for column in lowest.reshape(BANDS, ROWS).T:
                keys = _mixed(keys * np.uint64(_BASE) + column)
            rows.append((
                len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), lowest.tobytes(), keys.view(np.int64)
            ))
        out = pd.DataFrame(rows, columns=["n_shingles", "same", "signature", "bands"])
        out.insert(0, "doc_id", batch["doc_id"])
        yield out


@lru_cache(maxsize=1)
def least_matches() -> list[tuple[int, int]]:
    """After so many hashes compared, a pair with fewer matches than this is dropped.

    With all similarities equally likely before, the posterior probability of
    the threshold or more, after m matches in n, is that of m successes at most
    in n + 1 trials that succeed with the threshold's probability.
    """
    t, bounds = PERCENT / 100, []
    for n in range(BATCH, _HASHES + 1, BATCH):
        below, m = 0.0, 0
        while (below := below + math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)) < MISS:
            m += 1
        bounds.append((n, m))
    return bounds


def _plausible(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Places of the pairs of signatures that no batch rules out."""
    alive, matches, before = np.arange(len(left)), np.zeros(len(left), dtype=int), 0
    for n, least in least_matches():
        matches = matches + (left[alive, before:n] == right[alive, before:n]).sum(axis=1)
        alive, matches, before = alive[matches >= least], matches[matches >= least], n
    return alive


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets reach the similarity, on all their shingles."""
    small, large = sorted((len(a), len(b)))
    if 100 * small < PERCENT * large:
        return False
    both = np.concatenate((a, b))
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= PERCENT * (small + large - shared)


def _matrix(signatures: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), dtype=np.uint32).reshape(-1, _HASHES)


def _likely(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pairs (a, b) of a batch whose signatures don't rule them out."""
    for batch in batches:
        if len(batch):
            yield batch.iloc[_plausible(_matrix(batch["signature_a"]), _matrix(batch["signature_b"]))][["a", "b"]]


def _verified(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    """The pairs (a, b) of a batch that are similar."""
    for batch in batches:
        sets = lru_cache(maxsize=64)(lambda text: shingle_set(text, width))
        right = [_similar(sets(x), sets(y)) for x, y in zip(batch["text_a"], batch["text_b"])]
        yield batch.loc[np.array(right, dtype=bool), ["a", "b"]]


def _of_bucket(rows: DataFrame, values: DataFrame, large: DataFrame) -> DataFrame:
    """``rows`` with what ``values`` has for their bucket (key).

    Rows marked as ``large`` stay where they are: the few values of the large
    buckets are broadcast. Others are joined by key, none of which has many rows.
    """
    few = values.join(F.broadcast(large), "key", "left_semi")
    return rows.where("large").join(F.broadcast(few), "key").unionByName(rows.where("not large").join(values, "key"))


def _candidates(outsiders: pd.DataFrame, members: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """For each outsider of a bucket, the members of other components that its signature doesn't rule out."""
    if not len(outsiders) or not len(members):
        return
    left, right, band = _matrix(outsiders["signature"]), _matrix(members["signature"]), int(outsiders["band"].iat[0])
    components = members["component"].to_numpy()
    for i, own in enumerate(outsiders["component"]):
        # A pair that shares several bands is compared in the first of them only.
        equal = (right.reshape(-1, BANDS, ROWS) == left[i].reshape(BANDS, ROWS)).all(axis=2)
        other = np.flatnonzero((components != own) & (equal.argmax(axis=1) == band))
        yield i, other[_plausible(np.broadcast_to(left[i], (len(other), _HASHES)), right[other])]


def _promising(block: pd.DataFrame) -> pd.DataFrame:
    """The nodes of a bucket's block that have a candidate."""
    outsiders, members = block[block["outsider"]], block[~block["outsider"]]
    found: set[int] = set()
    for i, places in _candidates(outsiders, members):
        if len(places):
            found |= {outsiders["node"].iat[i], *members["node"].to_numpy()[places]}
    return pd.DataFrame({"node": np.array(sorted(found), dtype=np.int64)})


def _across(block: pd.DataFrame, width: int) -> pd.DataFrame:
    """Links of a bucket's outsiders to its members in other components, enough to join what belongs together."""
    outsiders, members = block[block["outsider"]], block[~block["outsider"]]
    found: list[tuple[int, int]] = []
    sets = lru_cache(maxsize=None)(lambda side, i: shingle_set((outsiders, members)[side]["text"].iat[i], width))
    label = {c: c for c in block["component"]}

    def root(c: int) -> int:
        while label[c] != c:
            c = label[c]
        return c

    for i, places in _candidates(outsiders, members):
        for j in places:
            x, y = root(outsiders["component"].iat[i]), root(members["component"].iat[j])
            if x != y and _similar(sets(0, i), sets(1, j)):
                label[max(x, y)] = min(x, y)
                found.append((outsiders["node"].iat[i], members["node"].iat[j]))
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept, by shingles of ``width`` words.

    ``component_id`` is the smallest doc_id that links of the given similarity
    reach, and the document with that id is kept. Texts without words are
    linked with nothing. A row without doc_id has no component and is kept.
    Rows that repeat a doc_id are taken as copies and share its component.
    """
    docs = docs.select("doc_id", "text")
    sketches = saved(
        docs.mapInPandas(partial(_sketches, width=width), "doc_id long, n_shingles long, same binary, signature binary, bands array<long>"), "sketches"
    )
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = usable.groupBy("same").agg(F.min("doc_id").alias("node"))
    # A class is represented by its smallest document.
    chosen = saved(usable.join(classes.select("node").distinct(), F.col("doc_id") == F.col("node"), "left_semi")
                   .select(F.col("doc_id").alias("node"), F.posexplode("bands").alias("band", "key")).distinct(), "bands")
    buckets = chosen.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("size")).where("size > 1")
    buckets = saved(buckets, "buckets")
    large = saved(buckets.where(F.col("size") > LARGE * chosen.count()).select("key"), "large")
    marked = chosen.join(F.broadcast(large.withColumn("large", F.lit(True))), "key", "left").fillna(False, ["large"])
    members = saved(_of_bucket(marked, buckets, large), "members")
    nodes = members.select("node").distinct()
    of_members = lambda table, column: saved(
        table.join(nodes, F.col("doc_id") == F.col("node"), "left_semi")
        .select(F.col("doc_id").alias("node"), column).dropDuplicates(["node"]), column,
    )
    signatures, texts = of_members(sketches, "signature"), of_members(docs, "text")

    # Signatures are compared first; only the pairs that are left get their texts.
    pairs = members.where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    side = lambda table, c: table.toDF(*[c if n == "node" else f"{n}_{c}" for n in table.columns])
    likely = saved(pairs.join(side(signatures, "b"), "b").join(side(signatures, "a"), "a").mapInPandas(_likely, "a long, b long"), "likely")

    links = likely.join(side(texts, "b"), "b").join(side(texts, "a"), "a").mapInPandas(partial(_verified, width=width), "a long, b long")
    groups = connected_components(links)

    placed = saved(
        members.where("size > 2").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "placed"
    )
    main = placed.where("node = hub").select("key", F.col("component").alias("main"))
    outside = saved(_of_bucket(placed, main, large).where("component <> main"), "outside")
    counts = outside.groupBy("key").agg(F.ceil(F.count("*") / OUTSIDERS).cast("int").alias("n_left"))
    mixed = saved(_of_bucket(placed, counts, large), "mixed")
    shape = lambda table: table.withColumn("n_right", F.ceil(F.col("size") / MEMBERS).cast("int")).join(signatures, "node")
    block = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ("key", "i", "j", "band", "node", "component", "signature")
    left = shape(_of_bucket(outside.drop("main"), counts, large)).withColumn("i", block("n_left")).withColumn("j", every("n_right"))
    right = shape(mixed).withColumn("i", every("n_left")).withColumn("j", block("n_right"))
    blocks = left.select(*columns, F.lit(True).alias("outsider")).union(right.select(*columns, F.lit(False)))
    # Here too texts come last, for nodes whose signature is near that of another component's.
    promising = saved(blocks.groupBy("key", "i", "j").applyInPandas(_promising, "node long").distinct(), "promising")
    more = (
        blocks.join(promising.join(texts, "node"), "node").groupBy("key", "i", "j")
        .applyInPandas(lambda block: _across(block, width), "a long, b long")
    )

    # The links found across components join whole components.
    of = lambda s: groups.select(F.col("node").alias(s), F.col("component").alias(f"of_{s}"))
    joined = connected_components(more.join(of("a"), "a", "left").join(of("b"), "b", "left").select(
        F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")))
    labels = groups.join(joined.select(F.col("node").alias("component"), F.col("component").alias("wider")), "component", "full").select(
        F.coalesce("node", "component").alias("node"), F.coalesce("wider", "component").alias("component"))
    smallest = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    by_node = labels.join(smallest, "component").select("node", "component_id")
    by_class = classes.join(by_node, "node", "left").select("same", F.coalesce("component_id", "node").alias("component_id"))
    return (
        sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("same")).alias("same"))
        .join(by_class, "same", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
