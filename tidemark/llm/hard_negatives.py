"""Mine hard negatives: rows of another label that score almost as high as an anchor's positives.

Vectors are cut into segments. Of every segment its mean and its deviation are
stored: the inner product of two segments lies within the product of the
deviations of the product of the means (both times the segment's length). Sums
over the segments bound a score. Pairs are ruled out by long segments first,
those left by shorter ones, and what is left then is scored exactly.

All rows are searched. They are dealt over blocks of bounded size, and every
block gets a copy of the anchors, which pass it one after another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import saved

#: Lengths of the segments, in the order in which they are tried.
SEGMENTS = (16, 4, 2)
#: Rows searched together: at least the first, at most the second number, a 64th of all in between.
BLOCK = (8192, 262144)
#: Vector components are multiplied by this and rounded down, which makes scores whole numbers.
SCALE = 256


class Vectors:
    """The rows of a block, or one anchor, with the summaries of their segments."""

    def __init__(self, rows: np.ndarray):
        rows = np.pad(rows, ((0, 0), (0, -rows.shape[1] % SEGMENTS[0])))
        self.rows = rows
        cut = [rows.reshape(len(rows), rows.shape[1] // n, n) for n in SEGMENTS]
        self.means = [c.mean(axis=2) for c in cut]
        self.deviations = [c.std(axis=2) for c in cut]

    def centres(self, other: Vectors, level: int, places: np.ndarray) -> np.ndarray:
        return SEGMENTS[level] * (self.means[level][places] @ other.means[level][0])

    def between(self, other: Vectors, places: np.ndarray, low: float, high: float = np.inf) -> np.ndarray:
        """Those of ``places`` whose score with ``other`` may lie from ``low`` to ``high``."""
        for level, length in enumerate(SEGMENTS):
            centre = self.centres(other, level, places)
            # Half a point and a billionth more than needed, for rounding.
            reach = length * (self.deviations[level][places] @ other.deviations[level][0]) * (1 + 1e-9) + 0.5
            places = places[(centre + reach >= low) & (centre - reach <= high)]
        return places

    def scores(self, other: Vectors, places: np.ndarray) -> np.ndarray:
        return (self.rows[places] @ other.rows[0]).astype(np.int64)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of equal width; missing components are 0."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _answers(answer: Callable, names: list[str], width: int) -> Callable:
    """Search blocks: of every block first its rows come, then the anchors, which ``answer`` compares with them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, rows = None, [], None
        for batch in batches:
            if not len(batch):
                continue
            ids, labels = (batch.column(c).to_numpy() for c in ("vec_id", "label"))
            vectors, floors = _matrix(batch.column("vector"), width), batch.column("positives").to_pylist()
            kind = np.stack([batch.column("block").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)], axis=1)
            edges = [0, *(np.flatnonzero((kind[1:] != kind[:-1]).any(axis=1)) + 1), len(batch)]
            found = []
            for start, end in zip(edges, edges[1:]):
                if kind[start, 0] != block:
                    block, parts, rows = kind[start, 0], [], None
                if not kind[start, 1]:
                    parts.append((ids[start:end], labels[start:end], vectors[start:end]))
                    continue
                if rows is None and parts:
                    own, marks, cells = (np.concatenate(p) for p in zip(*parts))
                    rows, parts = (own, marks, Vectors(cells)), []
                if rows is not None:
                    for i in range(start, end):
                        found += answer(*rows, ids[i], labels[i], Vectors(vectors[i : i + 1]), floors[i])
            columns = np.array(found, dtype=np.int64).reshape(-1, len(names)).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return run


def _searched(rows: DataFrame, anchors: DataFrame, answer: Callable, names: list[str], n_rows: int, width: int) -> DataFrame:
    """What ``answer`` finds for each anchor in each block of all rows."""
    n = -(-n_rows // min(max(n_rows // 64, BLOCK[0]), BLOCK[1]))
    columns = ["block", "asks", "vec_id", "label", "vector", "positives"]
    dealt = rows.withColumns({"block": F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"), "asks": F.lit(False),
                              "positives": F.lit(None).cast("array<bigint>")})
    copies = anchors.withColumns({"block": F.explode(F.sequence(F.lit(0), F.lit(n - 1))), "asks": F.lit(True)})
    return (
        dealt.select(columns).union(copies.select(columns))
        .repartition(n, "block").sortWithinPartitions("block", "asks")
        .mapInArrow(_answers(answer, names, width), ", ".join(f"{c} long" for c in names))
    )


def _best(found: DataFrame, keys: list[str], score: str, key: str, n: int) -> DataFrame:
    """The first ``n`` rows per keys, best score first, then smallest id, numbered from 1 in ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), key)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def whole_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """vec_id, label and the vector in whole numbers of the rows that can be compared.

    Rows without id or label, without a vector, or with a null or non-finite
    component are left out. Of rows that share an id the least one stays.
    """
    real = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    return (
        table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col(vector).isNotNull() & real)
        .select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector")).alias("row"))
        .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
    )


def hard_negatives(
    table: DataFrame, anchors: Column, n_positives: int = 5, n_negatives: int = 3, window: tuple[int, int] = (50, 95),
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``table`` has vec_id, label and embedding; ``anchors`` picks the anchors
    among its rows by vec_id or label. Scores are inner products of the vectors in whole
    numbers (exact up to 2**53); equal scores are ranked by vec_id. An anchor's positives
    are its ``n_positives`` best other rows of its label. For each, the
    ``n_negatives`` best rows of other labels follow whose score is within
    ``window``, in percent of the positive's. Anchors without positives, and
    positives without negatives, have no rows; nor has an empty table. Vectors
    of different lengths are compared as if the shorter one ended in zeros.
    """
    rows = saved(whole_vectors(table), "vectors")
    n_rows, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    n_rows, width = max(n_rows, 1), max(width, 1)
    asked = rows.where(anchors)

    def positives(ids, labels, block, anchor, label, vector, _):
        places = np.flatnonzero((labels == label) & (ids != anchor))
        if len(places) > n_positives:
            # The rows with the best products of means tell which score is surely reached.
            likely = block.centres(vector, len(SEGMENTS) - 1, places)
            first = places[np.argpartition(likely, -n_positives)[-n_positives:]]
            places = block.between(vector, places, block.scores(vector, first).min())
        scores = block.scores(vector, places)
        order = np.lexsort((ids[places], -scores))[:n_positives]
        return [(anchor, ids[places[i]], scores[i]) for i in order]

    near = _best(
        _searched(rows, asked.withColumn("positives", F.lit(None).cast("array<bigint>")), positives,
                  ["anchor_id", "positive_id", "positive_score"], n_rows, width),
        ["anchor_id"], "positive_score", "positive_id", n_positives,
    ).drop("rank")
    near = saved(near, "positives")
    wanted = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("positives"))

    def negatives(ids, labels, block, anchor, label, vector, reached):
        ranges = [(score, -(-window[0] * score // 100), window[1] * score // 100) for score in reached]
        places = block.between(vector, np.flatnonzero(labels != label), min(r[1] for r in ranges), max(r[2] for r in ranges))
        scores = block.scores(vector, places)
        order = np.lexsort((ids[places], -scores))
        places, scores = places[order], scores[order]
        found = []
        for score, low, high in ranges:
            start = np.searchsorted(-scores, -high)
            found += [(anchor, score, ids[places[i]], scores[i])
                      for i in range(start, min(start + n_negatives, len(scores))) if scores[i] >= low]
        return found

    far = _best(
        _searched(rows, asked.join(wanted, "vec_id"), negatives,
                  ["anchor_id", "positive_score", "negative_id", "negative_score"], n_rows, width),
        ["anchor_id", "positive_score"], "negative_score", "negative_id", n_negatives,
    )
    return near.join(far, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
