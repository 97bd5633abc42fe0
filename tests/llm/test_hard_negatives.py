"""Hard negatives against scoring all pairs, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, block string, positives int"


def all_pairs(rows: list[tuple]) -> set[tuple]:
    """What ``hard_negatives`` returns for anchors with even ids, by scoring every pair."""
    usable = {}
    for vec_id, vector, label, *_ in rows:
        if None not in (vec_id, label, vector) and all(x is not None and np.isfinite(x) for x in vector):
            row = label, [int(np.floor(256 * np.float32(x))) for x in vector]
            usable[vec_id] = min(row, usable.get(vec_id, row))
    score = lambda a, b: sum(x * y for x, y in zip(usable[a][1], usable[b][1]))
    found = set()
    for anchor in (i for i in usable if i % 2 == 0):
        ranked = sorted((i for i in usable if i != anchor), key=lambda i: (-score(anchor, i), i))
        for positive in [i for i in ranked if usable[i][0] == usable[anchor][0]][:5]:
            reached = score(anchor, positive)
            hard = [i for i in ranked if usable[i][0] != usable[anchor][0] and 50 * reached <= 100 * score(anchor, i) <= 95 * reached]
            found |= {(anchor, positive, n, i, reached, score(anchor, i)) for n, i in enumerate(hard[:3], 1)}
    return found


def made_up(smooth: bool) -> list[tuple]:
    random = np.random.default_rng(3)
    centres = random.normal(size=(4, 20))
    rows = []
    for i in range(240):
        label = int(random.integers(4))
        vector = (centres[label] + random.normal(size=20)) / 6
        rows.append((i, [float(x) for x in (np.sort(vector) if smooth else vector)], label, "x", 1))
    odd = [(None, rows[0][1], 1), (300, None, 1), (301, rows[1][1], None), (302, [0.5, None], 1), (303, [float("nan")] * 20, 2),
           (304, [float("inf")] * 20, 2), (306, [], 0), (308, [0.25] * 7, 1), (310, rows[5][1], rows[5][2]), (312, rows[5][1], rows[5][2])]
    return [*rows, *[(*r, None, None) for r in odd], rows[7], (8, rows[9][1], 3, None, None)]


@pytest.mark.parametrize("smooth", [False, True])
def test_equal_to_scoring_all_pairs(spark, smooth):
    rows = made_up(smooth)
    found = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 2 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    result = [tuple(r) for r in found.collect()]
    assert len(result) == len(set(result)) > 100 and set(result) == all_pairs(rows)


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mining.hard_negatives(none, F.col("vec_id") % 2 == 0).count() == 0


def test_segments_rule_out_only_what_they_may():
    random = np.random.default_rng(5)
    rows = np.floor(np.sort(random.normal(size=(500, 30))) * 60)
    block, anchor = mining.Vectors(rows), mining.Vectors(rows[:1])
    scores, everything = block.scores(anchor, np.arange(500)), np.arange(500)
    low, high = np.quantile(scores, [0.9, 0.95])
    left = block.between(anchor, everything, low, high)
    assert set(np.flatnonzero((scores >= low) & (scores <= high))) <= set(left)
    assert len(left) < 250
