"""Fingerprints against the similarity of whole shingle sets, on texts made up for the test."""

from __future__ import annotations

import random

import pytest

from tidemark.llm.fingerprints import ALIKE, fingerprint, likeness, texts_alike

SCHEMA = "doc_id long, text string, band string, same int"


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def similarity(a: str | None, b: str | None) -> float:
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


@pytest.fixture(scope="module")
def texts() -> dict:
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefghij", k=draw.randint(2, 8)))
    found = {0: None, 1: "", 2: " \t\n", 3: "one", 4: "One", 5: "two words", 6: "word " * 50000}
    for i in range(12):
        words = [word() for _ in range(400)]
        for copy in range(5):
            found[len(found)] = " ".join(words)
            for _ in range(2 + 3 * copy):
                words[draw.randrange(400)] = word()
        found[len(found)] = found[len(found) - 1]
    return found


def test_likeness_is_near_the_similarity(spark, texts):
    pairs = [(texts[a], texts[b]) for a in texts for b in (a, a - 1, a - 3, 20) if b in texts]
    df = spark.createDataFrame(pairs, "a string, b string")
    rows = df.withColumn("like", likeness(fingerprint("a"), fingerprint("b"))).collect()
    assert len(rows) == len(pairs)
    for a, b, like in rows:
        assert abs(like - similarity(a, b)) < 0.2
        assert a != b or like == 1


def test_texts_alike(spark, texts):
    rows = [(i, t, "x", 1) for i, t in texts.items()] + [(None, texts[20], None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found, members = texts_alike(docs, docs.where("doc_id % 10 = 0"))
    names = dict(tuple(r) for r in members.collect())
    assert set(names) == {i for i, t in texts.items() if shingles(t)}
    assert all(texts[i] == texts[j] and j <= i for i, j in names.items())
    chosen = set(names.values())
    expected = {(q, d) for q in {names[i] for i in names if i % 10 == 0} for d in chosen if q != d and similarity(texts[q], texts[d]) >= ALIKE}
    result = {(r.query_text_id, r.text_id): r.similarity for r in found.collect()}
    assert set(result) == expected and len(expected) > 5
    assert all(abs(s - similarity(texts[q], texts[d])) < 1e-9 for (q, d), s in result.items())
    none = spark.createDataFrame([], SCHEMA)
    assert texts_alike(none, none)[0].count() == 0
