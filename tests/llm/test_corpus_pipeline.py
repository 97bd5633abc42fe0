"""The corpus pipeline on rows made up for the tests, odd ones included."""

from __future__ import annotations

import corpus_pipeline
from tidemark.llm import bpe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
ENGLISH = "the quick brown fox number {} jumps over a lazy dog while {} wizards brew tea in old copper pots near the town of {}"
GERMAN = "der schnelle braune fuchs nummer {} springt über einen faulen hund und {} zauberer kochen tee im dorf {}"


def texts():
    for i in range(60):
        yield i, (ENGLISH if i % 2 else GERMAN).format(i, i * 7, i * 31), None if i % 10 == 3 else ("en" if i % 2 else "de")


def test_stages_keep_what_they_should(spark, tmp_path):
    rows = [(i, text, lang, f"s{i % 3}" if i % 4 else None, len(text)) for i, text, lang in texts()]
    odd = [
        (100, rows[1][1], "en", "s0", 1),  # an exact copy
        rows[2],  # a repeated row
        (101, None, None, None, None), (102, "", None, "s1", 0), (103, "12 34 ½ !!", "en", "s1", 9),
        (None, "a text without an id", None, "s2", 20),
        (104, "this line holds the made-up entry password = abcdefghijklmnop and goes on", "en", "s2", 70),
    ]
    docs = spark.createDataFrame([*rows, *odd], SCHEMA)

    known = corpus_pipeline.keep_known_languages(spark, docs, "")
    ids = [r.doc_id for r in known.collect()]
    assert known.columns == COLUMNS and len(ids) == docs.count() - 3 and not {101, 102, 103} & set(ids)
    assert known.where("lang is null").count() == 0

    single = corpus_pipeline.drop_near_duplicates(spark, known, "")
    assert single.columns == COLUMNS
    assert sorted(r.doc_id or -1 for r in single.collect() if r.doc_id != 0) == [-1, *range(1, 60), 104]

    clean = corpus_pipeline.blot_out_secrets(spark, single, "")
    assert clean.columns == COLUMNS and clean.count() == single.count()
    assert clean.where("text like '%abcdefghijklmnop%'").count() == 0
    assert clean.where("n_chars <> length(text)").count() == 0

    mix = corpus_pipeline.mix_sources(spark, clean, "")
    assert mix.columns == COLUMNS and mix.select("doc_id").subtract(clean.select("doc_id")).count() == 0

    ranks = bpe.rank_file()
    tokens = corpus_pipeline.encode_texts(spark, clean, "")
    written = {r.doc_id: r.text for r in clean.collect()}
    assert {r.doc_id: bytes(r.data).decode() for r in bpe.decoded(tokens, ranks).collect()} == written


def test_copies_without_ids_are_reduced_to_one(spark):
    known, unknown = ENGLISH.format(1, 2, 3), GERMAN.format(4, 5, 6)
    rows = [(7, known), (None, known), (None, unknown), (None, unknown), (None, unknown + " heute"), (None, "another text")]
    docs = spark.createDataFrame([(i, text, None, None, None) for i, text in rows], SCHEMA)
    left = [(r.doc_id, r.text[:9]) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(left, key=str) == [(7, known[:9]), (None, "another t"), (None, unknown[:9])]


def test_whole_run_and_tables_without_rows_or_languages(spark, tmp_path):
    rows = [(i, text, None, None, None) for i, text, _ in texts()]
    for name, table in {"unlabelled": rows, "none": []}.items():
        spark.createDataFrame(table, SCHEMA).write.parquet(str(tmp_path / name / "documents.parquet"))
        found = corpus_pipeline.run(spark, str(tmp_path / name))
        assert found.columns == ["doc_id", "n_tokens", "ids"]
        assert found.count() == len(table)
