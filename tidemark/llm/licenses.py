"""Find licence notices in texts through a positional index of rare words.

The words of all licence templates are indexed with their positions, common
function words left out. How many documents hold each word gives its inverse
document frequency. A document is looked up by its rarest licence words: those
that stand at the same distance from a template's start as in the template
point to one place, and where enough of them agree, the template's mandatory
phrase is checked word by word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import bound, saved

#: Everything in ASCII but letters and digits separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words that are in no index. In key phrases each stands behind an indexed word, which carries it along.
FUNCTION_WORDS = frozenset("a an and any by for free in is of or the this to under with without".split())


@dataclass(frozen=True)
class Template:
    """A notice's text, the licence it stands for, and the phrase that has to be there whole."""

    label: str
    text: str
    phrase: str = ""

    @property
    def key(self) -> list[str]:
        return (self.phrase or self.text).split()


TEMPLATES = (
    Template("mit", "mit license"),
    Template("apache", "apache license"),
    Template("gpl", "general public license"),
    Template("lgpl", "lesser general public license"),
    Template("mpl", "mozilla public license"),
    Template("cc", "licensed under cc by", "cc by"),
    Template("cc", "creative commons attribution"),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files", "permission is hereby granted",
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
        "redistribution and use",
    ),
    Template(
        "isc", "permission to use copy modify and or distribute this software for any purpose", "permission to use copy"
    ),
    Template("public_domain", "free and unencumbered software released into the public domain", "unencumbered software"),
)
#: The phrases whose places are counted.
PHRASES = TEMPLATES[:3]
#: A template is looked up by so many of its rarest words.
RAREST = 4


def _tokens(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def licence_words(docs: DataFrame) -> DataFrame:
    """Per document its number of words and the licence words among them as (position, word, next word), in order."""
    vocabulary = sorted({w for t in TEMPLATES for w in t.text.split()} - FUNCTION_WORDS)
    hits = bound(_tokens(F.col("text")), lambda tokens: F.struct(
        F.size(tokens).cast("long").alias("n_words"),
        F.filter(
            F.transform(tokens, lambda w, i: F.when(w.isin(vocabulary), F.struct(
                i.cast("long").alias("at"), w.alias("word"), F.get(tokens, i + 1).alias("next")))),
            lambda hit: hit.isNotNull(),
        ).alias("hits"),
    ))
    return docs.select("doc_id", hits.alias("_found")).select("doc_id", "_found.*")


def found_licences(indexed: DataFrame) -> DataFrame:
    """Every place where a template is found: row_key, template, start, share of its words in place.

    ``indexed`` has ``row_key`` and ``hits`` as in ``licence_words``.
    """
    spark = indexed.sparkSession
    hits = indexed.select("row_key", F.explode("hits").alias("hit")).select("row_key", "hit.at", "hit.word", "hit.next")
    # One count per licence word: the table is as long as the templates' vocabulary at most.
    frequency = {
        r["word"]: r["n"]
        for r in indexed.select(F.explode(F.array_distinct(F.transform("hits", lambda h: h["word"]))).alias("word"))
        .groupBy("word").agg(F.count("*").alias("n")).collect()
    }
    entries = []
    for number, template in enumerate(TEMPLATES):
        places = [(i, w) for i, w in enumerate(template.text.split()) if w not in FUNCTION_WORDS]
        rarest = sorted(places, key=lambda p: (frequency.get(p[1], 0), p[0]))[:RAREST]
        start = template.text.split().index(template.key[0])
        phrase = {(start + i, w) for i, w in enumerate(template.key) if w not in FUNCTION_WORDS}
        behind = {start + i - 1: w for i, w in enumerate(template.key) if w in FUNCTION_WORDS}
        for i, w in places:
            entries.append((
                number, w, i, (i, w) in rarest, (i, w) in phrase, behind.get(i, ""), len(places), min(len(rarest), 3), len(phrase),
            ))
    columns = ("template", "word", "place", "rare", "key", "behind", "n_places", "n_rare", "n_key")
    index = spark.range(1).select(F.inline(F.array(*[
        F.struct(*[F.lit(v).alias(c) for c, v in zip(columns, entry)]) for entry in entries
    ])))
    whole = F.col("key") & ((F.col("behind") == "") | F.coalesce(F.col("behind") == F.col("next"), F.lit(False)))
    return (
        hits.join(F.broadcast(index), "word")
        .groupBy("row_key", "template", (F.col("at") - F.col("place")).alias("start"))
        .agg(
            F.count("*").alias("n"), F.count(F.when(F.col("rare"), 1)).alias("rare"), F.count(F.when(whole, 1)).alias("key"),
            *[F.any_value(c).alias(c) for c in ("n_places", "n_rare", "n_key")],
        )
        .where("rare >= n_rare and key = n_key")
        .select("row_key", "template", "start", (F.col("n") / F.col("n_places")).alias("share"))
    )


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per document: its words, the places of the counted phrases, labels and a score.

    ``n_base`` counts the places of ``PHRASES``, ``first_word`` and ``last_word``
    are their smallest and largest start; both are null where there is none.
    ``score`` is the largest share of a template's words found in place. A null
    text has no words. Rows with a null or repeated doc_id are scanned on their own.
    """
    indexed = saved(licence_words(docs).withColumn("row_key", F.monotonically_increasing_id()), "licence-words")
    label = F.element_at(F.array(*[F.lit(t.label) for t in TEMPLATES]), F.col("template") + 1)
    base = F.col("template") < len(PHRASES)
    joined = lambda c: F.array_join(F.sort_array(F.collect_set(c)), ",")
    per_row = found_licences(indexed.where(F.size("hits") > 0)).groupBy("row_key").agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        joined(F.when(base, label)).alias("base_labels"),
        joined(label).alias("labels"),
        F.max("share").alias("score"),
    )
    return indexed.drop("hits").join(per_row, "row_key", "left").drop("row_key").fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    )
