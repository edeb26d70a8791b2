"""Finds licence notices in texts with a positional index of their rarest words.

Every notice template has postings: its words and their places. The corpus tells how many
documents hold each of these words. Only documents with a template's rarest word are looked
at further; there, word positions minus template places show where the template would start,
and words that agree on the start are counted. A notice counts when most of its words agree
and a key phrase of its licence, which is itself a small template, stands in the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import ceil
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.llm.keys import KEY, keyed

# Key phrases: each place where one stands gives its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


class Notice(NamedTuple):
    """A sentence by which files state their licence, and the phrase that must stand in the text too.

    Both hold lower-case words with single spaces between them, as ``words_of`` finds them.
    """

    label: str
    text: str
    key: str


NOTICES = [
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "the software"),
    Notice("apache", "you may not use this file except in compliance with the license", "the license"),
    Notice("gpl", "you can redistribute it and or modify it under the terms of the gnu", "the gnu"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "binary forms"),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("epl", "made available under the terms of the eclipse public license", "eclipse public license"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
           "without fee"),
    Notice("zlib", "in no event will the authors be held liable for any damages arising from the use of this software",
           "held liable"),
    Notice("boost", "boost software license version 1 0", "boost software license"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "public domain"),
    Notice("cc", "licensed under a creative commons", "creative commons"),
    Notice("cc", "licensed under the creative commons", "creative commons"),
    Notice("cc", "licensed under cc by", "cc by"),
    Notice("cc0", "licensed under cc0", "cc0"),
]

# Share of a notice's words that must agree on its start.
AGREEMENT = 0.8

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters (null: none)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Exact, but far slower than ``lower``."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _templates(notices: Sequence[Notice]) -> list[tuple[int, str, str, str]]:
    """(number, text, label, kind) of every phrase, notice and key phrase."""
    rows = [(text, label, "phrase") for text, label in PHRASES.items()]
    rows += [(notice.text, notice.label, "notice") for notice in notices]
    rows += sorted({(notice.key, notice.label, "key") for notice in notices})
    return [(number, *row) for number, row in enumerate(rows)]


def _postings(spark: SparkSession, templates: list[tuple[int, str, str, str]]) -> DataFrame:
    """word, template, place, length, label and kind; one row per template word."""
    rows = [F.struct(F.lit(word).alias("word"), F.lit(number).alias("template"), F.lit(place).alias("place"),
                     F.lit(len(text.split())).alias("length"), F.lit(label).alias("label"), F.lit(kind).alias("kind"))
            for number, text, label, kind in templates for place, word in enumerate(text.split())]
    return spark.range(1).select(F.inline(F.array(*rows)))


def document_frequency(documents: DataFrame, words: list[str]) -> dict[str, int]:
    """How many documents hold each of the given words."""
    present = F.array_intersect(words_of(F.lower("text")), F.array(*map(F.lit, words)))
    counted = documents.select(F.explode(present).alias("word")).groupBy("word").count()
    return {word: 0 for word in words} | {row["word"]: row["count"] for row in counted.collect()}  # template words only


def find_licenses(documents: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Per key of a document with hits: phrase places, labels and score.

    The score is 1 with a key phrase, else the best agreement with a notice.
    """
    spark = documents.sparkSession
    templates = _templates(notices)
    vocabulary = sorted({word for _, text, _, kind in templates if kind != "key" for word in text.split()})
    holds = document_frequency(documents, vocabulary)
    rare = lambda text: sorted(set(text.split()), key=lambda word: (holds[word], -len(word), word))

    def may_hold(lower: Column) -> Column:
        holds_word = lambda word: F.contains(lower, F.lit(word))
        options = []
        for _, text, _, kind in templates:
            size = len(text.split())
            missing = size - ceil(AGREEMENT * size - 1e-9) if kind == "notice" else 0
            # Where words may be missing, one of the rarest stands in any case, if one more than that is looked up.
            if kind != "key":
                options.append(reduce(or_, map(holds_word, rare(text)[:missing + 1])) if missing
                               else reduce(and_, map(holds_word, rare(text))))
        return reduce(or_, options)

    # As the element of an array, the lower-case text is computed once for all words.
    holds_any = F.exists(F.array(F.lower("text")), may_hold)
    likely = keyed(documents, "text").where(holds_any).dropDuplicates(KEY)
    placed = likely.select(*KEY, F.posexplode(words_of(ascii_lower(F.col("text")))).alias("at", "word"))
    matched = placed.join(F.broadcast(_postings(spark, templates)), "word").groupBy(
        *KEY, "template", "label", "kind", "length", (F.col("at") - F.col("place")).alias("start")).agg(
        F.count(F.lit(1)).alias("agreeing"))
    share = F.col("agreeing") / F.col("length")
    found = matched.where(F.when(F.col("kind") == "notice", share >= AGREEMENT - 1e-9).otherwise(share == 1))
    phrase, notice, key = (F.col("kind") == kind for kind in ("phrase", "notice", "key"))
    by_document = found.groupBy(*KEY).agg(
        F.count(F.when(phrase, 1)).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).alias("last_word"),
        F.collect_set(F.when(phrase, F.col("label"))).alias("base"),
        F.collect_set(F.when(notice, F.col("label"))).alias("notices"),
        F.collect_set(F.when(key, F.col("label"))).alias("keys"),
        F.max(F.when(notice, share)).alias("agreement"))
    verified = F.array_intersect("notices", "keys")
    return by_document.select(
        *KEY, "n_base", "first_word", "last_word", "base", F.array_union("base", verified).alias("all"),
        F.when(F.col("n_base") > 0, 1.0).when(F.size(verified) > 0, F.col("agreement")).otherwise(0.0).alias("score"))


def license_report(documents: DataFrame) -> DataFrame:
    """Per document: word count, key phrase places, labels and score (no hit: no labels, score 0)."""
    counted = keyed(documents, "doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    joined = lambda column: F.concat_ws(",", F.array_sort(column))
    return counted.join(find_licenses(documents), KEY, "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        joined("base").alias("base_labels"), joined("all").alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
