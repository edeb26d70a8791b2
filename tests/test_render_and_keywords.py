"""Readable lines, line escaping, and whole-word keyword matching."""

import pytest
from murmuration.operators.posts import explode_terms


def _terms(spark, texts, terms):
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return sorted((r.id, r.term) for r in explode_terms(df, terms, "id").collect())


def test_matched_terms_merge_case_variants(spark):
    assert _terms(spark, ["Niplykroj and thizou"], ["Niplykroj", "niplykroj", "Thizou", "other"]) == [
        (0, "niplykroj"), (0, "thizou")]


def test_overlapping_terms_all_count(spark):
    texts = ["A CAR sale, car", "scar sale", None, "#Tag site.example", "+++", "ÉTÉ"]
    terms = ["car", "car sale", "sale", "#tag", "tag", "site.example", "+", "été", ""]
    assert _terms(spark, texts, terms) == [
        (0, "car"), (0, "car sale"), (0, "sale"), (1, "sale"), (3, "#tag"), (3, "site.example"), (3, "tag"), (4, "+"), (5, "été")]
