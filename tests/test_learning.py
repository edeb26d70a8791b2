"""Classifier and word-list candidates on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from murmuration.plans import common, learning


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_held_out_accuracy_keeps_up_with_word_lists(spark, folder):
    row = learning.classifier_accuracy(spark, folder).first()
    assert row.held_out_posts > 0
    assert row.classifier_accuracy >= row.lexicon_accuracy - 0.02


def test_one_row_per_post_and_equal_text_equal_output(spark, folder):
    predictions = learning.sentiment_classifier(spark, folder)
    posts = common.statuses(spark, folder).select("post_id", "text").dropDuplicates(["post_id"])
    assert predictions.count() == posts.count() == predictions.select("post_id").distinct().count()
    joined = predictions.join(posts, "post_id")
    per_text = joined.groupBy("text").agg(
        F.countDistinct("label").alias("labels"), F.countDistinct("confidence").alias("confidences")
    )
    assert per_text.where((F.col("labels") > 1) | (F.col("confidences") > 1)).count() == 0
    assert predictions.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0
    assert {r.label for r in predictions.select("label").distinct().collect()} <= {"Positive", "Negative", "Neutral"}


def test_candidates_are_new_words(spark, folder):
    lex = common.lexicon(spark, folder)
    rows = learning.lexicon_candidates(spark, folder).collect()
    known = set(lex.all_words)
    for r in rows:
        assert r.word not in known and r.posts >= 5
        assert r.proposed_list == ("positive" if r.log_odds > 0 else "negative")
