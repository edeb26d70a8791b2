"""The join-based scorer agrees with in-plan word lists on every column."""

import pytest
from murmuration.plans import common, steps
from murmuration.sources import lexicon as lexicon_source
from tests.frames import  spark_rows


def test_word_polarity_with_lists_kept_as_a_table(spark, data_dir, monkeypatch):
    folder = f"{data_dir}/sf0.001"
    want = spark_rows(steps.word_polarity(spark, folder))
    monkeypatch.setattr(common, "load_lexicon", lambda lines: lexicon_source.load_lexicon(lines, max_entries=10))
    assert spark_rows(steps.word_polarity(spark, folder)) == want
