"""Edge cases of bursts after silence, line escapes, word lists and feed lines."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from murmuration.functions.membership import in_words
from murmuration.sources.feed import classify


def test_word_lists_match_exactly(spark):
    words = ["it's", "back\\slash", "cr\r", "ünï", 'quo"te', "a%b_"]
    rows = spark.createDataFrame([(w,) for w in [*words, "it", "cr", "\\", None]], "w string")
    found = rows.select(in_words(F.col("w"), words), in_words(F.col("w"), [])).collect()
    assert [r[0] for r in found] == [True] * 6 + [False] * 3 + [None]
    assert not any(r[1] for r in found)


@pytest.mark.parametrize("tail", ["]", "] junk", "],[1", "}", ',"a":1', ",{}", " x"])
def test_text_after_an_object_is_malformed(spark, tail):
    # A made-up feed line.
    line = '{"id": 1, "created_at": "2025-01-01T00:00:00.000Z", "text": "x"}'
    lines = spark.createDataFrame([("f", 1, line), ("f", 2, line + tail)], "file_name string, line_no long, payload string")
    assert [r.reason for r in classify(lines).orderBy("line_no").collect()] == [None, "malformed"]
