"""Tokenising, both normalisers, scoring and labels on hand-made rows."""

import pytest
from pyspark.sql import functions as F

from murmuration.functions import sentiment, text
from murmuration.operators import scoring
from murmuration.sources.lexicon import Lexicon, lexicon_entries

# Small word lists for the tests; 'sick' is on both polarity lists and 'well'
# is both a stop word and positive, on purpose.
LEX = Lexicon.of(
    stop=["the", "a", "is", "and", "of", "to", "not", "well"],
    positive=["good", "great", "love", "happy", "best", "well", "sick"],
    negative=["bad", "awful", "hate", "sad", "worst", "sick"],
)

# (text, strict tokens, strict score, lenient tokens, lenient label)
VECTORS = [
    ("I love the Car", ["i", "love", "car"], 1, ["i", "love", "car"], "Positive"),
    ("good good bad", ["good", "good", "bad"], 1, ["good", "good", "bad"], "Positive"),
    ("good bad", ["good", "bad"], 0, ["good", "bad"], "Neutral"),
    ("GREAT! awful", ["awful"], -1, ["great", "awful"], "Neutral"),
    ("#happy @sad (best)", [], 0, ["happy", "sad", "best"], "Positive"),
    ("((good))", [], 0, ["(good)"], "Neutral"),
    ("good\nbad", [], 0, ["goodbad"], "Neutral"),
    ("good\n", [], 0, ["good"], "Positive"),
    ("good\tday", [], 0, ["good\tday"], "Neutral"),
    ("not good", ["good"], 1, ["good"], "Positive"),
    ("sick", ["sick"], 1, ["sick"], "Positive"),
    ("well", [], 0, [], "Neutral"),
    ("the a", [], 0, [], "Neutral"),
    ("", [], 0, [], "Neutral"),
    ("don't hate café", ["hate"], -1, ["don't", "hate", "caf"], "Negative"),
    ("good\U0001F600", [], 0, ["good"], "Positive"),
    (None, [], 0, [], "Neutral"),
    # A CR at the end is the one edge character removed; Java's '$' would take two.
    ("x)\r", [], 0, ["x)"], "Neutral"),
]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(i, t) for i, (t, *_rest) in enumerate(VECTORS)]
    df = spark.createDataFrame(rows, "post_id long, text string")
    df = scoring.with_lenient(scoring.with_strict(df, LEX), LEX)
    return {r.post_id: r for r in df.collect()}


@pytest.mark.parametrize("i", range(len(VECTORS)))
def test_normalisers_and_scores(scored, i):
    _text, strict, score, lenient, label = VECTORS[i]
    row = scored[i]
    assert row.strict_tokens == strict
    assert row.score == score
    assert row.lenient_tokens == lenient
    assert row.label == label


@pytest.mark.parametrize(
    "value, tokens",
    [(" a  b  ", ["", "a", "", "b"]), ("", [""]), ("   ", []), (None, []), ("a\tb c", ["a\tb", "c"])],
)
def test_tokenize(spark, value, tokens):
    df = spark.createDataFrame([(value,)], "text string")
    assert df.select(text.tokenize(F.col("text"))).first()[0] == tokens


@pytest.mark.parametrize(
    "value, tags",
    [("#Car #car #Car, # a#b", ["#Car", "#car", "#Car,", "#"]), ("#a\n#b #a #a", ["#a\n#b", "#a", "#a"])],
)
def test_hashtags(spark, value, tags):
    df = spark.createDataFrame([(value,)], "text string")
    assert df.select(text.hashtags(text.tokenize(F.col("text")))).first()[0] == tags


def test_tally_adds_up_and_label_is_sign(spark):
    rows = [(i, t) for i, (t, *_rest) in enumerate(VECTORS)]
    df = scoring.with_tally(scoring.with_lenient(spark.createDataFrame(rows, "post_id long, text string"), LEX), LEX)
    for r in df.collect():
        assert r.positives + r.negatives + r.neutrals == len(r.lenient_tokens)
        balance = r.positives - r.negatives
        assert r.label == ("Positive" if balance > 0 else "Negative" if balance < 0 else "Neutral")


def test_lexicon_lines_are_exact_entries(spark):
    # Lines as a word-list file may hold them: CR endings, blanks, spaces, comments.
    lines = [("positive", 1, "good\r"), ("positive", 2, "good"), ("positive", 3, ""),
             ("positive", 4, " Bad "), ("positive", 5, ";c"), ("positive", 6, "good")]
    df = spark.createDataFrame(lines, "list string, line_no int, word string")
    entries = {(r.list, r.word) for r in lexicon_entries(df).collect()}
    assert entries == {("positive", w) for w in ["good\r", "good", "", " Bad ", ";c"]}
    assert Lexicon.load(df).positive == frozenset(["good\r", "good", "", " Bad ", ";c"])


def test_lexicon_size_is_bounded(spark):
    lines = [("stop", i, f"w{i}") for i in range(20)]
    df = spark.createDataFrame(lines, "list string, line_no int, word string")
    with pytest.raises(ValueError):
        Lexicon.load(df, max_entries=10)


def test_polarity_prefers_positive(spark):
    df = spark.createDataFrame([("sick",), ("bad",), ("other",)], "w string")
    got = [r[0] for r in df.select(sentiment.polarity(F.col("w"), ["sick"], ["sick", "bad"])).collect()]
    assert got == [1, -1, 0]
