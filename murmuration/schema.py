"""Explicit schemas for posts, raw feed lines and word lists.

File and stream sources never infer schemas: a landed file with an odd first
record must not change the type of a column.
"""

from pyspark.sql import types as T

USER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
    ]
)

GEO = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

# A post as ingestion produces it (no arrival time yet).
POST = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("user", USER),
        T.StructField("geo", GEO),
    ]
)

# A post as the stream delivered it: event time plus arrival time.
STATUS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("user", USER),
        T.StructField("geo", GEO),
    ]
)

STATUS_COLUMNS = [f.name for f in STATUS.fields]
POST_COLUMNS = [f.name for f in POST.fields]

# One line of a landed feed file.
FEED_LINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("payload", T.StringType()),
    ]
)

# One line of a word-list file.
LEXICON_LINE = T.StructType(
    [
        T.StructField("list", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("word", T.StringType()),
    ]
)

TRACKED_TERM = T.StructType(
    [
        T.StructField("job", T.StringType()),
        T.StructField("term", T.StringType()),
    ]
)

ANNOTATION = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("annotator", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("annotated_at", T.TimestampType()),
    ]
)

# Sentiment labels, as the jobs write them.
POSITIVE = "Positive"
NEGATIVE = "Negative"
NEUTRAL = "Neutral"
LABELS = (POSITIVE, NEGATIVE, NEUTRAL)
