"""Parse raw feed lines into posts, and say why the other lines are rejected.

A line is a valid post when its payload is one complete JSON object with an
integer ``id``, a ``created_at`` string holding a real UTC time written
``YYYY-MM-DDThh:mm:ss``, an optional fraction, then ``Z``, and a string
``text``. Anything else is quarantined with the first reason that applies:

``empty``      payload empty or only white space
``malformed``  not exactly one complete JSON object
``notice``     an object with a top-level ``delete`` or ``limit`` and no ``id``
``bad_id``     ``id`` missing or not an integer
``bad_time``   ``created_at`` missing, not a string, or not a valid time
``bad_text``   ``text`` missing, null or not a string

Parsing uses Spark's VARIANT type, which keeps each JSON value's type, so an
id written as a string or a fraction is told apart from an integer. All of it
runs in the JVM, one pass per line, batch or streaming alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmuration.schema import POST_COLUMNS

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# created_at: date, 'T', time to the second, optional fraction, 'Z'.
TIME_PATTERN = r"\A(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?Z\z"


def parse_time(s: Column) -> Column:
    """UTC timestamp from ``YYYY-MM-DDThh:mm:ss[.f]Z``; null unless it is a real time.

    Fractions beyond microseconds are cut. Second 60 is rejected.
    """
    parts = F.split(s, "[-T:.Z]", -1)

    def part(i: int) -> Column:
        return F.get(parts, i)

    fraction = F.when(F.size(parts) == 8, F.rpad(F.substring(part(6), 1, 6), 6, "0")).otherwise(F.lit("0"))
    seconds = F.concat(part(5), F.lit("."), fraction).cast("decimal(8,6)")
    ts = F.try_make_timestamp(
        part(0).cast("int"), part(1).cast("int"), part(2).cast("int"),
        part(3).cast("int"), part(4).cast("int"), seconds, F.lit("UTC"),
    )
    return F.when(s.rlike(TIME_PATTERN) & (part(5).cast("int") < 60), ts)


def _once(*columns: Column) -> Column:
    """Evaluate ``columns`` once per row as new columns (see ``rows.computed_once``).

    Without it the filters on ``reason`` would parse each payload again for
    every condition.
    """
    return F.inline(F.array(F.struct(*columns)))


def classify(lines: DataFrame) -> DataFrame:
    """Parse feed lines once; add ``reason`` (null for a valid post) and the post fields."""
    payload = F.col("payload")
    parsed = lines.select("*", _once(F.try_parse_json(payload).alias("v")))
    v = F.col("v")

    def member(path: str) -> Column:
        return F.variant_get(v, path, "variant")

    def vtype(path: str) -> Column:
        return F.schema_of_variant(member(path))

    whole_object = F.coalesce(
        v.isNotNull()
        & F.schema_of_variant(v).startswith("OBJECT")
        # try_parse_json tolerates text after the first value. Inside an array and
        # inside an object, such text is a parse error (null) or a second entry;
        # text that closes one of them early can't close the other.
        & (F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1)
        & (F.size(F.json_object_keys(F.concat(F.lit('{"p":'), payload, F.lit("}")))) == 1),
        F.lit(False),
    )
    created_text = F.try_variant_get(v, "$.created_at", "string")
    created = parse_time(created_text)
    reason = (
        F.when(payload.rlike(r"\A\s*\z"), F.lit("empty"))
        .when(~whole_object, F.lit("malformed"))
        .when((member("$.delete").isNotNull() | member("$.limit").isNotNull()) & member("$.id").isNull(),
              F.lit("notice"))
        .when(~F.coalesce(vtype("$.id").isin(*_INTEGER_TYPES), F.lit(False)), F.lit("bad_id"))
        .when(~F.coalesce(vtype("$.created_at") == "STRING", F.lit(False)) | created.isNull(), F.lit("bad_time"))
        .when(~F.coalesce(vtype("$.text") == "STRING", F.lit(False)), F.lit("bad_text"))
    )

    def get(path: str, typ: str) -> Column:
        return F.try_variant_get(v, path, typ)

    def is_object(path: str) -> Column:
        return F.coalesce(vtype(path).startswith("OBJECT"), F.lit(False))

    user = F.when(
        is_object("$.user"),
        F.struct(get("$.user.id", "bigint").alias("id"), get("$.user.screen_name", "string").alias("screen_name")),
    )
    geo = F.when(
        is_object("$.geo"),
        F.struct(get("$.geo.latitude", "double").alias("latitude"),
                 get("$.geo.longitude", "double").alias("longitude")),
    )
    return parsed.select(
        "file_name", "line_no", "payload",
        _once(
            reason.alias("reason"),
            get("$.id", "bigint").alias("post_id"),
            created.alias("created_at"),
            get("$.text", "string").alias("text"),
            get("$.lang", "string").alias("lang"),
            user.alias("user"),
            geo.alias("geo"),
        ),
    )


def to_posts(classified: DataFrame) -> DataFrame:
    """Valid lines as posts with the canonical post schema."""
    return classified.where(F.col("reason").isNull()).select(*POST_COLUMNS)


def rejects(classified: DataFrame) -> DataFrame:
    """Rejected lines: file_name, line_no, payload and reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "payload", "reason"
    )


def deleted_post(payload: Column) -> Column:
    """The id of the post that a deletion notice names; null without an integer id."""
    v = F.try_parse_json(payload)
    kind = F.schema_of_variant(F.variant_get(v, "$.delete.status.id", "variant"))
    return F.when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(v, "$.delete.status.id", "bigint"))
