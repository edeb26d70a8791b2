"""What to change in the lists that people keep: word lists and tracked terms."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.functions import text
from murmuration.functions.keywords import mentions_any
from murmuration.functions.sentiment import label_from_balance
from murmuration.operators import scoring
from murmuration.operators.lexicon_join import polarity_table
from murmuration.operators.posts import dedupe_posts
from murmuration.operators.ranking import top_k_per_group
from murmuration.operators.rows import explode_kept
from murmuration.plans import common
from murmuration.plans.sql_rules import SCORED_CTE, TOKENS_EXPR
from murmuration.sources import tables
from murmuration.sources.lexicon import lexicon_entries

# Posts that must hold a word before it is suggested.
MIN_TRACKED, MIN_NEW = 3, 1


def cleaned_entries(entries: DataFrame) -> DataFrame:
    """(list, word) entries in lower case without white space around them, comments and blank lines."""
    words = entries.select("list", F.lower(F.btrim("word", F.lit(" \t\r\n"))).alias("word"))
    return words.where((F.col("word") != "") & ~F.col("word").startswith(";")).distinct()


def label_changes(posts: DataFrame, entries: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Posts that get another lenient label from new word lists, with the words behind it.

    ``posts`` holds each post once. Only words that carry weight in either version of the lists
    are kept from the posts, so few tokens travel.
    """
    def weights(listed: DataFrame, name: str) -> DataFrame:
        return polarity_table(listed).select("word", F.when(F.col("is_stop"), 0).otherwise(F.col("polarity")).alias(name))

    weighed = weights(entries, "old").join(weights(new_entries, "new"), "word", "full").na.fill(0, ["old", "new"])
    tokens = explode_kept(posts, F.transform(text.tokenize(F.col("text")), text.lenient_word), "word", "post_id")
    heard = tokens.where(F.col("word") != "").join(weighed.where("old != 0 OR new != 0"), "word")
    labelled = heard.groupBy("post_id").agg(
        label_from_balance(F.sum("old")).alias("label"), label_from_balance(F.sum("new")).alias("clean_label"),
        F.array_sort(F.collect_set(F.when(F.col("old") != F.col("new"), F.col("word")))).alias("words"))
    return labelled.where(F.col("label") != F.col("clean_label"))


def lexicon_cleaning_effect(spark: SparkSession, folder: str) -> DataFrame:
    """English posts whose label changes if the word lists are cleaned."""
    entries = lexicon_entries(tables.read_table(spark, folder, "lexicon_lines"))
    posts = dedupe_posts(common.english(spark, folder, columns=["post_id", "text"]))
    return label_changes(posts, entries, cleaned_entries(entries))


LEXICON_CLEANING_EFFECT_SQL = f"""
WITH clean AS (
  SELECT list, lower(trim(word, E' \\t\\r\\n')) AS word FROM lexicon_lines),
entries AS (
  SELECT 'old' AS version, list, word FROM lexicon_lines
  UNION ALL SELECT 'new', list, word FROM clean WHERE word <> '' AND NOT starts_with(word, ';')),
weights AS (
  SELECT version, word, CASE WHEN bool_or(list = 'stop') THEN 0 WHEN bool_or(list = 'positive') THEN 1
                             WHEN bool_or(list = 'negative') THEN -1 ELSE 0 END AS weight
  FROM entries GROUP BY version, word),
posts AS (SELECT DISTINCT post_id, text FROM statuses WHERE lang = 'en'),
tokens AS (
  SELECT post_id, regexp_replace(regexp_replace(lower(token), '[.,!?"\\n]', '', 'g'), '^\\W|\\W$', '', 'g') AS word
  FROM (SELECT post_id, unnest({TOKENS_EXPR}) AS token FROM posts)),
weighed AS (
  SELECT post_id, tokens.word, coalesce(o.weight, 0) AS old, coalesce(n.weight, 0) AS new
  FROM tokens LEFT JOIN weights o ON o.word = tokens.word AND o.version = 'old'
              LEFT JOIN weights n ON n.word = tokens.word AND n.version = 'new'
  WHERE tokens.word <> ''),
sums AS (
  SELECT post_id, sign(sum(old)) AS old, sign(sum(new)) AS new,
         list_sort(list(DISTINCT word) FILTER (WHERE old <> new)) AS words
  FROM weighed GROUP BY post_id)
SELECT post_id, CASE old WHEN 1 THEN 'Positive' WHEN -1 THEN 'Negative' ELSE 'Neutral' END AS label,
       CASE new WHEN 1 THEN 'Positive' WHEN -1 THEN 'Negative' ELSE 'Neutral' END AS clean_label, words
FROM sums WHERE old <> new
"""


def surprise(with_word: Column, tracked: Column, without: Column, others: Column) -> Column:
    """Log-likelihood ratio of a word's share in ``tracked`` posts against its share in ``others``."""
    total, holding = tracked + others, with_word + without
    cells = [(with_word, tracked, holding), (tracked - with_word, tracked, total - holding),
             (without, others, holding), (others - without, others, total - holding)]
    part = lambda n, row, column: F.when(n == 0, 0.0).otherwise(n * F.log(n * total / (row * column)))
    return 2 * reduce(lambda a, b: a + b, [part(*cell) for cell in cells])


def suggest_terms(posts: DataFrame, terms: dict[str, list[str]], k: int = 10) -> DataFrame:
    """The ``k`` words per job that most set its tracked posts apart and also occur in others.

    ``posts`` holds each post once with its ``words``. All jobs are counted in one pass: a word
    has one row with a counter per job.
    """
    jobs = sorted(terms)
    flags = [f"job_{n}" for n in range(len(jobs))]
    marked = posts.select("words", *[mentions_any(F.col("text"), terms[job]).alias(flag) for job, flag in zip(jobs, flags)])
    counters = [F.count(F.lit(1)).alias("n"), *[F.count_if(flag).alias(flag) for flag in flags]]
    by_job = lambda *fields: F.inline(F.array(*[
        F.struct(F.lit(job).alias("job"), *[field(job, flag) for field in fields]) for job, flag in zip(jobs, flags)]))
    totals = marked.agg(*counters).select(by_job(
        lambda job, flag: F.col(flag).cast("double").alias("tracked"),
        lambda job, flag: (F.col("n") - F.col(flag)).cast("double").alias("others")))
    counted = explode_kept(marked, F.array_distinct("words"), "word", *flags).groupBy("word").agg(*counters)
    found = counted.select("word", by_job(
        lambda job, flag: F.col(flag).alias("tracked_posts"),
        lambda job, flag: (F.col("n") - F.col(flag)).alias("new_posts"),
        lambda job, flag: mentions_any(F.col("word"), terms[job]).alias("known")))
    likely = found.where((F.col("tracked_posts") >= MIN_TRACKED) & (F.col("new_posts") >= MIN_NEW) & ~F.col("known"))
    apart = likely.join(F.broadcast(totals), "job").where(  # one row per job
        F.col("tracked_posts") / F.col("tracked") > F.col("new_posts") / F.col("others"))
    scored = apart.withColumn("score", surprise(
        F.col("tracked_posts").cast("double"), F.col("tracked"), F.col("new_posts").cast("double"), F.col("others")))
    return top_k_per_group(scored, "job", [F.desc("score"), F.asc("word")], k).select(
        "job", "rank", "word", "tracked_posts", "new_posts", "score")


def tracking_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Ten candidates per job for its tracked terms."""
    tracked = tables.read_table(spark, folder, "tracked_terms")
    terms: dict[str, list[str]] = {}
    for job, term in tracked.select("job", "term").distinct().collect():  # configuration that people write
        terms.setdefault(job, []).append(term)
    posts = dedupe_posts(common.statuses(spark, folder, ["post_id", "text"]))
    return suggest_terms(scoring.with_lenient_tokens(posts, common.lexicon(spark, folder), "words"), terms)


TRACKING_SUGGESTIONS_SQL = r"""
WITH """ + SCORED_CTE + r""",
jobs AS (
  SELECT job, '(?i)(^|[^\p{L}\p{N}_])(' || string_agg(DISTINCT regexp_escape(lower(term)), '|') || ')($|[^\p{L}\p{N}_])' AS pattern
  FROM tracked_terms GROUP BY job),
posts AS (SELECT DISTINCT post_id, text, ltoks FROM scored),
marked AS (
  SELECT job, pattern, post_id, ltoks, coalesce(regexp_matches(text, pattern), false) AS tracked FROM posts CROSS JOIN jobs),
totals AS (SELECT job, count(*) FILTER (tracked) AS t, count(*) FILTER (NOT tracked) AS o, count(*) AS n FROM marked GROUP BY job),
words AS (
  SELECT job, pattern, word, count(*) FILTER (tracked) AS a, count(*) FILTER (NOT tracked) AS b
  FROM (SELECT job, pattern, tracked, unnest(list_distinct(ltoks)) AS word FROM marked) GROUP BY ALL),
cells AS (
  SELECT job, word, a, b, unnest([
    {'x': a, 'r': t, 'c': a + b}, {'x': t - a, 'r': t, 'c': n - a - b},
    {'x': b, 'r': o, 'c': a + b}, {'x': o - b, 'r': o, 'c': n - a - b}]) AS cell, n
  FROM words JOIN totals USING (job)
  WHERE a >= 3 AND b >= 1 AND a / t > b / o AND NOT regexp_matches(word, pattern)),
scores AS (
  SELECT job, word, a, b, 2 * sum(CASE WHEN cell.x = 0 THEN 0 ELSE cell.x * ln(cell.x * n / (cell.r * cell.c)) END) AS score
  FROM cells GROUP BY ALL)
SELECT job, (row_number() OVER (PARTITION BY job ORDER BY round(score, 9) DESC, word))::INTEGER AS rank,
       word, a AS tracked_posts, b AS new_posts, score
FROM scores QUALIFY rank <= 10
"""
