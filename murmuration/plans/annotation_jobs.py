"""Human labels: consensus, rater quality, and how well the word lists do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.operators import annotations as A
from murmuration.operators import scoring
from murmuration.operators.window_counts import tumbling_counts
from murmuration.plans import common
from murmuration.plans.sql_rules import SCORED_CTE, window_bounds
from murmuration.sources import tables


def _annotations(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "annotations")


def annotation_consensus(spark: SparkSession, folder: str) -> DataFrame:
    """One consensus label per annotated post."""
    return A.consensus(A.rater_labels(_annotations(spark, folder)))


def rater_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How often each rater agrees with the consensus."""
    raters = A.rater_labels(_annotations(spark, folder))
    return A.agreement_by_rater(raters, A.consensus(raters)).select("annotator", "posts", "agree", "rate")


LABELS = ("Positive", "Negative", "Neutral")


def gold_labelled_posts(spark: SparkSession, folder: str, lang: str | None = None) -> DataFrame:
    """Distinct posts (of one language, if given) with a non-null consensus label: post_id, text, gold_label.

    The consensus (a few percent of posts) is joined before any scoring, so only
    annotated posts are normalised; adaptive execution broadcasts it when its
    measured size allows. Copies of one post collapse after the join.
    """
    gold = annotation_consensus(spark, folder).where(F.col("label").isNotNull()).select(
        "post_id", F.col("label").alias("gold_label")
    )
    posts = common.english(spark, folder, lang) if lang else common.statuses(spark, folder)
    posts = posts.select("post_id", "text")
    return posts.join(gold, "post_id").dropDuplicates(["post_id"])


def lexicon_label_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion matrix of lenient labels against consensus labels."""
    lex = common.lexicon(spark, folder)
    posts = scoring.with_lenient_label(gold_labelled_posts(spark, folder), lex, "predicted_label")
    return posts.groupBy("gold_label", "predicted_label").agg(F.count(F.lit(1)).alias("posts"))


def label_rates(judged: DataFrame) -> DataFrame:
    """(label, true_label, rate): how often posts with a lenient ``label`` have each consensus label.

    ``judged`` holds ``label`` and ``gold_label``. A label that no judged post has counts as right.
    """
    cells = judged.agg(*[F.count_if((F.col("label") == p) & (F.col("gold_label") == g)).alias(f"{p}_{g}")
                         for p in LABELS for g in LABELS])

    def rate(p: str, g: str):
        total = sum((F.col(f"{p}_{other}") for other in LABELS), F.lit(0))
        return F.when(total == 0, float(p == g)).otherwise(F.col(f"{p}_{g}") / total)

    return cells.select(F.inline(F.array(*[
        F.struct(F.lit(p).alias("label"), F.lit(g).alias("true_label"), rate(p, g).alias("rate"))
        for p in LABELS for g in LABELS])))


def corrected_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Label counts of English posts per 10-minute window, corrected by the word lists' known errors.

    The errors are measured on English posts with a consensus label. ``posts`` counts lenient
    labels; ``corrected`` spreads each of them over the labels that people gave such posts.
    """
    lex = common.lexicon(spark, folder)
    rates = label_rates(scoring.with_lenient_label(gold_labelled_posts(spark, folder, "en"), lex))
    posts = common.english(spark, folder, columns=["created_at", "text"], spread_out=True)
    counts = tumbling_counts(scoring.with_lenient_label(posts, lex), "created_at", "label", 600)
    return counts.join(rates, "label").groupBy("window_start", "window_end", F.col("true_label").alias("label")).agg(
        F.sum(F.when(F.col("label") == F.col("true_label"), F.col("n")).otherwise(0)).alias("posts"),
        F.sum(F.col("n") * F.col("rate")).alias("corrected"))


_CONSENSUS_CTE = """
a AS (SELECT DISTINCT * FROM annotations WHERE label IS NOT NULL),
latest AS (SELECT post_id, annotator, max(annotated_at) AS t FROM a GROUP BY ALL),
rl AS (SELECT a.post_id, a.annotator, min(a.label) AS label FROM a JOIN latest l
         ON a.post_id = l.post_id AND a.annotator = l.annotator AND a.annotated_at = l.t
       GROUP BY ALL HAVING count(DISTINCT a.label) = 1),
votes AS (SELECT post_id, label, count(*) AS v FROM rl GROUP BY ALL),
top AS (SELECT post_id, max(v) AS mv, sum(v) AS raters FROM votes GROUP BY ALL),
cons AS (SELECT t.post_id, t.raters::INTEGER AS raters,
           CASE WHEN count(*) = 1 THEN min(v.label) END AS label,
           (t.mv / t.raters)::DOUBLE AS agreement
         FROM top t JOIN votes v ON v.post_id = t.post_id AND v.v = t.mv GROUP BY t.post_id, t.raters, t.mv)
"""

ANNOTATION_CONSENSUS_SQL = "WITH " + _CONSENSUS_CTE + "SELECT * FROM cons"

RATER_AGREEMENT_SQL = "WITH " + _CONSENSUS_CTE + """
SELECT rl.annotator, count(*) AS posts, count(*) FILTER (WHERE rl.label = c.label) AS agree,
       (count(*) FILTER (WHERE rl.label = c.label) / count(*))::DOUBLE AS rate
FROM rl JOIN cons c ON rl.post_id = c.post_id WHERE c.label IS NOT NULL GROUP BY rl.annotator
"""

LEXICON_LABEL_ACCURACY_SQL = "WITH " + _CONSENSUS_CTE + "," + SCORED_CTE + """,
p AS (SELECT DISTINCT post_id, label FROM scored)
SELECT c.label AS gold_label, p.label AS predicted_label, count(*) AS posts
FROM p JOIN cons c ON p.post_id = c.post_id WHERE c.label IS NOT NULL GROUP BY ALL
"""

CORRECTED_SENTIMENT_SQL = "WITH " + _CONSENSUS_CTE + "," + SCORED_CTE + f""",
judged AS (SELECT DISTINCT s.post_id, s.label AS said, c.label AS gold FROM scored s JOIN cons c ON s.post_id = c.post_id
           WHERE s.lang = 'en' AND c.label IS NOT NULL),
pairs AS (SELECT unnest(['Positive', 'Negative', 'Neutral']) AS said, gold
          FROM (SELECT unnest(['Positive', 'Negative', 'Neutral']) AS gold)),
rates AS (SELECT p.said, p.gold, coalesce(avg((j.gold = p.gold)::INTEGER), (p.said = p.gold)::INTEGER) AS rate
          FROM pairs p LEFT JOIN judged j ON j.said = p.said GROUP BY p.said, p.gold),
w AS (SELECT {window_bounds('created_at', 600)}, label AS said, count(*) AS n FROM scored WHERE lang = 'en' GROUP BY ALL)
SELECT window_start, window_end, gold AS label, coalesce(sum(n) FILTER (WHERE w.said = gold), 0)::BIGINT AS posts,
       sum(n * rate)::DOUBLE AS corrected
FROM w JOIN rates ON w.said = rates.said GROUP BY ALL
"""
