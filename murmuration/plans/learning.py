"""Learning from human labels: a text classifier, and new word-list candidates.

Both jobs start from consensus labels (``annotation_jobs``) joined to the posts
they label. Only annotated posts (a few percent) are normalised for training;
scoring every post is a narrow projection after the model is fitted.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.functions.membership import in_words
from murmuration.functions import sentiment, text
from murmuration.operators.parallel import spread
from murmuration.operators.posts import dedupe_posts
from murmuration.plans import common
from murmuration.plans.annotation_jobs import gold_labelled_posts
from murmuration.schema import LABELS, NEGATIVE, NEUTRAL, POSITIVE
from murmuration.operators import scoring
from murmuration.operators.lexicon_join import score_by_join
from murmuration.operators.rows import explode_kept
from murmuration.sources.lexicon import Lexicon, LexiconTable

# Class indices of the classifier, in this fixed order.
CLASS_OF = {label: float(i) for i, label in enumerate(LABELS)}

# Hashed word features. Few labelled posts support few weights; more buckets
# slowed training without improving held-out accuracy.
HASH_FEATURES = 1 << 14


def held_out(post_id) -> F.Column:
    """Labelled posts kept out of training to measure accuracy: post_id mod 5 is 0."""
    return F.pmod(post_id, F.lit(5)) == 0


def text_features(posts: DataFrame, lexicon: Lexicon | LexiconTable) -> DataFrame:
    """Features computed from the text alone: lenient words plus the word-list tally."""
    if isinstance(lexicon, LexiconTable):
        scored = score_by_join(posts, lexicon.entries)
        withwords = scored.select(
            *posts.columns, F.col("lenient_tokens").alias("words"),
            F.col("positives").cast("double").alias("f_pos"), F.col("negatives").cast("double").alias("f_neg"),
        )
    else:
        words = text.lenient_tokens(text.tokenize(F.col("text")), lexicon.sorted("stop"))
        pos, neg = lexicon.sorted("positive"), lexicon.sorted("negative")
        withwords = posts.withColumn("words", words)
        withwords = withwords.select(
            "*",
            sentiment.count_positive(F.col("words"), pos).cast("double").alias("f_pos"),
            sentiment.count_negative(F.col("words"), pos, neg).cast("double").alias("f_neg"),
        )
    balance = F.col("f_pos") - F.col("f_neg")
    return withwords.select(
        "*",
        (balance > 0).cast("double").alias("f_lex_pos"),
        (balance < 0).cast("double").alias("f_lex_neg"),
    )


def classifier_pipeline(reg: float = 0.01, max_iter: int = 30) -> Pipeline:
    """Hashed words plus the word-list tally into a multinomial logistic regression.

    Features are not standardised: scaling would blow up rare binary word
    features until they drown the word-list signal.
    """
    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="f_words", numFeatures=HASH_FEATURES, binary=True),
        VectorAssembler(inputCols=["f_words", "f_pos", "f_neg", "f_lex_pos", "f_lex_neg"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="class", family="multinomial",
                           regParam=reg, elasticNetParam=0.0, maxIter=max_iter, standardization=False),
    ])


def _class_label(col: F.Column) -> F.Column:
    return (
        F.when(col == CLASS_OF[POSITIVE], F.lit(POSITIVE))
        .when(col == CLASS_OF[NEGATIVE], F.lit(NEGATIVE))
        .otherwise(F.lit(NEUTRAL))
    )


def train(spark: SparkSession, folder: str, lexicon: Lexicon):
    """Fit on labelled posts outside the held-out set; returns (model, labelled features)."""
    gold = text_features(gold_labelled_posts(spark, folder), lexicon)
    gold = gold.withColumn(
        "class", F.when(F.col("gold_label") == POSITIVE, CLASS_OF[POSITIVE])
        .when(F.col("gold_label") == NEGATIVE, CLASS_OF[NEGATIVE]).otherwise(CLASS_OF[NEUTRAL])
    )
    model = classifier_pipeline().fit(gold.where(~held_out(F.col("post_id"))))
    return model, gold


def predict(model, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select(
        "*",
        _class_label(F.col("prediction")).alias("label"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def sentiment_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Label every distinct post with a classifier trained on consensus labels."""
    lex = common.lexicon(spark, folder)
    model, _gold = train(spark, folder, lex)
    posts = dedupe_posts(spread(common.statuses(spark, folder, ["post_id", "text"])))
    return predict(model, text_features(posts, lex)).select("post_id", "label", "confidence")


def classifier_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of the classifier beside the word lists' lenient labels."""
    lex = common.lexicon(spark, folder)
    model, gold = train(spark, folder, lex)
    held = predict(model, gold.where(held_out(F.col("post_id"))))
    lexicon_label = sentiment.label_from_balance(F.col("f_pos") - F.col("f_neg"))
    return held.agg(
        F.count(F.lit(1)).alias("held_out_posts"),
        F.avg((F.col("label") == F.col("gold_label")).cast("double")).alias("classifier_accuracy"),
        F.avg((lexicon_label == F.col("gold_label")).cast("double")).alias("lexicon_accuracy"),
    )


def lexicon_candidates(spark: SparkSession, folder: str, min_posts: int = 5,
                       min_log_odds: float = 1.0, prior: float = 1.0) -> DataFrame:
    """Words of labelled posts that lean clearly positive or negative and no list holds.

    Each distinct word counts once per post. The score is the smoothed log-odds
    of a word's share of Positive posts against its share of Negative posts;
    words on any list, rarer than ``min_posts``, or weaker than
    ``min_log_odds`` are left out.
    """
    lex = common.lexicon(spark, folder)
    gold = scoring.with_lenient_tokens(gold_labelled_posts(spark, folder), lex, "words")
    words = explode_kept(gold, F.array_distinct("words"), "word", "gold_label")
    if isinstance(lex, LexiconTable):
        words = words.join(lex.entries.select("word").distinct(), "word", "left_anti")
    elif lex.all_words:
        words = words.where(~in_words(F.col("word"), lex.all_words))
    words = words.where(text.is_alpha_word(F.col("word")))
    per_word = words.groupBy("word").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("gold_label") == POSITIVE).alias("positive_posts"),
        F.count_if(F.col("gold_label") == NEGATIVE).alias("negative_posts"),
        F.count_if(F.col("gold_label") == NEUTRAL).alias("neutral_posts"),
    )
    # Two numbers: how many labelled posts are Positive and Negative.
    totals = gold.agg(
        F.count_if(F.col("gold_label") == POSITIVE).alias("n_pos"),
        F.count_if(F.col("gold_label") == NEGATIVE).alias("n_neg"),
    ).first()
    log_odds = (
        F.log((F.col("positive_posts") + prior) / F.lit(totals["n_pos"] + 2 * prior))
        - F.log((F.col("negative_posts") + prior) / F.lit(totals["n_neg"] + 2 * prior))
    )
    scored = per_word.withColumn("log_odds", log_odds)
    return scored.where((F.col("posts") >= min_posts) & (F.abs("log_odds") >= min_log_odds)).select(
        "word",
        F.when(F.col("log_odds") > 0, F.lit("positive")).otherwise(F.lit("negative")).alias("proposed_list"),
        "posts", "positive_posts", "negative_posts", "neutral_posts", "log_odds",
    )
