"""Models trained with Spark ML on post text and author fields.

Training and scoring are distributed: features are hashed (no vocabulary
to collect), and the estimators are Spark ML's own.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.text import clean_text_col, has_retweet_marker, mentions_col
from feedloom.session import fresh_dir

LANGUAGE_FEATURES = 1 << 15
POPULARITY_FEATURES = 1 << 16
POPULARITY_COLUMNS = ["is_retweet", "log_followers", "log_friends", "no_followers"]  # beside the hashed tokens


def language_label(lang_col):
    """Profile language lower-cased and cut at the first '-' ('en-gb' and 'EN' become 'en')."""
    return F.substring_index(F.lower(lang_col), "-", 1)


def fit_language_model(train: DataFrame, text: str = "text", label: str = "label") -> PipelineModel:
    """Multinomial naive Bayes over hashed character 1- to 3-grams of the lower-cased text."""
    chars = RegexTokenizer(inputCol="lower_text", outputCol="chars", pattern="", gaps=True, toLowercase=False, minTokenLength=1)
    bi = NGram(n=2, inputCol="chars", outputCol="bigrams")
    tri = NGram(n=3, inputCol="chars", outputCol="trigrams")
    tf1 = HashingTF(inputCol="chars", outputCol="f1", numFeatures=LANGUAGE_FEATURES)
    tf2 = HashingTF(inputCol="bigrams", outputCol="f2", numFeatures=LANGUAGE_FEATURES)
    tf3 = HashingTF(inputCol="trigrams", outputCol="f3", numFeatures=LANGUAGE_FEATURES)
    indexer = StringIndexer(inputCol=label, outputCol="label_index")
    nb = NaiveBayes(featuresCol="features", labelCol="label_index", smoothing=0.5, modelType="multinomial")
    words = RegexTokenizer(inputCol="lower_text", outputCol="words", pattern=r"[^\p{L}]+", gaps=True, toLowercase=False)
    tfw = HashingTF(inputCol="words", outputCol="fw", numFeatures=LANGUAGE_FEATURES)
    assemble = VectorAssembler(inputCols=["f1", "f2", "f3", "fw"], outputCol="features")
    stages = [chars, bi, tri, words, tf1, tf2, tf3, tfw, assemble, indexer, nb]
    return Pipeline(stages=stages).fit(language_text(train, text))


def language_text(df: DataFrame, text: str = "text") -> DataFrame:
    """The text the language model reads: links, mentions, tags and markup removed, lower case."""
    steps = ["retweet_marker", "html", "urls", "mentions", "hashtags", "tabs", "spaces"]
    cleaned = F.coalesce(clean_text_col(F.col(text), steps), F.lit(""))
    return df.withColumn("lower_text", F.concat(F.lit(" "), F.lower(cleaned), F.lit(" ")))


def predict_language(model: PipelineModel, posts: DataFrame, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, one of the labels seen in training."""
    indexer = model.stages[-2]
    to_label = IndexToString(inputCol="prediction", outputCol="lang_pred", labels=indexer.labels)
    scored = model.transform(language_text(posts, text))
    return to_label.transform(scored)


def _bucket(name: str, value) -> "F.Column":
    """A token naming the power-of-two band of a count, so a linear model can fit bands."""
    band = F.when(value.isNull(), F.lit("none")).otherwise(
        F.floor(F.log2(value.cast("double") + 1)).cast("int").cast("string")
    )
    return F.concat(F.lit(name + ":"), band)


def popularity_features(df: DataFrame) -> DataFrame:
    """Author, time and text features for the popularity model.

    Time zone, hour, link presence and the bands of follower, friend,
    length, tag and mention counts become hashed tokens; log counts and a standalone
    retweet marker are numeric columns.  The marker is the strongest single
    signal: a retweet carries the original post's counter.
    """
    hour = F.coalesce(F.substring("time_of_day", 1, 2).try_cast("int"), F.lit(-1))
    text = F.coalesce(F.col("text"), F.lit(""))
    tags = F.split(F.lower(F.coalesce(F.col("hashtags"), F.lit(""))), " ")
    return df.select(
        "*",
        has_retweet_marker(F.col("text")).cast("double").alias("is_retweet"),
        F.log1p(F.coalesce(F.col("followers").cast("double"), F.lit(0.0))).alias("log_followers"),
        F.log1p(F.coalesce(F.col("friends").cast("double"), F.lit(0.0))).alias("log_friends"),
        F.col("followers").isNull().cast("double").alias("no_followers"),
        F.concat(
            F.array(
                F.concat(F.lit("tz:"), F.coalesce(F.col("time_zone"), F.lit("none"))),
                F.concat(F.lit("hour:"), hour.cast("string")),
                _bucket("followers", F.col("followers")),
                _bucket("friends", F.col("friends")),
                _bucket("length", F.length(text)),
                _bucket("tags", F.size(F.filter(tags, lambda t: t != F.lit("")))),
                _bucket("mentions", F.size(mentions_col(text))),
                F.concat(F.lit("link:"), F.regexp_like(text, F.lit("(?i)https?://")).cast("string")),
            ),
        ).alias("tokens"),
    )


def fit_popularity_model(train: DataFrame, label: str = "label") -> PipelineModel:
    """Logistic regression on hashed tokens and scaled author counts, from rows with ``popularity_features``."""
    tf = HashingTF(inputCol="tokens", outputCol="token_features", numFeatures=POPULARITY_FEATURES)
    assemble = VectorAssembler(
        inputCols=["token_features", *POPULARITY_COLUMNS],
        outputCol="features",
    )
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01, elasticNetParam=0.0)
    # A freshly fitted regression keeps its training summary, and with it the session, which can't be sent to
    # executors once it has observed a query.  A stored model has no summary.
    stored = f"{fresh_dir(train.sparkSession, 'models')}/popularity"
    Pipeline(stages=[tf, assemble, lr]).fit(train).save(stored)
    return PipelineModel.load(stored)


def score_popularity(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Add ``score``, the model's probability that a post is popular, to rows with ``popularity_features``."""
    scored = model.transform(posts)
    return scored.withColumn("score", vector_to_array(F.col("probability"))[1])
