"""Text operators: cleaning, sentences, words, three-word patterns and hashtags.

Generators use ``posexplode``/``inline`` over arrays built with built-in
higher-order functions, so no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.text import (
    clean_text_col,
    sentences_col,
    split_tags_col,
    trigrams_col,
    words_col,
)

POSTS_PER_TASK = 20_000


def clean_text(
    df: DataFrame,
    column: str = "text",
    steps: Sequence[str] | None = None,
    drop_empty: bool = True,
    output: str = "clean_text",
) -> DataFrame:
    """Add ``output``: ``column`` put through the ordered cleaning steps.

    With ``drop_empty`` rows whose cleaned text is empty are removed.
    """
    cleaned = clean_text_col(F.col(column), steps)
    if not drop_empty:
        return df.withColumn(output, cleaned)
    # A null filter would run the regex chain again; an empty array gives no row.
    kept = [F.col(f"`{c}`") for c in df.columns if c != output]
    return df.select(*kept, F.explode(F.array_compact(F.array(cleaned))).alias(output))


def split_sentences(df: DataFrame, column: str = "clean_text") -> DataFrame:
    """One row per sentence of the cleaned text: sentence_no (1-based) and sentence."""
    return df.select(
        *[c for c in df.columns if c != column],
        F.posexplode(sentences_col(F.col(column))).alias("sentence_no", "sentence"),
    ).withColumn("sentence_no", (F.col("sentence_no") + 1).cast("int"))


def explode_words(df: DataFrame, column: str = "sentence") -> DataFrame:
    """One row per word occurrence: word_no (1-based position) and word."""
    return df.select(
        *[c for c in df.columns if c != column],
        F.posexplode(words_col(F.col(column))).alias("word_no", "word"),
    ).withColumn("word_no", (F.col("word_no") + 1).cast("int"))


def explode_trigrams(df: DataFrame, column: str = "sentence") -> DataFrame:
    """One row per run of three consecutive words: start_no, first, second, last."""
    return df.select(
        *[c for c in df.columns if c != column],
        F.inline(trigrams_col(words_col(F.col(column)))),
    )


def explode_hashtags(df: DataFrame, column: str = "hashtags") -> DataFrame:
    """One row per tag of the joined hashtag field, case kept: tag_no (1-based) and hashtag."""
    return df.select(
        *[c for c in df.columns if c != column],
        F.posexplode(split_tags_col(F.col(column))).alias("tag_no", "hashtag"),
    ).withColumn("tag_no", (F.col("tag_no") + 1).cast("int"))


def spread_posts(df: DataFrame, posts: int, *by: str) -> DataFrame:
    """Hash-partition ``posts`` posts by the columns ``by``, few enough to a task for all their words to fit in memory.

    Taking posts apart multiplies their size, which adaptive execution can't foresee when it sizes partitions.
    """
    return df.repartition(max(posts // POSTS_PER_TASK, df.sparkSession.sparkContext.defaultParallelism), *by)


def post_sentences(raw: DataFrame, any_script: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """The sentence table: one row per sentence of each raw post with a day.

    Hashtags are lower-cased; repeated raw rows repeat their sentences.
    ``any_script`` keeps the letters of every script, not of English alone;
    ``by`` names further columns of the posts to carry.
    """
    dated = raw.where(F.col("day").isNotNull())
    return dated.select(
        *by,
        "day",
        "post_id",
        F.explode(sentences_col(clean_text_col(F.col("text"), any_script=any_script))).alias("sentence"),
        F.lower(F.col("hashtags")).alias("hashtags"),
        "retweets",
    )
