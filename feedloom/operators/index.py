"""Inverted indexes and the part-of-speech lookup.

``inverted_index`` aggregates in two steps.  The first groups by key and
post, which spreads even the hottest key (a common word, or the tag of an
account writing a tenth of all posts) over many tasks by post id and
pre-sums its retweets.  The daily indexes bring each post's rows together
before they take them apart into words, so this step moves no occurrence.
The second groups by key alone.  There the daily indexes deal keys by day and
key group, so that their tables can be written as they come: the long lists of
ids are not moved once more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.text import split_tags_col, words_col
from feedloom.functions.text import trigrams_col
from feedloom.schemas import PARTS_OF_SPEECH


KEY_GROUPS = 16  # parts into which a day's keys are dealt


def posts_together(df: DataFrame) -> DataFrame:
    """Rows of one day and post in one partition."""
    return df.repartition("day", "post_id")


def inverted_index(
    df: DataFrame,
    keys: Sequence[str],
    with_ids: bool = True,
    id_column: str = "post_id",
    value_column: str = "retweets",
    by_day: bool = False,
) -> DataFrame:
    """Per key: post_count (distinct ids), post_ids (sorted, space-joined) and retweet_sum.

    retweet_sum adds ``value_column`` over every occurrence, skipping nulls, and
    is null when all are null.  ``with_ids=False`` leaves out post_ids.
    ``by_day`` leaves few days in each partition, as a table by day is written;
    ``day`` is among the keys then.
    """
    keys = list(keys)
    per_post = df.groupBy(*keys, id_column).agg(F.sum(value_column).alias("_sum"))
    measures = [F.count(F.lit(1)).alias("post_count")]
    if with_ids:
        measures.append(
            F.array_join(F.array_sort(F.collect_list(id_column)), " ").alias("post_ids")
        )
    measures.append(F.sum("_sum").cast("long").alias("retweet_sum"))
    if not by_day:
        return per_post.groupBy(*keys).agg(*measures)
    group = F.pmod(F.xxhash64(*[k for k in keys if k != "day"]), F.lit(KEY_GROUPS))
    # Content ids are digests in hex: half as long while they travel.  Any other id stays as it is.
    digest = F.when(F.regexp_like(id_column, F.lit("^[0-9a-f]{32}$")), F.unhex(id_column))
    short = per_post.select(*keys, "_sum", group.alias("_group"), digest.alias("_digest"), F.when(digest.isNull(), F.col(id_column)).alias("_other"))
    whole_id = F.coalesce("_other", F.lower(F.hex("_digest"))).alias(id_column)
    dealt = short.repartition("day", "_group").select(*keys, "_sum", "_group", whole_id)
    return dealt.groupBy("_group", *keys).agg(*measures).drop("_group")


def lexicon_flags(lexicon: DataFrame) -> DataFrame:
    """One row per lemma with a boolean flag per part of speech; repeats change nothing."""
    return lexicon.groupBy(F.col("lemma").alias("word")).agg(
        *[F.max(F.col("pos") == F.lit(p)).alias(p) for p in PARTS_OF_SPEECH]
    )


def tag_parts_of_speech(df: DataFrame, lexicon: DataFrame, column: str = "word") -> DataFrame:
    """Add adj, adv, verb and noun flags by exact match of ``column`` on lexicon lemmas.

    Words missing from the lexicon keep all flags false.  Apply it after
    aggregating, so each distinct word is looked up once.
    """
    flags = lexicon_flags(lexicon)
    joined = df.join(flags, df[column] == flags["word"], "left")
    cols = [df[c] for c in df.columns]
    return joined.select(
        *cols, *[F.coalesce(flags[p], F.lit(False)).alias(p) for p in PARTS_OF_SPEECH]
    )


def word_occurrences(sentences: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(day, post_id, word, retweets) for every word occurrence of the sentences."""
    return sentences.select(
        *by, "day", "post_id", F.explode(words_col(F.col("sentence"))).alias("word"), "retweets"
    )


def pattern_occurrences(sentences: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(day, post_id, first, second, last, retweets) for every three-word run."""
    return sentences.select(
        *by,
        "day",
        "post_id",
        F.inline(trigrams_col(words_col(F.col("sentence")))),
        "retweets",
    ).drop("start_no")


def hashtag_occurrences(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(day, post_id, hashtag, retweets) for every tag of the raw posts with a day."""
    return raw.where(F.col("day").isNotNull()).select(
        *by, "day", "post_id", F.explode(split_tags_col(F.col("hashtags"))).alias("hashtag"), "retweets"
    )


def word_index(sentences: DataFrame, lexicon: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The daily word index with part-of-speech flags, kept apart for each value of the columns ``by``."""
    index = inverted_index(word_occurrences(posts_together(sentences), by), [*by, "day", "word"], by_day=True)
    tagged = tag_parts_of_speech(index, lexicon)
    return tagged.select(
        *by, "day", "word", *PARTS_OF_SPEECH, "post_count", "post_ids", "retweet_sum"
    )


def pattern_index(sentences: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The daily index of three-word patterns, kept apart for each value of the columns ``by``."""
    index = inverted_index(pattern_occurrences(posts_together(sentences), by), [*by, "day", "first", "second", "last"], by_day=True)
    return index.select(*by, "day", "first", "second", "last", "post_count", "post_ids", "retweet_sum")


def hashtag_index(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The daily hashtag index, case kept, over raw posts (also those cleaning empties)."""
    index = inverted_index(hashtag_occurrences(posts_together(raw), by), [*by, "day", "hashtag"], by_day=True)
    return index.select(*by, "day", "hashtag", "post_count", "post_ids", "retweet_sum")
