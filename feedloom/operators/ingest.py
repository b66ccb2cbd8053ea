"""From landed posts to raw table rows: language filter, flattening, dating and ids.

Landed rows are hash-partitioned by line_id right after the filter.  That is
the one shuffle removing landed copies needs anyway; doing it first spreads
the per-row work (flattening, date parsing, hashing, text cleaning) over all
tasks even when the input is a single file, and the de-duplication that
follows finds its input already partitioned and adds no exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.ids import content_id
from feedloom.functions.text import line_feeds_to_spaces
from feedloom.functions.timefmt import parse_created_at, utc_day, utc_time_of_day
from feedloom.schemas import RAW_COLUMNS

FLAT_COLUMNS = [
    "screen_name",
    "lang",
    "time_zone",
    "followers_count",
    "friends_count",
    "country",
    "hashtags",
    "retweet_count",
    "text",
]


def spread_lines(df: DataFrame) -> DataFrame:
    """Hash-partition landed rows by line_id, so copies meet in one task."""
    return df.repartition("line_id")


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per line_id: rows landed twice are identical copies."""
    return df.dropDuplicates(["line_id"])


def filter_language(df: DataFrame, lang: str = "en", column: str = "user.lang") -> DataFrame:
    """Keep posts whose author's profile language equals ``lang`` exactly.

    Case and region matter ('EN' and 'en-gb' fail); a null language never matches.
    """
    return df.where(F.col(column) == F.lit(lang))


def joined_hashtags(entities_hashtags: Column) -> Column:
    """Entity texts in order up to the first null text, joined by one space; null if none."""
    texts = F.transform(entities_hashtags, lambda h: h["text"])
    first_null = F.array_position(F.transform(texts, lambda t: t.isNull()), F.lit(True))
    kept = F.when(first_null == 0, texts).otherwise(F.slice(texts, 1, first_null - 1))
    kept = F.transform(kept, line_feeds_to_spaces)
    return F.when(F.size(kept) > 0, F.array_join(kept, " "))


def flatten_posts(df: DataFrame) -> DataFrame:
    """Project nested posts onto flat fields with safe separators.

    Posts without text are dropped.  Every string has line feeds turned into
    spaces; time_zone also loses its tabs.  Counters are kept as given.
    Other input columns (line_id, post_key, received_at, created_at) are carried along.
    """
    carried = [c for c in ("line_id", "post_key", "received_at", "created_at") if c in df.columns]
    return df.where(F.col("text").isNotNull()).select(
        *carried,
        line_feeds_to_spaces(F.col("user.screen_name")).alias("screen_name"),
        line_feeds_to_spaces(F.col("user.lang")).alias("lang"),
        F.translate(F.col("user.time_zone"), "\n\t", "  ").alias("time_zone"),
        F.col("user.followers_count").alias("followers_count"),
        F.col("user.friends_count").alias("friends_count"),
        line_feeds_to_spaces(F.col("place.country_code")).alias("country"),
        joined_hashtags(F.col("entities.hashtags")).alias("hashtags"),
        F.col("retweet_count"),
        line_feeds_to_spaces(F.col("text")).alias("text"),
    )


def with_event_time(df: DataFrame, column: str = "created_at") -> DataFrame:
    """Add event_time (UTC instant), day (its UTC date) and time_of_day (HHmmss)."""
    return (
        df.withColumn("event_time", parse_created_at(F.col(column)))
        .withColumn("day", utc_day(F.col("event_time")))
        .withColumn("time_of_day", utc_time_of_day(F.col("event_time")))
    )


def with_content_id(df: DataFrame) -> DataFrame:
    """Add post_id: the MD5 of the nine flattened fields, independent of date and landing."""
    fields = [
        "screen_name",
        "time_zone",
        "followers_count",
        "friends_count",
        "time_of_day",
        "country",
        "hashtags",
        "retweet_count",
        "text",
    ]
    return df.withColumn("post_id", content_id([F.col(c) for c in fields]))


def to_raw_columns(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast flattened, dated and hashed posts to the raw table's columns."""
    return df.select(
        *keep,
        "post_id",
        "screen_name",
        "time_zone",
        F.col("followers_count").try_cast("int").alias("followers"),
        F.col("friends_count").try_cast("int").alias("friends"),
        "time_of_day",
        "country",
        "hashtags",
        F.col("retweet_count").try_cast("int").alias("retweets"),
        "text",
        "event_time",
        "day",
    )


def raw_rows(
    feed_posts: DataFrame,
    lang: str | None = "en",
    keep: tuple[str, ...] = ("line_id", "received_at"),
) -> DataFrame:
    """Raw table rows of landed posts, without removing landed copies.

    The per-row part of ``raw_posts``; streams use it after their own
    watermarked de-duplication.
    """
    posts = feed_posts.where(F.col("text").isNotNull())
    if lang is not None:
        posts = filter_language(posts, lang)
    return to_raw_columns(with_content_id(with_event_time(flatten_posts(posts))), keep=keep)


def raw_posts(
    feed_posts: DataFrame,
    lang: str | None = "en",
    keep: tuple[str, ...] = ("line_id", "received_at"),
) -> DataFrame:
    """Landed posts as raw table rows, one per line_id.

    ``lang=None`` skips the language filter.  The filter and all per-row
    derivation run before the de-duplication shuffle; ``keep`` names extra
    input columns to carry (line_id and received_at by default).
    """
    if "line_id" not in keep:
        raise ValueError("raw_posts needs line_id among the kept columns")
    posts = feed_posts.where(F.col("text").isNotNull())
    if lang is not None:
        posts = filter_language(posts, lang)
    return distinct_lines(raw_rows(spread_lines(posts), None, keep))
