"""Tables by day, kept current from a raw table that a stream fills.

Ingest (``streaming.ingest``) logs the days that each micro-batch held.  A
table derived from the raw table logs, for each day, the newest micro-batch
there was when the day was last computed.  Days with newer posts are computed
again from the raw table and replaced as a whole, so late posts count like any
other, a rerun changes nothing, and no stream holds posts in its state.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import schemas
from feedloom.operators import index as ix
from feedloom.operators.text import post_sentences
from feedloom.sources.tables import by_day, read_raw
from feedloom.streaming.ingest import beside
from feedloom.streaming.sinks import BATCH, write_batch

INDEXES = {"hashtag": schemas.HASHTAG_INDEX, "word": schemas.WORD_INDEX, "pattern": schemas.PATTERN_INDEX}


def _newest_batch(spark: SparkSession, log_root: str) -> dict[dt.date, str]:
    """The newest micro-batch named for each day of a log: one small row a day."""
    log = spark.read.schema(f"day date, {BATCH} string").parquet(log_root)
    return {r["day"]: r["newest"] for r in log.groupBy("day").agg(F.max(BATCH).alias("newest")).collect()}


def days_to_build(spark: SparkSession, raw_root: str, log_root: str, finished: bool) -> tuple[list[dt.date], str]:
    """(days with posts that ``log_root`` has not seen, newest micro-batch).

    ``finished`` leaves out the newest day: a day has ended once a post of a
    later day has arrived.
    """
    write_batch(spark.createDataFrame([], "day date"), log_root, "")
    arrived, built = _newest_batch(spark, beside(raw_root, "days")), _newest_batch(spark, log_root)
    days = sorted(d for d, batch in arrived.items() if batch > built.get(d, ""))
    return [d for d in days if not finished or d < max(arrived)], max(arrived.values(), default="")


def update_days(
    spark: SparkSession, raw_root: str, root: str, make: Callable[[DataFrame], DataFrame], finished: bool = False
) -> list[dt.date]:
    """Replace the days of the table at ``root`` that have new posts by ``make`` of their raw rows; returns these days."""
    days, newest = days_to_build(spark, raw_root, f"{root}_log", finished)
    by_day(make(read_raw(spark, raw_root, days))).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("day").parquet(root)
    if days:
        write_batch(spark.createDataFrame([(d,) for d in days], "day date"), f"{root}_log", newest)
    return days


def emit_finished_days(
    spark: SparkSession, raw_root: str, kind: str, root: str, lexicon: DataFrame | None = None
) -> list[dt.date]:
    """Write the ``kind`` index ('hashtag', 'word' or 'pattern') of every day that has ended.

    The word index needs the ``lexicon``.  A late post brings the index of its
    day up to date at the next call.
    """
    make = {
        "hashtag": ix.hashtag_index,
        "word": lambda raw: ix.word_index(post_sentences(raw), lexicon),
        "pattern": lambda raw: ix.pattern_index(post_sentences(raw)),
    }[kind]
    return update_days(spark, raw_root, root, make, finished=True)


def read_daily_index(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The days written so far by ``emit_finished_days``."""
    return spark.read.schema(INDEXES[kind]).parquet(root).select(*INDEXES[kind].names)


def update_hashtag_counts(spark: SparkSession, raw_root: str, root: str) -> list[dt.date]:
    """Bring distinct posts and retweet totals per (day, hashtag) up to date."""
    return update_days(
        spark, raw_root, root, lambda raw: ix.inverted_index(ix.hashtag_occurrences(raw), ["day", "hashtag"], with_ids=False)
    )


def read_hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    """(day, hashtag, post_count, retweet_sum) as last updated."""
    table = spark.read.schema("hashtag string, post_count bigint, retweet_sum bigint, day date").parquet(root)
    return table.select("day", "hashtag", "post_count", "retweet_sum")
