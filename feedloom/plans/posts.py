"""Jobs over landed posts: ingest into the raw table and its per-post steps.

Each job takes the session and the folder holding the input tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.operators import ingest
from feedloom.operators.terms import match_terms
from feedloom.plans import common
from feedloom.session import fresh_dir
from feedloom.sources.tables import append_raw, read_raw


def batch_id_for(source: str) -> str:
    """A stable batch id for a batch load, so reloading the same source adds no rows."""
    return "load-" + hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]


def ingest_posts_batch(spark: SparkSession, folder: str, lang: str = "en", root: str | None = None) -> DataFrame:
    """Append the landed posts of ``lang`` authors to the day-partitioned raw table at ``root``, or to a fresh one.

    The batch id is derived from the source, so loading the same source
    again replaces its own files instead of adding rows.  The table is read
    back and returned.
    """
    root = root or f"{fresh_dir(spark, 'raw')}/posts_raw"
    source = common.feed_posts(spark, folder)
    rows = ingest.raw_posts(source, lang=lang)
    batch = batch_id_for(f"{folder}/feed_posts:{lang}")
    append_raw(rows, root, batch)
    return read_raw(spark, root)


def post_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Parse created_at of every distinct landed line into event_time, day and time_of_day."""
    posts = common.feed_posts(spark, folder).where(F.col("created_at").isNotNull())
    dated = ingest.with_event_time(ingest.spread_lines(posts.select("line_id", "created_at")))
    return ingest.distinct_lines(dated).select(
        "line_id", "created_at", "event_time", "day", "time_of_day"
    )


def post_content_id(spark: SparkSession, folder: str) -> DataFrame:
    """The content id of every distinct landed post with text, any language."""
    posts = ingest.spread_lines(common.feed_posts(spark, folder).where(F.col("text").isNotNull()))
    flat = ingest.with_event_time(ingest.flatten_posts(posts))
    return ingest.distinct_lines(ingest.with_content_id(flat)).select("line_id", "post_id")


def flatten_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Flat fields of every distinct landed post with text, any language."""
    posts = ingest.spread_lines(common.feed_posts(spark, folder).where(F.col("text").isNotNull()))
    return ingest.distinct_lines(ingest.flatten_posts(posts)).select("line_id", *ingest.FLAT_COLUMNS)


def filter_language(spark: SparkSession, folder: str, lang: str = "en") -> DataFrame:
    """Landed rows whose author's profile language is exactly ``lang``; copies kept."""
    posts = ingest.filter_language(common.feed_posts(spark, folder), lang)
    return posts.select(
        "line_id",
        "received_at",
        F.col("user.screen_name").alias("screen_name"),
        F.col("user.lang").alias("lang"),
        "text",
    )


def filter_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct posts whose text contains an active tracked term, with the matching term ids."""
    posts = common.feed_posts(spark, folder).where(F.col("text").isNotNull()).select("line_id", "text")
    matched = match_terms(ingest.spread_lines(posts), common.tracked_terms(spark, folder))
    return ingest.distinct_lines(matched.where(F.size("term_ids") > 0))


def clean_post_text(spark: SparkSession, folder: str, steps: list[str] | None = None) -> DataFrame:
    """Cleaned text of every distinct landed post with text, any language; empty results dropped."""
    from feedloom.operators.text import clean_text

    posts = common.feed_posts(spark, folder).where(F.col("text").isNotNull()).select("line_id", "text")
    cleaned = clean_text(ingest.distinct_lines(posts), steps=steps)
    return cleaned.select("line_id", "clean_text")


def _cleaned(spark: SparkSession, folder: str) -> DataFrame:
    from feedloom.operators.text import clean_text

    posts = common.feed_posts(spark, folder).where(F.col("text").isNotNull()).select("line_id", "text")
    return clean_text(ingest.distinct_lines(posts), drop_empty=False).select("line_id", "clean_text")


def split_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered lower-case sentences of every distinct landed post, any language."""
    from feedloom.operators import text as tx

    return tx.split_sentences(_cleaned(spark, folder)).select("line_id", "sentence_no", "sentence")


def explode_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every word occurrence with its sentence and position."""
    from feedloom.operators import text as tx

    sentences = tx.split_sentences(_cleaned(spark, folder))
    return tx.explode_words(sentences).select("line_id", "sentence_no", "word_no", "word")


def explode_trigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Every run of three consecutive words within a sentence."""
    from feedloom.operators import text as tx

    sentences = tx.split_sentences(_cleaned(spark, folder))
    return tx.explode_trigrams(sentences).select("line_id", "sentence_no", "start_no", "first", "second", "last")


def explode_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Every tag of every distinct landed post with text, case kept, with its position."""
    from feedloom.operators import text as tx

    posts = ingest.spread_lines(common.feed_posts(spark, folder).where(F.col("text").isNotNull()))
    flat = ingest.distinct_lines(ingest.flatten_posts(posts).select("line_id", "hashtags"))
    return tx.explode_hashtags(flat).select("line_id", "tag_no", "hashtag")


def write_raw_bounded_files(
    spark: SparkSession, folder: str, rows_per_file: int = 10_000, fmt: str = "parquet"
) -> DataFrame:
    """Write raw posts into a fresh folder in day folders of bounded files; report rows and files per day."""
    root = f"{fresh_dir(spark, 'bounded')}/posts_raw"
    rows = ingest.raw_posts(common.feed_posts(spark, folder))
    append_raw(rows, root, batch_id_for(f"{folder}/feed_posts"), rows_per_file=rows_per_file, fmt=fmt)
    if fmt == "text":
        stored = spark.read.option("lineSep", "\n").text(root).select("day", F.col("_metadata.file_path").alias("file"))
    else:
        stored = read_raw(spark, root).select("day", F.col("_metadata.file_path").alias("file"))
    return stored.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("file").alias("files")
    )


def archive_raw_day(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """Copy the earliest raw day to a second location, verified by row count."""
    from feedloom.plans.daily import raw_days
    from feedloom.sources.tables import archive_day

    rows = ingest.raw_posts(common.feed_posts(spark, folder))
    root = f"{fresh_dir(spark, 'archive')}/posts_raw"
    append_raw(rows, root, batch_id_for(f"{folder}/feed_posts"))
    raw = read_raw(spark, root)
    days = raw_days(raw)
    dest = destination or f"{fresh_dir(spark, 'archive-copy')}/posts_raw"
    schema = T.StructType(
        [
            T.StructField("day", T.DateType()),
            T.StructField("source_rows", T.LongType()),
            T.StructField("copied_rows", T.LongType()),
        ]
    )
    if not days:
        return spark.createDataFrame([], schema)
    day = days[0]
    source_rows, copied_rows = archive_day(spark, raw, dest, day)
    return spark.createDataFrame([(day, source_rows, copied_rows)], schema)

