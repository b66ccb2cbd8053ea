"""Jobs that build, publish and query the daily tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import schemas
from feedloom.functions.text import split_tags_col
from feedloom.functions.timefmt import utc_instant, week_start
from feedloom.operators import index as ix
from feedloom.operators import search
from feedloom.operators.ingest import raw_posts
from feedloom.operators.text import post_sentences
from feedloom.plans import common
from feedloom.plans.daily import backfill_days, build_all_languages, run_daily_job
from feedloom.plans.posts import batch_id_for
from feedloom.session import fresh_dir
from feedloom.sources.tables import (
    append_raw,
    export_tsv,
    fresh_database,
    publish_days,
    read_raw,
    read_tsv_export,
)


def _publish(spark: SparkSession, df: DataFrame, table: str, name: str) -> DataFrame:
    db = fresh_database(spark, name)
    fq = f"{db}.{table}"
    publish_days(spark, df, fq, schemas.DERIVED_TABLES[table], count=False, dealt=table != "post_sentences")
    return spark.table(fq)


def ingested_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed posts into a fresh raw table and read it back."""
    root = f"{fresh_dir(spark, 'raw')}/posts_raw"
    append_raw(common.raw(spark, folder), root, batch_id_for(f"{folder}/feed_posts:en"))
    return read_raw(spark, root)


def daily_post_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the sentence table of all days and return it."""
    sentences = post_sentences(common.raw(spark, folder))
    published = _publish(spark, sentences, "post_sentences", "sentences")
    return published.select("day", "post_id", "sentence", "hashtags", "retweets")


def multilingual_daily_build(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the day tables of every profile language; return the word index of all of them."""
    posts = common.feed_posts(spark, folder).where("user.lang != ''")
    root = fresh_dir(spark, "languages")
    raw_posts(posts, lang=None, keep=("line_id", "lang")).write.parquet(f"{root}/posts")
    database = fresh_database(spark, "languages")
    build_all_languages(spark, spark.read.parquet(f"{root}/posts"), common.lexicon(spark, folder), database)
    index = spark.table(f"{database}.word_index")
    return index.select("lang", "day", *[c for c in index.columns if c not in ("lang", "day")])


def daily_word_index(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the daily word index with part-of-speech flags and return it."""
    sentences = post_sentences(common.raw(spark, folder))
    index = ix.word_index(sentences, common.lexicon(spark, folder))
    published = _publish(spark, index, "word_index", "words")
    return published.select(*[f.name for f in schemas.WORD_INDEX.fields])


def daily_pattern_index(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the daily three-word pattern index and return it."""
    index = ix.pattern_index(post_sentences(common.raw(spark, folder)))
    published = _publish(spark, index, "pattern_index", "patterns")
    return published.select(*[f.name for f in schemas.PATTERN_INDEX.fields])


def daily_hashtag_index(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the daily hashtag index and return it."""
    index = ix.hashtag_index(common.raw(spark, folder))
    published = _publish(spark, index, "hashtag_index", "hashtags")
    return published.select(*[f.name for f in schemas.HASHTAG_INDEX.fields])


def daily_build_all(spark: SparkSession, folder: str, days: list[dt.date] | None = None) -> DataFrame:
    """Ingest, then run the daily job for every day present; rows per (table, day)."""
    raw = ingested_raw(spark, folder)
    db = fresh_database(spark, "daily")
    return run_daily_job(spark, raw, common.lexicon(spark, folder), db, days=days)


def backfill_day_range(
    spark: SparkSession, folder: str, first: str = "2024-03-05", last: str = "2024-03-11"
) -> DataFrame:
    """Build the four tables for every day from ``first`` to ``last`` in one run."""
    raw = ingested_raw(spark, folder)
    db = fresh_database(spark, "backfill")
    lo, hi = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return backfill_days(spark, raw, common.lexicon(spark, folder), db, lo, hi)


def publish_derived_day(spark: SparkSession, folder: str, day: str = "2024-03-15") -> DataFrame:
    """Publish one day of the hashtag index twice in a row; return that day from the catalog."""
    target = dt.date.fromisoformat(day)
    db = fresh_database(spark, "publish")
    table = f"{db}.hashtag_index"
    raw = common.raw(spark, folder).where(F.col("day") == F.lit(target))
    for _ in range(2):
        publish_days(spark, ix.hashtag_index(raw), table, schemas.HASHTAG_INDEX, [target])
    return spark.table(table).where(F.col("day") == F.lit(target)).select(
        *[f.name for f in schemas.HASHTAG_INDEX.fields]
    )


def export_indexes_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the daily hashtag index as tab-separated text in day folders; read the lines back."""
    root = f"{fresh_dir(spark, 'export')}/hashtag_index"
    index = ix.hashtag_index(common.raw(spark, folder))
    export_tsv(index, root, ["hashtag", "post_count", "post_ids", "retweet_sum"])
    return read_tsv_export(spark, root)


def weekly_hashtag_index(spark: SparkSession, folder: str) -> DataFrame:
    """The hashtag index per calendar week (Monday start), distinct posts over the week."""
    occ = ix.hashtag_occurrences(common.raw(spark, folder)).withColumn("week_start", week_start(F.col("day")))
    return ix.inverted_index(occ, ["week_start", "hashtag"]).select(
        "week_start", "hashtag", "post_count", "post_ids", "retweet_sum"
    )


def weekly_word_index(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct posts and retweets per word and calendar week, without id lists."""
    occ = ix.word_occurrences(post_sentences(common.raw(spark, folder)))
    occ = occ.withColumn("week_start", week_start(F.col("day")))
    return ix.inverted_index(occ, ["week_start", "word"], with_ids=False).select(
        "week_start", "word", "post_count", "retweet_sum"
    )


def word_counts_without_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct posts and retweets per day and word, with no id lists held anywhere."""
    occ = ix.word_occurrences(post_sentences(common.raw(spark, folder)))
    return ix.inverted_index(occ, ["day", "word"], with_ids=False).select(
        "day", "word", "post_count", "retweet_sum"
    )


def word_lookup_posts(
    spark: SparkSession, folder: str, words: tuple[str, ...] = ("data", "news", "big")
) -> DataFrame:
    """For each listed word, every (day, post_id) in its word index entry."""
    wanted = [w.lower() for w in words]
    sentences = post_sentences(common.raw(spark, folder))
    occ = ix.word_occurrences(sentences).where(F.col("word").isin(wanted))
    return occ.select("word", "day", "post_id").distinct()


def tag_parts_of_speech(spark: SparkSession, folder: str) -> DataFrame:
    """Part-of-speech flags of every distinct word of the dated raw posts."""
    occ = ix.word_occurrences(post_sentences(common.raw(spark, folder)))
    words = occ.select("word").distinct()
    return ix.tag_parts_of_speech(words, common.lexicon(spark, folder)).select(
        "word", *schemas.PARTS_OF_SPEECH
    )


def hashtag_lookup_posts(spark: SparkSession, folder: str, tag: str = "morrowfest") -> DataFrame:
    """Every dated raw row carrying ``tag`` in any letter case."""
    raw = common.raw(spark, folder).where(F.col("day").isNotNull())
    folded = F.transform(split_tags_col(F.col("hashtags")), lambda t: F.lower(t))
    return raw.where(F.array_contains(folded, F.lower(F.lit(tag)))).select(
        "day", "post_id", "screen_name", "retweets", "text"
    )


def refresh_late_days(spark: SparkSession, folder: str, cutoff: str = "2024-03-20 00:00:00") -> DataFrame:
    """Append posts received since ``cutoff`` and rebuild only the days they touch.

    The raw table and the derived tables first hold what was received before
    the cutoff.  The new rows are appended as their own batch; the touched
    days are their distinct days, however old.  Returns, per touched day,
    the raw rows it holds after the refresh.
    """
    from feedloom.plans.daily import refresh_days

    limit = utc_instant(cutoff)
    posts = common.feed_posts(spark, folder)
    root = f"{fresh_dir(spark, 'raw')}/posts_raw"
    # Copies of a line agree in their arrival, so each part can be taken before copies are brought together.
    append_raw(raw_posts(posts.where(F.col("received_at") < limit)), root, "before-cutoff")
    lexicon = common.lexicon(spark, folder)
    db = fresh_database(spark, "refresh")
    run_daily_job(spark, read_raw(spark, root), lexicon, db)
    new_rows = raw_posts(posts.where(F.col("received_at") >= limit))
    touched = refresh_days(spark, root, new_rows, lexicon, db, "since-cutoff")
    raw = read_raw(spark, root)
    return raw.where(F.col("day").isin(touched)).groupBy("day").agg(F.count(F.lit(1)).alias("raw_rows"))


def ranked_post_search(spark: SparkSession, folder: str, posts: int = 20) -> DataFrame:
    """Store an index of word frequencies, and find in it the posts that best match each active tracked term."""
    stored = f"{fresh_dir(spark, 'search')}/word_frequencies"
    # Sorted by word, so that a search reads only the parts that hold its words.  A common word takes several parts.
    search.word_frequencies(common.raw(spark, folder)).repartitionByRange("word", "post_id").sortWithinPartitions("word").write.parquet(stored)
    queries = search.query_words(common.tracked_terms(spark, folder).where("active"), "term_id", "term")
    return search.ranked_search(spark.read.parquet(stored), queries, "term_id", posts)
