"""Daily reports over the raw posts and the derived indexes.

Reports on raw posts take them from the landed posts of ``folder``, or from
``stored``: a raw table that ingest has written (``read_raw``), which spares
each report the ingest steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.text import has_retweet_marker, mentions_col, split_tags_col, words_col
from feedloom.functions.timefmt import utc_hour, utc_midnight_after
from feedloom.operators import index as ix
from feedloom.operators.ingest import distinct_lines, spread_lines, with_event_time
from feedloom.operators.reports import folded, top_k, with_share
from feedloom.operators.terms import active_terms, match_terms
from feedloom.operators.text import post_sentences
from feedloom.operators import topics
from feedloom.plans import common
from feedloom.schemas import PARTS_OF_SPEECH


def _raw(spark: SparkSession, folder: str, stored: DataFrame | None) -> DataFrame:
    return common.raw(spark, folder) if stored is None else stored


def _dated_raw(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    return _raw(spark, folder, stored).where(F.col("day").isNotNull())


def _dated_posts_any_language(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct landed posts with text and a parseable date, any language."""
    posts = spread_lines(common.feed_posts(spark, folder).where(F.col("text").isNotNull()))
    dated = with_event_time(
        posts.select(
            "line_id",
            "received_at",
            "created_at",
            "text",
            F.col("user.screen_name").alias("screen_name"),
            F.col("user.lang").alias("lang"),
        )
    )
    return distinct_lines(dated).where(F.col("event_time").isNotNull())


def _word_counts(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """(day, word, post_count, retweet_sum) of the word index, without id lists."""
    occ = ix.word_occurrences(post_sentences(_raw(spark, folder, stored)))
    return ix.inverted_index(occ, ["day", "word"], with_ids=False)


def hashtag_top10_daily(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """Each day's ten hashtags with the most distinct posts; ties by code-point order."""
    counts = ix.inverted_index(ix.hashtag_occurrences(_raw(spark, folder, stored)), ["day", "hashtag"], with_ids=False)
    top = top_k(counts, ["day"], [F.col("post_count").desc(), F.col("hashtag")], 10)
    return top.select("day", "rank", "hashtag", "post_count", "retweet_sum")


def word_top20_daily(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """Each day's twenty words with the most distinct posts, with the noun flag."""
    top = top_k(_word_counts(spark, folder, stored), ["day"], [F.col("post_count").desc(), F.col("word")], 20)
    tagged = ix.tag_parts_of_speech(top, common.lexicon(spark, folder))
    return tagged.select("day", "rank", "word", "noun", "post_count", "retweet_sum")


def unknown_words_daily(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """Each day's fifty most used words missing from the part-of-speech dictionary."""
    tagged = ix.tag_parts_of_speech(_word_counts(spark, folder, stored), common.lexicon(spark, folder))
    unknown = tagged.where(~(F.col("adj") | F.col("adv") | F.col("verb") | F.col("noun")))
    top = top_k(unknown, ["day"], [F.col("post_count").desc(), F.col("word")], 50)
    return top.select("day", "rank", "word", "post_count")


def retweet_weighted_words(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """Each day's twenty words with the largest retweet totals."""
    counts = _word_counts(spark, folder, stored).where(F.col("retweet_sum").isNotNull())
    order = [F.col("retweet_sum").desc(), F.col("post_count").desc(), F.col("word")]
    return top_k(counts, ["day"], order, 20).select("day", "rank", "word", "retweet_sum", "post_count")


def word_pos_mix_daily(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """Index words per day and part of speech ('none' for unknown words)."""
    tagged = ix.tag_parts_of_speech(_word_counts(spark, folder, stored), common.lexicon(spark, folder))
    none = ~(F.col("adj") | F.col("adv") | F.col("verb") | F.col("noun"))
    labels = F.array_compact(
        F.array(
            *[F.when(F.col(p), F.lit(p)) for p in PARTS_OF_SPEECH],
            F.when(none, F.lit("none")),
        )
    )
    per_pos = tagged.select("day", F.explode(labels).alias("pos"), "post_count")
    return per_pos.groupBy("day", "pos").agg(
        F.count(F.lit(1)).alias("words"), F.sum("post_count").alias("post_count_sum")
    )


def emerging_words_daily(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """Words first seen on a day that are already used by at least three posts."""
    # A word has one row a day, so its window stays small.
    first_day = F.min("day").over(Window.partitionBy("word"))
    counts = _word_counts(spark, folder, stored).withColumn("first_day", first_day)
    return counts.where(
        (F.col("day") == F.col("first_day")) & (F.col("post_count") >= 3)
    ).select("day", "word", "post_count", "retweet_sum")


def sentence_length_histogram(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """Sentences and distinct posts per day and sentence length in words."""
    sentences = post_sentences(_raw(spark, folder, stored))
    sized = sentences.select("day", "post_id", F.size(words_col(F.col("sentence"))).alias("words"))
    return sized.groupBy("day", "words").agg(
        F.count(F.lit(1)).alias("sentences"), F.count_distinct("post_id").alias("posts")
    )


def hashtag_trend_vs_week(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """Daily distinct posts per case-folded tag against its mean over the seven days before."""
    occ = ix.hashtag_occurrences(_raw(spark, folder, stored)).withColumn("hashtag", folded(F.col("hashtag")))
    daily = occ.groupBy("day", "hashtag").agg(F.count_distinct("post_id").alias("posts"))
    # Rows of one tag are at most one per day, so each window partition is small.
    w = Window.partitionBy("hashtag").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    trend = daily.withColumn("prev7_avg", F.coalesce(F.sum("posts").over(w), F.lit(0)) / 7.0)
    return trend.select(
        "day",
        "hashtag",
        "posts",
        "prev7_avg",
        F.when(F.col("prev7_avg") != 0, F.col("posts") / F.col("prev7_avg")).alias("growth"),
    )


def hashtag_cooccurrence_daily(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """Distinct posts per day carrying each pair of different case-folded tags.

    Pairs are formed inside one post's own tag set, which is bounded by the
    length of a post; nothing pairs rows across posts.
    """
    raw = _dated_raw(spark, folder, stored)
    tags = F.array_sort(F.array_distinct(F.transform(split_tags_col(F.col("hashtags")), folded)))
    per_post = raw.select("day", "post_id", tags.alias("tags")).where(F.size("tags") >= 2)
    n = F.size("tags")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.transform(
                F.sequence(i + 1, n),
                lambda j: F.struct(
                    F.element_at("tags", i).alias("tag_a"), F.element_at("tags", j).alias("tag_b")
                ),
            ),
        )
    )
    exploded = per_post.select("day", "post_id", F.inline(pairs))
    return exploded.groupBy("day", "tag_a", "tag_b").agg(F.count_distinct("post_id").alias("post_count"))


def account_activity_daily(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """Rows, distinct posts, retweets and top follower count per account and day."""
    return _dated_raw(spark, folder, stored).groupBy("day", "screen_name").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("post_id").alias("distinct_posts"),
        F.sum("retweets").alias("retweet_sum"),
        F.max("followers").alias("max_followers"),
    )


def country_daily_posts(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """Raw rows and distinct accounts per day and upper-cased country."""
    raw = _dated_raw(spark, folder, stored).withColumn("country", F.nullif(F.upper("country"), F.lit("")))
    return raw.groupBy("day", "country").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("screen_name").alias("distinct_accounts")
    )


def hour_of_day_profile(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """How each time zone's raw posts spread over the 24 UTC hours."""
    raw = _dated_raw(spark, folder, stored).withColumn("hour", utc_hour(F.col("event_time")))
    counts = raw.groupBy("time_zone", "hour").agg(F.count(F.lit(1)).alias("posts"))
    return with_share(counts, ["time_zone"], "posts").select("time_zone", "hour", "posts", "share")


def duplicate_content_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Content ids held by more than one raw row, with copies, days and first arrival."""
    raw = common.raw(spark, folder)
    return (
        raw.groupBy("post_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("day").alias("days"),
            F.min("received_at").alias("first_received"),
            F.min("screen_name").alias("screen_name"),
        )
        .where(F.col("copies") > 1)
    )


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day: posts, posts over an hour late, posts after the day ended, worst delay."""
    posts = _dated_posts_any_language(spark, folder)
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("event_time")) / 1_000_000)
    timed = posts.select("day", "received_at", delay.alias("delay"))
    return timed.groupBy("day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("delay") > 3600, True)).alias("late_posts"),
        F.count(F.when(F.col("received_at") >= utc_midnight_after(F.col("day")), True)).alias("after_day_end"),
        F.max("delay").cast("long").alias("max_delay_seconds"),
    )


def language_mix_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each profile language among each day's posts, before any language filter."""
    counts = _dated_posts_any_language(spark, folder).groupBy("day", "lang").agg(F.count(F.lit(1)).alias("posts"))
    return with_share(counts, ["day"], "posts").select("day", "lang", "posts", "share")


def retweet_marker_share(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """Per day: raw posts, those with a retweet marker, their share and retweet totals."""
    raw = _dated_raw(spark, folder, stored).withColumn("is_rt", has_retweet_marker(F.col("text")))
    return raw.groupBy("day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("is_rt"), True)).alias("retweets"),
        (F.count(F.when(F.col("is_rt"), True)) / F.count(F.lit(1))).alias("share"),
        F.sum(F.when(F.col("is_rt"), F.col("retweets"))).alias("retweet_sum_rt"),
        F.sum(F.when(~F.col("is_rt"), F.col("retweets"))).alias("retweet_sum_other"),
    )


def mentioned_accounts_daily(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """Mentions and distinct mentioning posts per day and mentioned name."""
    raw = _dated_raw(spark, folder, stored)
    occ = raw.select("day", "post_id", F.explode(mentions_col(F.col("text"))).alias("mentioned"))
    return occ.groupBy("day", "mentioned").agg(
        F.count(F.lit(1)).alias("mentions"), F.count_distinct("post_id").alias("posts")
    )


def hashtag_case_variants(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """Tags written in several letter cases, with their spellings and the most used one."""
    occ = ix.hashtag_occurrences(_raw(spark, folder, stored)).select("hashtag", "post_id").distinct()
    occ = occ.withColumn("folded", folded(F.col("hashtag")))
    per_spelling = occ.groupBy("folded", "hashtag").agg(F.count(F.lit(1)).alias("n"))
    spellings = per_spelling.groupBy("folded").agg(
        F.array_sort(F.collect_list("hashtag")).alias("variants"),
        F.min_by("hashtag", F.struct((-F.col("n")).alias("neg_n"), F.col("hashtag").alias("tag"))).alias("top_variant"),
    ).where(F.size("variants") >= 2)
    posts = occ.select("folded", "post_id").distinct().groupBy("folded").agg(F.count(F.lit(1)).alias("posts"))
    return spellings.join(posts, "folded").select("folded", "variants", "posts", "top_variant")


def pattern_by_first_word(spark: SparkSession, folder: str, first: str = "the", stored: DataFrame | None = None) -> DataFrame:
    """The ten most used (second, last) continuations of ``first`` over all days."""
    occ = ix.pattern_occurrences(post_sentences(_raw(spark, folder, stored))).where(F.col("first") == F.lit(first))
    counts = ix.inverted_index(occ, ["second", "last"], with_ids=False)
    order = [F.col("post_count").desc(), F.col("second"), F.col("last")]
    return top_k(counts, [], order, 10).select("rank", "second", "last", "post_count", "retweet_sum")


def hot_account_share(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """Each day's most active account and its share of the day's raw rows."""
    raw = _dated_raw(spark, folder, stored)
    per_account = raw.groupBy("day", "screen_name").agg(F.count(F.lit(1)).alias("posts"))
    totals = per_account.groupBy("day").agg(F.sum("posts").alias("total"))
    named = per_account.where(F.col("screen_name").isNotNull())
    top = top_k(named, ["day"], [F.col("posts").desc(), F.col("screen_name")], 1)
    return top.join(totals, "day").select(
        "day", "screen_name", "posts", (F.col("posts") / F.col("total")).alias("share")
    )


def tracked_term_hits_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Matching posts and accounts per day and active tracked term."""
    terms = common.tracked_terms(spark, folder)
    posts = _dated_posts_any_language(spark, folder)
    matched = match_terms(posts, terms).select("day", "screen_name", F.explode("term_ids").alias("term_id"))
    hits = matched.groupBy("day", "term_id").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("screen_name").alias("accounts")
    )
    names = active_terms(terms).select("term_id").join(terms.select("term_id", "term"), "term_id")
    return hits.join(names, "term_id").select("day", "term_id", "term", "posts", "accounts")


def hashtag_topic_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words most characteristic of each hashtag's posts."""
    return topics.hashtag_topic_words(common.raw(spark, folder))
