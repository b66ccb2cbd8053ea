"""Running aggregates over the post stream.

Aggregates that must not drop late posts run in update mode without an
event-time watermark and store each micro-batch's updated rows in an
upsert log (see ``sinks``); the current table is the latest row per key.
Their state grows with the number of keys, so sessions should use the
RocksDB state store (set by ``feedloom.session.build_session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.functions.text import split_tags_col
from feedloom.functions.timefmt import parse_created_at, utc_hour_start
from feedloom.operators.lines import posts_from_lines
from feedloom.operators.reports import folded
from feedloom.streaming.ingest import distinct_stream_lines
from feedloom.streaming.sinks import upsert_writer


def _start(df: DataFrame, root: str, checkpoint: str, source: str, mode: str = "update", trigger=None) -> StreamingQuery:
    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(upsert_writer(root, source))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _dated_posts(posts: DataFrame) -> DataFrame:
    """Distinct posts with text and a parseable event time, any language."""
    dedup = distinct_stream_lines(posts).where(F.col("text").isNotNull())
    return dedup.withColumn("event_time", parse_created_at(F.col("created_at"))).where(
        F.col("event_time").isNotNull()
    )


def start_posts_per_hour(lines: DataFrame, root: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Posts per UTC event hour and profile language, counting late posts too."""
    posts = _dated_posts(posts_from_lines(lines, keep=("line_id", "received_at")))
    counts = posts.groupBy(
        utc_hour_start(F.col("event_time")).alias("hour_start"),
        F.col("user.lang").alias("lang"),
    ).agg(F.count(F.lit(1)).alias("posts"))
    return _start(counts, root, checkpoint, "hourly", trigger=trigger)


POSTS_PER_HOUR = "hour_start timestamp, lang string, posts bigint"


def start_hashtag_sliding_hour(posts: DataFrame, root: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Distinct posts per case-folded tag in one-hour windows sliding every 15 minutes."""
    dated = _dated_posts(posts)
    tags = F.array_distinct(F.transform(split_tags_col(_joined_tags()), folded))
    per_tag = dated.select("line_id", "event_time", F.explode(tags).alias("hashtag"))
    counts = per_tag.groupBy(
        F.window("event_time", "1 hour", "15 minutes").alias("w"), "hashtag"
    ).agg(F.count(F.lit(1)).alias("posts"))
    out = counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "hashtag", "posts"
    )
    return _start(out, root, checkpoint, "sliding", trigger=trigger)


SLIDING_HOUR = "window_start timestamp, window_end timestamp, hashtag string, posts bigint"


def _joined_tags():
    from feedloom.operators.ingest import joined_hashtags

    return joined_hashtags(F.col("entities.hashtags"))


def start_term_alerts(
    posts: DataFrame, terms: DataFrame, root: str, checkpoint: str, trigger=None
) -> StreamingQuery:
    """Matching posts per tracked term in aligned ten-minute windows."""
    from feedloom.operators.terms import match_terms

    dated = _dated_posts(posts)
    matched = match_terms(dated, terms).select("event_time", F.explode("term_ids").alias("term_id"))
    counts = matched.groupBy(F.window("event_time", "10 minutes").alias("w"), "term_id").agg(
        F.count(F.lit(1)).alias("posts")
    )
    out = counts.select(F.col("w.start").alias("window_start"), "term_id", "posts")
    return _start(out, root, checkpoint, "alerts", trigger=trigger)


TERM_WINDOWS = "window_start timestamp, term_id bigint, posts bigint"


def start_dedup(lines: DataFrame, root: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """The first line (by received_at, then line_id) of every provider post id."""
    posts = posts_from_lines(distinct_stream_lines(lines)).where(F.col("provider_id").isNotNull())
    first = posts.groupBy(F.col("provider_id").alias("post_key")).agg(
        F.min(F.struct("received_at", "line_id")).alias("first")
    )
    out = first.select("post_key", F.col("first.line_id").alias("line_id"), F.col("first.received_at").alias("received_at"))
    return _start(out, root, checkpoint, "dedup", trigger=trigger)


FIRST_LINES = "post_key bigint, line_id bigint, received_at timestamp"
