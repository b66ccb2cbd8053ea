"""Account profiles kept current by upserting each batch of posts.

The profile table holds one row per screen_name with the author fields of
its newest post (latest event_time, ties to the larger line_id).  A ledger of
the lines already counted makes a re-applied batch change nothing, and the
newest-wins rule means a late batch never overwrites a newer profile.  The
ledger is only appended to, by the UTC day a line was received, and a batch
reads only the ledger days that it holds itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.timefmt import utc_day

PROFILE = "screen_name string, lang string, time_zone string, followers_count bigint, friends_count bigint, last_seen timestamp, last_line_id bigint, posts bigint"
LEDGER = "screen_name string, line_id bigint, received_day date"


def profile_candidates(posts: DataFrame) -> DataFrame:
    """Per account, its newest post's author fields within ``posts``."""
    newest = F.max_by(
        F.struct("lang", "time_zone", "followers_count", "friends_count"),
        F.struct(F.col("event_time"), F.col("line_id")),
    )
    return posts.groupBy("screen_name").agg(
        newest.alias("fields"),
        F.max(F.struct("event_time", "line_id")).alias("seen"),
    ).select(
        "screen_name",
        F.col("fields.lang").alias("lang"),
        F.col("fields.time_zone").alias("time_zone"),
        F.col("fields.followers_count").alias("followers_count"),
        F.col("fields.friends_count").alias("friends_count"),
        F.col("seen.event_time").alias("last_seen"),
        F.col("seen.line_id").alias("last_line_id"),
    )


def upsert_profiles(profiles: DataFrame, ledger: DataFrame, posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of posts into ``profiles``; returns (new profiles, rows to append to the ledger).

    ``posts`` has screen_name, line_id, received_at, event_time and the author
    fields.  Only line_ids not yet in the ledger add to an account's post count.
    """
    batch_ids = posts.select("screen_name", "line_id", utc_day(F.col("received_at")).alias("received_day")).distinct()
    days = [r[0] for r in batch_ids.select("received_day").distinct().collect()]
    known = ledger.where(F.col("received_day").isin([d for d in days if d]) | F.col("received_day").isNull())
    fresh = batch_ids.join(known, ["screen_name", "line_id"], "left_anti").select("screen_name", "line_id", "received_day")
    added = fresh.groupBy("screen_name").agg(F.count(F.lit(1)).alias("added"))
    candidates = profile_candidates(posts).withColumn("posts", F.lit(0).cast("long"))
    both = profiles.unionByName(candidates)
    newest = F.max_by(
        F.struct("lang", "time_zone", "followers_count", "friends_count", "last_seen", "last_line_id"),
        F.struct(F.col("last_seen"), F.col("last_line_id")),
    )
    merged = both.groupBy("screen_name").agg(newest.alias("p"), F.sum("posts").alias("posts"))
    merged = merged.join(added, "screen_name", "left").select(
        "screen_name",
        *[F.col(f"p.{c}").alias(c) for c in ("lang", "time_zone", "followers_count", "friends_count", "last_seen", "last_line_id")],
        (F.col("posts") + F.coalesce(F.col("added"), F.lit(0))).alias("posts"),
    )
    return merged, fresh
