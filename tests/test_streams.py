import datetime as dt
import os

from feedloom.operators.ingest import raw_posts
from feedloom.streaming.sessions import day_sessions, join_sessions


def run(query):
    query.awaitTermination()
    query.stop()


def test_session_merge_rules(spark):
    start = dt.datetime(2024, 3, 1, 23, 0)

    def sessions(minutes):
        times = [start + dt.timedelta(minutes=m) for m in minutes]
        raw = spark.createDataFrame([("ann", t, t.date()) for t in times], "screen_name string, event_time timestamp, day date")
        joined = join_sessions(day_sessions(raw).drop("day"), ["screen_name"])
        return sorted(((r["session_start"] - start).seconds // 60, (r["session_end"] - start).seconds // 60, r["posts"]) for r in joined.collect())

    assert sessions([0, 30, 90]) == [(0, 30, 2), (90, 90, 1)]
    # A late post in the gap joins two sessions into one, also over midnight.
    assert sessions([0, 30, 90, 60]) == [(0, 90, 4)]
