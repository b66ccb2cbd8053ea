import datetime as dt

from feedloom.operators.profiles import LEDGER, PROFILE, upsert_profiles

POSTS = "screen_name string, line_id bigint, received_at timestamp, event_time timestamp, lang string, time_zone string, followers_count bigint, friends_count bigint"


def table_of(profiles):
    return sorted(tuple(r) for r in profiles.collect())


def test_upsert_is_idempotent_and_newest_wins(spark):
    # Made-up author rows: ann posts twice, the later post in a later batch arrives first.
    early = spark.createDataFrame(
        [("ann", 1, dt.datetime(2024, 3, 1, 10), dt.datetime(2024, 3, 1, 10), "en", "London", 10, 1),
         ("bob", 2, dt.datetime(2024, 3, 1, 11), dt.datetime(2024, 3, 1, 11), "de", None, None, 2)], POSTS)
    newer = spark.createDataFrame(
        [("ann", 3, dt.datetime(2024, 3, 2, 9), dt.datetime(2024, 3, 2, 9), "en-gb", "Paris", 12, 1),
         ("ann", 4, dt.datetime(2024, 3, 2, 9), dt.datetime(2024, 3, 2, 9), "fr", "Rome", 13, 1)], POSTS)
    empty = spark.createDataFrame([], PROFILE), spark.createDataFrame([], LEDGER)
    once, first = upsert_profiles(*empty, newer)
    once, second = upsert_profiles(once, first, early)
    assert {r["line_id"] for r in second.collect()} == {1, 2}
    again, third = upsert_profiles(once, first.unionByName(second), early)
    assert table_of(again) == table_of(once) and third.isEmpty()
    rows = {r["screen_name"]: r for r in once.collect()}
    # Equal event times go to the larger line_id; the late early batch does not overwrite.
    assert rows["ann"]["lang"] == "fr" and rows["ann"]["followers_count"] == 13 and rows["ann"]["posts"] == 3
    assert rows["bob"]["posts"] == 1 and rows["bob"]["followers_count"] is None
    other_order, _ = upsert_profiles(*upsert_profiles(*empty, early), newer)
    assert table_of(other_order) == table_of(once)
