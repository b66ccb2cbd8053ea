import datetime as dt
import hashlib

from pyspark.sql import functions as F

from feedloom.operators import ingest
from tests.posts import GOLDEN, frame, post


def md5(*fields):
    return hashlib.md5("\t".join("" if f is None else str(f) for f in fields).encode("utf-8")).hexdigest()


def test_raw_posts_golden_rows(spark):
    raw = {r["screen_name"]: r for r in ingest.raw_posts(frame(spark, GOLDEN)).collect()}
    # Language filter: 'dee' writes in another language; the copy of line 2 counts once.
    assert sorted(raw) == ["ann", "bob", "cy", "eve", "fay", "gus"]
    ann = raw["ann"]
    assert ann["day"] == dt.date(2012, 8, 29) and ann["time_of_day"] == "171258"
    assert ann["hashtags"] == "Spark data" and ann["retweets"] == 3 and ann["country"] == "GB"
    assert ann["post_id"] == md5("ann", "London", 10, 5, "171258", "GB", "Spark data", "3", ann["text"])
    bob = raw["bob"]
    assert bob["time_zone"] == "Eastern Time" and bob["text"] == "big data is &amp; big news #spark"
    assert bob["time_of_day"] == "000705" and bob["followers"] is None
    assert bob["post_id"] == md5("bob", "Eastern Time", None, None, "000705", None, "spark", "2", bob["text"])
    assert raw["cy"]["retweets"] is None
    assert raw["eve"]["hashtags"] is None and raw["eve"]["text"] == "ok\tgo"
    # An offset is applied: 01:30 at +0200 is 23:30 UTC the day before.
    assert raw["fay"]["day"] == dt.date(2012, 8, 29) and raw["fay"]["time_of_day"] == "233000"
    # An impossible time gives no date, and the id hashes an empty time of day.
    gus = raw["gus"]
    assert gus["day"] is None and gus["event_time"] is None and gus["time_of_day"] is None
    assert gus["post_id"] == md5("gus", None, 10, 5, None, None, None, "5", "bad clock")


def test_language_filter_is_exact(spark):
    rows = [post(i, "Wed Aug 29 17:12:58 +0000 2012", "x", lang=lang) for i, lang in
            enumerate(["en", "EN", "en-gb", None, "en"])]
    kept = ingest.filter_language(frame(spark, rows), "en").select("line_id").collect()
    assert sorted(r["line_id"] for r in kept) == [0, 4]


def test_hashtags_stop_at_first_null_entry(spark):
    df = spark.createDataFrame(
        [([("a",), ("b",), (None,), ("c",)],), ([(None,), ("x",)],), ([],), (None,)],
        "h array<struct<text:string>>",
    )
    got = [r["j"] for r in df.select(ingest.joined_hashtags(F.col("h")).alias("j")).collect()]
    assert got == ["a b", None, None, None]


def test_created_at_forms(spark):
    rows = [
        post(1, "Sat Mar 02 07:21:36 +0000 2024", "x"),
        post(2, "Sun Mar 03 07:38:27 +0200 2024", "x"),
        post(3, "2024-03-05T10:11:12Z", "x"),
        post(4, None, "x"),
        post(5, "Fri Mar 01 25:61:07 +0000 2024", "x"),
    ]
    out = {r["line_id"]: r for r in ingest.with_event_time(frame(spark, rows)).collect()}
    assert out[1]["event_time"] == dt.datetime(2024, 3, 2, 7, 21, 36)
    assert out[2]["event_time"] == dt.datetime(2024, 3, 3, 5, 38, 27) and out[2]["time_of_day"] == "053827"
    assert all(out[i]["event_time"] is None and out[i]["day"] is None for i in (3, 4, 5))


def test_raw_posts_plan_has_one_exchange_and_no_python(spark):
    plan = ingest.raw_posts(frame(spark, GOLDEN))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_read_posts_from_json_lines(spark, scratch):
    # Made-up feed lines: a post, a delete notice, a cut-off line and a blank line.
    lines = [
        '{"created_at":"Wed Aug 29 17:12:58 +0000 2012","text":"hi #a","retweet_count":3,'
        '"user":{"screen_name":"ann","lang":"en"},"entities":{"hashtags":[{"text":"a"}]},"extra":1}',
        '{"delete":{"status":{"id":1}}}',
        '{"text":',
        "",
    ]
    path = f"{scratch}/landed"
    import os

    os.makedirs(path)
    with open(f"{path}/part-0.json", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    from feedloom.sources.inputs import read_posts

    posts = read_posts(spark, path).withColumn("line_id", F.monotonically_increasing_id()).withColumn(
        "received_at", F.current_timestamp())
    raw = ingest.raw_posts(posts).collect()
    assert len(raw) == 1 and raw[0]["retweets"] == 3 and raw[0]["hashtags"] == "a"
