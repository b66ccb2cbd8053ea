"""The as-of join at the edges of its blocks, and the sources of retweets."""

import datetime as dt
import random

from feedloom.operators.asof import latest_before
from feedloom.operators.retweets import retweet_sources


def test_latest_before_equals_brute_force_at_any_block_size(spark):
    rng = random.Random(5)
    # One key holds most rows; many events share a moment or lie on the edge of a block.
    events = [(rng.choice("aaaab"), rng.randrange(60), i) for i in range(150)] + [(None, 3, 900), ("a", None, 901)]
    questions = [(i, rng.choice("aaabc"), rng.randrange(70)) for i in range(150)] + [(900, None, 5), (901, "a", None)]
    expected = {}
    for number, key, at in questions:
        before = [(t, e) for k, t, e in events if None not in (k, t, key, at) and k == key and t < at]
        expected[number] = max(before, default=None)
    asked = spark.createDataFrame(questions, "number long, key string, at long")
    happened = spark.createDataFrame(events, "key string, at long, event long")
    for block in (1, 10, 1000):
        rows = latest_before(asked, happened, ["key"], "at", "event", block).collect()
        assert len(rows) == len(questions)
        assert {r.number: r.latest and tuple(r.latest) for r in rows} == expected


def test_retweets_find_the_post_they_pass_on(spark):
    start = dt.datetime(2024, 3, 2, 10, 59, 58)
    # Posts made up for this test: (line_id, account, seconds after the start, text).
    posts = [
        (1, "ann", 0, "Big data is fun. And more"),
        (2, "ann", 1, "something else"),
        (3, "bob", 2, "so true RT @ann: Big data is fun"),
        (4, "cy", 3, "RT @ann never written"),
        (5, "dee", 3, "RT @Ann: Big data is fun"),
        (6, "eve", 4, "rt @ann x and RT\t @bob: so true RT @ann"),
        (7, "ann", 4, "RT @ann"),
        (8, "fay", 0, "RT @ann: Big data is fun"),
        (9, "ann", 1, "something else"),
        (10, "gus", 90_000, "RT: @ann something\nelse"),
        (11, "hal", 5, "ART @ann no retweet, RT@ann neither"),
    ]
    frame = spark.createDataFrame(
        [(i, who, text, start + dt.timedelta(seconds=s)) for i, who, s, text in posts],
        "line_id long, screen_name string, text string, event_time timestamp",
    )
    found = {r.line_id: tuple(r)[1:] for r in retweet_sources(frame).collect()}
    assert found == {
        3: ("ann", 1, True, 2),
        4: ("ann", 9, False, 2),
        5: ("Ann", None, None, None),
        6: ("bob", 3, True, 2),
        7: ("ann", 9, False, 3),
        8: ("ann", None, None, None),
        10: ("ann", 9, True, 89_999),
    }
    assert retweet_sources(frame.limit(0)).collect() == []
