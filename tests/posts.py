"""Landed posts built by the tests.  All posts, names and texts are made up for the tests."""

import datetime as dt

from feedloom import schemas


def post(line_id, created_at, text, retweet_count="1", name="ann", lang="en", time_zone=None,
         followers=10, friends=5, country=None, tags=(), received_at=None):
    received = received_at or dt.datetime(2024, 3, 2, 12, 0, 0)
    user = (name, lang, time_zone, followers, friends)
    entities = None if tags is None else ([(t,) for t in tags],)
    place = None if country is None else (country,)
    return (line_id, received, created_at, text, retweet_count, user, place, entities)


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.FEED_POSTS)


# Made-up posts covering the awkward cases: a retweet with a link and tags, a
# post with a line feed and an entity, its landed copy, a post that cleans to
# nothing, another language, a post with a tab, an offset date, a broken date.
GOLDEN = [
    post(1, "Wed Aug 29 17:12:58 +0000 2012",
         "RT @bob: Big data is fun... Big data wins! http://t.co/x1 #Spark #data",
         retweet_count="3", name="ann", time_zone="London", country="GB", tags=("Spark", "data")),
    post(2, "Wed Aug 29 00:07:05 +0000 2012", "big data is &amp; big\nnews #spark",
         retweet_count="2", name="bob", time_zone="Eastern\tTime", followers=None, friends=None, tags=("spark",)),
    post(2, "Wed Aug 29 00:07:05 +0000 2012", "big data is &amp; big\nnews #spark",
         retweet_count="2", name="bob", time_zone="Eastern\tTime", followers=None, friends=None, tags=("spark",)),
    post(3, "Wed Aug 29 23:59:59 +0000 2012", "@ann #data", retweet_count="100+", name="cy", tags=("data",)),
    post(4, "Wed Aug 29 10:00:00 +0000 2012", "hola", name="dee", lang="es"),
    post(5, "Thu Aug 30 00:00:01 +0000 2012", "ok\tgo", retweet_count="0", name="eve", tags=()),
    post(6, "Thu Aug 30 01:30:00 +0200 2012", "late night", retweet_count="4", name="fay"),
    post(7, "Thu Aug 30 25:61:07 +0000 2012", "bad clock", retweet_count="5", name="gus"),
]
