"""Phrases and posting lists against plain Python over made-up posts."""

import datetime as dt
import random
from feedloom.operators import text

DAYS = [dt.date(2024, 3, 1), dt.date(2024, 3, 2), None]
SCHEMA = "day date, post_id string, text string, hashtags string, retweets int"


def made_up_posts(spark):
    """Posts of few different words, one long template in several posts, copies, empty and missing texts."""
    rng = random.Random(7)
    template = " ".join(f"w{i}" for i in range(37))
    texts = [". ".join(" ".join(rng.choices("abc", k=rng.randint(1, 6))) for _ in range(rng.randint(1, 3))) for _ in range(60)]
    texts += [f"{template} {x}" for x in "pqr"] + [None, "", "...", "a a a a"]
    rows = [(DAYS[i % 7 // 3], f"{i * 7919 % 100:04x}", t, rng.choice([None, "A b", "b, b"]), rng.choice([None, 1, 2])) for i, t in enumerate(texts)]
    # A copy of a post, and one post id with two texts.
    rows += [rows[0], (rows[1][0], rows[1][1], "a b. a b a b", None, 3)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def sentences(text):
    return [s.split() for s in (text or "").split(".") if s.split()]


def runs(words):
    return [" ".join(words[i:j]) for i in range(len(words)) for j in range(i + 1, len(words) + 1)]


def test_posts_are_dealt_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(text, "POSTS_PER_TASK", 10)
    assert text.spread_posts(spark.range(500), 500, "id").rdd.getNumPartitions() == 50
