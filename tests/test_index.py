import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedloom.operators import index as ix
from feedloom.operators.ingest import raw_posts
from feedloom.operators.text import post_sentences
from tests.posts import GOLDEN, frame

OCC = "day date, post_id string, key string, retweets int"
D = dt.date(2024, 3, 1)


def index_rows(spark, rows, with_ids=True):
    df = spark.createDataFrame(rows, OCC)
    out = ix.inverted_index(df, ["day", "key"], with_ids=with_ids)
    return {r["key"]: r.asDict() for r in out.collect()}


def test_inverted_index_measures(spark):
    rows = [(D, "b", "x", 2), (D, "a", "x", 3), (D, "a", "x", 3), (D, "c", "y", None), (D, "c", "y", None)]
    got = index_rows(spark, rows)
    # Distinct posts are counted; retweets add over every occurrence.
    assert got["x"] == {"day": D, "key": "x", "post_count": 2, "post_ids": "a b", "retweet_sum": 8}
    assert got["y"]["post_count"] == 1 and got["y"]["retweet_sum"] is None
    no_ids = index_rows(spark, rows, with_ids=False)
    assert "post_ids" not in no_ids["x"] and no_ids["x"]["retweet_sum"] == 8


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("pqrs"), st.sampled_from("xyz"), st.one_of(st.none(), st.integers(0, 50))),
                min_size=1, max_size=25))
def test_index_properties(spark, triples):
    rows = [(D, p, k, r) for p, k, r in triples]
    base = index_rows(spark, rows)
    doubled = index_rows(spark, rows + rows)
    spread = spark.createDataFrame(rows, OCC).repartition(7)
    again = {r["key"]: r.asDict() for r in ix.inverted_index(spread, ["day", "key"]).collect()}
    assert again == base
    for key, row in base.items():
        assert row["post_count"] == len(row["post_ids"].split(" "))
        assert doubled[key]["post_count"] == row["post_count"]
        assert doubled[key]["retweet_sum"] == (None if row["retweet_sum"] is None else 2 * row["retweet_sum"])


def test_golden_daily_tables(spark):
    raw = raw_posts(frame(spark, GOLDEN))
    sentences = post_sentences(raw)
    got = sorted((r["day"].isoformat(), r["sentence"]) for r in sentences.collect())
    assert ("2012-08-29", "big data is fun") in got and ("2012-08-29", "big data wins") in got
    assert ("2012-08-29", "big data is big news") in got and ("2012-08-30", "ok go") in got
    lexicon = spark.createDataFrame(
        [("big", "adj"), ("big", "adv"), ("big", "adj"), ("data", "noun"), ("is", "verb"), ("Go", "verb")],
        "lemma string, pos string",
    )
    words = {(r["day"], r["word"]): r for r in ix.word_index(sentences, lexicon).collect()}
    big = words[(dt.date(2012, 8, 29), "big")]
    assert (big["adj"], big["adv"], big["verb"], big["noun"]) == (True, True, False, False)
    # 'big' twice in ann's post (2 x 3) and twice in bob's (2 x 2).
    assert big["post_count"] == 2 and big["retweet_sum"] == 10
    go = words[(dt.date(2012, 8, 30), "go")]
    assert (go["adj"], go["adv"], go["verb"], go["noun"]) == (False, False, False, False)
    tags = {(r["day"], r["hashtag"]): r for r in ix.hashtag_index(raw).collect()}
    assert tags[(dt.date(2012, 8, 29), "data")]["post_count"] == 2
    assert tags[(dt.date(2012, 8, 29), "Spark")]["post_count"] == 1
    assert tags[(dt.date(2012, 8, 29), "spark")]["retweet_sum"] == 2
    patterns = {(r["first"], r["second"], r["last"]): r for r in ix.pattern_index(sentences).collect()}
    assert patterns[("big", "data", "is")]["post_count"] == 2


def test_parts_of_speech_join_is_broadcast(spark):
    words = spark.createDataFrame([("big",), ("cat",)], "word string")
    lexicon = spark.createDataFrame([("big", "adj")], "lemma string, pos string")
    tagged = ix.tag_parts_of_speech(words, lexicon)
    assert {r["word"]: r["adj"] for r in tagged.collect()} == {"big": True, "cat": False}
    # Adaptive execution chooses the join from measured sizes, so the plan that ran tells.
    assert "BroadcastHashJoin" in tagged._jdf.queryExecution().executedPlan().toString()


def test_many_days_equal_union_of_single_days(spark):
    raw = raw_posts(frame(spark, GOLDEN))
    together = sorted(tuple(r) for r in ix.hashtag_index(raw).collect())
    apart = []
    for d in [r["day"] for r in raw.where(F.col("day").isNotNull()).select("day").distinct().collect()]:
        apart += [tuple(r) for r in ix.hashtag_index(raw.where(F.col("day") == d)).collect()]
    assert together == sorted(apart)


def test_daily_index_moves_each_id_once(spark):
    # Made-up ids: a digest, and others that only look like one.
    ids = ["0123456789abcdef" * 2, "0123456789ABCDEF" * 2, "0123456789abcdef", ""]
    rows = spark.createDataFrame([(D, i, "x y z", 1) for i in ids], "day date, post_id string, sentence string, retweets int")
    index = ix.pattern_index(rows)
    assert [(r["post_count"], r["post_ids"], r["retweet_sum"]) for r in index.collect()] == [(4, " ".join(sorted(ids)), 4)]
    plan = index._jdf.queryExecution().sparkPlan().toString()
    exchanges = index._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hashpartitioning")
    assert exchanges == 2, plan  # posts before they are taken apart, then keys by day
