import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedloom.functions.text import (
    STEP_NAMES,
    clean_text_col,
    has_retweet_marker,
    mentions_col,
    sentences_col,
    split_tags_col,
    trigrams_col,
    words_col,
)


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "step,text,expected",
    [
        ("retweet_marker", "RT @bob: hi", " @bob: hi"),
        ("retweet_marker", "RTX is not RT", "RTX is not "),
        ("retweet_marker", "say RT: now", "say now"),
        ("html", "a <b>bold</b> &amp; &#39; b", "a bold b"),
        ("urls", "see http://t.co/x1 and WWW.Example.com/a", "see   and  "),
        ("mentions", "@ann_1 hi @", "  hi @"),
        ("hashtags", "#Spark #café_2 x", "    x"),
        ("tabs", "a\tb\rc", "a b c"),
        ("dots", "a...b.c", "a.b.c"),
        ("symbols", "héllo, wörld! 42.", "hllo wrld 42."),
        ("spaces", "  a   b  ", "a b"),
    ],
)
def test_each_cleaning_step_alone(spark, step, text, expected):
    got = one(spark, lambda c: clean_text_col(c, [step]), text)
    if step == "spaces":
        assert got == expected
    else:
        assert got.replace(" ", "") == expected.replace(" ", "")


def test_cleaning_chain_in_order(spark):
    text = "RT @bob: Big data is fun... Big data wins! http://t.co/x1 #Spark #data"
    assert one(spark, clean_text_col, text) == "Big data is fun. Big data wins"
    assert one(spark, clean_text_col, "@ann #data") is None
    assert one(spark, clean_text_col, "big data is &amp; big\nnews #spark") == "big data is big news"
    assert set(STEP_NAMES) == {
        "retweet_marker", "html", "urls", "mentions", "hashtags", "tabs", "dots", "symbols", "spaces"
    }


def test_unknown_step_is_refused(spark):
    with pytest.raises(ValueError):
        clean_text_col(F.col("v"), ["nope"])


def test_sentences_words_and_trigrams(spark):
    s = one(spark, lambda c: sentences_col(clean_text_col(c)), "Big data is fun... Big data wins!")
    assert s == ["big data is fun", "big data wins"]
    assert one(spark, lambda c: words_col(c), "a b  c") == ["a", "b", "c"]
    tri = one(spark, lambda c: trigrams_col(words_col(c)), "a b c d")
    assert [(t["first"], t["second"], t["last"]) for t in tri] == [("a", "b", "c"), ("b", "c", "d")]
    assert one(spark, lambda c: trigrams_col(words_col(c)), "a b") == []


def test_tags_mentions_and_marker(spark):
    assert one(spark, split_tags_col, 'a "b",(c)*  d') == ["a", "b", "c", "d"]
    assert one(spark, mentions_col, "RT @bob: hi @ann_2 and @bob") == ["bob", "ann_2", "bob"]
    assert one(spark, has_retweet_marker, "RT @x hi") is True
    assert one(spark, has_retweet_marker, "ART of RTS") is False
    assert one(spark, has_retweet_marker, "so RT") is True
    assert one(spark, has_retweet_marker, None) is False


@settings(max_examples=15, deadline=None)
@given(st.lists(st.sampled_from(["a", "bb", "c1", "dd", "e"]), min_size=0, max_size=8))
def test_trigram_count_property(spark, words):
    sentence = " ".join(words)
    got = one(spark, lambda c: trigrams_col(words_col(c)), sentence)
    assert len(got) == max(len(words) - 2, 0)


def test_any_script_keeps_letters_of_every_script(spark):
    # Made-up posts in Russian and Japanese.
    russian, japanese = "RT @bob: Привет, мир! Ёлка 5 http://t.co/x", "東京 で がんばって！ #祭り"

    def kept(c):
        return clean_text_col(c, any_script=True)

    assert one(spark, kept, russian) == "Привет мир Ёлка 5"
    assert one(spark, kept, japanese) == "東京 で がんばって"
    assert one(spark, clean_text_col, japanese) is None
    # A combining mark stays with the letter or digit before it and goes without one.
    assert one(spark, kept, "e\u0301\u0302 !\u0301x \u0301y 5\u20e3") == "e\u0301\u0302 x y 5\u20e3"


def test_cleaning_runs_each_pattern_once(spark):
    from feedloom.functions.text import CLEAN_STEPS
    from feedloom.operators.text import clean_text

    cleaned = clean_text(spark.createDataFrame([("a, b",), ("@ann",), (None,)], "text string"))
    plan = cleaned._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == len(CLEAN_STEPS)
    assert [r["clean_text"] for r in cleaned.collect()] == ["a b"]
