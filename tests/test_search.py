"""The stored word frequencies behind ranked search, over made-up posts."""

import datetime as dt
from collections import Counter

from feedloom.operators import search


def test_word_frequencies_are_counted_within_each_post(spark):
    day = dt.date(2024, 3, 1)
    texts = {"p1": "b a. a c a", "p2": "a", "p3": "...", "p4": None, "p5": "x x. x"}
    rows = [(day, i, t) for i, t in texts.items()] + [(day, "p1", texts["p1"]), (None, "p6", "a")]
    found = search.word_frequencies(spark.createDataFrame(rows, "day date, post_id string, text string"))
    words = {i: (t or "").replace(".", " ").split() for i, t in texts.items()}
    expected = {(w, i, n, len(ws)) for i, ws in words.items() for w, n in Counter(ws).items()}
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    # Nothing gathers words once posts are taken apart, so no task holds those of many posts.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")
