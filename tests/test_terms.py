import datetime as dt
import random

from feedloom.operators import terms as tm
from feedloom import schemas


def test_many_terms_match_ignoring_case(spark):
    added = dt.datetime(2024, 2, 1)
    # Made-up terms: generated words plus awkward ones (case, outer spaces, a dot, empty, inactive).
    rows = [(i, f"w{i:03d}x", added, True) for i in range(600)]
    rows += [(1000, "  Big Data ", added, True), (1001, ".", added, True), (1002, "", added, True),
             (1003, "#Tag", added, True), (1004, "w001x", added, False)]
    terms_df = spark.createDataFrame(rows, schemas.TRACKED_TERMS)
    posts = spark.createDataFrame(
        [(1, "about BIG data and w001x."), (2, "nothing here"), (3, "#tag w599xw598x"), (4, None)],
        "line_id bigint, text string",
    )
    inline = {r["line_id"]: r["term_ids"] for r in tm.match_terms(posts, terms_df).collect()}
    joined = {r["line_id"]: r["term_ids"] for r in tm.match_terms(posts, terms_df, listed=10).collect()}
    assert joined == inline
    assert inline[1] == [1, 1000, 1001] and inline[2] == [] and inline[3] == [598, 599, 1003] and inline[4] == []


def test_joined_terms_equal_a_search_of_every_text(spark):
    rng = random.Random(3)
    # Made-up texts over few letters, one outside the basic plane, so that terms often overlap and repeat.
    word = lambda n: "".join(rng.choice("aaabÉ😀 .") for _ in range(n))
    texts = [(i, word(rng.randrange(40))) for i in range(120)] + [(500, None), (500, None)]
    terms = [(i, word(rng.randrange(1, 9)), dt.datetime(2024, 2, 1), True) for i in range(300)]
    needles = {i: t.strip(" ").lower() for i, t, _, _ in terms}
    expected = {i: [n for n, t in needles.items() if t and t in (text or "").lower()] for i, text in texts}
    posts = spark.createDataFrame(texts, "line_id bigint, text string")
    rows = tm.match_terms(posts, spark.createDataFrame(terms, schemas.TRACKED_TERMS), listed=0).collect()
    assert len(rows) == len(texts)
    assert {r.line_id: r.term_ids for r in rows} == expected
    none = spark.createDataFrame([], schemas.TRACKED_TERMS)
    assert all(r.term_ids == [] for r in tm.match_terms(posts, none, listed=0).collect())
