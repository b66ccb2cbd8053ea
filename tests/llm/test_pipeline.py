"""The corpus pipeline keeps clean documents and acts on the rest."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_text(rng):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(60))


def test_rows_with_repeated_or_missing_ids_are_judged_one_by_one(spark, scratch):
    rng = random.Random(6)
    a, b, c, d, e, item = (made_up_text(rng) for _ in range(6))
    # Repeated rows, copies without an id, and different texts under one id.
    rows = [(1, a), (1, a), (None, b), (None, b), (2, c), (3, c), (3, d), (None, e), (5, e)]
    docs = spark.createDataFrame([(i, t, "x", "y", len(t)) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch).collect()
    assert sorted((r.text, r.doc_id) for r in kept if r.text != b) == sorted([(a, 1), (c, 2), (d, 3), (e, 5)])
    assert [r.doc_id for r in kept if r.text == b] == [None]

    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, a), (1, f"{b} {item}"), (None, f"{c} {item}"), (None, d)]
    docs = spark.createDataFrame([(i, t, "x", "y", len(t)) for i, t in rows], SCHEMA)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch).collect()
    assert {(r.doc_id, r.text) for r in clean} == {(1, a), (None, d)}


def test_stages_on_the_smallest_tables(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.columns == columns
        left.append(docs.count())
    assert left[0] >= left[1] > left[2] > left[3] * 0.99 and left[4] > 0.5 * left[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == left[4]


def test_columns_named_like_internal_ones_stay(spark, scratch):
    rng = random.Random(9)
    a, b, item = (made_up_text(rng) for _ in range(3))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    extra = "row string, given string, text_hash string, _hash string, n_removed string"
    docs = spark.createDataFrame([(i, t, "x", "y", len(t), *"12345") for i, t in enumerate([a, a, b])], f"{SCHEMA}, {extra}")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.remove_repeated_passages, corpus_pipeline.drop_benchmark_leaks):
        docs = stage(spark, docs, scratch)
        assert docs.columns[5:] == [c.split()[0] for c in extra.split(", ")]
        assert sorted(r[5:] for r in docs.collect()) == [tuple("12345")] * 2
