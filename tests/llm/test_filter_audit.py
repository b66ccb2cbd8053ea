"""The filter audit against running every order of filters, on made-up texts."""

from itertools import permutations

from feedloom.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, failed string"


def test_every_order_matches_running_it(spark):
    long = " ".join(f"word{i}" for i in range(120))
    # Made-up rows: copies, repeated ids, missing ids and texts.
    rows = [(9, long), (4, long), (4, long), (None, long), (5, "A B C"), (6, "a | b"), (7, None), (8, ""), (None, "z"), (None, "z"), (10, "w " * 150), (11, long + " $")]
    documents = spark.createDataFrame([(i, t, "en" if n % 3 else None, "") for n, (i, t) in enumerate(rows)], SCHEMA)
    failed = filter_audit.failures(documents, keep=("lang", "text"))
    got = sorted((r.doc_id or 99, r.text or "", r.failed) for r in failed.collect())

    def mask(i, text):
        copy = any((j or 99) < (i or 99) and (t or "") == (text or "") for j, t in rows)
        return filter_audit.content_failures(text) + filter_audit.COPY * copy

    assert got == sorted((i or 99, t or "", mask(i, t)) for i, t in rows)
    marked = failed.selectExpr("failed", "coalesce(lang, '') part", "failed % 2 = 1 good", "failed > 3 bad")
    masks = [(r.part, r.failed) for r in marked.collect()]
    table = {(r.part, r.filter_order, r.step): r for r in filter_audit.interactions(marked, "part", "good", "bad").collect()}
    assert len(table) == 2 * 600
    removed = {}
    for part in ("", "en"):
        for order in permutations(filter_audit.FILTERS):
            left = [m for p, m in masks if p == part]
            gone = []
            for step, name in enumerate(order, 1):
                own = 1 << filter_audit.FILTERS.index(name)
                out = [m for m in left if m & own]
                row = table[part, "".join(order), step]
                assert (row.removed, row.redundant) == (len(out), sum(m & own > 0 for m in gone))
                assert (row.good_lost, row.toxic_lost) == (sum(m % 2 for m in out), sum(m > 3 for m in out))
                left, gone = [m for m in left if not m & own], gone + out
                assert row.kept == len(left) and row.unique_fails == sum(m == own for p, m in masks if p == part)
                removed[part, name] = removed.get((part, name), 0) + len(out)
    assert all(r.shapley == removed[r.part, r.filter_order[r.step - 1]] for r in table.values())


def test_empty_table(spark):
    failed = filter_audit.failures(spark.createDataFrame([], SCHEMA), keep=("lang",))
    assert failed.count() == 0
    assert filter_audit.interactions(failed.selectExpr("failed", "lang part", "true good", "true bad"), "part", "good", "bad").count() == 0
