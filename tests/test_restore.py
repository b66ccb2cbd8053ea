"""Rows come back from a backup as often as they were kept, and only where they are missing."""

from collections import Counter

from feedloom.operators.ingest import raw_posts
from feedloom.plans.restore import restore_days
from feedloom.sources.tables import append_raw, read_raw
from tests.posts import frame, post


def test_restore_keeps_the_larger_number_of_copies(spark, scratch):
    root = f"{scratch}/posts_raw"
    first, second = "Wed Aug 29 10:00:00 +0000 2012", "Thu Aug 30 10:00:00 +0000 2012"
    # Made-up posts: equal ones under different lines are copies that a raw table keeps.
    rows = [post(1, first, "a"), post(2, first, "a"), post(3, first, "b"), post(4, second, "c"), post(5, second, "d"), post(6, second, "d")]
    raw = raw_posts(frame(spark, rows))
    backup = raw.where("line_id != 6").select(read_raw(spark, scratch).columns)
    append_raw(raw.where("line_id not in (1, 3)"), root, "kept")
    found = sorted(tuple(r)[1:] for r in restore_days(spark, backup, root).collect())
    assert found == [(0, 3), (2, 3)]
    assert Counter(r.text for r in read_raw(spark, root).collect()) == {"a": 2, "b": 1, "c": 1, "d": 2}
    assert sum(r.restored_rows for r in restore_days(spark, backup, root).collect()) == 0
