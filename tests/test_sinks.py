import datetime as dt
import os

from pyspark.sql import functions as F

from feedloom import schemas
from feedloom.operators.index import hashtag_index
from feedloom.operators.ingest import raw_posts
from feedloom.sources.compaction import append_to_raw_table, compact_day, create_raw_table
from feedloom.sources.staged import parse_staged_lines, validate_staged_ids
from feedloom.sources.tables import append_raw, archive_day, create_database, export_tsv, publish_days, read_raw, read_tsv_export
from tests.posts import GOLDEN, frame


def files_under(path):
    return [os.path.join(r, f) for r, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")]


def test_raw_append_is_replay_safe_and_bounded(spark, scratch):
    raw = raw_posts(frame(spark, GOLDEN))
    root = f"{scratch}/raw"
    append_raw(raw, root, "b1", rows_per_file=2)
    append_raw(raw, root, "b1", rows_per_file=2)
    assert read_raw(spark, root).count() == raw.count()
    append_raw(raw, root, "b2", rows_per_file=2)
    assert read_raw(spark, root).count() == 2 * raw.count()
    for f in files_under(root):
        assert spark.read.parquet(f).count() <= 2
    one_day = read_raw(spark, root, [dt.date(2012, 8, 30)])
    assert one_day.select("day").distinct().collect()[0]["day"] == dt.date(2012, 8, 30)


def test_publish_replaces_only_built_days(spark, scratch):
    db = create_database(spark, "test_publish_db", f"{scratch}/wh")
    table = f"{db}.hashtag_index"
    raw = raw_posts(frame(spark, GOLDEN))
    first = publish_days(spark, hashtag_index(raw), table, schemas.HASHTAG_INDEX)
    assert first[dt.date(2012, 8, 29)] == 3
    d29, d30 = dt.date(2012, 8, 29), dt.date(2012, 8, 30)
    # Rebuild 2012-08-29 from a result without that day: it ends empty; other days stay.
    publish_days(spark, hashtag_index(raw.where(F.lit(False))), table, schemas.HASHTAG_INDEX, [d29])
    assert spark.table(table).where(F.col("day") == d29).count() == 0
    publish_days(spark, hashtag_index(raw), table, schemas.HASHTAG_INDEX, [d29])
    publish_days(spark, hashtag_index(raw), table, schemas.HASHTAG_INDEX, [d29])
    assert spark.table(table).where(F.col("day") == d29).count() == 3
    assert d30 not in first or spark.table(table).where(F.col("day") == d30).count() == first[d30]
    assert "day=2012-08-29" in [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]


def test_archive_export_and_compaction(spark, scratch):
    raw = raw_posts(frame(spark, GOLDEN))
    src, cp = archive_day(spark, raw, f"{scratch}/copy", dt.date(2012, 8, 29))
    assert src == cp == raw.where(F.col("day") == dt.date(2012, 8, 29)).count()
    archive_day(spark, raw, f"{scratch}/copy", dt.date(2012, 8, 29))
    assert spark.read.schema(schemas.POSTS_RAW).parquet(f"{scratch}/copy").count() == src
    index = hashtag_index(raw)
    export_tsv(index, f"{scratch}/tsv", ["hashtag", "post_count", "post_ids", "retweet_sum"])
    lines = read_tsv_export(spark, f"{scratch}/tsv").collect()
    assert len(lines) == index.count() and all(len(r["line"].split("\t")) == 4 for r in lines)
    db = create_database(spark, "test_compact_db", f"{scratch}/wh2")
    table = f"{db}.posts_raw"
    create_raw_table(spark, table)
    for _ in range(3):
        append_to_raw_table(raw.repartition(3), table)
    before = sorted(map(tuple, spark.table(table).where(F.col("day") == dt.date(2012, 8, 29)).collect()))
    compact_day(spark, table, dt.date(2012, 8, 29), target_rows=4)
    after_df = spark.table(table).where(F.col("day") == dt.date(2012, 8, 29))
    assert sorted(map(tuple, after_df.collect())) == before
    n_files = after_df.select(F.col("_metadata.file_path")).distinct().count()
    assert n_files <= -(-len(before) // 4) + 1


def test_staged_lines(spark):
    # Made-up staged lines: one well-formed, one short, one with a tab in the text.
    good_fields = ["bob", "", "12", "3", "705", "", "a b", "100+", "hi\tthere\r"]
    good_id = __import__("hashlib").md5("\t".join(good_fields).encode()).hexdigest()
    lines = spark.createDataFrame(
        [
            ("yymmdd=20240301/0", 0, "\t".join([good_id] + good_fields)),
            ("yymmdd=20240301/0", 1, "abc\tshort"),
            ("yymmdd=20240302/0", 0, "\t".join(["0" * 32] + good_fields)),
        ],
        schemas.STAGED_FILES,
    )
    rows = parse_staged_lines(lines).collect()
    first = rows[0]
    assert first["time_of_day"] == "000705" and first["retweets"] is None and first["time_zone"] is None
    assert first["text"] == "hi\tthere\r" and first["day"] == dt.date(2024, 3, 1)
    assert rows[1]["screen_name"] == "short" and rows[1]["text"] is None
    bad = {(r["file_path"], r["line_no"]): r["reason"] for r in validate_staged_ids(lines).collect()}
    assert bad == {("yymmdd=20240301/0", 1): "short", ("yymmdd=20240302/0", 0): "mismatch"}


def test_day_limited_raw_read_prunes_partitions(spark, scratch):
    raw = raw_posts(frame(spark, GOLDEN))
    append_raw(raw, f"{scratch}/raw", "b1")
    scan = read_raw(spark, f"{scratch}/raw", [dt.date(2012, 8, 30)])
    plan = scan._jdf.queryExecution().executedPlan().toString()
    partition_filters = plan[plan.index("PartitionFilters:"):].split("]")[0]
    assert "day" in partition_filters
    assert scan.count() == raw.where(F.col("day") == dt.date(2012, 8, 30)).count()


def test_staged_text_files_read_only_chosen_days(spark, scratch):
    from feedloom.sources.staged import read_staged_text

    # Made-up staged files under two day directories; only the first is requested.
    for day, text in (("20120829", "first\tday"), ("20120830", "second")):
        os.makedirs(f"{scratch}/staged/yymmdd={day}")
        with open(f"{scratch}/staged/yymmdd={day}/0", "w") as fh:
            fh.write("\t".join(["0" * 32, "ann", "", "1", "2", "171258", "", "", "3", text]) + "\r\n")
    lines = read_staged_text(spark, f"{scratch}/staged", [dt.date(2012, 8, 29)])
    rows = parse_staged_lines(lines).collect()
    assert len(rows) == 1 and rows[0]["day"] == dt.date(2012, 8, 29)
    assert rows[0]["text"] == "first\tday\r"
