import pytest

from feedloom.plans import posts, reports, staged
from feedloom.sources.inputs import table_path
from feedloom.sources.tables import read_raw

REPORTS = [
    reports.hashtag_top10_daily,
    reports.account_activity_daily,
    reports.retweet_weighted_words,
    reports.hot_account_share,
    reports.pattern_by_first_word,
]


def rows_of(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def stored(spark, small_dir):
    return posts.ingest_posts_batch(spark, small_dir)


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_report_on_stored_rows_needs_no_landed_posts(spark, small_dir, stored, report):
    # The folder does not exist, so a report that ingested again would fail.
    assert rows_of(report(spark, "/no/such/folder", stored=stored)) == rows_of(report(spark, small_dir)) != []


def test_loads_share_one_standing_table(spark, small_dir, scratch):
    root = f"{scratch}/posts_raw"
    landed = posts.ingest_posts_batch(spark, small_dir, root=root).count()
    lines = spark.read.parquet(table_path(small_dir, "staged_files"))
    first = lines.selectExpr("min(split(file_path, '/')[0])").first()[0]
    staged_lines = lines.where(lines.file_path.startswith(first)).count()
    for _ in range(2):
        staged.load_staged_day(spark, small_dir, root=root)
        posts.ingest_posts_batch(spark, small_dir, root=root)
        assert read_raw(spark, root).count() == landed + staged_lines


def test_validated_load_leaves_out_lines_with_wrong_ids(spark, small_dir):
    every = staged.load_staged_day(spark, small_dir)
    good = staged.load_staged_day(spark, small_dir, validated=True)
    day = every.first()["day"]
    bad = staged.validate_staged_ids(spark, small_dir).where(f"file_path like 'yymmdd={day:%Y%m%d}/%'").count()
    assert good.count() == every.count() - bad
