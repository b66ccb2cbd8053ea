"""Approximate statistics against exact ones, on rows with far more distinct values than sketches keep exactly."""

import pytest
from pyspark.sql import functions as F

from feedloom.operators import approx
from feedloom.plans import analytics, common, posts
from feedloom.plans.reference_sql import compose
from tests import compare


def test_distinct_counts_stay_within_their_bounds(spark):
    rows = spark.range(400_000).select(
        F.make_date(F.lit(2024), F.lit(3), (F.col("id") % 2 + 1).cast("int")).alias("day"),
        F.concat(F.lit("k"), F.floor(F.col("id") / 4)).alias("key"),
    )
    for estimate, bound in (
        (approx.distinct_accounts_daily(rows.withColumnRenamed("key", "screen_name")), 0.05),
        (approx.distinct_words_daily(rows.withColumnRenamed("key", "word")), 0.02),
    ):
        found = estimate.collect()
        assert len(found) == 2
        for _, distinct, n in found:
            assert n == 200_000 and abs(distinct - 100_000) <= bound * 100_000


def test_quantiles_stay_within_one_percent_of_rank(spark):
    # Every whole number from 0 to 99,999 once, in mixed order, so a value is its own rank.
    rows = spark.range(100_000).select(F.lit("2024-03-01").cast("date").alias("day"), (F.col("id") * 7919 % 100_000).alias("followers"))
    row = approx.follower_quantiles_daily(rows).first()
    assert row["n"] == 100_000
    for name, share in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        assert abs(row[name] - share * 100_000) <= 1_000


def test_heavy_hitters_are_all_keys_from_the_share_on(spark):
    tags = ["a"] * 500 + ["b"] * 10 + ["c"] * 9 + [f"t{i}" for i in range(481)]
    rows = spark.createDataFrame([(t,) for t in tags], "tag string").withColumn("day", F.lit("2024-03-01").cast("date"))
    assert {(r["tag"], r["count_est"]) for r in approx.heavy_hitters_daily(rows, "tag", 0.01).collect()} == {("a", 500), ("b", 10)}


@pytest.mark.parametrize("fmt", ["parquet", "text"])
def test_bounded_files_hold_every_row_in_both_formats(spark, small_dir, fmt):
    expected = {r["day"]: r["count"] for r in common.raw(spark, small_dir).groupBy("day").count().collect()}
    written = posts.write_raw_bounded_files(spark, small_dir, rows_per_file=5, fmt=fmt).collect()
    assert {r["day"]: r["rows"] for r in written} == expected
    assert all(r["files"] * 5 >= r["rows"] for r in written) and any(r["files"] > 1 for r in written)


def test_active_accounts_stay_within_their_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    cols, found = compare.rows_of_spark(analytics.active_accounts_by_range(spark, folder))
    exact = {r[:-1]: r[-1] for r in compare.rows_of_duck(compare.duck(folder), compose("estimates/active_accounts_by_range"), cols)}
    assert len(found) == len(exact) and {r[:-1] for r in found} == set(exact)
    errors = sorted(0 if abs(r[-1] - exact[r[:-1]]) <= 1 else abs(r[-1] / exact[r[:-1]] - 1) for r in found)
    assert errors[len(errors) * 95 // 100] <= 0.05 and errors[-1] <= 0.15
