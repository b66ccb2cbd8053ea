"""Approximate daily statistics with stated error bounds.

Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``): a
compact binary state per group, merged across tasks, with relative
standard error about 1.04 / sqrt(2^lgConfigK).  Quantiles use Spark's
``percentile_approx``.  Sketches are deterministic for a given input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch sizes: lgConfigK 14 gives about 0.8% standard error (a 5%
# bound is six standard errors); 16 gives about 0.4% (a 2% bound is five).
ACCOUNTS_LG_K = 14
WORDS_LG_K = 16
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_accounts_daily(raw: DataFrame) -> DataFrame:
    return raw.groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("screen_name", ACCOUNTS_LG_K)).alias("accounts_est"),
        F.count(F.lit(1)).alias("posts"),
    )


def distinct_words_daily(words: DataFrame) -> DataFrame:
    return words.groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", WORDS_LG_K)).alias("words_est"),
        F.count(F.lit(1)).alias("occurrences"),
    )


def follower_quantiles_daily(raw: DataFrame) -> DataFrame:
    q = F.percentile_approx("followers", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_day = raw.where(F.col("followers").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return per_day.select(
        "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def heavy_hitters_daily(occurrences: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of a day's occurrences, with their counts.

    Counts are exact: the per-(day, key) counts are combined map-side before
    the shuffle, so even a key holding a third of all rows costs one partial
    count per task.
    """
    counts = occurrences.groupBy("day", key).agg(F.count(F.lit(1)).alias("count_est"))
    totals = counts.groupBy("day").agg(F.sum("count_est").alias("n"))
    return (
        counts.join(totals, "day")
        .where(F.col("count_est") >= F.lit(share) * F.col("n"))
        .select("day", key, "count_est")
    )
