"""Jobs over the feed as received: parsing, quarantine and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators import lines as ln
from feedloom.plans import common
from feedloom.session import fresh_dir


def parse_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed fields of every feed line that is a JSON object."""
    return ln.parse_feed_lines(common.feed_lines(spark, folder))


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the unusable feed lines, with reasons, to a quarantine table and read it back."""
    root = f"{fresh_dir(spark, 'quarantine')}/quarantine"
    bad = ln.quarantine_lines(common.feed_lines(spark, folder))
    bad.write.mode("overwrite").partitionBy("reason").parquet(root)
    return spark.read.schema(
        "line_id bigint, received_at timestamp, line string, reason string"
    ).parquet(root).select("line_id", "received_at", "reason", "line")


def feed_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines per arrival day by kind, connections used and re-sent post lines."""
    return ln.feed_health_daily(common.feed_lines(spark, folder))
