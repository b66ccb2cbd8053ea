"""Daily builds for a raw table that a stream keeps filling.

``streaming.ingest.start_ingest`` appends posts and logs the days each
micro-batch held.  ``build_finished_days`` is a job of its own, run as often as
wanted, so ingest never waits for a build.  A day is finished once a post of a
later day has arrived.  Finished days are built when they hold posts that their
last build had not seen, so late posts bring their day up to date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.plans.daily import run_daily_job
from feedloom.sources.tables import read_raw
from feedloom.streaming.daily import days_to_build
from feedloom.streaming.sinks import BATCH, write_batch

BUILD_LOG = "table_name string, day date, rows bigint"


def build_finished_days(
    spark: SparkSession,
    raw_root: str,
    database: str,
    lexicon: DataFrame,
    log_root: str,
    backup_dir: str | None = None,
) -> list[dt.date]:
    """Build and publish the finished days with new posts; returns these days.

    With ``backup_dir`` their raw rows are first copied there.  The build log
    names, for each day, the newest micro-batch there was when its build began.
    A build that fails logs nothing, so the next run repeats it.
    """
    days, newest = days_to_build(spark, raw_root, log_root, finished=True)
    if days:
        counts = run_daily_job(spark, read_raw(spark, raw_root), lexicon, database, days=days, backup_dir=backup_dir)
        write_batch(counts, log_root, newest)
    return days


def read_build_log(spark: SparkSession, log_root: str) -> DataFrame:
    """Rows per (table, day) as last published."""
    log = spark.read.schema(f"{BUILD_LOG}, {BATCH} string").parquet(log_root)
    return log.groupBy("table_name", "day").agg(F.max_by("rows", BATCH).alias("rows"))
