"""Account activity sessions kept current while posts stream in.

Sessions are stored by account and day, so no task holds all posts of an
account, and a late post has only its own day computed again.  Sessions that
go on over midnight are joined on reading.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.streaming.daily import update_days

GAP_MICROS = 30 * 60 * 1_000_000

SESSION_ROWS = "screen_name string, session_start timestamp, session_end timestamp, posts bigint"


def join_sessions(rows: DataFrame, keys: list[str], gap: int = GAP_MICROS) -> DataFrame:
    """Join the (session_start, session_end, posts) of each key whose distance is at most ``gap`` microseconds."""
    order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    silence = F.unix_micros("session_start") - F.unix_micros(before)
    opens = F.coalesce(silence > gap, F.lit(True)).cast("int")
    numbered = rows.withColumn("opens", opens).withColumn("session", F.sum("opens").over(order))
    return (
        numbered.groupBy(*keys, "session")
        .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("posts").alias("posts"))
        .drop("session")
    )


def day_sessions(raw: DataFrame) -> DataFrame:
    """Sessions of each account within each day of raw posts."""
    # Posts of one second are counted first, so an account has 86,400 rows a day at most.
    seconds = (
        raw.where("event_time is not null and screen_name is not null")
        .groupBy("screen_name", "day", F.col("event_time").alias("session_start"))
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    return join_sessions(seconds.withColumn("session_end", F.col("session_start")), ["screen_name", "day"])


def update_sessions(spark: SparkSession, raw_root: str, root: str) -> list[dt.date]:
    """Compute the sessions of all days with new posts; returns these days."""
    return update_days(spark, raw_root, root, day_sessions)


def read_sessions(spark: SparkSession, root: str) -> DataFrame:
    """(screen_name, session_start, session_end, posts): sessions split by silences over 30 minutes."""
    stored = spark.read.schema(f"{SESSION_ROWS}, day date").parquet(root).drop("day")
    return join_sessions(stored, ["screen_name"])
