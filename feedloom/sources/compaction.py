"""Compaction of one day of a catalog raw table into fewer, larger files.

The day's rows are rewritten into a new folder next to the table, checked by
row count, and the catalog's partition location is then switched to the new
folder in one step.  Readers resolve partitions through the catalog, so they
see either the old files or the new ones, never a mix.  The old files are
left in place for queries still reading them; removing them is a separate
retention task.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import schemas
from feedloom.sources.tables import ensure_day_table


def create_raw_table(spark: SparkSession, table: str) -> None:
    """A catalog raw table partitioned by day (managed, Parquet)."""
    ensure_day_table(spark, table, schemas.POSTS_RAW)


def append_to_raw_table(df: DataFrame, table: str) -> None:
    """Append rows to the catalog raw table; each call adds new files to their days."""
    cols = [f.name for f in schemas.POSTS_RAW.fields]
    df.select(*cols).write.insertInto(table, overwrite=False)


def _table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"].rstrip("/")


def compact_day(spark: SparkSession, table: str, day: dt.date, target_rows: int = 10_000) -> int:
    """Rewrite partition ``day`` of ``table`` into as few files of about ``target_rows`` rows as hold it.

    Returns the number of rows rewritten.  Other partitions are not touched.
    """
    day_lit = f"DATE'{day.isoformat()}'"
    rows = spark.table(table).where(F.col("day") == F.lit(day)).drop("day")
    n = rows.count()
    if n == 0:
        return 0
    files = max(1, math.ceil(n / target_rows))
    target = f"{_table_location(spark, table)}/_compacted/{uuid.uuid4().hex}/day={day.isoformat()}"
    rows.repartition(files).write.mode("errorifexists").parquet(target)
    written = spark.read.parquet(target).count()
    if written != n:
        raise RuntimeError(f"compacted copy of {day} holds {written} rows, expected {n}")
    spark.sql(f"ALTER TABLE {table} PARTITION (day={day_lit}) SET LOCATION '{target}'")
    spark.catalog.refreshTable(table)
    return n
