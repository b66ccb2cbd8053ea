"""Put rows that the raw table has lost back from its backup."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import schemas
from feedloom.plans.daily import raw_days
from feedloom.session import fresh_dir
from feedloom.sources.tables import append_raw, read_raw


def restore_days(spark: SparkSession, backup: DataFrame, root: str) -> DataFrame:
    """(day, restored_rows, raw_rows) for each day of ``backup``, after its missing rows went back to the table at ``root``.

    Rows are compared by all columns, nulls being equal.  Afterwards each stands
    in the table as often as in the backup or in the table before, whichever is
    more.  Missing rows are appended under their days as a batch of their own, so
    no stored file changes and days that lost nothing aren't written to.  A job
    that failed midway can run again: it restores what is still missing.
    """
    columns = schemas.POSTS_RAW.names
    days = raw_days(backup)
    kept = backup.where("day is not null").select(*columns, F.lit(1).alias("copies"))
    held = read_raw(spark, root, days).select(*columns, F.lit(-1).alias("copies"))
    missing = kept.unionByName(held).groupBy(*columns).agg(F.sum("copies").alias("copies")).where("copies > 0")
    staging = f"{fresh_dir(spark, 'restore')}/missing"
    missing.select(*columns, F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy").write.parquet(staging)
    missing = spark.read.schema(schemas.POSTS_RAW).parquet(staging)
    append_raw(missing, root, f"restored-{uuid.uuid4().hex[:12]}")
    restored = missing.groupBy("day").agg(F.count("*").alias("restored_rows"))
    stored = read_raw(spark, root, days).groupBy("day").agg(F.count("*").alias("raw_rows"))
    return stored.join(restored, "day", "left").select("day", F.coalesce("restored_rows", F.lit(0)).alias("restored_rows"), "raw_rows")
