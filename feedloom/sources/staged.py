"""Staged tab-separated batch files of the raw table.

A staged line holds ten fields separated by tabs, without header or quoting:
id, screen name, time zone, followers, friends, time of day, country,
hashtags, retweet count and text.  The text may itself hold tabs, so the
line is cut at its first nine tabs only.  Files sit under ``yymmdd=YYYYMMDD``
day directories.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


STAGED_FIELD_COUNT = 10
DAY_DIR = r"yymmdd=(\d{8})"


def staged_dir_day(path: Column) -> Column:
    """The date named by the ``yymmdd=YYYYMMDD`` directory of a staged file path."""
    return F.try_to_date(F.regexp_extract(path, DAY_DIR, 1), "yyyyMMdd")


def day_dir_name(day: dt.date) -> str:
    return f"yymmdd={day:%Y%m%d}"


def _field(parts: Column, i: int) -> Column:
    return F.nullif(F.get(parts, i), F.lit(""))


def parse_staged_lines(df: DataFrame, line: str = "line", path: str = "file_path", day: str | None = None) -> DataFrame:
    """Typed raw rows from staged lines; day is the column ``day``, or else the date of the file's directory.

    Missing and empty fields are null.  Numbers that are not integers (such as
    '100+') are null.  The time of day is left-padded with zeros to six digits.
    """
    parts = F.split(F.col(line), "\t", STAGED_FIELD_COUNT)
    tod = _field(parts, 5)
    return df.select(
        _field(parts, 0).alias("post_id"),
        _field(parts, 1).alias("screen_name"),
        _field(parts, 2).alias("time_zone"),
        _field(parts, 3).try_cast("int").alias("followers"),
        _field(parts, 4).try_cast("int").alias("friends"),
        F.when(F.length(tod) < 6, F.lpad(tod, 6, "0")).otherwise(tod).alias("time_of_day"),
        _field(parts, 6).alias("country"),
        _field(parts, 7).alias("hashtags"),
        _field(parts, 8).try_cast("int").alias("retweets"),
        _field(parts, 9).alias("text"),
        (F.col(day) if day else staged_dir_day(F.col(path))).alias("day"),
    )


def select_day_dirs(df: DataFrame, days: Iterable[dt.date] | None, path: str = "file_path") -> DataFrame:
    """Keep lines of files under the chosen day directories only."""
    if days is None:
        return df
    return df.where(staged_dir_day(F.col(path)).isin(list(days)))


def read_staged_text(spark: SparkSession, root: str, days: Iterable[dt.date] | None = None) -> DataFrame:
    """Read staged files from ``root/yymmdd=YYYYMMDD/N`` into (file_path, line) rows.

    Only the chosen day directories are listed and read.  Lines split at line
    feeds only, so carriage returns stay in the text.
    """
    root = root.rstrip("/")
    paths = [f"{root}/{day_dir_name(d)}/*" for d in days] if days is not None else [f"{root}/yymmdd=*/*"]
    lines = spark.read.option("lineSep", "\n").text(paths)
    return lines.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def validate_staged_ids(df: DataFrame) -> DataFrame:
    """Lines that fail the id check, with reason 'short' or 'mismatch'.

    The stored id is the text before the first tab; it must equal the MD5 of
    everything after that tab.  Lines with fewer than ten fields are 'short'.
    """
    line = F.col("line")
    n_fields = F.size(F.split(line, "\t"))
    cut = F.instr(line, "\t")
    stored = F.substring_index(line, "\t", 1)
    content = F.substring(line, cut + 1, 1 << 30)
    reason = F.when(n_fields < STAGED_FIELD_COUNT, F.lit("short")).when(
        stored != F.md5(content), F.lit("mismatch")
    )
    return df.select("file_path", "line_no", reason.alias("reason")).where(F.col("reason").isNotNull())



# Lines of a file that are dated in one task.
BLOCK_LINES = 10_000
HALF_DAY = 12 * 3600


def written_days(df: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """``df`` (file_path, line_no, line) with ``filed_day`` and ``day``, the day each line was written.

    A file lies under the day of its last line, but its first lines may be
    older, and lines hold only a time of day.  Going backwards, a time over
    twelve hours later than the next one belongs to the day before it, and a
    time over twelve hours earlier to the day after.  A line without a valid
    time has the day of the next line with one.

    Each step needs only the next time, so a file is dated in blocks of lines:
    steps are added up within each block, and the sums of all later blocks
    follow.  A very long file thus spreads over many tasks.
    """
    digits = F.regexp_extract(F.get(F.split("line", "\t"), 5), r"\A[0-9]{1,6}\z", 0)
    padded = F.when(digits != "", F.lpad(digits, 6, "0"))
    hour, minute, second = (F.substring(padded, i, 2).cast("int") for i in (1, 3, 5))
    time = F.when((hour < 24) & (minute < 60) & (second < 60), hour * 3600 + minute * 60 + second)
    lines = df.withColumns({"_block": F.floor(F.col("line_no") / block_lines), "_time": time})
    within = Window.partitionBy("file_path", "_block").orderBy(F.desc("line_no"))
    later = Window.partitionBy("file_path").orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)

    first_times = lines.groupBy("file_path", "_block").agg(F.min_by("_time", F.when(F.col("_time").isNotNull(), F.col("line_no"))).alias("_first"))
    after = first_times.select("file_path", "_block", F.last("_first", ignorenulls=True).over(later).alias("_after"))
    following = F.last("_time", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, -1))
    ahead = F.col("_time") - F.coalesce(following, F.col("_after"))
    step = F.when(ahead > HALF_DAY, -1).when(ahead < -HALF_DAY, 1).otherwise(0)
    stepped = lines.join(after, ["file_path", "_block"]).withColumn("_step", step)

    sums = stepped.groupBy("file_path", "_block").agg(F.sum("_step").alias("_sum"))
    behind = sums.select("file_path", "_block", F.coalesce(F.sum("_sum").over(later), F.lit(0)).alias("_behind"))
    own = F.sum("_step").over(within.rowsBetween(Window.unboundedPreceding, 0))
    dated = stepped.withColumn("_own", own).join(behind, ["file_path", "_block"])
    filed = staged_dir_day(F.col("file_path"))
    return dated.select(*df.columns, filed.alias("filed_day"), F.date_add(filed, (F.col("_own") + F.col("_behind")).cast("int")).alias("day"))
