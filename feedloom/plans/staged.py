"""Jobs over staged tab-separated batch files of the raw table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.plans import common
from feedloom.plans.daily import run_daily_job
from feedloom.schemas import RAW_COLUMNS, STAGED_RAW
from feedloom.session import fresh_dir
from feedloom.sources import staged as st
from feedloom.sources.tables import append_raw, fresh_database, read_raw


def read_staged_tsv(spark: SparkSession, folder: str, days: list[dt.date] | None = None) -> DataFrame:
    """Typed raw rows of the staged lines of the chosen day directories (all when None)."""
    lines = st.select_day_dirs(common.staged_files(spark, folder), days)
    return st.parse_staged_lines(lines)


def earliest_staged_day(lines: DataFrame) -> dt.date | None:
    """The earliest day directory among staged lines."""
    row = lines.select(F.min(st.staged_dir_day(F.col("file_path"))).alias("d")).first()
    return row["d"] if row else None


def load_staged_day(
    spark: SparkSession, folder: str, day: dt.date | None = None, validated: bool = False, root: str | None = None
) -> DataFrame:
    """Load the staged files of one day directory into that day of the raw table at ``root``, or of a fresh one.

    Every line becomes a row carrying the directory's day (``day`` defaults
    to the earliest directory).  With ``validated`` the lines that fail the
    id check are kept out.  The batch id names the directory, so loading it
    again replaces its rows instead of adding to them.  Without lines the result is empty.
    """
    lines = common.staged_files(spark, folder)
    target = day or earliest_staged_day(lines)
    if target is None:
        return spark.createDataFrame([], STAGED_RAW)
    chosen = st.select_day_dirs(lines, [target])
    if validated:
        bad = st.validate_staged_ids(chosen).select("file_path", "line_no")
        chosen = chosen.join(bad, ["file_path", "line_no"], "left_anti")
    rows = st.parse_staged_lines(chosen).withColumn("day", F.lit(target))
    root = root or f"{fresh_dir(spark, 'staged')}/posts_raw"
    append_raw(rows, root, f"staged-{target:%Y%m%d}")
    return read_raw(spark, root, [target]).select(*RAW_COLUMNS, "day")


def validate_staged_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Staged lines that are short or whose stored id does not match their content."""
    return st.validate_staged_ids(common.staged_files(spark, folder))


def redate_staged_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load all staged lines under the day they were written, then build the day tables from them.

    The lines go into the raw table at ``root``, or into a fresh one.  Returns
    (file_path, line_no, post_id, filed_day, day) for every line.
    """
    stored = fresh_dir(spark, "redated")
    st.written_days(common.staged_files(spark, folder)).write.parquet(f"{stored}/lines")
    dated = spark.read.parquet(f"{stored}/lines")
    root = root or f"{stored}/posts_raw"
    append_raw(st.parse_staged_lines(dated, day="day"), root, "staged-history")
    run_daily_job(spark, read_raw(spark, root), common.lexicon(spark, folder), fresh_database(spark, "redated"))
    post_id = F.nullif(F.substring_index("line", "\t", 1), F.lit(""))
    return dated.select("file_path", "line_no", post_id.alias("post_id"), "filed_day", "day")
