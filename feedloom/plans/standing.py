"""One standing raw table that landed posts, the feed and staged history all load into."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.ingest import raw_posts
from feedloom.plans import common
from feedloom.plans.posts import batch_id_for
from feedloom.plans.streams import stream_feed_into
from feedloom.session import fresh_dir
from feedloom.sources.staged import parse_staged_lines
from feedloom.sources.tables import append_raw, read_raw

LOADS = "load string"


def load_once(spark: SparkSession, root: str, load: str, rows: Callable[[], DataFrame]) -> bool:
    """Append ``rows`` to the raw table at ``root`` unless the log beside it names ``load``; tell whether it did.

    A load that failed midway isn't in the log.  Run again, it replaces what it
    had written and leaves all other rows alone.
    """
    log = f"{root.rstrip('/')}_loads"
    spark.createDataFrame([], LOADS).write.mode("append").parquet(log)
    if not spark.read.schema(LOADS).parquet(log).where(F.col("load") == load).isEmpty():
        return False
    append_raw(rows(), root, load)
    spark.createDataFrame([(load,)], LOADS).write.mode("append").parquet(log)
    return True


def load_landed_posts(spark: SparkSession, folder: str, root: str, lang: str = "en") -> None:
    """Add the landed posts of ``lang`` authors to the raw table, once."""
    load_once(spark, root, batch_id_for(f"{folder}/feed_posts:{lang}"), lambda: raw_posts(common.feed_posts(spark, folder), lang=lang))


def load_staged_files(spark: SparkSession, folder: str, root: str) -> None:
    """Add every staged line to the raw table under the day of its directory, once."""
    load_once(spark, root, batch_id_for(f"{folder}/staged_files"), lambda: parse_staged_lines(common.staged_files(spark, folder)))


def fill_standing_raw_table(spark: SparkSession, folder: str, lang: str = "en", root: str | None = None) -> DataFrame:
    """Load all three sources into the raw table at ``root``, or into a new one, each twice; return the table.

    The second turn finds everything loaded and adds nothing.
    """
    root = root or f"{fresh_dir(spark, 'standing')}/posts_raw"
    for _ in range(2):
        load_landed_posts(spark, folder, root, lang)
        stream_feed_into(spark, folder, root, f"{root.rstrip('/')}_feed_progress", lang)
        load_staged_files(spark, folder, root)
    return read_raw(spark, root)
