"""A raw table that honours the provider's delete notices, and the day tables built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedloom import schemas
from feedloom.functions.timefmt import utc_instant
from feedloom.operators.ingest import raw_rows
from feedloom.operators.lines import posts_among, with_message
from feedloom.plans import common
from feedloom.plans.daily import run_daily_job
from feedloom.session import fresh_dir
from feedloom.sources.tables import fresh_database, in_days, publish_days

# The raw table with each row's line and the provider's own id of the post.
KEYED_RAW = StructType([StructField("line_id", LongType()), StructField("post_key", LongType()), *schemas.POSTS_RAW.fields])


def deleted_keys(parsed: DataFrame) -> DataFrame:
    """(post_key): the distinct provider ids that delete notices name, among lines that ``with_message`` has parsed."""
    notice = F.from_json("line", "delete struct<status struct<id bigint>>")
    keys = parsed.where("kind = 'notice'").select(notice["delete"]["status"]["id"].alias("post_key"))
    return keys.dropna().distinct()


def load_lines(spark: SparkSession, lines: DataFrame, lexicon: DataFrame, database: str, lang: str = "en") -> list:
    """Add the posts of ``lines`` to ``posts_raw``, apply all delete notices, and rebuild the day tables they touch.

    The table ``deleted_posts`` keeps every key that a notice has named, so posts
    that arrive after their notice are left out.  Stored posts that a new notice
    names are removed with all their copies: only their days are written anew,
    from a copy that is complete before the first file is replaced.  Posts
    without a key stay.  Returns the days touched; None stands for posts without
    a day.
    """
    table, ledger = f"{database}.posts_raw", f"{database}.deleted_posts"
    staging = fresh_dir(spark, "load")
    parsed = with_message(lines.dropDuplicates(["line_id"]))
    parsed.write.parquet(f"{staging}/lines")
    parsed = spark.read.schema(parsed.schema).parquet(f"{staging}/lines")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {ledger} (post_key bigint) USING parquet")
    known = spark.table(ledger)
    deleted_keys(parsed).join(known, "post_key", "left_anti").write.parquet(f"{staging}/keys")
    new_keys = spark.read.schema("post_key bigint").parquet(f"{staging}/keys")

    posts = posts_among(parsed, ("line_id",)).withColumnRenamed("provider_id", "post_key")
    arrived = raw_rows(posts, lang, keep=("line_id", "post_key"))
    arrived = arrived.join(known.unionByName(new_keys), "post_key", "left_anti").select(KEYED_RAW.names)
    if spark.catalog.tableExists(table):
        stored = spark.table(table).select(KEYED_RAW.names)
        hit = stored.join(new_keys, "post_key", "left_semi").select("day")
    else:
        stored = spark.createDataFrame([], KEYED_RAW)
        hit = stored.select("day")
    arrived.write.parquet(f"{staging}/arrived")
    arrived = spark.read.schema(KEYED_RAW).parquet(f"{staging}/arrived")
    touched = [r.day for r in hit.unionByName(arrived.select("day")).distinct().collect()]
    stored.where(in_days(touched)).join(new_keys, "post_key", "left_anti").select(KEYED_RAW.names).unionByName(arrived).write.parquet(f"{staging}/days")
    if touched:
        publish_days(spark, spark.read.schema(KEYED_RAW).parquet(f"{staging}/days"), table, KEYED_RAW, touched, count=False)
    new_keys.write.insertInto(ledger)
    dated = [d for d in touched if d]
    if dated:
        run_daily_job(spark, spark.table(table), lexicon, database, days=dated)
    return touched


def apply_delete_notices(spark: SparkSession, folder: str, cutoff: str = "2024-03-15 00:00:00") -> DataFrame:
    """Load the feed in two parts, those received before ``cutoff`` and the rest, and return the posts that remain."""
    lines, limit = common.feed_lines(spark, folder), utc_instant(cutoff)
    database = fresh_database(spark, "notices")
    for part in (lines.where(F.col("received_at") < limit), lines.where(F.col("received_at") >= limit)):
        load_lines(spark, part, common.lexicon(spark, folder), database)
    if not spark.catalog.tableExists(f"{database}.posts_raw"):
        return spark.createDataFrame([], KEYED_RAW).select("line_id", "post_key", "post_id", "day", "screen_name", "text")
    return spark.table(f"{database}.posts_raw").select("line_id", "post_key", "post_id", "day", "screen_name", "text")
