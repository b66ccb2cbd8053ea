"""Day-partitioned tables: replay-safe raw appends, day publishing, copies and exports.

The raw table is laid out as ``<root>/day=<date>/batch=<id>/``.  Every writer
names its batch, and a write replaces exactly the (day, batch) partitions it
produces (dynamic partition overwrite), so a replayed batch adds no rows and
earlier batches are never touched.  Readers drop the batch column.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom import schemas
from feedloom.session import fresh_dir

BATCH_COLUMN = "batch"
RAW_ROWS_PER_FILE = 10_000


def by_day(df: DataFrame) -> DataFrame:
    """Group rows by day before a day-partitioned write.

    The rebalance hint lets adaptive execution pack small days into few
    tasks and split a large day over several, so each task writes few day
    folders and files stay near the advisory size at any scale.
    """
    return df.hint("rebalance", "day")


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.StringType())])


def tsv_line(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One tab-separated text line per row (``value``): nulls empty, tabs and line feeds as spaces."""
    fields = [
        F.coalesce(F.translate(F.col(c).cast("string"), "\t\n", "  "), F.lit(""))
        for c in columns
    ]
    return df.select(F.concat_ws("\t", *fields).alias("value"), *keep)


def append_raw(
    df: DataFrame,
    root: str,
    batch_id: str,
    rows_per_file: int = RAW_ROWS_PER_FILE,
    fmt: str = "parquet",
) -> None:
    """Append raw rows under their day folders as batch ``batch_id``.

    No file holds more than ``rows_per_file`` rows.  Writing the same batch id
    again replaces that batch's files instead of adding rows.  ``fmt="text"``
    writes the ten stored fields as tab-separated lines instead of Parquet.
    """
    if "event_time" not in df.columns:
        df = df.withColumn("event_time", F.lit(None).cast("timestamp"))
    out = df.select(*schemas.RAW_COLUMNS, *(["event_time"] if fmt == "parquet" else []), "day")
    out = out.withColumn(BATCH_COLUMN, F.lit(batch_id))
    writer_df = out
    if fmt == "text":
        # The staged exchange format: ten fields joined by tabs, nulls empty.
        # Tabs in the text are kept; readers take everything after the ninth
        # tab as text.
        writer_df = out.select(
            F.concat_ws(
                "\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in schemas.RAW_COLUMNS]
            ).alias("value"),
            "day",
            BATCH_COLUMN,
        )
    (
        by_day(writer_df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy("day", BATCH_COLUMN)
        .format(fmt)
        .save(root)
    )


def read_raw(
    spark: SparkSession, root: str, days: Iterable[dt.date] | None = None
) -> DataFrame:
    """Read the raw table; ``days`` limits the scan to those day folders."""
    df = spark.read.schema(_with_batch(schemas.POSTS_RAW)).parquet(root)
    if days is not None:
        df = df.where(F.col("day").isin(list(days)))
    return df.drop(BATCH_COLUMN)


def create_database(spark: SparkSession, name: str, location: str) -> str:
    """Create a catalog database whose managed tables live under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def fresh_database(spark: SparkSession, name: str) -> str:
    """A new catalog database for one run of a job, in the shared folder."""
    db = f"feedloom_{name}_{uuid.uuid4().hex[:10]}"
    return create_database(spark, db, fresh_dir(spark, db))


def ensure_day_table(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Create a Parquet table partitioned by day, unless it exists."""
    cols = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != "day"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({cols}, `day` date) "
        "USING parquet OPTIONS (compression 'zstd') PARTITIONED BY (day)"
    )


NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # names the partition of rows without a day


def _day_literal(day: dt.date | None) -> str:
    return f"DATE'{day.isoformat()}'" if day else "null"


def in_days(days: Iterable[dt.date | None]) -> Column:
    """Whether a row's day is among ``days``; None stands for rows without one."""
    days = list(days)
    dated = F.coalesce(F.col("day").isin([d for d in days if d]), F.lit(False))
    return dated | F.col("day").isNull() if None in days else dated


def publish_days(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    schema: T.StructType,
    days: Sequence[dt.date | None] | None = None,
    count: bool = True,
    order: Sequence[str] = (),
    dealt: bool = False,
) -> dict[dt.date, int]:
    """Publish the day partitions of ``df`` into a catalog table and return rows per day.

    Each day present in ``df`` replaces that day's partition (dynamic
    partition overwrite) and is registered in the catalog by the insert;
    other days stay as they are.  Days listed in ``days`` without new rows are
    cleared after the write, so a failed write leaves every day readable as it
    was.  The result
    is computed once; the returned counts (for the listed days, or for every
    day of the table when ``days`` is None) are read back from the table,
    unless ``count`` is False (then an empty dict is returned).  Files are
    sorted by ``order``, so that readers can skip what they don't look for.
    ``dealt`` says that each partition of ``df`` holds few days already, so its
    rows are written where they are.
    Write errors propagate.
    """
    ensure_day_table(spark, table, schema)
    written = Observation()
    observed = df.observe(written, F.collect_set(F.coalesce(F.col("day").cast("string"), F.lit(NO_DAY))).alias("days")) if days else df
    ordered = observed.select(*[f.name for f in schema.fields if f.name != "day"], "day")
    if not dealt:
        ordered = by_day(ordered)
    if order:
        ordered = ordered.sortWithinPartitions("day", *order)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        ordered.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    if days:
        present = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
        new = set(written.get["days"] or [])
        names = {d: d.isoformat() if d else NO_DAY for d in days}
        stale = [d for d, name in names.items() if name not in new and f"day={name}" in present]
        if stale:
            specs = ", ".join(f"PARTITION (day={_day_literal(d)})" for d in stale)
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
    spark.catalog.refreshTable(table)
    if not count:
        return {}
    return {r["day"]: r["rows"] for r in table_day_counts(spark, table, days).collect()}


def table_day_counts(spark: SparkSession, table: str, days: Sequence[dt.date] | None = None) -> DataFrame:
    """Rows per day of a catalog table, optionally for chosen days only."""
    df = spark.table(table)
    if days is not None:
        df = df.where(in_days(days))
    return df.groupBy("day").agg(F.count(F.lit(1)).alias("rows"))


def archive_day(spark: SparkSession, raw: DataFrame, dest: str, day: dt.date) -> tuple[int, int]:
    """Copy one day of raw rows to ``dest`` in day-partition layout and verify it.

    Copying the same day again replaces the earlier copy.  Returns (source
    rows, copied rows) and raises when they differ.
    """
    part = raw.where(F.col("day") == F.lit(day))
    source_rows = part.count()
    (
        part.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(dest)
    )
    copied = spark.read.schema(schemas.POSTS_RAW).parquet(dest).where(F.col("day") == F.lit(day))
    copied_rows = copied.count()
    if copied_rows != source_rows:
        raise RuntimeError(
            f"archive of {day} holds {copied_rows} rows, the source {source_rows}"
        )
    return source_rows, copied_rows


def archive_days(
    spark: SparkSession, raw: DataFrame, dest: str, days: Sequence[dt.date]
) -> dict[dt.date, tuple[int, int]]:
    """Copy several raw days to ``dest`` in one write and verify each by row count.

    Returns {day: (source rows, copied rows)} and raises when any day differs.
    Copying a day again replaces its earlier copy.
    """
    chosen = raw.where(F.col("day").isin(list(days)))
    (
        by_day(chosen)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(dest)
    )
    copied = spark.read.schema(schemas.POSTS_RAW).parquet(dest).where(F.col("day").isin(list(days)))

    def per_day(df: DataFrame) -> dict[dt.date, int]:
        return {r["day"]: r["n"] for r in df.groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()}

    source, target = per_day(chosen), per_day(copied)
    result = {d: (source.get(d, 0), target.get(d, 0)) for d in days}
    bad = {d: pair for d, pair in result.items() if pair[0] != pair[1]}
    if bad:
        raise RuntimeError(f"archive copies differ from their source: {bad}")
    return result


def export_tsv(df: DataFrame, root: str, columns: Sequence[str]) -> None:
    """Write rows as header-less, unquoted tab-separated UTF-8 text, one folder per day.

    Rerunning a day replaces that day's folder only.
    """
    lines = tsv_line(df, columns, keep=("day",))
    (
        by_day(lines)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .text(root)
    )


def read_tsv_export(spark: SparkSession, root: str) -> DataFrame:
    """Read exported lines back with the day of their folder."""
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("day", T.DateType())])
    return spark.read.schema(schema).option("lineSep", "\n").text(root).select("day", F.col("value").alias("line"))
