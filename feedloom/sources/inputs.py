"""Readers of the landed input tables, each with its declared schema.

Every reader takes the table's path; column pruning and filters on the
returned DataFrame reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedloom import schemas
from feedloom.operators.lines import posts_among, with_message


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_feed_posts(spark: SparkSession, path: str) -> DataFrame:
    """Decoded posts as landed, one row per landed message."""
    return _read(spark, path, schemas.FEED_POSTS)


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Feed messages as received, one JSON text line per row."""
    return _read(spark, path, schemas.FEED_LINES)


def read_staged_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of staged tab-separated batch files with their file path and position."""
    return _read(spark, path, schemas.STAGED_FILES)


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """The part-of-speech dictionary: (lemma, pos) pairs."""
    return _read(spark, path, schemas.LEXICON)


def read_tracked_terms(spark: SparkSession, path: str) -> DataFrame:
    """The terms the collector follows."""
    return _read(spark, path, schemas.TRACKED_TERMS)


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_posts(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Posts from landed files of JSON lines, in the landed-post layout.

    A line is a post when it is one complete JSON object with a text.  All other
    lines (notices, blank or cut-off ones, those with anything behind their
    object) are left out.  Extra fields are ignored and missing ones are null.
    ``streaming=True`` returns a streaming DataFrame over the same folder.
    """
    reader = spark.readStream if streaming else spark.read
    lines = reader.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    return posts_among(with_message(lines), keep=())
