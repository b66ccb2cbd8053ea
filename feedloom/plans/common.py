"""Shared steps of the named jobs: reading a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators.ingest import raw_posts
from feedloom.sources import inputs


def feed_posts(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.read_feed_posts(spark, inputs.table_path(folder, "feed_posts"))


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.read_feed_lines(spark, inputs.table_path(folder, "feed_lines"))


def staged_files(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.read_staged_files(spark, inputs.table_path(folder, "staged_files"))


def lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.read_lexicon(spark, inputs.table_path(folder, "lexicon"))


def tracked_terms(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.read_tracked_terms(spark, inputs.table_path(folder, "tracked_terms"))


def raw(spark: SparkSession, folder: str, lang: str | None = "en") -> DataFrame:
    """Raw post rows of the landed posts, one per line_id, with line_id and received_at."""
    return raw_posts(feed_posts(spark, folder), lang=lang)
