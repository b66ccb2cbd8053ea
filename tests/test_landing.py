"""Streams over tables stored in parts, and publishing that fails half-way."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.operators.ingest import raw_posts
from feedloom.plans import indexes
from feedloom.sources.tables import create_database, publish_days


def test_a_failed_publish_keeps_the_earlier_day(spark, scratch):
    create_database(spark, "test_publish_db", f"{scratch}/wh")
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("day", T.DateType())])
    days = [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    table = "test_publish_db.words"
    publish_days(spark, spark.createDataFrame([("a", d) for d in days], schema), table, schema, days)
    fails = spark.createDataFrame([("b", days[0])], schema).withColumn("word", F.raise_error(F.lit("no")).cast("string"))
    with pytest.raises(Exception):
        publish_days(spark, fails, table, schema, days)
    assert sorted(map(tuple, spark.table(table).collect())) == [("a", d) for d in days]
    publish_days(spark, spark.createDataFrame([("c", days[1])], schema), table, schema, days)
    assert [tuple(r) for r in spark.table(table).collect()] == [("c", days[1])]


def test_late_days_shuffle_only_the_posts_of_their_part(spark, small_dir, monkeypatch):
    class Stop(Exception):
        pass

    def stop(rows, *_):
        filters.extend(line for line in rows._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line)
        raise Stop

    filters = []
    monkeypatch.setattr(indexes, "append_raw", stop)
    with pytest.raises(Stop):
        indexes.refresh_late_days(spark, small_dir)
    assert "received_at" in filters[-1]
