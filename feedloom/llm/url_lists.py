"""Judge page captures by the URL lists that were in force when they were fetched.

A list is kept as dated changes: an entry is added or taken off on a day.  The
changes become validity intervals, and an as-of join looks up, for each capture,
the entries that were active at its fetch time.  An entry is a host, which
covers its subdomains, or a host with a path, which covers what lies below it.

All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def normal_url(url: Column) -> Column:
    """Host and path in lower case: no scheme, user, port, query, fragment or closing slash."""
    bare = F.regexp_replace(F.lower(F.trim(url)), r"^([a-z][a-z0-9+.-]*:)?//", "")
    bare = F.regexp_replace(F.regexp_replace(bare, r"[?#].*$", ""), r"^[^/@]*@", "")
    return F.regexp_replace(F.regexp_replace(bare, r"^([^/:]*):\d*", "$1"), r"[./]+$", "")


def covering_entries(url: Column) -> Column:
    """Every entry that would cover a normal URL: its host, the domains above it, and the host with each leading path."""

    def domains(labels: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))

    def paths(steps: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.array_join(F.slice(steps, F.lit(1), i), "/"))

    labels, steps = F.split(F.substring_index(url, "/", 1), r"\."), F.split(url, "/")
    # As lambda variables the parts are split once, not once for each entry.
    both = F.concat(F.transform(F.array(labels), domains), F.transform(F.array(steps), paths))
    return F.array_distinct(F.flatten(both))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """(entry, list_name, valid_from, valid_to) from dated changes (entry, list_name, changed_at, active).

    An interval runs from the change that adds an entry up to, not including,
    the one that takes it off; ``valid_to`` is null while the entry stands.
    Repeated additions change nothing.  Of changes at the same time the one
    that takes off wins.  Changes with a null in any of the four columns are
    ignored.
    """
    known = changes.select(normal_url(F.col("entry")).alias("entry"), "list_name", "changed_at", "active").dropna().where("entry != ''")
    settled = known.groupBy("entry", "list_name", "changed_at").agg(F.min("active").alias("active"))
    history = Window.partitionBy("entry", "list_name").orderBy("changed_at")
    turns = settled.withColumn("before", F.lag("active", 1, False).over(history)).where("active != before")
    return (
        turns.withColumn("valid_to", F.lead("changed_at").over(history))
        .where("active")
        .select("entry", "list_name", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def judge_captures(
    captures: DataFrame, changes: DataFrame, key: str = "page_id", url: str = "url", fetched_at: str = "fetched_at"
) -> DataFrame:
    """(key, url, fetched_at, blocked, lists, entries) for each capture.

    ``lists`` and ``entries`` name, sorted, what covered the URL at its fetch
    time; ``blocked`` says that there is any.  A capture without URL or fetch
    time is covered by nothing.  Repeated captures of one URL and time are
    looked up once and each get their row.  Other columns are ignored.
    """
    rows = captures.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(fetched_at).alias("fetched_at"))
    looked_up = rows.select("url", "fetched_at").dropna().distinct()
    keys = looked_up.select("url", "fetched_at", F.explode(covering_entries(normal_url(F.col("url")))).alias("entry"))
    intervals = validity_intervals(changes)
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    found = (
        keys.join(intervals, "entry")
        .where(active)
        .groupBy("url", "fetched_at")
        .agg(F.sort_array(F.collect_set("list_name")).alias("lists"), F.sort_array(F.collect_set("entry")).alias("entries"))
    )
    none = F.array().cast("array<string>")
    return rows.join(found, ["url", "fetched_at"], "left").select(
        F.col("key").alias(key),
        F.col("url").alias(url),
        F.col("fetched_at").alias(fetched_at),
        F.col("lists").isNotNull().alias("blocked"),
        F.coalesce("lists", none).alias("lists"),
        F.coalesce("entries", none).alias("entries"),
    )
