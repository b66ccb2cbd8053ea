"""Tracked-term matching: case-insensitive substring search of post text.

A few terms become one constant array that a single expression searches for,
which needs neither a join nor Python.  A large set is joined: each term is filed
under its rarest run of characters, and only texts that hold this run are searched for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.graph import checkpointed

LISTED_TERMS = 1_000  # more terms than these are joined
RUN = 4  # characters in a run; a shorter term is its own run


def active_terms(terms: DataFrame) -> DataFrame:
    """Active terms trimmed of outer white space; empty ones are ignored."""
    trimmed = F.regexp_replace(F.col("term"), r"^\s+|\s+$", "")
    return (
        terms.where(F.col("active"))
        .select("term_id", F.lower(trimmed).alias("needle"))
        .where(F.length("needle") > 0)
    )


def _runs(text: Column, widths: list[int]) -> Column:
    """The distinct runs of ``widths`` characters of a text that isn't empty, and shorter ones at its end."""

    def of(chars: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(chars))
        at = lambda i: F.array(*[F.array_join(F.slice(chars, i, w), "") for w in widths])
        return F.flatten(F.transform(starts, at))

    # As a lambda variable the text is split once, not once for each run.
    return F.array_distinct(F.flatten(F.transform(F.array(F.split(text, "")), of)))


def joined_terms(df: DataFrame, needles: DataFrame, key: str, text: str) -> DataFrame:
    """(key, term_id): the ``active_terms`` that each text contains, for any number of terms.

    A term's run is the one that the fewest texts hold, so common runs
    lead to few candidates.  Each candidate is then searched for in the whole text.
    """
    texts = checkpointed(df.select(key, F.lower(text).alias("_text")).where("_text != ''"))
    width = F.least(F.length("needle"), F.lit(RUN))
    widths = [r.width for r in needles.select(width.alias("width")).distinct().collect()]  # RUN rows at most
    if not widths:
        return texts.select(key, F.lit(None).cast("long").alias("term_id")).limit(0)
    held = texts.select(key, F.explode(_runs(F.col("_text"), widths)).alias("run"))
    own = needles.select("term_id", "needle", width.alias("width"), F.explode(_runs(F.col("needle"), widths)).alias("run"))
    own = own.where(F.length("run") == F.col("width")).join(held.groupBy("run").agg(F.count("*").alias("texts")), "run")
    filed = own.groupBy("term_id", "needle").agg(F.min(F.struct("texts", "run"))["run"].alias("run"))
    candidates = held.join(filed, "run").select(key, "term_id", "needle")
    return candidates.join(texts, key).where(F.contains("_text", "needle")).select(key, "term_id")


def match_terms(
    df: DataFrame, terms: DataFrame, text: str = "text", output: str = "term_ids", key: str = "line_id", listed: int = LISTED_TERMS
) -> DataFrame:
    """Add ``output``: ascending ids of the active terms that ``text`` contains, ignoring case.

    Up to ``listed`` terms are searched for in place.  More are joined by
    ``key``; rows of equal key are copies.  A stream always searches in place.
    """
    found = active_terms(terms)
    needles = (found if df.isStreaming else found.limit(listed + 1)).collect()
    if len(needles) > listed and not df.isStreaming:
        ids = joined_terms(df, found, key, text).groupBy(key).agg(F.array_sort(F.collect_set("term_id")).alias(output))
        return df.join(ids, key, "left").withColumn(output, F.coalesce(output, F.array().cast("array<bigint>")))
    if not needles:
        return df.withColumn(output, F.array().cast("array<bigint>"))
    listed = F.array(*[F.struct(F.lit(r["term_id"]).cast("long").alias("id"), F.lit(r["needle"]).alias("needle")) for r in needles])

    def ids_in(lowered: Column) -> Column:
        return F.transform(F.filter(listed, lambda t: F.contains(lowered, t["needle"])), lambda t: t["id"])

    # As a lambda variable the text is lower-cased once, not once for each term.
    found = F.flatten(F.transform(F.array(F.lower(F.coalesce(F.col(text), F.lit("")))), ids_in))
    return df.withColumn(output, F.array_sort(F.array_distinct(found)))
