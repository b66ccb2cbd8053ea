"""Measure how text filters interact: what each removes, alone, in any order, and for nothing.

Every text gets a mask of the filters it fails.  Whatever a chain of filters
does follows from how many texts have each mask, and those counts are added up
in Spark, so no order of filters is ever run on the texts.

Finding copies is the costly part, as whole texts must be compared.  A counting
Bloom filter goes first: every text raises a few counters chosen by its hash, and
the counters of all tasks are added.  A text with a counter that no other text
raised is unique.  Only the others are shuffled to find the smallest id of each.
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedloom.llm.texts import slices
from feedloom.operators.graph import checkpointed
from feedloom.session import ship_package

# What a text fails: fewer than 100 words, fewer distinct words than 80 in 100,
# more capitals than 10 in 100 characters, table or markup signs, and copies.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
CAPITALS, SIGNS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"

PROBES = 3  # counters of a text
COUNTERS_PER_TEXT = 16
# 128 MB as bits.  With more than 64 million texts the filter clears fewer of them; results stay exact.
MOST_COUNTERS = 1 << 30


def content_failures(text: str | None) -> int:
    """The mask of the content filters that ``text`` fails; null counts as empty."""
    text = text or ""
    data = text.encode()
    words = data.split()
    failed = (
        len(words) < 100,
        100 * len(set(words)) < 80 * len(words),
        100 * (len(data) - len(data.translate(None, CAPITALS))) > 10 * len(text),
        len(data) > len(data.translate(None, SIGNS)),
    )
    return sum(1 << i for i, f in enumerate(failed) if f)


def _counters(text: Column, size: int) -> Column:
    """The counters of a text, distinct ones, among ``size``, a power of two."""
    return F.array_distinct(F.array(*[F.xxhash64(text, F.lit(i)).bitwiseAND(size - 1) for i in range(PROBES)]))


def shared_counters(texts: DataFrame, text: Column, size: int) -> np.ndarray:
    """One bit for each counter, set if at least two rows raise it."""
    raised = texts.select(F.explode(_counters(text, size)).alias("counter")).groupBy("counter").agg(F.count("*").alias("n"))
    number = F.col("counter") + 1  # Spark's bitmaps number bits and blocks from 1
    blocks = (
        raised.where("n > 1")
        .groupBy(F.bitmap_bucket_number(number).alias("block"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    )
    bits = np.zeros(max(size // 8, 4096), np.uint8)
    for r in blocks.toLocalIterator():
        at = (r.block - 1) * 4096
        bits[at : at + 4096] = np.frombuffer(r.bits, np.uint8)
    return bits


def failures(documents: DataFrame, key: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """(key, *keep, failed): the mask of all filters that each row fails.

    A row is a copy if a row with a smaller key has the same text.  Rows without
    a key come after all others; among themselves none is a copy.  A null text
    counts as empty.
    """
    ship_package(documents.sparkSession)
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    size = 1 << 15
    while size < min(documents.count() * COUNTERS_PER_TEXT, MOST_COUNTERS):
        size *= 2
    bits = shared_counters(documents, whole, size)
    given = F.struct(*[F.col(f"`{c}`") for c in keep], F.lit(0).alias("-")).alias("given")
    source = documents.select(F.col(f"`{key}`").alias("key"), given, whole.alias("text"), _counters(whole, size).alias("counters"))

    def judge(batches):
        for batch in batches:
            counters = batch.column("counters")
            at = counters.flatten().to_numpy()
            shared = bits[at >> 3] >> (at & 7).astype(np.uint8) & 1
            starts = counters.offsets.to_numpy()[:-1] - counters.offsets[0].as_py()
            maybe_copy = pa.array(np.minimum.reduceat(shared, starts).astype(bool) if len(starts) else [], pa.bool_())
            texts = batch.column("text")
            failed = [content_failures(t) for a, b in slices(texts) for t in texts.slice(a, b - a).to_pylist()]
            # Only a text that may be a copy travels on.
            kept = pc.if_else(maybe_copy, texts, None)
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("given"), pa.array(failed, pa.int32()), kept], names=["key", "given", "failed", "text"])

    judged = checkpointed(source.mapInArrow(judge, StructType([*source.schema.fields[:2]]).add("failed", "integer").add("text", "string")))
    repeated = judged.where("text is not null").withColumn("hash", F.xxhash64("text"))
    first = repeated.groupBy("text").agg(F.min("key").alias("first"), F.first("hash").alias("same")).drop("text")
    # Joined by key and hash, the copies of one text spread over all tasks.
    compared = repeated.join(first, F.col("key").eqNullSafe(F.col("first")) & (F.col("hash") == F.col("same")), "left")
    copies = compared.select("key", "given", F.when(F.col("same").isNull(), F.col("failed") + COPY).otherwise(F.col("failed")).alias("failed"))
    every = judged.where("text is null").select("key", "given", "failed").unionByName(copies)
    return every.select(F.col("key").alias(key), *[F.col("given")[c].alias(c) for c in keep], "failed")


def interactions(failed: DataFrame, part: str, good: str, toxic: str) -> DataFrame:
    """What every step of every order of the filters does, for each value of ``part``.

    ``failed`` has a mask in each row, and the boolean columns ``good`` and
    ``toxic``.  ``shapley`` adds up what a filter removes over all orders: in
    these, each of the filters that a text fails is the first to meet it equally
    often.
    """
    counts = failed.groupBy(F.col(part).alias("part"), "failed").agg(
        F.count("*").alias("n"), F.count_if(good).alias("good"), F.count_if(toxic).alias("toxic")
    )
    steps = [
        {"filter_order": "".join(order), "step": i + 1, "own": 1 << FILTERS.index(name), "before": sum(1 << FILTERS.index(f) for f in order[:i])}
        for order in permutations(FILTERS)
        for i, name in enumerate(order)
    ]
    every = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, before int>>")
    fails, gone = F.expr("failed & own != 0"), F.expr("failed & before != 0")

    def total(column: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(column)).otherwise(0)).cast("long")

    share = F.expr(f"n * ({factorial(len(FILTERS))} div greatest(bit_count(failed), 1))")
    return (
        counts.select("*", F.inline(every))
        .groupBy("part", "filter_order", "step")
        .agg(
            total("n", ~fails & ~gone).alias("kept"),
            total("n", fails & ~gone).alias("removed"),
            total("n", fails & gone).alias("redundant"),
            total("n", F.expr("failed = own")).alias("unique_fails"),
            total("good", fails & ~gone).alias("good_lost"),
            total("toxic", fails & ~gone).alias("toxic_lost"),
            F.sum(F.when(fails, share).otherwise(0)).cast("long").alias("shapley"),
        )
    )
