"""Find test items inside training documents by MinHash containment search.

A short item inside a long document has a tiny Jaccard similarity to it, so
signatures of whole documents miss it.  Here the item is sampled instead: under
a random order of all shingles, the item's first one lies in a document with
probability equal to the share of the item that the document contains.  Items
are partitioned by size.  A partition of larger items takes more orders and
asks a document for more of their first shingles, so that chance hits grow
rarer while a contained item is still lost with a chance of at most ``MISS``.
Documents that pass are verified by exact shingle containment.

All steps are DataFrame operations.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.graph import checkpointed

WORDS = 5
MISS = 1e-9

# Random orders by item size: from this many shingles on, so many orders.
ORDERS = {1: 16, 32: 24, 128: 48, 512: 96}

# A counted table of at most this many rows is broadcast; a larger one is joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def words(text: Column) -> Column:
    """Lower-case words: runs of letters, marks and digits of any script."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def shingles(tokens: Column, make=lambda five: F.array_join(five, " ")) -> Column:
    """``make`` of each distinct run of five words; null where there are fewer words."""

    def runs(t: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(t) - WORDS + 1)
        return F.when(F.size(t) >= WORDS, F.array_distinct(F.transform(starts, lambda i: make(F.slice(t, i, WORDS)))))

    # Inside a lambda the words are a variable; named directly, they would be split anew for each run.
    return F.get(F.transform(F.array(tokens), runs), F.lit(0))


def hits_needed(orders: int, containment: float) -> int:
    """The most hits to ask for so that a contained item misses them with a chance of at most ``MISS``."""
    chance, needed = 0.0, 0
    while True:
        chance += comb(orders, needed) * containment**needed * (1 - containment) ** (orders - needed)
        if chance > MISS:
            return max(needed, 1)
        needed += 1


def by_size(size: Column, value) -> Column:
    """``value(orders)`` of the size partition that ``size`` falls into."""
    chosen = F.lit(value(ORDERS[1]))
    for least, orders in list(ORDERS.items())[1:]:
        chosen = F.when(size >= least, F.lit(value(orders))).otherwise(chosen)
    return chosen


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """``stored``, a table already written, marked for broadcast if its counted rows are few."""
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored


def first_shingles(items: DataFrame) -> DataFrame:
    """(hash, item, n_item, weight): each item's first shingles and under how many orders each comes first."""
    orders = F.explode(F.sequence(F.lit(1), by_size(F.col("n_item"), lambda orders: orders))).alias("order")
    ranked = items.select("item", "n_item", "shingles", orders).select("item", "n_item", "order", F.explode("shingles").alias("shingle"))
    first = ranked.groupBy("item", "n_item", "order").agg(F.min_by("shingle", F.xxhash64("shingle", "order")).alias("shingle"))
    return first.groupBy(F.xxhash64(F.split("shingle", " ")).alias("hash"), "item", "n_item").agg(F.count("*").alias("weight"))


def find_test_items(
    documents: DataFrame,
    items: DataFrame,
    containment: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """(key, item_key, n_shared, n_item, containment) of each item that a document contains.

    ``containment`` is the share of the item's distinct five-word shingles that
    occur in the document.  Texts that are null or shorter than five words have
    no shingle, so they contain nothing and are found nowhere.  Repeated rows
    of a document or an item with one text give one result row; documents that
    share a key are told apart by their text.  Other columns are ignored.
    """
    docs = documents.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    tests = items.select(F.col(item_key).alias("item"), shingles(words(F.col(item_text))).alias("shingles"))
    tests = checkpointed(tests.where("shingles is not null").distinct().withColumn("n_item", F.size("shingles")))
    hashed = shingles(words(F.col("text")), F.xxhash64)
    in_documents = docs.select("doc", F.xxhash64("text").alias("row"), F.explode(hashed).alias("hash"))
    hits = in_documents.join(broadcast_if_small(checkpointed(first_shingles(tests))), "hash")
    candidates = checkpointed(
        hits.groupBy("doc", "row", "item", "n_item")
        .agg(F.sum("weight").alias("hits"))
        .where(F.col("hits") >= by_size(F.col("n_item"), lambda orders: hits_needed(orders, containment)))
        .select("doc", "row", "item")
    )
    paired = docs.withColumn("row", F.xxhash64("text")).join(
        broadcast_if_small(candidates.withColumnRenamed("doc", "found")),
        ["row"],
    ).where(F.col("doc").eqNullSafe(F.col("found")))
    verified = paired.select("doc", "item", shingles(words(F.col("text"))).alias("own")).join(tests, "item")
    shared = F.size(F.array_intersect("own", "shingles"))
    return (
        verified.select(F.col("doc").alias(key), F.col("item").alias(item_key), shared.alias("n_shared"), "n_item")
        .withColumn("containment", F.col("n_shared") / F.col("n_item"))
        .where(F.col("containment") >= containment)
        .distinct()
    )
