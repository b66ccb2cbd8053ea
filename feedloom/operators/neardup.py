"""Near-duplicate posts: MinHash bands propose pairs, shared word runs decide.

Each distinct cleaned text is the set of its runs of five words.  A MinHash
signature of the set is cut into bands, and texts that share a band meet in
one group.  There they are compared by the share of runs they have in common
(Jaccard), and only links between similar texts leave the group: one for each
text reached, so links grow linearly even when one template fills a third of
the feed.  Connected components of the links are the near-duplicate groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.text import words_col
from feedloom.operators.graph import checkpointed, connected_components
from feedloom.operators.text import clean_text
from feedloom.session import ship_package

SHINGLE = 5  # words in a run
SIMILARITY = 0.8  # share of runs that near duplicates have in common

# Texts of that similarity miss each other in all bands about once in 300,000 pairs.
BANDS = 24
ROWS_PER_BAND = 4


def shingles(words):
    """Hashes of the distinct runs of SHINGLE words (the whole text if shorter)."""
    n = F.size(words)
    runs = F.when(
        n >= SHINGLE,
        F.transform(F.sequence(F.lit(1), n - SHINGLE + 1), lambda i: F.array_join(F.slice(words, i, SHINGLE), " ")),
    ).otherwise(F.array(F.array_join(words, " ")))
    return F.array_distinct(F.transform(runs, lambda s: F.xxhash64(s)))


# Universal hash functions h(x) = (a * x + b) mod p over the shingle hashes,
# with the Mersenne prime p = 2^31 - 1 (products stay below 2^62) and
# coefficients drawn once from a fixed seed.
PRIME = (1 << 31) - 1
COEFFICIENT_SEED = 20240301


def _coefficients(size: int):
    rng = np.random.default_rng(COEFFICIENT_SEED)
    a = rng.integers(1, PRIME, size=size, dtype=np.int64)
    b = rng.integers(0, PRIME, size=size, dtype=np.int64)
    return a, b


def band_keys(shingle_hashes, bands: int = BANDS, rows: int = ROWS_PER_BAND):
    """One key per band of the MinHash signature of each text's shingle hashes.

    The signature takes, for each of ``bands * rows`` universal hash
    functions, the minimum over the text's shingles; each band's ``rows``
    values are then folded into one 64-bit key that starts from the band number.
    """
    a, b = _coefficients(bands * rows)
    band_ids = np.arange(bands, dtype=np.int64)

    @F.pandas_udf("array<bigint>")
    def minhash_bands(hashes: pd.Series) -> pd.Series:
        out = []
        for h in hashes:
            x = (np.asarray(h, dtype=np.int64) % PRIME)[:, None]
            sig = ((x * a[None, :] + b[None, :]) % PRIME).min(axis=0).reshape(bands, rows)
            key = band_ids.copy()
            for j in range(rows):
                key = key * np.int64(PRIME) + sig[:, j]
            out.append(key)
        return pd.Series(out)

    return minhash_bands(shingle_hashes)


def similar_links(texts: list[tuple[str, frozenset]]) -> list[tuple[str, str]]:
    """Links that connect all (key, shingles) of a group that similar texts connect: one for each text reached."""
    links = []
    while texts:
        reached, texts = texts[:1], texts[1:]
        while reached and texts:
            key, own = reached.pop()
            near, far = [], []
            for other in texts:
                shared = len(own & other[1])
                alike = shared >= SIMILARITY * (len(own) + len(other[1]) - shared)
                (near if alike else far).append(other)
            links += [(key, other) for other, _ in near]
            reached += near
            texts = far
    return links


def _links_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each group of (band_key, text_key, shingles) rows sorted by band_key."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    links: list[tuple[str, str]] = []

    def batch() -> pa.RecordBatch:
        src, dst = zip(*links, strict=True) if links else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(src, pa.string()), pa.array(dst, pa.string())], names=["src", "dst"])

    for _, group in groupby(rows, key=lambda row: row[0]):
        links += similar_links([(key, frozenset(own)) for _, key, own in group])
        if len(links) > 10_000:
            yield batch()
            links.clear()
    yield batch()


def texts_that_meet(bands: DataFrame, texts: DataFrame) -> DataFrame:
    """(band_key, text_key, shingles) of the texts that share a band with another.

    Most texts share no band, so their shingles need not travel.  The size of
    arrays is unknown before they are read, and a guess would broadcast all
    texts; merge joins hold no table in memory.
    """
    shared = bands.groupBy("band_key").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    meeting = bands.join(shared.hint("merge"), "band_key").join(texts.hint("merge"), "text_key")
    return meeting.select("band_key", "text_key", "shingles")


def near_duplicate_groups(posts: DataFrame, text: str = "text", key: str = "post_id") -> DataFrame:
    """(key, group_id, group_size) for posts whose cleaned wording is nearly the same.

    Posts with equal cleaned text are always grouped; others are linked when
    they share at least SIMILARITY of their word runs.  group_id is the
    smallest key of the group.  ``key`` is a string.  Posts without a near
    duplicate give no row.
    """
    ship_package(posts.sparkSession)
    cleaned = clean_text(posts.select(F.col(key).alias("key"), F.col(text).alias("text")), output="clean")
    # Cleaned once and written to the shared folder: it feeds both the
    # signatures and the final grouping.
    cleaned = checkpointed(cleaned.select("key", F.lower("clean").alias("clean")))
    texts = cleaned.groupBy("clean").agg(F.min("key").alias("text_key"))
    runs = shingles(words_col(F.regexp_replace("clean", r"\.", " ")))
    texts = checkpointed(texts.select("clean", "text_key", runs.alias("shingles")))
    bands = checkpointed(texts.select("text_key", F.explode(band_keys(F.col("shingles"))).alias("band_key")))
    in_order = texts_that_meet(bands, texts).repartition("band_key").sortWithinPartitions("band_key")
    links = checkpointed(in_order.mapInArrow(_links_in_order, "src string, dst string").distinct())
    nodes = links.select(F.col("src").alias("node")).unionByName(links.select(F.col("dst").alias("node")))
    parts = connected_components(nodes, links).withColumnsRenamed({"node": "text_key", "component": "group_key"})
    grouped = (
        cleaned.join(texts.select("clean", "text_key").hint("merge"), "clean")
        .join(parts.hint("merge"), "text_key", "left")
        .select("key", F.coalesce("group_key", "text_key").alias("group_key"))
        .distinct()
    )
    sizes = grouped.groupBy("group_key").agg(F.count(F.lit(1)).alias("group_size"), F.min("key").alias("group_id"))
    return grouped.join(sizes.where("group_size > 1").hint("merge"), "group_key").select(F.col("key").alias(key), "group_id", "group_size")
