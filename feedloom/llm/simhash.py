"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocks.

A fingerprint has 64 bits.  Cut into six blocks, two fingerprints that differ
in at most three bits agree in at least three whole blocks, so they meet under
one of the twenty choices of three blocks.  Fingerprints are made distinct
first, and rows that meet under one choice are compared inside the task that
holds them; only links that connect something new within a choice leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.texts import map_texts
from feedloom.operators.graph import checkpointed, connected_components
from feedloom.session import ship_package

# Bit positions where the blocks begin, and the end.
EDGES = (0, 11, 22, 33, 44, 54, 64)


def fingerprints(texts: list[str | None], words: int = 3) -> np.ndarray:
    """The SimHash of each text as uint64: bits set in over half of its shingles' XXH64 values."""
    from xxhash import xxh64_intdigest

    out = np.zeros(len(texts), np.uint64)
    for row, text in enumerate(texts):
        tokens = (text or "").encode().lower().split()
        if not tokens:
            continue
        joined = b" ".join(tokens)
        ends = list(accumulate(map(len, tokens), lambda a, n: a + 1 + n))
        starts = [0, *(e + 1 for e in ends)]
        spans = zip(starts, ends[words - 1 :], strict=False) if len(tokens) >= words else [(0, len(joined))]
        hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in spans], np.uint64)
        ones = np.zeros(64, np.int64)
        for first in range(0, len(hashes), 4096):
            part = np.unpackbits(hashes[first : first + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += part.sum(0, dtype=np.int64)
        out[row] = np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0]
    return out


def _fingerprint_column(words: int):
    return lambda texts: [fingerprints(texts, words).view(np.int64)]


def with_fingerprint(documents: DataFrame, text: str = "text", words: int = 3) -> DataFrame:
    """``documents`` without the text, with ``fingerprint``: the SimHash as a signed long."""
    return map_texts(documents, text, "fingerprint long", partial(_fingerprint_column, words))


def _group_links(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what distinct ``values`` connect within ``bits`` bits: one for each value reached."""
    left, right = [values[:0]], [values[:0]]
    while len(values):
        reached, values = [values[0]], values[1:]
        while reached and len(values):
            value = reached.pop()
            near = np.bitwise_count(values ^ value) <= bits
            if near.any():
                found, values = values[near], values[~near]
                left.append(np.full(len(found), value))
                right.append(found)
                reached.extend(found)
    return np.concatenate(left), np.concatenate(right)


def _links_in_order(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each group of a stream sorted by (choice, block key)."""
    def links(choice, key, value) -> pa.RecordBatch:
        ends = np.flatnonzero(np.r_[(choice[1:] != choice[:-1]) | (key[1:] != key[:-1]), True]) + 1
        sizes = np.diff(np.r_[0, ends])
        a, b = [value[:0]], [value[:0]]
        pairs = ends[sizes == 2]
        near = np.bitwise_count(value[pairs - 1] ^ value[pairs - 2]) <= bits
        a.append(value[pairs[near] - 1])
        b.append(value[pairs[near] - 2])
        for end, size in zip(ends[sizes > 2], sizes[sizes > 2], strict=True):
            x, y = _group_links(value[end - size : end], bits)
            a.append(x)
            b.append(y)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], names=["src", "dst"]
        )

    held: list[np.ndarray] = [np.empty(0, t) for t in (np.int32, np.int64, np.uint64)]
    for batch in batches:
        new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
        held = [np.concatenate((h, n.view(h.dtype))) for h, n in zip(held, new, strict=True)]
        last = (held[0] == held[0][-1]) & (held[1] == held[1][-1]) if len(held[0]) else held[0]
        cut = len(last) - int(last.sum())
        if cut:
            yield links(*(h[:cut] for h in held))
            held = [h[cut:] for h in held]
    if len(held[0]):
        yield links(*held)


def near_links(prints: DataFrame, bits: int = 3) -> DataFrame:
    """(src, dst): links that connect all distinct values of ``fingerprint`` at most ``bits`` (0 to 3) bits apart.

    Fingerprints connected through others need no link of their own, so the
    number of links stays below twenty times the number of fingerprints.
    """
    if not 0 <= bits <= 3:
        raise ValueError("six blocks find fingerprints up to three bits apart")
    ship_package(prints.sparkSession)
    value = F.col("fingerprint")

    def block(i: int):
        width = EDGES[i + 1] - EDGES[i]
        return F.shiftright(value, EDGES[i]).bitwiseAND((1 << width) - 1)

    keys = []
    for number, (i, j, k) in enumerate(combinations(range(6), 3)):
        key = F.shiftleft(block(i), 22).bitwiseOR(F.shiftleft(block(j), 11)).bitwiseOR(block(k))
        keys.append(F.struct(F.lit(number).alias("choice"), key.cast("long").alias("key")))
    blocks = (
        prints.select("fingerprint")
        .distinct()
        .select(F.explode(F.array(*keys)).alias("k"), "fingerprint")
        .select("k.choice", "k.key", "fingerprint")
        .repartition("choice", "key")
        .sortWithinPartitions("choice", "key")
    )
    return blocks.mapInArrow(partial(_links_in_order, bits=bits), "src long, dst long")


def near_duplicate_groups(
    documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, bits: int = 3
) -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``documents``.

    ``component_id`` is the smallest key reachable over fingerprints at most
    ``bits`` bits apart.  Texts shorter than ``words`` words are one shingle;
    null, empty and blank texts have fingerprint 0 and link like any other.
    Repeated rows each get their row back.  Null keys never name a group: a
    group of null keys only has a null ``component_id``.  Other columns are
    ignored.
    """
    # Used three times below, and small: written once instead of hashing all texts again.
    rows = checkpointed(with_fingerprint(documents.select(F.col(key).alias("key"), F.col(text).alias("text")), words=words))
    smallest = rows.groupBy("fingerprint").agg(F.min("key").alias("smallest"))
    links = checkpointed(near_links(smallest, bits))
    linked = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    parts = connected_components(linked, links).withColumnRenamed("node", "fingerprint")
    named = smallest.join(parts, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    groups = named.select("fingerprint", "component").join(names, "component").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
