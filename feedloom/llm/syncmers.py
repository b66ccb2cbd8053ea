"""Document fingerprints from closed syncmers.

A k-mer of a text is a closed syncmer when its smallest inner s-mer stands at
its start or end.  That depends on the k-mer alone, so two texts that share a
passage choose the same anchors in it, whatever surrounds it.  A fingerprint
keeps the anchors with the smallest hashes and their places.  Two fingerprints
are compared by the anchors they share at a common shift.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.texts import slices
from feedloom.session import ship_package

K, S = 16, 8  # characters in a k-mer and in its inner s-mers
ANCHORS = 48  # kept in a fingerprint, those with the smallest hashes

# Runs of consecutive documents for each shuffle partition.
RUNS = 4

MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * MIX
    return x ^ (x >> np.uint64(32))


def _doubled(x: np.ndarray, width: int) -> np.ndarray:
    """Hashes of 2 * ``width`` characters from those of ``width``."""
    return _mixed(x[:-width] * MIX + x[width:])


def anchors(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, place) of every closed syncmer; a text shorter than a k-mer counts as one, an empty one has none.

    A short text can lack closed syncmers; its k-mer with the smallest hash then takes their place.
    """
    if not len(codes):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    if len(codes) < K:
        codes = np.pad(codes, (0, K - len(codes)))
    h = codes.astype(np.uint64)
    width = 1
    while width < S:
        h, width = _doubled(h, width), 2 * width
    inner = K - S + 1
    smallest = np.minimum(h[:-1], h[1:])  # of 2, 4 and 8 neighbours, then of all nine
    smallest = np.minimum(smallest[:-2], smallest[2:])
    smallest = np.minimum(smallest[:-4], smallest[4:])
    smallest = np.minimum(smallest[:-1], smallest[1:])
    places = np.flatnonzero((h[: len(smallest)] == smallest) | (h[inner - 1 :] == smallest))
    if not len(places):
        values = _mixed(h[: len(smallest)] * MIX + h[K - S :])
        places = np.array([values.argmin()])
        return values[places], places
    return _mixed(h[places] * MIX + h[places + K - S]), places


def _numbered(values: np.ndarray) -> np.ndarray:
    """Give the second and later occurrences of a hash hashes of their own, so that repetitive texts keep their length."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    first = np.r_[True, ordered[1:] != ordered[:-1]]
    number = np.arange(len(values)) - np.maximum.accumulate(np.where(first, np.arange(len(values)), 0))
    out = values.copy()
    out[order[~first]] = _mixed(ordered[~first] + number[~first].astype(np.uint64) * MIX)
    return out


def fingerprint(codes: np.ndarray) -> np.ndarray:
    """(anchors, 2) of uint32: hash and place of the anchors with the smallest hashes."""
    values, places = anchors(codes)
    if len(values) > 1:
        values = _numbered(values)
    chosen = np.argpartition(values, ANCHORS)[:ANCHORS] if len(values) > ANCHORS else np.arange(len(values))
    chosen = chosen[np.lexsort((places[chosen], values[chosen]))]
    return np.stack((values[chosen] >> np.uint64(32), places[chosen]), axis=1).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of anchors, 0 to 1, that two fingerprints have in common at one shift between the texts.

    Only hashes up to the smaller of the two fingerprints' largest ones are
    judged, since beyond it one of them kept nothing.  Places may drift by an
    eighth of the text, as edits move what follows them.
    """
    if np.array_equal(a, b):
        return 1.0
    if not len(a) or not len(b):
        return 0.0
    if len(a) == ANCHORS or len(b) == ANCHORS:
        bound = min(x[-1, 0] for x in (a, b) if len(x) == ANCHORS)
        a, b = a[a[:, 0] <= bound], b[b[:, 0] <= bound]
    _, i, j = np.intersect1d(a[:, 0], b[:, 0], assume_unique=False, return_indices=True)
    if not len(i):
        return 0.0
    shift = a[i, 1].astype(np.int64) - b[j, 1]
    drift = max(K, int(max(a[:, 1].max(), b[:, 1].max())) // 8)
    shared = int((np.abs(shift - np.median(shift)) <= drift).sum())
    return min(1.0, 2 * shared / (len(a) + len(b)))


def _in_runs(documents: DataFrame) -> DataFrame:
    """(run, extra, key, text): consecutive keys in one run, closed by the first row of the next run as an extra row.

    Rows are ordered by key, then by a hash of the text; rows without a key
    come last, and the last run is closed by the very first row.
    """
    spark = documents.sparkSession
    wanted = RUNS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / wanted for i in range(1, wanted)]
    cuts = documents.select(F.percentile_approx("key", shares, 10 * wanted)).first()[0] or []
    splits = [-np.inf, *sorted({float(c) for c in cuts} or {0.0}), np.inf]
    by_run = Bucketizer(splits=splits, inputCol="place", outputCol="run", handleInvalid="keep")
    placed = by_run.transform(documents.withColumn("place", F.col("key").cast("double"))).withColumn("run", F.col("run").cast("int"))
    # One row for each run, whose number the cut points bound.
    heads = placed.groupBy("run").agg(F.min("key").alias("key")).orderBy("run").collect()
    before = [(h.run, heads[i - 1].run, h.key) for i, h in enumerate(heads)]
    earlier = F.broadcast(spark.createDataFrame(before, f"head_run int, before int, head {documents.schema['key'].dataType.simpleString()}"))
    closing = placed.join(earlier, (F.col("run") == F.col("head_run")) & F.col("key").eqNullSafe(F.col("head")), "left")
    both = F.array(F.struct("run", F.lit(False).alias("extra")), F.struct(F.col("before").alias("run"), F.lit(True).alias("extra")))
    rows = closing.select(F.explode(both).alias("r"), "key", "text").select("r.run", "r.extra", "key", "text").where("run is not null")
    return rows.repartition("run").sortWithinPartitions("run", "extra", F.col("key").asc_nulls_last(), F.xxhash64("text"))


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _compare(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    from hashlib import sha256

    def hexed(prints: np.ndarray) -> str:
        return prints.astype(">u4").tobytes().hex()

    previous = None  # (run, key, text, codes, fingerprint) of the row whose next one is awaited
    for batch in batches:
        for first, end in slices(batch.column(3)):
            block, rows = batch.slice(first, end - first), []
            for run, extra, key, text in zip(*(c.to_pylist() for c in block.columns), strict=True):
                if previous is None and extra:
                    continue  # a further copy of the closing row
                text = text or ""
                codes = _codes(text)
                own = fingerprint(codes)
                if previous is not None:
                    _, old_key, old_text, old_codes, old = previous
                    kept, half = len(old_text) - len(old_text) // 2, len(old_text) // 2
                    edited = fingerprint(np.concatenate((old_codes[:kept], codes[:half])))
                    digest = sha256((old_text[:kept] + text[:half]).encode()).hexdigest()
                    rows.append((old_key, len(old_text), digest, hexed(old), hexed(edited), likeness(old, edited), likeness(old, own)))
                previous = None if extra else (run, key, text, codes, own)
            if rows:
                kinds = (block.column(2).type, pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), kinds, strict=True)], names=names)


def compare_with_next(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's fingerprint, and how it likens to an edited text and to the next document.

    The edited text replaces the last half of the code points (rounded down) by
    the first as many of the next document in ascending ``key``; the first
    follows the last.  Returns (key, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next).  ``key`` is numeric.  A null
    text counts as empty; an empty text has an empty fingerprint, like another
    empty one and unlike the rest.  Repeated keys follow each other in an order
    fixed by their texts, null keys come last.  Other columns are ignored.
    """
    ship_package(documents.sparkSession)
    source = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    names = [key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [source.schema["key"].dataType.simpleString(), "long", *["string"] * 3, "double", "double"]
    return _in_runs(source).mapInArrow(partial(_compare, names=names), ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds)))
