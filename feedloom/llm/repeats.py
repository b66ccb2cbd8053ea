"""Remove passages that occur elsewhere in a corpus, by merging Burrows-Wheeler transforms.

A passage of ``LENGTH`` bytes repeats if two suffixes of the corpus share their
first ``LENGTH`` bytes.  Suffixes are compared in three steps:

1. Each passage is assigned to an anchor, the k-mer in it with the smallest
   hash, so equal passages share their anchor.  Neighbouring passages with one
   anchor form a segment.  Anchors seen once cannot hold a repeat.
2. Equal segments are counted as one.  The distinct segments of an anchor are
   dealt to buckets, and each bucket to shards that sort their own suffixes into
   a Burrows-Wheeler transform.
3. The transforms of a bucket are merged by refining their interleave: each
   round reads the preceding symbols in the order so far and deals the suffixes
   out by them, which sorts one symbol deeper without comparing suffixes again.
   The rounds also give where common prefixes end, so what stays together at
   the full depth is a repeated interval.

A line that stands in many texts with different neighbours gives its anchor a
distinct segment for nearly every text.  Where these are too many to merge at
once, they are divided again by longer anchors, at last by whole passages.
Equal passages still meet, and no group grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedloom.llm.decontamination import broadcast_if_small
from feedloom.llm.texts import slices
from feedloom.session import fresh_dir, ship_package

LENGTH = 200  # bytes in a passage
K = 32  # bytes in an anchor
STRIDE = 8  # bytes in a symbol of the transforms; divides LENGTH

# Bytes of segments in a bucket, about; few enough for 16-bit symbols.
BUCKET_BYTES = 48_000
SHARD_SEGMENTS = 64

# Anchors with more bytes of distinct segments are divided by anchors of LONGER_K bytes, then of LENGTH bytes.
ANCHOR_BYTES = 4 * BUCKET_BYTES
LONGER_K = 128
PART_BYTES = 500_000  # bytes of segments divided at once

PLACE_BITS = np.uint64(21)
CHUNK = 1 << 20  # bytes of a long text searched for anchors at once

MIX = np.uint64(0x9E3779B97F4A7C15)


def _anchor_places(data: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each k-mer, place of the anchor of each passage): the leftmost smallest of a passage's k-mers."""
    h = data.astype(np.uint64) + np.uint64(1)
    width = 1
    while width < k:
        step = min(width, k - width)  # the halves overlap where k is no power of two
        h = h[:-step] * MIX + h[step:]
        h ^= h >> np.uint64(31)
        width += step
    h *= MIX
    mask = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    smallest = (h & ~mask) | np.arange(len(h), dtype=np.uint64)
    wanted, width = LENGTH - k + 1, 1
    while 2 * width <= wanted:
        smallest, width = np.minimum(smallest[:-width], smallest[width:]), 2 * width
    smallest = np.minimum(smallest[: len(smallest) - (wanted - width)], smallest[wanted - width :])
    return h, (smallest & mask).astype(np.int64)


def segments(data: bytes, k: int = K) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first passage, number of passages, anchor) of each segment of a text."""
    starts, counts, anchors = [], [], []
    for first in range(0, max(len(data) - LENGTH + 1, 0), CHUNK):
        h, place = _anchor_places(np.frombuffer(data[first : first + CHUNK + LENGTH - 1], np.uint8), k)
        begin = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        starts.append(begin + first)
        counts.append(np.diff(np.r_[begin, len(place)]))
        anchors.append(h[place[begin]])
    if not starts:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(starts), np.concatenate(counts), np.concatenate(anchors)


def _find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from xxhash import xxh3_64_intdigest, xxh64_intdigest

    for batch in batches:
        for low, high in slices(batch.column(0)):
            rows = []
            for text in batch.column(0).slice(low, high - low).to_pylist():
                data = text.encode()
                start, count, anchor = segments(data)
                ends = (start + count + LENGTH - 1).tolist()
                content = np.array([xxh3_64_intdigest(data[a:b]) for a, b in zip(start.tolist(), ends, strict=True)], np.uint64)
                key = np.full(len(start), xxh64_intdigest(data, 42), np.uint64).view(np.int64)
                rows.append((key, np.full(len(start), len(data)), start, count, anchor.view(np.int64), content.view(np.int64)))
            columns = [np.concatenate(c) for c in zip(*rows, strict=True)]
            kinds = [pa.int64(), *[pa.int32()] * 3, pa.int64(), pa.int64()]
            names = ["text_hash", "n_bytes", "start", "passages", "anchor", "segment"]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(k.to_pandas_dtype())) for c, k in zip(columns, kinds, strict=True)], names=names)


def _symbols(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbol at each byte, place one symbol earlier, string of each byte); strings are read as rings."""
    sizes = np.array([len(s) for s in strings])
    owner = np.repeat(np.arange(len(strings)), sizes)
    begin = (np.cumsum(sizes) - sizes)[owner]
    at = np.arange(len(owner)) - begin
    data = np.frombuffer(b"".join(strings), np.uint8).astype(np.uint64)
    value = np.zeros(len(data), np.uint64)
    for i in range(STRIDE):
        value = value << np.uint64(8) | data[begin + (at + i) % sizes[owner]]
    distinct, symbol = np.unique(value, return_inverse=True)
    return symbol.astype(np.uint16 if len(distinct) <= 1 << 16 else np.uint32), begin + (at - STRIDE) % sizes[owner], owner


def _sorted_suffixes(symbol: np.ndarray, earlier: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``places`` of one shard in the order of their first ``LENGTH`` bytes."""
    for _ in range(LENGTH // STRIDE):
        places = earlier[places]
        places = places[np.argsort(symbol[places], kind="stable")]
    return places


def merge_transforms(transforms: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Merge the transforms of sorted shards: (shard of each merged suffix, its interval of equal first ``LENGTH`` bytes)."""
    preceding = np.concatenate(transforms)
    shard = np.repeat(np.arange(len(transforms)), [len(t) for t in transforms]).astype(np.uint16)
    interval = np.zeros(len(shard), np.int32)
    read = np.empty_like(preceding)
    for _ in range(LENGTH // STRIDE):
        read[np.argsort(shard, kind="stable")] = preceding
        dealt = np.argsort(read, kind="stable")
        shard, above, symbol = shard[dealt], interval[dealt], read[dealt]
        interval = np.r_[0, np.cumsum((symbol[1:] != symbol[:-1]) | (above[1:] != above[:-1]))].astype(np.int32)
    return shard, interval


def repeated_passages(strings: list[bytes], copies: np.ndarray) -> np.ndarray:
    """For each byte of the joined ``strings``, whether a passage starts there that occurs twice or more.

    ``copies`` says how often each string occurs.  Every string holds a passage.
    """
    symbol, earlier, owner = _symbols(strings)
    edges = np.searchsorted(owner, range(0, len(strings) + SHARD_SEGMENTS, SHARD_SEGMENTS))
    shards = [_sorted_suffixes(symbol, earlier, np.arange(a, b)) for a, b in zip(edges, edges[1:]) if b > a]
    shard, interval = merge_transforms([symbol[earlier[s]] for s in shards])
    suffix = np.empty(len(owner), np.int64)
    suffix[np.argsort(shard, kind="stable")] = np.concatenate(shards)
    ends = np.cumsum([len(s) for s in strings])
    whole = suffix + LENGTH <= ends[owner[suffix]]  # the others run past their string
    times = np.bincount(interval, weights=whole * copies[owner[suffix]])
    repeated = np.zeros(len(owner), bool)
    repeated[suffix] = whole & (times[interval] > 1)
    return repeated


def _merge_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """(anchor, segment, first, last): the runs of repeated passages in each segment."""
    strings = list(rows["content"])
    repeated = repeated_passages(strings, rows["copies"].to_numpy())
    sizes = np.array([len(s) for s in strings])
    begin = np.cumsum(sizes) - sizes
    # No run crosses strings, as no passage starts in a string's last bytes.
    change = np.diff(np.r_[0, repeated.astype(np.int8), 0])
    first, last = np.flatnonzero(change == 1), np.flatnonzero(change == -1) - 1
    string = np.searchsorted(begin, first, side="right") - 1
    return pd.DataFrame(
        {
            "anchor": rows["anchor"].to_numpy()[string],
            "segment": rows["segment"].to_numpy()[string],
            "first": (first - begin[string]).astype(np.int32),
            "last": (last - begin[string]).astype(np.int32),
        }
    )


def _find_parts(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Divide (anchor, segment, copies, content) rows by anchors of ``k`` bytes; parts that are single passages need no content."""
    from xxhash import xxh3_64_intdigest

    names = ["anchor", "segment", "copies", "start", "part_anchor", "part", "content"]
    for batch in batches:
        for low, high in slices(batch.column(3), PART_BYTES):
            block, rows, contents = batch.slice(low, high - low), [], []
            for i, data in enumerate(block.column(3).to_pylist()):
                start, count, anchor = segments(data, k)
                parts = [data[a:b] for a, b in zip(start.tolist(), (start + count + LENGTH - 1).tolist(), strict=True)]
                part = np.array([xxh3_64_intdigest(p) for p in parts], np.uint64)
                rows.append((np.full(len(start), i), start.astype(np.int32), anchor.view(np.int64), part.view(np.int64)))
                contents += parts
            owner, *columns = (pa.array(np.concatenate(c)) for c in zip(*rows, strict=True))
            content = pa.array(contents, pa.binary()) if k < LENGTH else pa.nulls(len(owner), pa.binary())
            yield pa.RecordBatch.from_arrays([*(block.column(i).take(owner) for i in range(3)), *columns, content], names=names)


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _runs_in_segments(distinct: DataFrame, with_content: Callable[[DataFrame], DataFrame], longer_k: int) -> DataFrame:
    """(anchor, segment, first, last): the runs of repeated passages in the stored ``distinct`` segments of ``size`` bytes.

    ``with_content`` turns rows of ``distinct`` into (anchor, segment, copies, content).
    """
    sizes = distinct.groupBy("anchor").agg(F.sum("size").alias("size"))
    large = _stored(sizes.where(F.col("size") > ANCHOR_BYTES).select("anchor"), "large-anchors")
    divided = not large.isEmpty()
    merged = distinct.join(broadcast_if_small(large), "anchor", "left_anti") if divided else distinct
    buckets = max(1, (distinct.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES)
    runs = with_content(merged).groupBy(F.pmod("anchor", F.lit(buckets)).alias("bucket")).applyInPandas(
        _merge_bucket, "anchor long, segment long, first int, last int"
    )
    if not divided:
        return runs
    return runs.union(_runs_in_parts(with_content(distinct.join(broadcast_if_small(large), "anchor", "left_semi")), longer_k))


def _runs_in_parts(strings: DataFrame, k: int) -> DataFrame:
    """(anchor, segment, first, last) of (anchor, segment, copies, content) rows, found in parts with anchors of ``k`` bytes."""
    parts = _stored(
        strings.mapInArrow(
            partial(_find_parts, k=k),
            "anchor long, segment long, copies long, start int, part_anchor long, part long, content binary",
        ),
        "parts",
    )
    own = parts.select(F.col("part_anchor").alias("anchor"), F.col("part").alias("segment"), "copies", "content")
    if k == LENGTH:  # each part is one passage
        times = own.groupBy("anchor", "segment").agg(F.sum("copies").alias("copies"))
        found = times.where("copies > 1").select("anchor", "segment", F.lit(0).alias("first"), F.lit(0).alias("last"))
    else:
        shared = own.groupBy("anchor").agg(F.sum("copies").alias("n")).where("n > 1").select("anchor")
        distinct = own.join(shared, "anchor").groupBy("anchor", "segment").agg(F.sum("copies").alias("copies"), F.first("content").alias("content"))
        distinct = _stored(distinct.withColumn("size", F.octet_length("content")), "distinct-parts")
        found = _runs_in_segments(distinct, lambda rows: rows.select("anchor", "segment", "copies", "content"), LENGTH)
    found = found.withColumnsRenamed({"anchor": "part_anchor", "segment": "part"})
    runs = parts.join(found, ["part_anchor", "part"]).select(
        "anchor", "segment", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last")
    )
    # Runs that continue each other become one.
    in_order = Window.partitionBy("anchor", "segment").orderBy("first")
    begins = F.coalesce(F.col("first") != F.lag("last").over(in_order) + 1, F.lit(True)).cast("int")
    numbered = runs.withColumn("begins", begins).withColumn("run", F.sum("begins").over(in_order))
    return numbered.groupBy("anchor", "segment", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def repeated_runs(texts: DataFrame) -> DataFrame:
    """(text_hash, n_bytes, runs): for each distinct text with repeats, the first and last starts of repeated passages.

    ``texts`` has a column ``text`` without nulls.
    """
    ship_package(texts.sparkSession)
    found = texts.where(F.octet_length("text") >= LENGTH).select("text").mapInArrow(
        _find_segments, "text_hash long, n_bytes int, start int, passages int, anchor long, segment long"
    )
    found = _stored(found, "segments")
    anchors = found.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("segment") != F.max("segment")).alias("mixed")).where("n > 1")
    shared = _stored(found.join(anchors.select("anchor", "mixed"), "anchor"), "shared-segments")
    mixed = shared.where("mixed")
    # An anchor with one distinct segment is an interval already: all its passages repeat.
    alike = shared.where("not mixed").select("text_hash", "n_bytes", "start", (F.col("start") + F.col("passages") - 1).alias("end"))

    one = F.min(F.struct("text_hash", "n_bytes", "start", "passages")).alias("at")
    distinct = _stored(mixed.groupBy("anchor", "segment").agg(F.count("*").alias("copies"), one).select("anchor", "segment", "copies", "at.*"), "distinct-segments")
    hashed = texts.select(F.xxhash64("text").alias("text_hash"), F.octet_length("text").alias("n_bytes"), F.encode("text", "UTF-8").alias("data"))
    content = F.substring("data", F.col("start") + 1, F.col("passages") + (LENGTH - 1))

    def with_content(rows: DataFrame) -> DataFrame:
        joined = hashed.join(broadcast_if_small(rows), ["text_hash", "n_bytes"])
        return joined.select("anchor", "segment", "copies", content.alias("content")).dropDuplicates(["anchor", "segment"])

    verdicts = _runs_in_segments(distinct.withColumn("size", F.col("passages") + (LENGTH - 1)), with_content, LONGER_K)
    merged = mixed.join(verdicts, ["anchor", "segment"]).select(
        "text_hash", "n_bytes", (F.col("start") + F.col("first")).alias("a"), (F.col("start") + F.col("last")).alias("b")
    )
    return alike.toDF(*merged.columns).union(merged).groupBy("text_hash", "n_bytes").agg(F.collect_set(F.struct("a", "b")).alias("runs"))


def cut(data: bytes, runs: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``data`` without the bytes that passages starting in ``runs`` cover, and the number of pieces cut out."""
    kept, at, pieces = [], 0, 0
    for first, last in sorted(runs):
        if first > at or not pieces:
            kept.append(data[at:first])
            pieces += 1
        at = max(at, last + LENGTH)
    return b"".join([*kept, data[at:]]), pieces


def _cut_texts(batches: Iterator[pa.RecordBatch], kept: list[str], text: str) -> Iterator[pa.RecordBatch]:
    from hashlib import sha256

    for batch in batches:
        for low, high in slices(batch.column(text)):
            block, rows = batch.slice(low, high - low), []
            for value, runs in zip(block.column(text).to_pylist(), block.column("_runs").to_pylist(), strict=True):
                data = (value or "").encode()
                rest, pieces = cut(data, [(r["a"], r["b"]) for r in runs or ()])
                # A cut can fall inside a character, whose remaining bytes are no text.
                shown = value if not pieces else rest.decode(errors="ignore")
                rows.append((shown, len(data), len(data) - len(rest), pieces, sha256(rest).hexdigest()))
            values = dict(zip((text, "n_bytes", "n_removed", "n_spans", "kept_sha256"), zip(*rows, strict=True), strict=True))
            kinds = {text: pa.string(), "kept_sha256": pa.string()}
            arrays = [pa.array(values[c], kinds.get(c, pa.int64())) if c in values else block.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays(arrays, names=kept)


def remove_repeats(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` without every byte covered by a 200-byte passage that also starts anywhere else.

    Passages are judged on the texts as given and may overlap.  Adds ``n_bytes``
    and ``n_removed``, ``n_spans`` (pieces cut out) and ``kept_sha256``, the
    checksum of the remaining bytes; columns of these names are replaced.  A
    null text counts as empty and stays null.  Copies and repeated rows lose
    all passages they share.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    plain = documents.drop(*added)
    runs = repeated_runs(documents.select(F.col(text).alias("text")).where("text is not null"))
    runs = runs.withColumnsRenamed({"text_hash": "_hash", "n_bytes": "_size", "runs": "_runs"})
    joined = plain.withColumns({"_hash": F.xxhash64(text), "_size": F.octet_length(text)}).join(runs, ["_hash", "_size"], "left")
    kept = [*plain.columns, *added]
    results = StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return joined.drop("_hash", "_size").mapInArrow(
        lambda batches: _cut_texts(batches, kept, text), StructType([*plain.schema.fields, *results.fields])
    )
