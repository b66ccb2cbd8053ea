"""Pack documents into fixed-length training sequences with the sum-of-squares rule.

A document is tokenized, closed by an end token and, only if it is longer than
a sequence, cut into whole sequences after a shorter first piece.  Each piece
then goes where the squared counts of open sequences per remaining gap become
smallest.  That keeps gaps of every size in supply, so later pieces fill them
exactly.  Pieces are dealt at random into groups of a fixed expected size, and
each group is packed on its own; what a group wastes does not grow with the data.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.texts import slices
from feedloom.operators.graph import checkpointed
from feedloom.session import ship_package

END = 0  # closes every document

# How the byte-level tokenizer splits a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# White space in a row that the fast encoder's split pattern can't take in.
LONG_SPACE = 100_000
LONG_SPACES = re.compile(r"\s{%d}" % LONG_SPACE)

# Expected pieces in a group that is packed together.
GROUP_PIECES = 50_000

PIECES = "piece int, start long, length long, ids_crc32 long"


def load_encoding(tokenizer_file: str):
    """The byte-level BPE of a ``tokenizers`` JSON file as a ``tiktoken`` encoding, which is several times faster.

    The two agree when ids follow the order of the merges, which is checked.
    """
    import json

    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as file:
        description = json.load(file)
    model, special = description["model"], {t["content"]: t["id"] for t in description.get("added_tokens", [])}
    plain = [b for b in range(256) if chr(b).isprintable() and b not in (32, 160, 173)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    order = [model["vocab"][m] for m in merged]
    if order != sorted(order) or set(map(model["vocab"].get, byte_of)) != set(range(256)):
        raise ValueError("not a byte-level BPE whose ids follow its merges")
    ranks = {bytes(byte_of[c] for c in token): model["vocab"][token] for token in (*byte_of, *merged)}
    return tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encoder(tokenizer_file: str, special: bool) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids in a byte-level BPE, as unsigned 32-bit numbers.

    With ``special``, strings of special tokens become those tokens, as in the
    tokenizer that the file describes; otherwise they are ordinary text.  Texts
    with very long white space go to the ``tokenizers`` library, which is slower.
    """
    encoding, allowed = load_encoding(tokenizer_file), "all" if special else set()
    patient = None

    def encode(text: str) -> np.ndarray:
        nonlocal patient
        if len(text) >= LONG_SPACE and LONG_SPACES.search(text):
            if patient is None:
                from tokenizers import Tokenizer

                patient = Tokenizer.from_file(tokenizer_file)
                patient.encode_special_tokens = not special
            return np.array(patient.encode(text, add_special_tokens=False).ids, "<u4")
        return encoding.encode_to_numpy(text, allowed_special=allowed, disallowed_special=()).astype("<u4")

    return encode


def _cut(batches: Iterator[pa.RecordBatch], tokenizer_file: str, length: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(tokenizer_file, special=True)
    end = np.array([END], "<u4").tobytes()
    for batch in batches:
        for first, last in slices(batch.column(1)):
            block = batch.slice(first, last - first)
            rows, pieces = [], []
            for row, text in enumerate(block.column(1).to_pylist()):
                ids = encode(text or "").tobytes() + end
                total = len(ids) // 4
                start, stop = 0, total % length or length
                number = 0
                while start < total:
                    rows.append(row)
                    pieces.append((number, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    number, start, stop = number + 1, stop, stop + length
            values = [pa.array(v, t) for v, t in zip(zip(*pieces), (pa.int32(), *[pa.int64()] * 3))]
            yield pa.RecordBatch.from_arrays(
                [block.column(0).take(pa.array(rows, pa.int64())), *values], names=["doc_id", "piece", "start", "length", "ids_crc32"]
            )


def cut_documents(documents: DataFrame, tokenizer_file: str, length: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): the pieces of every document."""
    ship_package(documents.sparkSession)
    source = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(partial(_cut, tokenizer_file=tokenizer_file, length=length), f"doc_id {kind}, {PIECES}")


def pack(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(sequence, offset) of each piece, and the number of sequences.

    Longer pieces come first.  ``open_bins[g]`` holds the sequences with gap
    ``g``.  Putting a piece of length n into gap g changes the sum of squares by
    2 * (count[g - n] - count[g] + 1), where a full sequence counts nothing.
    """
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    count = np.zeros(size + 1, np.int64)
    open_bins: list[list[int]] = [[] for _ in range(size + 1)]
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        change = count[: size - n + 1] - count[n:] + 1
        change[0] = -count[n]  # fills the sequence: less 2 * count - 1, just below any tie
        change[count[n:] == 0] = np.iinfo(np.int64).max
        left = int(change.argmin())
        gap = left + n
        if count[gap]:
            target = open_bins[gap].pop()
            count[gap] -= 1
        else:
            gap, target, left = size, used, size - n
            used += 1
        sequence[i], offset[i] = target, size - gap
        if left:
            open_bins[left].append(target)
            count[left] += 1
    return sequence, offset, used


def _pack_group(rows: pd.DataFrame, size: int) -> pd.DataFrame:
    rows = rows.sort_values(["length", "doc_id", "piece", "ids_crc32"], ignore_index=True)
    sequence, offset, _ = pack(rows["length"].to_numpy(), size)
    return rows.assign(sequence_id=rows["bucket"] * 2**32 + sequence, offset=offset).drop(columns="bucket")


def pack_documents(documents: DataFrame, tokenizer_file: str, length: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) for every piece of every row.

    ``ids_crc32`` is taken over the ids as unsigned little-endian 32-bit
    numbers.  A null or empty text is its end token alone.  Repeated rows are
    packed each; null keys are kept.  Other columns are ignored.
    """
    # Small beside the texts, and counted before it is dealt: written once.
    pieces = checkpointed(cut_documents(documents, tokenizer_file, length, key, text))
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    kind = pieces.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("bucket").applyInPandas(
        partial(_pack_group, size=length), f"doc_id {kind}, {PIECES}, sequence_id long, offset long"
    )
