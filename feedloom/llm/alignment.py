"""Align the tokens that two tokenizers make of the same texts.

Both token sequences cover the same bytes, so they are compared by where their
tokens end.  For long stretches both cut alike, and token ``i`` of one is token
``i + shift`` of the other.  These stretches are found by probing: the end
positions of 2, 4, 8, ... further tokens are compared at the current shift, and
the last step is halved where they part.  Only the irregular groups between the
stretches are walked token by token; each sets a new shift.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.packing import encoder, load_encoding
from feedloom.llm.texts import map_texts
from feedloom.session import fresh_dir

# Linked id pairs that every task knows, the most common ones.  Any other pair
# is rarer than all of these, so joining its count meets no hot key.
COMMON_PAIRS = 200_000


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """The irregular groups (first a, end a, first b, end b); all tokens between them are groups of one and one.

    Both arrays rise to the same last value.  Groups are cut wherever an end is common to both.
    """
    bytes_a, bytes_b = ends_a.astype("<i4").tobytes(), ends_b.astype("<i4").tobytes()
    list_a, list_b = ends_a.tolist(), ends_b.tolist()
    found: list[int] = []
    i = j = 0
    last = len(list_a)
    while i < last:
        if list_a[i] == list_b[j]:
            at_a, at_b, step = 4 * i + 4, 4 * j + 4, 8
            while at_a < 4 * last and bytes_a[at_a : at_a + step] == bytes_b[at_b : at_b + step]:
                at_a, at_b, step = at_a + step, at_b + step, 2 * step
            if at_a >= 4 * last:  # both ended within this probe
                break
            while step > 4:
                step //= 2
                if bytes_a[at_a : at_a + step] == bytes_b[at_b : at_b + step]:
                    at_a, at_b = at_a + step, at_b + step
            i, j = at_a // 4, at_b // 4
        first_a, first_b, end_a, end_b = i, j, list_a[i], list_b[j]
        while end_a != end_b:
            if end_a < end_b:
                i += 1
                end_a = list_a[i]
            else:
                j += 1
                end_b = list_b[j]
        i, j = i + 1, j + 1
        found.extend((first_a, i, first_b, j))
    return np.array(found, np.int64).reshape(-1, 4).T


def links(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places (in a, in b) of all token pairs whose bytes overlap: every end of either side closes one overlap."""
    cuts = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
    cuts = cuts[np.append(cuts[1:] != cuts[:-1], True)]
    return np.searchsorted(ends_a, cuts), np.searchsorted(ends_b, cuts)


def _closing(size: int, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether each token is the last of its group, given the irregular groups' ranges."""
    inside = np.zeros(size, np.int8)
    inside[first] += 1
    inside[end - 1] -= 1
    return inside.cumsum() == 0


def _tables(byte_file: str, piece_file: str):
    """The number of bytes of each token of the first tokenizer, the bytes of those of the second, and the second."""
    import sentencepiece

    encoding = load_encoding(byte_file)
    size_a = np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])
    pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    tokens_b = [
        bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
        for i in range(pieces.get_piece_size())
    ]
    return size_a, tokens_b, pieces


def _aligner(byte_file: str, piece_file: str):
    size_a, tokens_b, pieces = _tables(byte_file, piece_file)
    encode = encoder(byte_file, special=False)
    size_b = np.array(list(map(len, tokens_b)))
    # Every id as text, followed by what may stand behind it.
    most = max(len(size_a), len(size_b))
    names = [f"{i}{sign}" for sign in ",|;" for i in range(most)]

    def one(text: str | None) -> tuple:
        ids_b = pieces.encode(text) if text else []
        # The byte-level tokenizer keeps every byte.
        if not text or b"".join(map(tokens_b.__getitem__, ids_b)) != b" " + text.encode():
            return 0, 0, 0, "", [], [], []
        a, b = encode(" " + text).astype(np.int64), np.array(ids_b, np.int64)
        ends_a, ends_b = size_a[a].cumsum(), size_b[b].cumsum()
        irregular = align(ends_a, ends_b)
        last_a, last_b = _closing(len(a), *irregular[:2]), _closing(len(b), *irregular[2:])
        group_ends_a, group_ends_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        # In the text of all groups, a group's own tokens of a come first, then those of b.
        shown = np.empty(len(a) + len(b), np.int64)
        shown[np.arange(len(a)) + np.append(0, group_ends_b)[last_a.cumsum() - last_a]] = a + most * last_a
        shown[np.arange(len(b)) + group_ends_a[last_b.cumsum() - last_b]] = b + 2 * most * last_b
        groups = "".join(map(names.__getitem__, shown.tolist()))[:-1]
        linked_a, linked_b = links(ends_a, ends_b)
        pairs, times = np.unique(a[linked_a] << 32 | b[linked_b], return_counts=True)
        return len(a), len(b), len(group_ends_a), groups, pairs >> 32, pairs & 0xFFFFFFFF, times

    def lists(rows: tuple[np.ndarray, ...]) -> pa.ListArray:
        return pa.ListArray.from_arrays(np.append(0, np.cumsum([len(r) for r in rows])).astype(np.int32), np.concatenate(rows).astype(np.int32))

    def run(texts: list[str | None]) -> list:
        *columns, a, b, times = zip(*map(one, texts), strict=True)
        return [*columns, lists(a), lists(b), lists(times)]

    return run


def align_tokens(documents: DataFrame, byte_file: str, piece_file: str, text: str = "text") -> DataFrame:
    """``documents`` without the text, with its tokens by both tokenizers in aligned groups.

    ``byte_file`` is a byte-level BPE of the ``tokenizers`` library and reads a
    space before the text; ``piece_file`` is a sentencepiece model that adds this
    space itself.  Results: ``n_a``, ``n_b`` and ``n_groups``; ``groups``, such as
    ``5,8|17;9|4,6``; and the distinct linked id pairs ``a`` and ``b`` with the
    number of their ``links``.  Null and empty texts, and those that a tokenizer
    doesn't keep byte for byte, have no tokens.  Columns named like the results
    are replaced.
    """
    results = "n_a long, n_b long, n_groups long, groups string, a array<int>, b array<int>, links array<int>"
    return map_texts(documents, text, results, partial(_aligner, byte_file, piece_file))


def link_statistics(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of its id pairs.

    A pair's count is the number of rows that link it.  ``n_best`` is the number
    of links whose pair has the highest count of all pairs with its ``a``, and
    ``count_sum`` adds the counts over all links.
    """
    spark = aligned.sparkSession
    path = f"{fresh_dir(spark, 'links')}/rows"
    given = [c for c in aligned.columns if c not in ("a", "b", "links", "n_links", "n_best", "count_sum")]
    row = F.monotonically_increasing_id().alias("row")
    aligned.select(row, F.struct(*[F.col(f"`{c}`") for c in given]).alias("given"), "a", "b", "links").write.parquet(path)
    rows = spark.read.parquet(path)
    counts = rows.select(F.inline(F.arrays_zip("a", "b"))).groupBy("a", "b").agg(F.count("*").alias("n"))
    counts.write.parquet(f"{path}-counts")
    counts = spark.read.parquet(f"{path}-counts")
    best = counts.groupBy("a").agg(F.max("n").alias("most"))
    counts = counts.join(best, "a").select("a", "b", "n", (F.col("n") == F.col("most")).alias("is_best"))
    common = counts.orderBy(F.desc("n"), "a", "b").limit(COMMON_PAIRS)
    linked = rows.select("row", F.inline(F.arrays_zip("a", "b", "links"))).join(F.broadcast(common), ["a", "b"], "left")
    rare = linked.where("n is null").select("row", "a", "b", "links").join(counts, ["a", "b"])
    sums = [
        part.groupBy("row").agg(
            F.sum("links").alias("n_links"),
            F.sum(F.when(F.col("is_best"), F.col("links")).otherwise(0)).alias("n_best"),
            F.sum(F.col("links") * F.col("n")).alias("count_sum"),
        )
        for part in (linked.where("n is not null"), rare)
    ]
    names = ("n_links", "n_best", "count_sum")
    total = sums[0].unionByName(sums[1]).groupBy("row").agg(*[F.sum(c).alias(c) for c in names])
    joined = rows.select("row", "given").join(total, "row", "left")
    return joined.select("given.*", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in names])
