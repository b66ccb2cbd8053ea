"""Count tokens without tokenizing whole texts.

A sentencepiece BPE model whose pieces never continue past a word start gives
every word the same pieces wherever it stands.  The distinct pre-tokens of the
corpus are collected in a table and tokenized once each.  A text's count is the
sum of their piece numbers over its own pre-token frequencies.  No list of token
ids is ever built.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.texts import map_texts, most_frequent, slices
from feedloom.session import fresh_dir, ship_package

MARK = "▁"  # stands for a space inside pieces, and may stand in a text itself

# Pre-tokens whose piece numbers every task knows, the most frequent ones.
LISTED = 200_000


def pretokens(text: str | None) -> list[str]:
    """The parts of ``text`` that are tokenized apart: a word with the spaces before it, less one.

    The model puts one space before every text, so a text is a run of words
    that each follow a space.  Further spaces stay with their word.
    """
    if not text:
        return []
    if "  " not in text and MARK not in text and text[0] != " " and text[-1] != " ":
        return text.split(" ")
    return [part[1:] for part in re.findall(f"[ {MARK}]+[^ {MARK}]*", " " + text)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n): how often each pre-token occurs in a block of texts."""
    for batch in batches:
        column = batch.column(0)
        for first, end in slices(column):
            counted = Counter()
            for text in column.slice(first, end - first).to_pylist():
                counted.update(pretokens(text))
            yield pa.RecordBatch.from_arrays([pa.array(counted.keys(), pa.string()), pa.array(counted.values(), pa.int64())], names=["word", "n"])


def _tokenizer(model: str):
    """A function from distinct pre-tokens to their numbers of pieces."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    if any(MARK in p.lstrip(MARK) for p in pieces):
        raise ValueError("this model has pieces that span words, so words cannot be counted apart")
    last_space = len(processor.encode("a ")) - len(processor.encode("a"))  # a space that no word follows
    return lambda words: [[len(ids) if word else last_space for word, ids in zip(words, processor.encode(words, num_threads=1), strict=True)]]


def _reader(pieces: dict[str, int]):
    def read(texts: list[str | None]) -> list:
        split = [pretokens(t) for t in texts]
        rare = [Counter(w for w in words if w not in pieces) for words in split]
        known = [sum(pieces.get(w, 0) for w in words) for words in split]
        return [[len((t or "").encode()) for t in texts], known, [list(r) for r in rare], [list(r.values()) for r in rare]]

    return read


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder: words take a fraction there of what a checkpoint needs."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def count_tokens(documents: DataFrame, model: str, text: str = "text") -> DataFrame:
    """``documents`` without the text, with its ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``model`` is the path of a sentencepiece model file that all executors can
    read.  Counts equal the library's own, without begin or end tokens.  A null
    text counts as empty: 0 and 0.  Columns named like the results are replaced.
    """
    ship_package(documents.sparkSession)
    whole = F.col(f"`{text}`").alias("text")
    words = documents.select(whole).mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    pieces = _stored(map_texts(words, "word", "pieces int", partial(_tokenizer, model), keep_text=True), "pretokens")
    listed = {r.word: r.pieces for r in most_frequent(pieces, LISTED)}

    kept = [c for c in documents.columns if c not in (text, "n_bytes", "n_tokens")]
    given = documents.select(F.struct(F.lit(0).alias("-"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)]).alias("given"), whole)
    parts = "n_bytes long, known long, words array<string>, times array<int>"
    numbered = map_texts(given, "text", parts, partial(_reader, listed)).withColumn("row", F.monotonically_increasing_id())
    read = _stored(numbered, "frequencies")
    rare = read.select("row", F.inline(F.arrays_zip("words", "times"))).withColumnRenamed("words", "word")
    sums = rare.join(pieces.select("word", "pieces"), "word").groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("joined"))
    total = F.col("known") + F.coalesce("joined", F.lit(0))
    return read.join(sums, "row", "left").select(*[F.col("given")[f"c{i}"].alias(c) for i, c in enumerate(kept)], "n_bytes", total.alias("n_tokens"))
