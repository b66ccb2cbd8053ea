"""Score texts with a hashed maximum-entropy language model.

A word's probability has three factors: its class given the words before it,
its group within that class given the same words, and the word within its
group.  The first two are softmax layers over hashed features of the context:
the last word, the last two, and the one before the last alone.  The most
common words are groups of their own; all others share a group with words of
the same ending.  Within a group the word itself is the only feature, and the
maximum-entropy solution is then its smoothed relative frequency.

All training texts take part.  Word counts are a table that grows with the
corpus.  The hashed weights have a fixed size: in each round every task updates
its own copy on its share of the texts, and the copies are averaged in Spark,
each row by how often a task met it.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.texts import map_texts, most_frequent, slices
from feedloom.operators.graph import checkpointed
from feedloom.session import ship_package

END = b""  # closes every text; no word is empty

# Words that every task knows, the most frequent ones.  Any other word is rarer
# than all of these, so joining its count meets no hot key.
LISTED = 50_000
CLASSES = 24  # of as many groups each
SINGLE = 192  # words that are a group of their own
ENDINGS = CLASSES * CLASSES - SINGLE  # groups of words by a hash of their last three bytes

ROW_BITS = 15  # 2**15 rows of weights, one for each class or group
FEATURES = 4
ROUNDS = 3  # each over its own share of the training texts
BATCH = 2048  # words in one update
STEP_FLOOR, STEP_DECAY = 5.0, 0.1
BLOCK = 1 << 10  # rows of weights that travel together


@dataclass
class LanguageModel:
    """``counts`` (word, n) holds every training word; all other fields are bounded and known to every task."""

    counts: DataFrame
    tokens: int
    words: int
    listed: dict[bytes, int]  # the number of occurrences of each listed word, most frequent first
    group_totals: np.ndarray  # the denominator of a word's frequency, for each group
    weights: np.ndarray


class _Symbols(dict):
    """Numbers of the listed words; any other word is numbered by its ending."""

    def __missing__(self, word: bytes) -> int:
        return LISTED + ending(word)


def ending(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % ENDINGS


def tokens(text: str | None) -> list[bytes]:
    """The words of ``text`` between white space, with A to Z in lower case, and the end token."""
    return [*(text or "").encode().lower().split(), END]


def group_table(listed: list[bytes]) -> np.ndarray:
    """The group of each symbol: of every listed word, and of every ending after them."""
    own = [i if i < SINGLE else SINGLE + ending(w) for i, w in enumerate(listed)]
    return np.array([*own, *[0] * (LISTED - len(own)), *range(SINGLE, SINGLE + ENDINGS)])


def read_tokens(texts: list[str | None], symbols: _Symbols) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """All tokens of the texts in a row, their symbols, and the number in each text."""
    split = [tokens(t) for t in texts]
    flat = [w for words in split for w in words]
    return flat, np.fromiter(map(symbols.__getitem__, flat), np.int64, len(flat)), np.array([len(w) for w in split], np.int64)


def contexts(symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols one and two places before each one, within its own text."""
    place = np.arange(len(symbols)) + 2 * np.repeat(np.arange(1, len(lengths) + 1), lengths)
    padded = np.full(len(symbols) + 2 * len(lengths), LISTED + ENDINGS, np.uint64)
    padded[place] = symbols
    return padded[place - 1], padded[place - 2]


def _rows(last: np.ndarray, second: np.ndarray, within: np.ndarray | int) -> np.ndarray:
    """(feature, place): the row of each feature, for choosing a class (0) or a group of class ``within`` - 1.

    The first feature is the same for every context.
    """
    keys = np.stack([np.zeros_like(last), last, last << np.uint64(17) | second, second])
    keys += (np.arange(1, FEATURES + 1, dtype=np.uint64) << np.uint64(34))[:, None] + np.asarray(within, np.uint64) * np.uint64(1 << 37)
    return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - ROW_BITS)).astype(np.int64)


def _exponentials(weights: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A softmax layer's exponentials and their sum at each place."""
    z = weights.take(rows[0], axis=0)
    for row in rows[1:]:
        z += weights.take(row, axis=0)
    z -= z.max(axis=1, keepdims=True)
    np.exp(z, out=z)
    return z, z.sum(axis=1)


def _choices(groups: np.ndarray, back: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For each batch of places, a class is chosen and then a group within it: the places, the features' rows, the choice."""
    for at in range(0, len(groups), BATCH):
        part = slice(at, at + BATCH)
        kind, member = groups[part] % CLASSES, groups[part] // CLASSES
        last, second = back[0][part], back[1][part]
        yield part, _rows(last, second, 0), kind
        yield part, _rows(last, second, kind + 1), member


def log_probabilities(weights: np.ndarray, groups: np.ndarray, back: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """log10 of the probability of each group after its context."""
    out = np.zeros(len(groups))
    for part, rows, chosen in _choices(groups, back):
        z, total = _exponentials(weights, rows)
        out[part] += np.log10(z[np.arange(len(chosen)), chosen] / total)
    return out


def update(weights: np.ndarray, met: np.ndarray, groups: np.ndarray, back: tuple[np.ndarray, np.ndarray]) -> None:
    """One pass of gradient updates in place; ``met`` counts how often each row was used.

    Steps shrink as a row's evidence grows, which makes its weights an average
    over all it met.
    """
    flat, column = weights.reshape(-1), np.arange(CLASSES)
    for _, rows, chosen in _choices(groups, back):
        error, total = _exponentials(weights, rows)
        error /= total[:, None]
        error[np.arange(len(chosen)), chosen] -= 1
        np.add.at(met, rows.ravel(), np.float32(1))
        step = 1 / (STEP_FLOOR + STEP_DECAY * met[rows])
        # The first feature has few rows, so its errors are summed before they are applied.
        few, which = np.unique(rows[0], return_inverse=True)
        weights[few] -= (which == np.arange(len(few))[:, None]).astype(np.float32) @ (error * step[0][:, None])
        for row, size in zip(rows[1:], step[1:], strict=True):
            np.subtract.at(flat, (row[:, None] * CLASSES + column).ravel(), (error * size[:, None]).ravel())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column(0)
        for first, end in slices(column):
            counted = Counter()
            for text in column.slice(first, end - first).to_pylist():
                counted.update(tokens(text))
            yield pa.RecordBatch.from_arrays([pa.array(counted.keys(), pa.binary()), pa.array(counted.values(), pa.int64())], names=["word", "n"])


def _train(batches: Iterator[pa.RecordBatch], listed: list[bytes], weights: np.ndarray, met: np.ndarray, turn: int) -> Iterator[pa.RecordBatch]:
    """Update a copy of the weights on every ``ROUNDS``-th text of the task, and send the rows met."""
    symbols, groups = _Symbols(zip(listed, range(len(listed)))), group_table(listed)
    start, weights, met = met, weights.copy(), met.copy()
    seen = 0
    for batch in batches:
        column = batch.column(0)
        for first, end in slices(column):
            texts = column.slice(first, end - first).to_pylist()
            mine = texts[(turn - seen) % ROUNDS :: ROUNDS]
            seen += len(texts)
            _, found, lengths = read_tokens(mine, symbols)
            update(weights, met, groups[found], contexts(found, lengths))
    for at in range(0, len(weights), BLOCK):
        part = slice(at, at + BLOCK)
        if (times := met[part] - start[part]).any():
            sent = [times, met[part], weights[part].astype(np.float16)]
            yield pa.RecordBatch.from_arrays([pa.array([at]), *(pa.array([a.tobytes()], pa.binary()) for a in sent)], names=["at", "times", "met", "weights"])


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average the copies of each block as they stream in, every row by its times met."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for at, *arrays in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            times, met = (np.frombuffer(a, np.float32)[:, None] for a in arrays[:2])
            weights = np.frombuffer(arrays[2], np.float16).reshape(-1, CLASSES)
            total = sums.setdefault(at, np.zeros((len(times), CLASSES + 2)))
            total += np.hstack([times, times * met, times * weights])
    for at, total in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([total.astype(np.float32).tobytes()], pa.binary())], names=["at", "total"])


def fit(texts: DataFrame, text: str = "text") -> LanguageModel:
    """Count the words of all ``texts`` and train the weights on them; a null text counts as empty.

    Without rows every word is unknown.
    """
    ship_package(texts.sparkSession)
    source = texts.select(F.col(f"`{text}`").alias("text"))
    counts = checkpointed(source.mapInArrow(_count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))
    listed = {bytes(r.word): r.n for r in most_frequent(counts, LISTED)}
    sizes = np.ones(SINGLE + ENDINGS)
    tokens_seen = words = 0
    by_ending = F.crc32(F.substring("word", -3, 3)) % ENDINGS
    for r in counts.groupBy(by_ending.alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        sizes[SINGLE + r.ending] += r.n + r.words
        tokens_seen, words = tokens_seen + r.n, words + r.words
    for i, (word, n) in enumerate(list(listed.items())[:SINGLE]):
        sizes[SINGLE + ending(word)] -= n + 1
        sizes[i] = n + 1
    weights = np.zeros((1 << ROW_BITS, CLASSES), np.float32)
    met = np.zeros(len(weights), np.float32)
    for turn in range(ROUNDS):
        train = partial(_train, listed=list(listed), weights=weights, met=met, turn=turn)
        copies = source.mapInArrow(train, "at long, times binary, met binary, weights binary")
        weights, met = weights.copy(), met.copy()
        for r in copies.repartition("at").mapInArrow(_average, "at long, total binary").collect():
            total = np.frombuffer(r.total, np.float32).reshape(-1, CLASSES + 2)
            rows = r.at + np.flatnonzero(total[:, 0])
            mean = total[rows - r.at, 1:] / total[rows - r.at, :1]
            met[rows], weights[rows] = mean[:, 0], mean[:, 1:]
    return LanguageModel(counts, tokens_seen, words, listed, sizes, weights)


def _scorer(listed: dict[bytes, int], sizes: np.ndarray, weights: np.ndarray):
    symbols, groups = _Symbols(zip(listed, range(len(listed)))), group_table(list(listed))
    # Words that aren't listed get their count later, from the table of all words.
    frequency = np.zeros(LISTED + ENDINGS)
    frequency[: len(listed)] = np.log10(np.array(list(listed.values()), float) + 1)
    sizes = np.log10(sizes)

    def score(texts: list[str | None]) -> list:
        flat, found, lengths = read_tokens(texts, symbols)
        group = groups[found]
        starts = np.cumsum(lengths) - lengths
        own = log_probabilities(weights, group, contexts(found, lengths)) - sizes[group]
        unlisted = np.flatnonzero(found >= LISTED)
        bounds = np.searchsorted(unlisted, np.append(starts, len(flat)))
        rare = [Counter(flat[i] for i in unlisted[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return [
            lengths,
            lengths - np.diff(bounds),
            np.add.reduceat(frequency[found], starts),
            np.add.reduceat(own, starts),
            [list(r) for r in rare],
            [list(r.values()) for r in rare],
        ]

    return score


def score_texts(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``documents`` without the text, with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``score`` is log10 of the probability of the whole text with its end;
    ``base_score`` is the same for a model that knows only how often each word
    occurs, plus one.  ``n_known`` counts the tokens that occur in training.  A
    null text counts as empty, which is its end alone.  Repeated rows each get
    their row.  Columns named like the results are replaced.
    """
    results = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    kept = [c for c in documents.columns if c != text and c not in results]
    given = documents.select(F.struct(F.lit(0).alias("-"), *[F.col(f"`{c}`") for c in kept]).alias("given"), F.col(f"`{text}`").alias("text"))
    parts = "n_tokens long, n_listed long, frequency double, own double, words array<binary>, times array<long>"
    scored = checkpointed(map_texts(given, "text", parts, partial(_scorer, model.listed, model.group_totals, model.weights)))
    scored = scored.withColumn("row", F.monotonically_increasing_id())
    rare = scored.select("row", F.inline(F.arrays_zip("words", "times"))).withColumnRenamed("words", "word")
    sums = (
        rare.join(model.counts, "word")
        .groupBy("row")
        .agg(F.sum("times").alias("found"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_frequency"))
    )
    frequency = F.col("frequency") + F.coalesce("rare_frequency", F.lit(0.0))
    return scored.join(sums, "row", "left").select(
        *[F.col("given")[c].alias(c) for c in kept],
        "n_tokens",
        (F.col("n_listed") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (frequency - F.col("n_tokens") * F.log10(F.lit(float(model.tokens + model.words + 1)))).alias("base_score"),
        (frequency + F.col("own")).alias("score"),
    )
