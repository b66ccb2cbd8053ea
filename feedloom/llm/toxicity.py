"""Score texts for toxicity with a bidirectional gated recurrent network.

A word enters the network as the sum of a vector of its own and the mean vector
of its character trigrams, so misspelt and inflected words resemble known ones.
Both directions read a window of words, attention weighs their states, and a
logistic unit scores the result.  All overlapping windows of a text are scored
and the highest counts, since a few words can make a long text toxic.  The
network is trained in NumPy; of each training text it learns from the windows
that score highest, as labels do not say where the toxic words are.
"""

from __future__ import annotations

from functools import partial
from itertools import count
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.texts import bounded_sample, map_texts

WINDOW, STEP = 32, 24  # words in a window, and between the starts of two
WORD_ROWS, TRIGRAM_ROWS = 1 << 16, 1 << 14  # hashed vectors
SIZE = 8  # of a word vector and of each direction's state

# Labelled texts to learn from, at most, for each of the two labels.
TRAINING_TEXTS = 2000


class Words(dict):
    """Numbers words in order of appearance."""

    def __init__(self) -> None:
        super().__init__()
        self._next = count()

    def __missing__(self, word: str) -> int:
        self[word] = number = next(self._next)
        return number


def word_inputs(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of each word, trigram rows of all words, start of each word's trigrams)."""
    lowered = [w.lower().strip(".,;:!?\"'()*") for w in words]
    own = np.array([crc32(w.encode()) % WORD_ROWS for w in lowered], np.int64)
    joined = "\n\n".join(["", *lowered, ""])[1:] + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64)
    hashed = (codes[:-2] * 961 + codes[1:-1] * 31 + codes[2:]) * 40503 % 1000003 % TRIGRAM_ROWS
    starts = np.cumsum([0, *(len(w) + 2 for w in lowered[:-1])])
    return own, hashed[: int(starts[-1]) + len(lowered[-1]) + 1], starts


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, first word) of every window; an empty text has one window."""
    counts = np.maximum(-(-(lengths - (WINDOW - STEP)) // STEP), 1)
    text = np.repeat(np.arange(len(lengths)), counts)
    return text, (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * STEP


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _vectors(net: dict, words: list[str]) -> np.ndarray:
    own, trigrams, starts = word_inputs(words)
    sizes = np.diff(np.r_[starts, len(trigrams)])[:, None]
    return net["word"][own] + np.add.reduceat(net["trigram"][trigrams], starts, axis=0) / sizes


def _direction(net: dict, way: str, inputs: np.ndarray, steps: range, keep: list | None = None) -> np.ndarray:
    """States (step, window, SIZE) of a gated recurrent unit; ``inputs`` holds each word's share in its three gates."""
    n = inputs.shape[1]
    states, h = np.empty((len(steps), n, SIZE), np.float32), np.zeros((n, SIZE), np.float32)
    recurrent, inner = net[way + "_gates"], net[way + "_new"]
    for t in steps:
        gates = _sigmoid(inputs[t, :, : 2 * SIZE] + h @ recurrent)
        z, r = gates[:, :SIZE], gates[:, SIZE:]
        new = np.tanh(inputs[t, :, 2 * SIZE :] + (r * h) @ inner)
        if keep is not None:
            keep.append((t, h, z, r, new))
        h = h + z * (new - h)
        states[t] = h
    return states


def _attend(net: dict, states: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(score before the logistic, attention, pooled state) of each window."""
    weight = np.exp(np.clip(states @ net["attention"], -30, 30)) * present
    weight /= weight.sum(axis=0) + 1e-9
    pooled = np.einsum("tn,tnk->nk", weight, states)
    return pooled @ net["out"] + net["bias"][0], weight, pooled


def _score(net: dict, forward: np.ndarray, backward: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Logits of windows given as (step, window) rows into the words' gate inputs; the last row stands for no word."""
    f = _direction(net, "f", forward.take(places, axis=0), range(WINDOW))
    b = _direction(net, "b", backward.take(places, axis=0), range(WINDOW - 1, -1, -1))
    return _attend(net, np.concatenate((f, b), axis=2), places != len(forward) - 1)[0]


def _places(ids: list[list[int]], none: int) -> tuple[np.ndarray, np.ndarray]:
    """(text of each window, word numbers (step, window)); ``none`` fills up short windows."""
    lengths = np.array([len(i) for i in ids], np.int64)
    flat = np.array([w for i in ids for w in i] + [none], np.int32)
    text, first = windows(lengths)
    at = first + np.arange(WINDOW)[:, None]
    starts = (np.cumsum(lengths) - lengths)[text]
    return text, flat[np.where(at < lengths[text], starts + at, len(flat) - 1)]


def _scorer(net: dict):
    def score(texts: list[str | None]) -> list:
        numbers = Words()
        ids = [list(map(numbers.__getitem__, (t or "").split())) for t in texts]
        vectors = np.vstack((_vectors(net, list(numbers)) if numbers else np.zeros((0, SIZE), np.float32), np.zeros((1, SIZE), np.float32)))
        forward, backward = ((vectors @ net[way + "_in"] + net[way + "_bias"]).astype(np.float32) for way in "fb")
        best = np.full(len(texts), -np.inf)
        text, places = _places(ids, len(numbers))
        for first in range(0, len(text), 1024):
            part = slice(first, first + 1024)
            np.maximum.at(best, text[part], _score(net, forward, backward, places[:, part]))
        return [_sigmoid(best.astype(np.float64))]

    return score


def _back(net: dict, way: str, kept: list, inputs: np.ndarray, d_states: np.ndarray, grads: dict) -> np.ndarray:
    """Back-propagation through time; returns the gradient by gate inputs and adds the recurrent weights' to ``grads``."""
    d_in, dh = np.zeros_like(inputs), np.zeros(d_states.shape[1:], np.float32)
    for t, h, z, r, new in reversed(kept):
        dh = dh + d_states[t]
        d_new = dh * z * (1 - new * new)
        d_rh = d_new @ net[way + "_new"].T
        d_gates = np.concatenate((dh * (new - h) * z * (1 - z), d_rh * h * r * (1 - r)), axis=1)
        grads[way + "_new"] += (r * h).T @ d_new
        grads[way + "_gates"] += h.T @ d_gates
        d_in[t] = np.concatenate((d_gates, d_new), axis=1)
        dh = dh * (1 - z) + d_rh * r + d_gates @ net[way + "_gates"].T
    return d_in


def _learn(net: dict, words: np.ndarray, inputs: tuple, target: np.ndarray) -> dict:
    """Gradients for windows (step, window) of word numbers, of which the last stands for no word."""
    own, trigrams, starts = inputs
    used, places = np.unique(words, return_inverse=True)
    places = places.reshape(words.shape)
    real = used[used < len(own)]
    ends = np.r_[starts[1:], len(trigrams)]
    parts = [trigrams[starts[w] : ends[w]] for w in real]
    sizes = np.array([len(p) for p in parts], np.int64)
    rows = np.concatenate([*parts, trigrams[:0]])
    owner = np.repeat(np.arange(len(real)), sizes)
    vectors = np.zeros((len(used), SIZE), np.float32)
    vectors[: len(real)] = net["word"][own[real]] + np.add.reduceat(net["trigram"][rows], np.cumsum(sizes) - sizes, axis=0) / sizes[:, None]
    grads = {k: np.zeros_like(v) for k, v in net.items()}
    x, kept, gates, states = vectors[places], {}, {}, []
    for way, steps in (("f", range(WINDOW)), ("b", range(WINDOW - 1, -1, -1))):
        kept[way] = []
        gates[way] = (x @ net[way + "_in"] + net[way + "_bias"]).astype(np.float32)
        states.append(_direction(net, way, gates[way], steps, kept[way]))
    h = np.concatenate(states, axis=2)
    logit, weight, pooled = _attend(net, h, words < len(own))
    error = ((_sigmoid(logit) - target) / len(target)).astype(np.float32)
    grads["out"] += pooled.T @ error
    grads["bias"] += error.sum()
    d_pooled = error[:, None] * net["out"]
    d_logits = weight * (np.einsum("tnk,nk->tn", h, d_pooled) - (pooled * d_pooled).sum(1))
    grads["attention"] += np.einsum("tn,tnk->k", d_logits, h)
    d_h = weight[:, :, None] * d_pooled + d_logits[:, :, None] * net["attention"]
    d_x = np.zeros_like(x)
    for way, part in (("f", slice(0, SIZE)), ("b", slice(SIZE, None))):
        d_in = _back(net, way, kept[way], gates[way], d_h[:, :, part], grads)
        grads[way + "_in"] += np.einsum("tnk,tng->kg", x, d_in)
        grads[way + "_bias"] += d_in.sum((0, 1))
        d_x += d_in @ net[way + "_in"].T
    by_word = np.zeros((len(used), SIZE), np.float32)
    np.add.at(by_word, places.ravel(), d_x.reshape(-1, SIZE))
    np.add.at(grads["word"], own[real], by_word[: len(real)])
    np.add.at(grads["trigram"], rows, (by_word[: len(real)] / sizes[:, None])[owner])
    return grads


def train(samples: list[tuple[str, int]], epochs: int = 6, seed: int = 5) -> dict:
    """Fit a network to (text, 0 or 1) pairs; the same samples give the same network.

    Word and trigram vectors start from how much more often texts of label 1
    hold them, so that the first windows chosen are already telling ones.
    """
    rng = np.random.default_rng(seed)
    samples = sorted(samples) or [("", 0)]
    label = np.array([y for _, y in samples], np.float32)
    numbers = Words()
    ids = [list(map(numbers.__getitem__, t.split())) for t, _ in samples]
    if not numbers:
        numbers["-"]
    inputs = own, trigrams, starts = word_inputs(list(numbers))
    owner = np.repeat(np.arange(len(own)), np.diff(np.r_[starts, len(trigrams)]))

    def lean(rows: int, of_word) -> np.ndarray:
        seen = np.full((2, rows), 0.5)
        for text, y in zip(ids, label, strict=True):
            seen[int(y), np.unique(of_word(np.unique(text).astype(np.int64)))] += 1
        return np.log(seen[1] / (1 + label.sum())) - np.log(seen[0] / (1 + (1 - label).sum()))

    trigram_ends = np.r_[starts[1:], len(trigrams)]
    word_lean = lean(WORD_ROWS, lambda w: own[w])
    trigram_lean = lean(TRIGRAM_ROWS, lambda w: np.concatenate([trigrams[starts[i] : trigram_ends[i]] for i in w]) if len(w) else w)
    net = {"word": rng.normal(0, 0.05, (WORD_ROWS, SIZE)), "trigram": rng.normal(0, 0.05, (TRIGRAM_ROWS, SIZE))}
    net["word"][:, 0] += 0.5 * word_lean * (np.abs(word_lean) > 2)
    net["trigram"][:, 1] += 0.5 * trigram_lean
    for way in "fb":
        net |= {way + "_in": rng.normal(0, 0.3, (SIZE, 3 * SIZE)), way + "_bias": np.zeros(3 * SIZE)}
        net |= {way + "_gates": rng.normal(0, 0.2, (SIZE, 2 * SIZE)), way + "_new": rng.normal(0, 0.2, (SIZE, SIZE))}
    net |= {"attention": np.zeros(2 * SIZE), "out": rng.normal(0, 0.2, 2 * SIZE), "bias": np.zeros(1)}
    net = {k: v.astype(np.float32) for k, v in net.items()}
    text, places = _places(ids, len(own))
    mean = {k: np.zeros_like(v) for k, v in net.items()}
    square = {k: np.zeros_like(v) for k, v in net.items()}
    word_value = np.r_[word_lean[own], -np.inf]
    best = word_value[places].max(axis=0)
    step = 0
    for epoch in range(epochs):
        if epoch:
            vectors = np.vstack((_vectors(net, list(numbers)), np.zeros((1, SIZE), np.float32)))
            gates = [(vectors @ net[way + "_in"] + net[way + "_bias"]).astype(np.float32) for way in "fb"]
            best = np.concatenate([_score(net, *gates, places[:, i : i + 1024]) for i in range(0, len(text), 1024)])
        order = np.lexsort((-best, text))
        first = np.flatnonzero(np.r_[True, text[order][1:] != text[order][:-1]])
        chosen = order[first]
        chosen = np.r_[chosen, rng.choice(np.flatnonzero(label[text] == 0), min(len(chosen), 1000))] if (label == 0).any() else chosen
        for at in np.array_split(rng.permutation(chosen), max(1, len(chosen) // 128, min(12, len(chosen) // 8))):
            grads = _learn(net, places[:, at], inputs, label[text[at]])
            step += 1
            for k, g in grads.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                net[k] -= (0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return net


def fit(labelled: DataFrame, spread: Column, text: str = "text", toxic: str = "toxic") -> dict:
    """Train on whole texts labelled 0 or 1: of each label at most ``TRAINING_TEXTS``, those smallest by ``spread``.

    ``spread`` should be a hash that differs between copies.
    """
    usable, label = labelled.where(F.col(text).isNotNull()), F.col(toxic).cast("int")
    chosen = [bounded_sample(usable.where(label == y), spread, TRAINING_TEXTS).select(F.col(text).alias("t"), label.alias("y")) for y in (0, 1)]
    samples = [(r.t, r.y) for rows in chosen for r in rows.collect()]
    return train(samples)


def score_toxicity(documents: DataFrame, net: dict, text: str = "text") -> DataFrame:
    """``documents`` without the text, with ``score`` (0 to 1) and ``predicted``, 1 from a score of 0.5 on.

    A null text is scored as an empty one.  Columns named like the results are replaced.
    """
    scored = map_texts(documents, text, "score double", partial(_scorer, net))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
