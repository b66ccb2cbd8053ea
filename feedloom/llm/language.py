"""Language identification with a byte convolutional network.

The network reads UTF-8 bytes.  Filters of several widths slide over a window,
each keeps its largest response (max pooling), and a softmax layer turns those
into language probabilities.  It is trained in NumPy on labelled texts.  Every
window of a text is scored, and a text's probabilities are their mean weighted
by length.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.texts import bounded_sample, map_texts

WINDOW = 256  # bytes
WIDTHS = (2, 4)  # filter widths, a multiple of two so that byte pairs can be looked up
FILTERS = 8  # of each width

# Labelled texts to learn from, at most.
TRAINING_TEXTS = 3000
WINDOWS_PER_TEXT = 1

# Letters, and numerals such as ½ or Ⅷ.
MAYBE_LETTER = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    return any(c[0].isalpha() for c in MAYBE_LETTER.finditer(text))


@dataclass
class ByteNetwork:
    """``filters[w]``: response of each filter to each byte at each place, (width, 256, FILTERS)."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(windows, row of each, bytes in each): every byte of every text once, zero-padded at a text's end."""
    lengths = np.array([len(t) for t in texts], np.int64)
    counts = -(-lengths // WINDOW)
    flat = np.frombuffer(b"".join(t.ljust(int(n) * WINDOW, b"\0") for t, n in zip(texts, counts, strict=True)), np.uint8)
    rows = np.repeat(np.arange(len(texts)), counts)
    first = np.repeat(np.cumsum(counts) - counts, counts)
    sizes = np.minimum(lengths[rows] - (np.arange(len(rows)) - first) * WINDOW, WINDOW)
    return flat.reshape(-1, WINDOW), rows, sizes


def _pair_table(net: ByteNetwork) -> np.ndarray:
    """For each byte pair, its share in every filter at every even place: (65536, places * FILTERS)."""
    parts = [(f[i][None, :, :] + f[i + 1][:, None, :]).reshape(65536, -1) for f in net.filters for i in range(0, len(f), 2)]
    return np.concatenate(parts, axis=1).astype(np.float32)


def _responses(table: np.ndarray, x: np.ndarray):
    """Per width, the filters' responses: (place, window, filter), so that pooling runs over whole rows."""
    x = np.ascontiguousarray(x.T)
    looked_up = table.take(x[:-1].astype(np.int32) | x[1:].astype(np.int32) << 8, axis=0)
    at = 0
    for width in WIDTHS:
        places = len(x) - width + 1
        total = looked_up[:places, :, at : at + FILTERS]
        for step in range(2, width, 2):
            at += FILTERS
            total = total + looked_up[step : step + places, :, at : at + FILTERS]
        at += FILTERS
        yield total


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def probabilities(net: ByteNetwork, table: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Language probabilities of each window, computed for a few windows at a time to stay in cache."""
    out = np.empty((len(x), len(net.languages)), np.float32)
    for first in range(0, len(x), 64):
        pooled = np.concatenate([r.max(axis=0) for r in _responses(table, x[first : first + 64])], axis=1)
        out[first : first + 64] = _softmax(np.maximum(pooled + net.bias, 0) @ net.weights + net.offset)
    return out


def train(samples: list[tuple[str, str]], epochs: int = 5, seed: int = 7) -> ByteNetwork:
    """Fit a network to (text, language) pairs with Adam; the same samples give the same network.

    Without samples the only language is ``und``.
    """
    rng = np.random.default_rng(seed)
    samples = sorted(samples)
    languages = sorted({lang for _, lang in samples}) or ["und"]
    x, rows, sizes = windows([text.encode() for text, _ in samples])
    y = np.array([languages.index(lang) for _, lang in samples], np.int64)[rows]
    order = rng.permutation(len(x))
    order = order[np.argsort(rows[order], kind="stable")]
    place = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
    chosen = order[place < WINDOWS_PER_TEXT]
    x, y = x[chosen], y[chosen]
    params = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    n_pooled = FILTERS * len(WIDTHS)
    params += [
        np.zeros(n_pooled, np.float32),
        rng.normal(0, 0.3, (n_pooled, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    ]
    means, squares, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        mixed = rng.permutation(len(x))
        for first in range(0, len(x), 64):
            batch, target = x[mixed[first : first + 64]], y[mixed[first : first + 64]]
            net = ByteNetwork(languages, params[: len(WIDTHS)], *params[len(WIDTHS) :])
            best, pooled = [], []
            for r in _responses(_pair_table(net), batch):
                best.append(r.argmax(axis=0))
                pooled.append(np.take_along_axis(r, best[-1][None], 0)[0])
            hidden = np.maximum(np.concatenate(pooled, axis=1) + net.bias, 0)
            error = _softmax(hidden @ net.weights + net.offset)
            error[np.arange(len(batch)), target] -= 1
            error /= len(batch)
            back = (error @ net.weights.T) * (hidden > 0)
            grads = []
            for w, (width, at) in enumerate(zip(WIDTHS, best, strict=True)):
                grad = np.zeros((width, 256, FILTERS), np.float32)
                part = back[:, w * FILTERS : (w + 1) * FILTERS]
                for i in range(width):
                    np.add.at(grad[i], (np.take_along_axis(batch, at + i, 1), np.arange(FILTERS)), part)
                grads.append(grad)
            grads += [back.sum(0), hidden.T @ error, error.sum(0)]
            step += 1
            for p, g, m, s in zip(params, grads, means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return ByteNetwork(languages, params[: len(WIDTHS)], *params[len(WIDTHS) :])


def fit(labelled: DataFrame, spread: Column, text: str = "text", lang: str = "lang") -> ByteNetwork:
    """Train on at most ``TRAINING_TEXTS`` whole texts with a language, those smallest by ``spread``.

    ``spread`` should be a hash that differs between copies, so that a large
    group of copies does not fill the sample.
    """
    usable = labelled.where(F.col(text).rlike(r"\p{L}") & F.col(lang).isNotNull())
    rows = bounded_sample(usable, spread, TRAINING_TEXTS).select(F.col(text).alias("t"), F.col(lang).alias("l"))
    return train([(r.t, r.l) for r in rows.collect()])


def _predictor(net: ByteNetwork):
    table = _pair_table(net)

    def predict(texts: list[str | None]) -> list:
        encoded = [t.encode() if t and has_letter(t) else b"" for t in texts]
        x, rows, sizes = windows(encoded)
        total = np.zeros((len(texts), len(net.languages)))
        np.add.at(total, rows, probabilities(net, table, x) * sizes[:, None])
        best = total.argmax(axis=1)
        share = total.max(axis=1) / np.maximum([len(t) for t in encoded], 1)
        names = [net.languages[b] if e else "und" for b, e in zip(best, encoded, strict=True)]
        return [names, np.minimum(share, 1.0)]

    return predict


def predict_language(documents: DataFrame, net: ByteNetwork, text: str = "text", keep_text: bool = False) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, the mean probability of that language over the whole text.

    Texts that are null, empty or without a letter get ``und`` and 0.  The text
    itself is left out unless ``keep_text`` is set; columns named like the
    results are replaced.
    """
    return map_texts(documents, text, "lang_pred string, score double", partial(_predictor, net), keep_text)
