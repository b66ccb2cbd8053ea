"""The language model against plain counts, its own normalisation, and word order, on made-up texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from feedloom.llm import language_model as lm

SCHEMA = "doc_id long, text string, score string, given string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    # Made-up sentences in which each word has its own few followers.
    words = ["".join(rng.choice("abcdef") for _ in range(rng.randrange(2, 7))) for _ in range(60)]
    follow = {w: rng.sample(words, 3) for w in words}

    def walk(n):
        out = [rng.choice(words)]
        while len(out) < n:
            out.append(rng.choice(follow[out[-1]]))
        return " ".join(out)

    return [walk(80) for _ in range(400)] + [None, "", " \n\t", "Ünseen WORDS\x0bhere", walk(20_000)]


def test_scores_of_texts(spark, texts, monkeypatch):
    monkeypatch.setattr(lm, "LISTED", 40)  # so that some words are joined
    documents = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, texts[0], None, None)] * 2, SCHEMA)
    train = documents.where("doc_id % 7 != 2")
    rows = lm.score_texts(documents, lm.fit(train)).collect()
    assert len(rows) == len(texts) + 2 and {r.given for r in rows} == {"y", None}
    counts = Counter(w for i, t in enumerate(texts) if i % 7 != 2 for w in lm.tokens(t))
    total = sum(counts.values())
    for r in rows:
        words = lm.tokens(texts[r.doc_id or 0])
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(base)
    held_out = [r for r in rows if r.doc_id is not None and r.doc_id % 7 == 2 and r.n_tokens > 50]
    assert sum(r.score for r in held_out) > 0.93 * sum(r.base_score for r in held_out)
    assert all(r.score > r.base_score for r in held_out)


def test_group_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 1, (1 << lm.ROW_BITS, lm.CLASSES)).astype(np.float32)
    groups = np.arange(lm.SINGLE + lm.ENDINGS)
    back = tuple(np.full(len(groups), n, np.uint64) for n in (3, 70))
    assert (10 ** lm.log_probabilities(weights, groups, back)).sum() == pytest.approx(1, abs=1e-4)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = lm.fit(empty)
    assert lm.score_texts(empty, model).count() == 0
    row = lm.score_texts(spark.createDataFrame([(1, "a b", "", "")], SCHEMA), model).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0) and math.isfinite(row.score)
