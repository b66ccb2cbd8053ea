"""Aligned tokens against a plain walk over their bytes, on made-up texts."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from feedloom.llm import alignment

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_groups(ends_a, ends_b):
    groups, a, b = [], [], []
    both = set(ends_a) & set(ends_b)
    for end in sorted({*ends_a, *ends_b}):
        a += [i for i, e in enumerate(ends_a) if e == end]
        b += [i for i, e in enumerate(ends_b) if e == end]
        if end in both:
            groups.append((tuple(a), tuple(b)))
            a, b = [], []
    return groups


def test_irregular_groups_match_a_plain_walk():
    rng = random.Random(5)
    for size in [1, 2, 3, 7, 30, 200] * 20:
        common = rng.choice([0.2, 0.9, 1.0])
        ends = [[*sorted(i for i in range(1, size) if rng.random() < common or rng.random() < 0.3), size] for _ in range(2)]
        if common == 1.0:
            ends[1] = ends[0]
        want = [(a[0], a[-1] + 1, b[0], b[-1] + 1) for a, b in plain_groups(*ends) if len(a) + len(b) > 2]
        assert alignment.align(*map(np.array, ends)).T.tolist() == [list(w) for w in want]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["the", "cat's", "Straße", "漢字", "🙂", "</s>", "<|endoftext|>", "1234567", "unbelievable", "\n\n", "  "]
    some = [" ".join(rng.choices(words, k=rng.randrange(1, 40))) for _ in range(40)]
    return [*some, some[0], None, "", " ", "a ▁ mark", "x" + " " * 1_200_000 + "y", " ".join(rng.choices(words, k=20_000))]


def test_alignment_and_link_counts(spark, texts, monkeypatch):
    import sentencepiece
    from tokenizers import Tokenizer

    monkeypatch.setattr(alignment, "COMMON_PAIRS", 20)
    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, given string").repartition(3)
    got = {r.doc_id: r for r in alignment.link_statistics(alignment.align_tokens(df, *FILES)).collect()}
    linked = {}
    for i, text in enumerate(texts):
        if not text or "▁" in text:
            assert (got[i].n_a, got[i].n_b, got[i].n_groups, got[i].n_links, got[i].count_sum, got[i].groups) == (0, 0, 0, 0, 0, "")
            continue
        whole = " " + text
        encoded = first.encode(whole, add_special_tokens=False)
        back = len(whole.encode())
        a, b = encoded.ids, second.encode(text)
        assert (got[i].n_a, got[i].n_b) == (len(a), len(b))
        if len(text) > 3000:
            continue
        sizes_a = [len(first.id_to_token(t)) for t in a]  # one character stands for one byte
        sizes_b = [1 if second.is_byte(t) else len(second.id_to_piece(t).replace("▁", " ").encode()) for t in b]
        ends_a, ends_b = np.cumsum(sizes_a).tolist(), np.cumsum(sizes_b).tolist()
        assert ends_a[-1] == ends_b[-1] == back
        groups = plain_groups(ends_a, ends_b)
        assert got[i].groups == ";".join(",".join(str(a[k]) for k in x) + "|" + ",".join(str(b[k]) for k in y) for x, y in groups)
        linked[i] = Counter(
            (a[p], b[q]) for x, y in groups for p in x for q in y if ends_a[p] - sizes_a[p] < ends_b[q] and ends_b[q] - sizes_b[q] < ends_a[p]
        )
        assert got[i].n_links == sum(linked[i].values()) and got[i].given == "x"


def test_pair_counts_by_brute_force(spark, texts):
    short = [t for t in texts if t and len(t) < 3000]
    aligned = alignment.align_tokens(spark.createDataFrame([(i, t) for i, t in enumerate(short)], "doc_id long, text string"), *FILES)
    links = {r.doc_id: dict(zip(zip(r.a, r.b), r.links)) for r in aligned.collect()}
    times = Counter(p for pairs in links.values() for p in pairs)
    best = {}
    for (a, _), n in times.items():
        best[a] = max(best.get(a, 0), n)
    for r in alignment.link_statistics(aligned).collect():
        mine = links[r.doc_id]
        assert r.count_sum == sum(n * times[p] for p, n in mine.items())
        assert r.n_best == sum(n for p, n in mine.items() if times[p] == best[p[0]])
