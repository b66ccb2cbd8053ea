"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedloom.llm import decontamination, language, packing, pages, repeats, simhash, syncmers, token_counts, toxicity, url_lists

SCHEMA = "doc_id long, text string, score string, n_bytes string, run string"


def sentence(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randrange(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, edited copies, shared passages, periodic, blank and null ones."""
    rng = random.Random(3)
    base = [sentence(rng, rng.choice([1, 4, 40, 90])) for _ in range(30)]
    passage = sentence(rng, 60)
    edited = base[3].split(" ")
    edited[0] = "changed"
    odd = [None, "", " ", "\n\t ", "a", "ab" * 400, "a" * 201, "é漢🙂 " * 120, "Mr. O'Neill  paid   $5\n\n \nfor <s> it </s> <|endoftext|> ▁x ▁ ", sentence(rng, 9000)]
    return base + [base[2], base[2], " ".join(edited), base[5] + " " + passage, passage + base[7], "x" + passage] + odd


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, texts[4], None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_repeats_match_brute_force(documents, texts):
    got = repeats.remove_repeats(documents).collect()
    data = [(t or "").encode() for t in [*texts, texts[0], texts[4]]]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    want = Counter()
    for d in data:
        covered = {i + k for i in range(len(d) - 199) if seen[d[i : i + 200]] > 1 for k in range(200)}
        kept = bytes(b for i, b in enumerate(d) if i not in covered)
        spans = sum(i - 1 not in covered for i in covered)
        want[len(d), len(covered), spans, hashlib.sha256(kept).hexdigest()] += 1
    assert Counter((r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == want
    assert any(r.n_removed for r in got) and {r.score for r in got} == {"x", None}


def test_a_line_in_many_texts_is_merged_in_bounded_groups(spark, monkeypatch):
    """Made-up texts that share a line between neighbours of their own; some share the neighbours too."""
    rng = random.Random(4)
    line = sentence(rng, 60)[:150]
    around = [(sentence(rng, 60)[:180], sentence(rng, 60)[:180]) for _ in range(2500)]
    around += [(around[i][0], around[i + 1][1]) for i in range(0, 60, 2)] + [("x" + a[1:], b) for a, b in around[100:120]]
    data = [(a + line + b).encode() for a, b in around]
    merge = repeats._merge_bucket

    def bounded(rows):
        assert sum(map(len, rows["content"])) < 600_000
        return merge(rows)

    monkeypatch.setattr(repeats, "_merge_bucket", bounded)
    got = repeats.remove_repeats(spark.createDataFrame([(i, d.decode()) for i, d in enumerate(data)], "doc_id long, text string"))
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    want = {}
    for number, d in enumerate(data):
        covered = {i + k for i in range(len(d) - 199) if seen[d[i : i + 200]] > 1 for k in range(200)}
        want[number] = (len(covered), hashlib.sha256(bytes(b for i, b in enumerate(d) if i not in covered)).hexdigest())
    assert {r.doc_id: (r.n_removed, r.kept_sha256) for r in got.collect()} == want
    assert sum(n > 0 for n, _ in want.values()) > 80


def test_merged_transforms_find_every_repeated_passage():
    rng = random.Random(1)
    base = [bytes(rng.choice(b"ab") for _ in range(300)) for _ in range(9)]
    strings = [b"z" * 230]
    for _ in range(150):
        start = rng.randrange(90)
        string = bytearray(rng.choice(base)[start : start + 210])
        string[rng.randrange(210)] = rng.choice(b"ac")
        strings.append(bytes(string))
    copies = np.array([rng.choice([1, 1, 2]) for _ in strings])
    times = Counter()
    for s, n in zip(strings, copies.tolist(), strict=True):
        for i in range(len(s) - 199):
            times[s[i : i + 200]] += n
    want = [i + 200 <= len(s) and times[s[i : i + 200]] > 1 for s in strings for i in range(len(s))]
    assert repeats.repeated_passages(strings, copies).tolist() == want


def test_simhash_groups_match_brute_force(spark, documents, texts):
    from xxhash import xxh64_intdigest

    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    prints = [plain(t) for t in texts]
    parent = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            parent[i] = min(parent[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    got = by_id(simhash.near_duplicate_groups(documents).where("doc_id is not null"))
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{p:016x}", parent[i]) for i, p in enumerate(prints)}


def test_close_fingerprints_are_connected_at_any_bits(spark):
    rng = random.Random(8)
    values = {0, 1 << 63}
    for _ in range(40):
        center = rng.getrandbits(64)
        values |= {center ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for _ in range(20)}
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = simhash.near_links(spark.createDataFrame(signed, "fingerprint long")).collect()
    parent = {v: v for (v,) in signed}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links:
        assert ((a ^ b) & (1 << 64) - 1).bit_count() <= 3
        parent[root(a)] = root(b)
    for (a,) in signed:
        for (b,) in signed:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3:
                assert root(a) == root(b)


def test_packing_is_a_gapless_round_trip(documents, texts):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    rows = packing.pack_documents(documents.where("doc_id > 0"), file, 256).collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append(r)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= -(-sum(r.length for r in rows) // 256) + 1
    for i, text in list(enumerate(texts))[1:]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        found = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in found] == list(range(len(found))) and sum(r.length for r in found) == len(ids)
        assert all(r.length == 256 for r in found[1:])
        for r in found:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())


def test_token_counts_equal_the_library(documents, texts):
    import sentencepiece

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    got = by_id(token_counts.count_tokens(documents, file))
    for i, text in enumerate(texts):
        assert (got[i].n_bytes, got[i].n_tokens) == (len((text or "").encode()), len(library.encode(text or "")))


def test_fingerprints_liken_texts_by_what_they_share(spark, documents, texts):
    rows = by_id(syncmers.compare_with_next(documents.where("doc_id > 0").dropDuplicates(["doc_id"])))
    assert len(rows) == len(texts) - 1
    for i, text in list(enumerate(texts))[1:]:
        text, after = text or "", texts[i + 1 if i + 1 < len(texts) else 1] or ""
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[i].n_chars == len(text)
    long = [r for i, r in rows.items() if 200 < r.n_chars and i < 28]
    assert 0.3 < np.mean([r.near_edited for r in long]) < 0.7 and np.mean([r.near_next for r in long]) < 0.1
    assert rows[30].near_next == 1 and rows[30].fingerprint == rows[31].fingerprint


def test_short_texts_have_fingerprints_of_their_own():
    rng = random.Random(7)
    for length in range(15, 25):
        prints = [syncmers.fingerprint(np.array([rng.randrange(97, 123) for _ in range(length)], np.uint32)) for _ in range(50)]
        assert all(len(p) for p in prints)
        assert all(syncmers.likeness(a, b) == 0 for a, b in zip(prints, prints[1:]))


def test_test_items_are_found_by_exact_containment(spark, documents, texts):
    edited = texts[33].split(" ")[-50:]
    edited[20] = "other"
    items = [(1, " ".join(texts[33].split(" ")[-50:])), (2, " ".join(edited)), (3, "too short"), (4, None), (5, sentence(random.Random(9), 40)), (1, " ".join(texts[33].split(" ")[-50:]))]
    table = spark.createDataFrame(items, "item_id long, text string")

    def runs(text):
        words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    want = {(d, i) for d, t in enumerate(texts) for i, q in items if runs(q) and len(runs(q) & runs(t)) >= 0.8 * len(runs(q))}
    got = decontamination.find_test_items(documents, table).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want) >= 6


def test_lists_apply_as_of_the_fetch_time(spark):
    day = lambda n: datetime(2024, 1, n)
    changes = [("Example.org", "a", day(2), True), ("example.org", "a", day(5), False), ("example.org", "a", day(8), True), ("b.net/x", "b", day(1), True), (None, "b", day(1), True), ("b.net/x", "b", day(1), True)]
    captures = [(1, "https://www.example.org/p?q", day(1)), (2, "http://example.org", day(2)), (3, "http://u@example.org:80/", day(5)), (4, "//example.org", day(9)), (5, "http://b.net/x/y", day(3)), (6, "http://b.net/xy", day(3)), (7, None, day(3)), (8, "http://notexample.org", day(3)), (2, "http://example.org", day(2)), (9, "http://example.org", None)]
    table = spark.createDataFrame(captures, "page_id int, url string, fetched_at timestamp")
    lists = spark.createDataFrame(changes, "entry string, list_name string, changed_at timestamp, active boolean")
    got = url_lists.judge_captures(table, lists).collect()
    assert sorted(r.page_id for r in got if r.blocked) == [2, 2, 4, 5]
    assert len(got) == len(captures)


def test_main_text_of_marked_and_unmarked_pages(spark):
    line = "this very long notice stands on all pages of this host and says nothing at all"
    plain = [(i, "http://h.org/%d" % i, f"<body><div>{line}</div><p>{i} alone has this &amp; that</p></body>") for i in range(3)]
    marked = "<nav>menu</nav><div class='ad'>buy</div><article><h1>T</h1><p>One  <b>two</b>&nbsp;x<br>y<script>no</script><p>Three<div class=\"comments\">me too</div></article><footer>end</footer>"
    rows = [*plain, (7, None, marked), (8, "http://h.org/8", None), (9, "x", ""), (7, None, marked)]
    got = pages.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    text = {r.page_id: r.text for r in got}
    assert len(got) == len(rows) and text[7] == "T\n\nOne two x y\n\nThree" and text[8] == text[9] == ""
    assert [text[i] for i in range(3)] == [f"{i} alone has this & that" for i in range(3)]


def test_suffix_arrays_find_all_common_runs():
    rng = random.Random(5)
    symbols = [*(rng.randrange(3) for _ in range(300)), *[1] * 50, 9]
    assert pages.suffix_array(np.array(symbols)).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])

    passages = [sentence(rng, n) for n in (9, 10, 11, 25, 40)]
    texts = [" ".join(rng.choice([*passages, sentence(rng, 3), "a a a a a a a"]) for _ in range(rng.randrange(1, 7))) for _ in range(40)]
    windows = [[tuple(t.split()[i : i + pages.RUN]) for i in range(len(t.split()) - pages.RUN + 1)] for t in texts]
    found_on = Counter(w for ws in windows for w in set(ws))
    for fewest in (1, 2, 5, 12):
        for ws, places in zip(windows, pages.common_runs(texts, fewest), strict=True):
            assert places == [i for i, w in enumerate(ws) if found_on[w] >= fewest]


@pytest.mark.parametrize("array_chars", [pages.ARRAY_CHARS, 1_500])
def test_boilerplate_is_what_many_pages_of_a_host_share(spark, monkeypatch, array_chars):
    monkeypatch.setattr(pages, "ARRAY_CHARS", array_chars)
    rng = random.Random(6)
    notice, quotation, story = sentence(rng, 12), sentence(rng, 15), sentence(rng, 200).split()
    own = [sentence(rng, 40) for _ in range(60)]
    quoting = [f"{t}\n\n{quotation}" if i < 3 else t for i, t in enumerate(own)]
    versions = [" ".join([*story[:i], "changed", *story[i + 1 :]]) for i in range(12)]
    rows, want = [], {}
    for host, wrap, texts, frame in (
        ("plain", "<body>%s</body>", quoting, notice),
        ("articles", "<nav>x</nav><article>%s</article>", quoting, notice),
        ("versions", "<article>%s</article>", versions, ""),
    ):
        for text in texts:
            html = "".join(f"<p>{block}</p>" for block in (frame, *text.split("\n\n")))
            want[len(rows)] = text
            rows.append((len(rows), f"http://{host}.org/{len(rows)}", wrap % html))
    got = pages.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == want and len(got) == len(rows)


def test_networks_learn_from_labelled_texts(spark, documents):
    rng = random.Random(2)
    samples = [(sentence(rng, 40, "abcde" if i % 2 else "defgh"), "xy"[i % 2]) for i in range(200)]
    net = language.train(samples[:150])
    names = language._predictor(net)([t for t, _ in samples[150:]])[0]
    assert np.mean([n == y for n, (_, y) in zip(names, samples[150:], strict=True)]) > 0.95
    got = by_id(language.predict_language(documents, net, keep_text=True))
    assert got[36].lang_pred == got[38].lang_pred == "und" and got[0].lang_pred in "xy" and 0 <= got[0].score <= 1

    # Made-up insults stand in for toxic words.
    mean = [(t if i % 3 else t.replace(" ", f" {rng.choice(['blockhead', 'nitwit'])} ", 1), int(i % 3 == 0)) for i, (t, _) in enumerate(samples)]
    scorer = toxicity._scorer(toxicity.train(mean[:150]))
    scores = scorer([t for t, _ in mean[150:]])[0]
    assert np.mean([(s >= 0.5) == y for s, (_, y) in zip(scores, mean[150:], strict=True)]) > 0.9
    rows = by_id(toxicity.score_toxicity(documents, toxicity.train([])))
    assert all(0 <= r.score <= 1 for r in rows.values())


def test_empty_tables_give_empty_results(spark, empty):
    folder = os.environ["TOKENIZER_DIR"]
    assert language.fit(empty.withColumn("lang", F.lit("x")), F.lit(1)).languages == ["und"]
    for result in (
        language.predict_language(empty, language.train([])),
        packing.pack_documents(empty, os.path.join(folder, "byte_bpe_50k.json")),
        repeats.remove_repeats(empty),
        token_counts.count_tokens(empty, os.path.join(folder, "piece_bpe_32k.model")),
        syncmers.compare_with_next(empty),
        decontamination.find_test_items(empty, empty.withColumnRenamed("doc_id", "item_id")),
        simhash.near_duplicate_groups(empty),
        pages.extract_text(empty, "doc_id", "score", "text"),
    ):
        assert result.count() == 0


@pytest.mark.parametrize(
    "html, want",
    [
        ("<article><p>One</p><p class='notice'>ad</p><p>Two</p></article>", ["One", "Two"]),
        ("<article><p>One<p hidden>ad<p>Two</article>", ["One", "Two"]),
        ("<article>One <svg/>and<svg><path d='M0'/><text>icon</text></svg> two</article>", ["One and two"]),
        ("<article>One<button-group>Two</button-group>Three</article>", ["One", "Two", "Three"]),
        ("<article><p data-x=it's>One</p></article>", ["One"]),
        ("<article><section class='social science'>One</section><div id=related-work>Two</div><div class='related-posts'>x</div></article>", ["One", "Two"]),
        ("<article><ul><li class=ad>x<ul><li>y</ul><li>One</ul><table><tr><td class=ads>x<td>Two</table></article>", ["One", "Two"]),
        ("<article><span class=ad>x<span>y</span>z</span>One<p style='overflow:hidden'>Two</p></article>x", ["One", "Two"]),
        ("a < b and c > d <b", ["a < b and c > d <b"]),
    ],
)
def test_text_after_removed_elements_stays(html, want):
    assert pages.blocks(html)[1] == want


def test_pages_without_end_tags_are_parsed_in_time():
    for part, end in (("<b>", "</i>"), ("<a x='", ""), ("<", ""), ("<!--", ""), ("<li>", "</div>")):
        pages.blocks(part * 20_000 + end * 20_000)


def test_packing_takes_very_long_white_space(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["x" + " " * 3_000_000 + "y", "\n" * 1_200_000]
    pieces = packing.cut_documents(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), file, 1 << 30).collect()
    for r in pieces:
        ids = [*Tokenizer.from_file(file).encode(texts[r.doc_id], add_special_tokens=False).ids, packing.END]
        assert (r.length, r.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))


def test_numerals_are_no_letters():
    assert [language.has_letter(t) for t in ("½ ² Ⅷ 12 _", "½ a", "漢", "")] == [False, True, True, False]
