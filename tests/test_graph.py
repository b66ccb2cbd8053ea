import numpy as np

from feedloom.operators.graph import connected_components, pagerank


def test_components_match_brute_force(spark):
    edges = [("b", "a"), ("c", "b"), ("e", "d"), ("g", "f"), ("f", "e")]
    nodes = spark.createDataFrame([(n,) for n in "abcdefgh"], "node string")
    got = {r["node"]: r["component"] for r in connected_components(
        nodes, spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "d", "g": "d", "h": "h"}


def test_pagerank_matches_power_iteration(spark):
    names = ["a", "b", "c", "d"]
    edges = [("a", "b", 1.0), ("a", "c", 3.0), ("b", "c", 1.0), ("c", "a", 2.0)]
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    got = {r["node"]: r["rank"] for r in pagerank(
        nodes, spark.createDataFrame(edges, "src string, dst string, weight double")).collect()}
    n = len(names)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[names.index(d), names.index(s)] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        dangling = r[out == 0].sum()
        flow = m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for i, name in enumerate(names):
        assert abs(got[name] - r[i]) < 1e-8


def test_near_duplicates_group_edited_copies(spark):
    from feedloom.operators.neardup import near_duplicate_groups

    # Made-up posts: a template with one changed word, an exact copy, and unrelated texts.
    base = "the quick brown fox jumps over the lazy dog near the old river bank today"
    rows = [
        ("p1", base),
        ("p2", base),
        ("p3", base.replace("today", "tonight")),
        ("p4", "completely different words about cooking pasta with fresh tomato sauce"),
        ("p5", "another unrelated sentence on trains buses and city traffic at noon"),
    ]
    groups = {r["post_id"]: (r["group_id"], r["group_size"]) for r in near_duplicate_groups(
        spark.createDataFrame(rows, "post_id string, text string")).collect()}
    assert groups == {"p1": ("p1", 3), "p2": ("p1", 3), "p3": ("p1", 3)}


def test_near_duplicates_broadcast_no_texts(spark):
    from feedloom.operators.neardup import near_duplicate_groups, texts_that_meet

    bands = spark.createDataFrame([("a", 1), ("b", 1), ("c", 2)], "text_key string, band_key long")
    texts = spark.createDataFrame([(k, [1, 2]) for k in "abc"], "text_key string, shingles array<long>")
    meeting = texts_that_meet(bands, texts)
    assert sorted(r["text_key"] for r in meeting.collect()) == ["a", "b"]
    groups = near_duplicate_groups(spark.createDataFrame([("p", "one two"), ("q", "one two")], "post_id string, text string"))
    for df in (meeting, groups):
        df.collect()
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()


def test_near_duplicates_equal_comparing_all_pairs(spark):
    from itertools import combinations

    from feedloom.operators.neardup import near_duplicate_groups

    # Made-up texts: runs of a numbered word list, shifted and edited, so that some are near and some only share a part.
    texts = {f"t{i:02d}": " ".join(f"w{j}" for j in range(i, i + 30)) + " end" * (i % 2) for i in (*range(0, 12, 2), *range(20, 80, 7))}
    runs = {k: {tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for k, t in texts.items()}
    group = {k: k for k in texts}
    for a, b in combinations(sorted(texts), 2):
        if len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if g == old else g for k, g in group.items()}
    members = list(group.values())
    expected = {k: (g, members.count(g)) for k, g in group.items() if members.count(g) > 1}
    found = near_duplicate_groups(spark.createDataFrame(list(texts.items()), "post_id string, text string"))
    assert {r["post_id"]: (r["group_id"], r["group_size"]) for r in found.collect()} == expected != {}


def _power_iteration(names, edges, damping=0.85, rounds=1000):
    index = {n: i for i, n in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[index[d], index[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(rounds):
        dangling = r[out == 0].sum()
        flow = m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        r = (1 - damping) / n + damping * (flow + dangling / n)
    return {name: r[i] for name, i in index.items()}


def test_tag_graph_jobs_match_brute_force(spark, small_dir):
    from feedloom.plans import analytics

    nodes, weights = analytics._tag_graph(spark, small_dir)
    names = sorted(r["node"] for r in nodes.collect())
    pairs = [(r["a"], r["b"], r["weight"]) for r in weights.collect()]
    expected = _power_iteration(names, pairs + [(b, a, w) for a, b, w in pairs])
    got = {r["hashtag"]: r["rank"] for r in analytics.hashtag_rank(spark, small_dir).collect()}
    assert set(got) == set(expected)
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-9
    parent = {k: k for k in names}

    def find(k):
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    for a, b, _ in pairs:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    comps = {r["hashtag"]: (r["component"], r["size"]) for r in analytics.hashtag_components(spark, small_dir).collect()}
    sizes = {}
    for k in names:
        sizes[find(k)] = sizes.get(find(k), 0) + 1
    assert comps == {k: (find(k), sizes[find(k)]) for k in names}


def test_mention_rank_matches_brute_force(spark, small_dir):
    from pyspark.sql import functions as F

    from feedloom.functions.text import mentions_col
    from feedloom.plans import analytics, common

    raw = common.raw(spark, small_dir).where(F.col("screen_name").isNotNull())
    rows = raw.select("screen_name", mentions_col(F.col("text")).alias("m")).collect()
    edges = {(r["screen_name"], m) for r in rows for m in r["m"] if m != r["screen_name"]}
    names = sorted({r["screen_name"] for r in rows} | {d for _, d in edges})
    expected = _power_iteration(names, [(s, d, 1.0) for s, d in edges])
    got = {r["screen_name"]: r["rank"] for r in analytics.mention_rank(spark, small_dir).collect()}
    assert set(got) == set(expected)
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-9
