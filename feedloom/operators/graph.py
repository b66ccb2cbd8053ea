"""Graph algorithms on DataFrames: connected components and PageRank.

Both iterate joins and aggregations over an edge table until nothing changes.
Lineage is cut with ``checkpoint()`` into the shared checkpoint folder, so a
lost executor recomputes little, and plans stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.session import shared_dir


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, cutting its lineage."""
    return _cut(df)


def _kept_by(df: DataFrame, key: str) -> DataFrame:
    """``df`` checkpointed in partitions by ``key``, so that joins on ``key`` need not shuffle it again.

    Spark knows a checkpoint's partitioning only if its plan is not adaptive,
    so adaptive execution rests while this one copy is made.
    """
    conf = df.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return _cut(df.repartition(int(conf.get("spark.sql.shuffle.partitions")), key))
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge, without self loops or repeats."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst``.
    Each round a node takes the smallest label among itself and its
    neighbours, then that label's own label, which halves long chains; rounds
    go on until no label changes.  Every round's labels are checkpointed, so
    plans stay small and a lost executor costs one round.  Labels are as many
    as nodes, so they are merged and never broadcast.
    """
    adj = _cut(undirected(edges))
    labels = _cut(nodes.select("node").distinct().withColumn("label", F.col("node")))
    while True:
        offered = adj.join(labels.hint("merge"), adj["src"] == labels["node"]).groupBy(adj["dst"].alias("node")).agg(F.min("label").alias("offer"))
        parents = labels.select(F.col("node").alias("parent"), F.col("label").alias("above"))
        moved = (
            labels.withColumnRenamed("label", "old")
            .join(offered.hint("merge"), "node", "left")
            .withColumn("parent", F.least("old", "offer"))
            .join(parents.hint("merge"), "parent", "left")
            .select("node", "old", F.least("parent", "above").alias("label"))
        )
        moved = _cut(moved)
        labels = moved.select("node", "label")
        if moved.where("label != old").isEmpty():
            return labels.withColumnRenamed("label", "component")


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    rounds_per_pass: int = 10,
) -> DataFrame:
    """(node, rank): the PageRank fixed point of a weighted directed graph.

    ``edges`` has ``src``, ``dst`` and ``weight``; each node passes
    ``damping`` of its rank along its out-edges in proportion to weight.
    Nodes without out-edges spread that share evenly over all nodes, and
    every node also receives ``(1 - damping) / N``.  Ranks sum to 1.

    The rounds iterate x = (1 - damping) / N + damping * P x, letting the
    share of nodes without out-edges leak instead of spreading it; the
    PageRank vector with the even spread is exactly this fixed point divided
    by its sum.  Rounds therefore need no global sum, so ``rounds_per_pass``
    of them run in one job; each pass is checkpointed and compared with the
    previous one, and passes stop when the summed absolute change falls
    below ``tol``.  Links stay partitioned by source and ranks by node, so a
    round shuffles only the ranks that flow along the links.
    """
    spark = nodes.sparkSession
    node_ids = _kept_by(_cut(nodes.select("node").distinct()), "node")
    n = node_ids.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    shares = edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("share"))
    links = _kept_by(_cut(shares), "src")
    base = (1.0 - damping) / n
    x = node_ids.select("node", F.lit(1.0 / n).alias("x"))
    while True:
        current = x
        for _ in range(rounds_per_pass):
            inflow = links.join(current, links["src"] == current["node"]).groupBy(
                links["dst"].alias("node")
            ).agg(F.sum(F.col("x") * F.col("share")).alias("inflow"))
            current = node_ids.join(inflow, "node", "left").select(
                "node", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("x")
            )
        current = _cut(current)
        delta = (
            current.join(x.withColumnRenamed("x", "old"), "node")
            .agg(F.sum(F.abs(F.col("x") - F.col("old"))))
            .first()[0]
            or 0.0
        )
        x = current
        if delta < tol:
            break
    total = x.agg(F.sum("x")).first()[0]
    return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))
