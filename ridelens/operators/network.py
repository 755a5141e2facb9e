"""The station network: PageRank and connected components as iterative DataFrame jobs.

The network has one node per station and one edge per used route, so it is
bounded by the station list, not by the trips; the trips are only aggregated
into weighted edges once. Each iteration is a join of the current node values
with the edges and an aggregate by target node. Lineage is cut with a reliable
checkpoint every few iterations, so a lost executor recomputes at most those
iterations and plans stay small.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAMPING = 0.85


def trip_edges(clean: DataFrame) -> DataFrame:
    """Weighted directed edges src -> dst: trips between two different known stations."""
    return (
        clean.where(
            F.col("from_station_id").isNotNull()
            & F.col("to_station_id").isNotNull()
            & (F.col("from_station_id") != F.col("to_station_id"))
        )
        .groupBy(F.col("from_station_id").alias("src"), F.col("to_station_id").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def pagerank(
    edges: DataFrame,
    damping: float = DAMPING,
    tol: float = 1e-12,
    check_every: int = 10,
    max_iter: int = 1000,
) -> DataFrame:
    """PageRank of the weighted graph ``edges(src, dst, w)``; dangling nodes spread their rank evenly.

    Iterates to the fixed point: stops when the L1 change of the ranks between
    two checked iterations drops below ``tol``.
    """
    nodes = (
        edges.select(F.col("src").alias("node"))
        .unionByName(edges.select(F.col("dst").alias("node")))
        .distinct()
        .checkpoint(eager=True)
    )
    n = nodes.count()
    if not n:
        return nodes.select(F.col("node").alias("station_id"), F.lit(0.0).alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("wsum"))
    norm = (
        edges.join(out_w, "src")
        .select("src", "dst", (F.col("w") / F.col("wsum")).alias("p"))
        .checkpoint(eager=True)
    )
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank"))
    everyone = Window.partitionBy()
    prev = ranks
    for step in range(1, max_iter + 1):
        contrib = (
            norm.join(ranks, norm["src"] == ranks["node"])
            .groupBy("dst")
            .agg(F.sum(F.col("p") * F.col("rank")).alias("c"))
        )
        spread = nodes.join(contrib, nodes["node"] == contrib["dst"], "left").select(
            "node", F.coalesce(F.col("c"), F.lit(0.0)).alias("c")
        )
        # Rank mass not passed along an edge sits on dangling nodes and is shared by all nodes.
        dangling = F.lit(1.0) - F.sum("c").over(everyone)
        ranks = spread.select(
            "node", (F.lit((1.0 - damping) / n) + F.lit(damping) * (F.col("c") + dangling / F.lit(n))).alias("rank")
        )
        if step % check_every == 0:
            ranks = ranks.checkpoint(eager=True)
            change = (
                ranks.join(prev.withColumnRenamed("rank", "old"), "node")
                .agg(F.sum(F.abs(F.col("rank") - F.col("old"))))
                .first()[0]
            )
            prev = ranks
            if change < tol:
                break
    else:
        raise RuntimeError(f"ranks still change after {max_iter} rounds; allow more, or a larger tol than {tol}")
    return ranks.select(F.col("node").alias("station_id"), "rank")


def strong_links(clean: DataFrame, min_trips: int = 50) -> DataFrame:
    """Undirected links between two different stations with at least ``min_trips`` trips, both directions added."""
    a, b = F.col("from_station_id"), F.col("to_station_id")
    return (
        clean.where(a.isNotNull() & b.isNotNull() & (a != b))
        .groupBy(F.least(a, b).alias("u"), F.greatest(a, b).alias("v"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .where(F.col("trips") >= F.lit(min_trips))
        .select("u", "v")
    )


def connected_components(links: DataFrame, checkpoint_every: int = 5) -> DataFrame:
    """Each linked node with the smallest node id of its component and the component size.

    Label propagation: every node takes the smallest label among itself and
    its neighbours until no label changes (at most the graph's diameter).
    """
    both = links.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(
        links.select(F.col("v").alias("a"), F.col("u").alias("b"))
    ).persist(StorageLevel.MEMORY_AND_DISK)
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node"))
    labels = labels.checkpoint(eager=True)
    step = 0
    while True:
        step += 1
        offered = both.join(labels, both["b"] == labels["node"]).select(
            F.col("a").alias("node"), F.col("label").alias("offer")
        )
        new = (
            labels.join(offered, "node", "left")
            .groupBy("node")
            .agg(F.least(F.min("label"), F.coalesce(F.min("offer"), F.min("label"))).alias("label"))
        )
        new = new.checkpoint(eager=True) if step % checkpoint_every == 0 else new.persist()
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("station_id"), F.col("label").alias("component"), "size"
    )
