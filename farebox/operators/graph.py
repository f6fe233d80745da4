"""Graph analytics on the zone-to-zone trip flow.

Trips are first reduced to weighted edges (one row per zone pair, bounded by
the zone ids), so the iterations below run on a graph whose size does not
grow with the trip volume.  Each iteration is a join of the edges with the
current node values and an aggregation; each iteration writes its values as a
small table in the shared checkpoint folder, so lineage stays short and a lost
executor does not replay the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import materialize, work_dir


def flow_edges(silver: DataFrame) -> DataFrame:
    """Directed edges ``(src, dst, w)``: trips from pickup zone to dropoff zone, self-loops included."""
    return silver.groupBy(
        F.col("pu_location_id").alias("src"), F.col("do_location_id").alias("dst")
    ).agg(F.count(F.lit(1)).cast("double").alias("w"))


def flow_nodes(edges: DataFrame) -> DataFrame:
    """Every zone appearing as a pickup or a dropoff."""
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 500,
             check_every: int = 5) -> DataFrame:
    """PageRank ``(location_id, rank)`` of a weighted directed graph; ranks sum to 1.

    rank(v) = (1 - d) / N + d * (sum over u of rank(u) * w(u, v) / out(u) + dangling / N),
    where ``dangling`` is the rank held by nodes without out-edges.  Every
    iteration is one Spark job over the edge table with the current ranks
    broadcast (one row per node, bounded by the zone ids), written as a small
    table in the shared checkpoint folder, so each plan starts from a scan and
    a lost executor costs one iteration.  Stops when the L1 change over an
    iteration falls below ``tol``; the error left is then below
    ``tol * d / (1 - d)``.  Raises if that takes more than ``max_iter`` iterations.
    """
    spark = edges.sparkSession
    base = work_dir(spark, "pagerank")
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    trans = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p"))
    trans.write.parquet(f"{base}/transitions")
    trans = spark.read.parquet(f"{base}/transitions")
    nodes = flow_nodes(edges).join(out_w.select(F.col("src").alias("id"), F.lit(True).alias("_has_out")), "id", "left")
    nodes.select("id", F.coalesce("_has_out", F.lit(False)).alias("has_out")).write.parquet(f"{base}/nodes")
    nodes = spark.read.parquet(f"{base}/nodes")
    n = nodes.count()
    bound = F.lit((1.0 - damping) / n)

    def written(df: DataFrame, i: int) -> DataFrame:
        df.write.parquet(f"{base}/rank-{i}")
        return spark.read.parquet(f"{base}/rank-{i}")

    ranks = written(nodes.select("id", "has_out", F.lit(1.0 / n).alias("rank")), 0)
    for i in range(1, max_iter + 1):
        r = F.broadcast(ranks)
        incoming = trans.join(r.select(F.col("id").alias("src"), "rank"), "src").groupBy(
            F.col("dst").alias("id")
        ).agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
        # Rank held by nodes without out-edges: a scalar subquery.
        dangling = ranks.filter(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        nxt = nodes.join(incoming, "id", "left").select(
            "id", "has_out",
            (bound + F.lit(damping) * (F.coalesce(F.col("_in"), F.lit(0.0)) + dangling / F.lit(n))).alias("rank"),
        )
        prev, ranks = ranks, written(nxt, i)
        if i % check_every == 0 or i == max_iter:
            change = ranks.join(prev.select("id", F.col("rank").alias("_old")), "id").agg(
                F.sum(F.abs(F.col("rank") - F.col("_old")))
            ).first()[0]
            if change is None or change < tol:
                break
    else:
        raise RuntimeError(f"ranks still change by {change} after {max_iter} iterations")
    return ranks.select(F.col("id").alias("location_id"), "rank")


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(location_id, component)``: the smallest node id reachable from each node over undirected edges.

    ``edges`` has ``(a, b)`` pairs (either direction); label propagation takes
    the minimum label over neighbours until no label changes.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = materialize(both, "components-edges")
    labels = materialize(nodes.select("id", F.col("id").alias("component")), "components")
    while True:
        offered = both.join(labels.withColumnRenamed("id", "a"), "a").groupBy(F.col("b").alias("id")).agg(
            F.min("component").alias("_offer")
        )
        nxt = materialize(labels.join(offered, "id", "left").select(
            "id", F.least(F.col("component"), F.coalesce(F.col("_offer"), F.col("component"))).alias("component")
        ), "components")
        changed = nxt.join(labels.withColumnRenamed("component", "_old"), "id").filter(
            F.col("component") != F.col("_old")
        ).limit(1).count()
        labels = nxt
        if changed == 0:
            break
    return labels.select(F.col("id").alias("location_id"), F.col("component").cast("smallint").alias("component"))


def undirected_strong_edges(edges: DataFrame, min_trips: int = 1) -> DataFrame:
    """Pairs ``(a, b)`` of distinct zones with at least ``min_trips`` trips between them, both directions added."""
    pairs = edges.filter("src <> dst").groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    return pairs.agg(F.sum("w").alias("trips")).filter(F.col("trips") >= min_trips).select("a", "b")
