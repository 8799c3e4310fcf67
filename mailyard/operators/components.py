"""Connected components of a large undirected graph, as DataFrame rounds.

Alternates the Large-Star and Small-Star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), which converge
in O(log^2 n) rounds; each round is a partial ``min`` aggregate per node
and one join, so a node of huge degree is handled by map-side combining and
adaptive skew splitting, never collected into one task.  Each round is
one job that writes the new edge set with a reliable ``checkpoint()``
and one exact comparison with the previous set; the checkpoint cuts lineage (the folder the session names in
``spark.checkpoint.dir``), so lost executors recompute at most one round.

Nodes may be of any orderable type (strings, numbers, structs); each
node's component id is the smallest node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.session import ensure_checkpoint_dir


def _neighbours(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    return both.filter(F.col("u") != F.col("v"))


def _large_star(edges: DataFrame) -> DataFrame:
    nb = _neighbours(edges)
    low = nb.groupBy("u").agg(F.min("v").alias("m"))
    low = low.select("u", F.least(F.col("u"), F.col("m")).alias("m"))
    linked = nb.filter(F.col("v") > F.col("u")).join(low, "u")
    return linked.select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    nb = _neighbours(edges).filter(F.col("v") < F.col("u"))
    low = nb.groupBy("u").agg(F.min("v").alias("m"))
    linked = nb.join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    own = low.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return linked.unionByName(own).filter(F.col("a") != F.col("b")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Component of every node: ``(node, component)``, component = smallest node.

    ``nodes`` has one column ``node``; ``edges`` has columns ``a`` and ``b``
    of the same type.  Isolated nodes form their own components.  Raises if
    the rounds have not converged after ``max_rounds`` (far above the
    O(log^2 n) needed), so a wrong result is never returned silently.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    current = edges.select("a", "b").filter(F.col("a") != F.col("b")).distinct().checkpoint()
    for _ in range(max_rounds):
        updated = _small_star(_large_star(current)).checkpoint()
        old = current.select("a", "b", F.lit(True).alias("_old"))
        new = updated.select("a", "b", F.lit(True).alias("_new"))
        changed = (
            old.join(new, ["a", "b"], "full_outer")
            .filter(F.col("_old").isNull() | F.col("_new").isNull())
            .limit(1)
            .count()
        )
        current = updated
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # Converged: every edge is (node, smallest node of its component).
    labels = current.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    return nodes.select("node").distinct().join(labels, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )
