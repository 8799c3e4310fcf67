"""Scores that spread between hosts and the places they write to, solved exactly.

Each open node scores ``BASE + SPREAD`` times the weighted mean of its neighbours.
Places are eliminated, which leaves a linear system over the open hosts.  Scaled by the
square roots of the hosts' weights it is symmetric with eigenvalues between
1 - SPREAD**2 and 1, so conjugate gradients gain half a digit a step whatever the
size and shape of the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.session import new_run_dir

SPREAD = 0.85
#: What keeps scores in the middle: (1 - SPREAD) / 2.
BASE = 0.075
TOLERANCE, MAX_STEPS = 1e-8, 100


def _written(df: DataFrame, kind: str) -> DataFrame:
    folder = new_run_dir(df.sparkSession, kind)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def solve_scores(hosts: DataFrame, links: DataFrame) -> DataFrame:
    """``hosts`` (``host``, ``fixed`` score or NULL) with ``score``.

    ``links`` has ``host, place, weight`` and ``place_fixed``, the place's score or
    NULL if it is open.  An open host without links scores 0.5.
    """
    links = _written(links.join(hosts.withColumnRenamed("fixed", "host_fixed"), "host"), "score_links")
    # Per open place: its whole weight, and what hosts with fixed scores give it.
    places = links.filter("place_fixed is null").groupBy("place").agg(
        F.sum("weight").alias("place_weight"), F.sum(F.col("weight") * F.coalesce("host_fixed", F.lit(0.0))).alias("given")
    )
    between = links.filter("host_fixed is null").join(places, "place", "left")
    between = _written(between.select("host", "place", "weight", "place_fixed", "place_weight", "given"), "open_links")
    # The score of a place as far as it is known: all of a fixed one's, and an open one's from fixed hosts.
    known = F.coalesce("place_fixed", F.lit(BASE) + SPREAD * F.col("given") / F.col("place_weight"))
    own = between.groupBy("host").agg(F.sum("weight").alias("d"), F.sum(F.col("weight") * known).alias("known"))
    right = (BASE * F.col("d") + SPREAD * F.col("known")) / F.sqrt("d")
    state = own.select("host", F.sqrt("d").alias("root"), F.lit(0.0).alias("x"), right.alias("r"), right.alias("p"))
    state = _written(state, "scores")
    mutual = between.filter("place_fixed is null").select("host", "place", "weight", "place_weight")

    size = state.agg(F.sum(F.col("r") * F.col("r"))).first()[0] or 0.0
    for _ in range(MAX_STEPS):
        if size <= TOLERANCE**2:
            break
        # What the direction p gives to places, and they to hosts.
        sent = mutual.join(state.select("host", (F.col("p") / F.col("root")).alias("value")), "host")
        at_place = sent.groupBy("place").agg((F.sum(F.col("weight") * F.col("value")) / F.first("place_weight")).alias("value"))
        back = mutual.select("host", "place", "weight").join(at_place, "place").groupBy("host").agg(F.sum(F.col("weight") * F.col("value")).alias("back"))
        moved = F.col("p") - SPREAD**2 * F.coalesce("back", F.lit(0.0)) / F.col("root")
        state = _written(state.join(back, "host", "left").select("host", "root", "x", "r", "p", moved.alias("ap")), "scores")
        step = size / state.agg(F.sum(F.col("p") * F.col("ap"))).first()[0]
        state = state.withColumns({"x": F.col("x") + step * F.col("p"), "r": F.col("r") - step * F.col("ap")})
        left = state.agg(F.sum(F.col("r") * F.col("r"))).first()[0]
        state = state.withColumn("p", F.col("r") + left / size * F.col("p"))
        size = left
    solved = state.select("host", (F.col("x") / F.col("root")).alias("solved"))
    return hosts.join(solved, "host", "left").withColumn("score", F.coalesce("fixed", "solved", F.lit(0.5))).drop("solved")
