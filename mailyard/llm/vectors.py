"""Link embedding vectors of one label that are nearly the same.

Method: random-projection tree forest.  A tree splits the vectors of a label at
the median of their projections on a random direction, again and again, until
its leaves are small.  Vectors close to a split go to both sides (spill), so a
near pair is rarely parted in one tree and practically never in all of them.
Vectors are compared exactly within the leaves, and the links are united.

The medians come from a sample of ``SAMPLE`` vectors; every vector then passes
through all trees in one scan.  Below the nodes that the sample can tell apart,
the last one's medians serve for all further directions.

Equal vectors are one entry with a count.  A pair that shares several leaves is
counted in the first of them only, so links are numbers, not lists of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.llm.arrow_text import mix
from mailyard.llm.buckets import compare_in_buckets, due_pairs, joined_to, shared_members
from mailyard.llm.work_tables import small_side, written
from mailyard.operators.components import connected_components

SIMILARITY = 0.98
TREES, LEVELS, LEAF_SIZE = 4, 32, 250
#: Half-width of the band that goes to both sides, in standard deviations of a random unit vector's
#: projection.  A pair at the similarity limit is parted by one split with a probability below 1 in 200,
#: so even after 24 splits all four trees part it with one of about 1 in 10,000.
SPILL = 0.2
#: Share of a node's vectors that go to one side of a split, spill included.
SIDE = 0.58
#: Vectors that the splits are fitted on, and the fewest of them that a node's own medians are taken from.
SAMPLE, FEWEST = 20_000, 50
MAX_BROADCAST_BUCKETS = 500_000


def places(vectors: np.ndarray) -> np.ndarray:
    """Each vector's place along every split direction: ``[vector, tree, level]``."""
    size = vectors.shape[1]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    directions = np.random.default_rng(size).normal(size=(size, TREES * LEVELS))
    directions /= np.linalg.norm(directions, axis=0)
    return (unit @ directions * size**0.5).reshape(-1, TREES, LEVELS)


def by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of the vectors of each length."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for size in np.unique(lengths):
        rows = np.flatnonzero(lengths == size)
        flat = vectors.take(pa.array(rows)).flatten().to_numpy()
        yield rows, flat.astype(np.float64).reshape(len(rows), size)


@dataclass
class Forest:
    """Split points of all trees.

    ``middle[node, level]`` is where a node splits (NaN: not at this level),
    ``below[node]`` its two children, and ``roots`` the trees of each bucket, or
    of all buckets with vectors of one length.
    """

    middle: np.ndarray
    below: np.ndarray
    roots: dict[tuple[int, int | None], list[int]]

    @classmethod
    def fit(cls, buckets: np.ndarray, vectors: pa.Array) -> Forest:
        # Node 0 never splits: for vectors of a length that the sample lacks.
        middle, below, roots = [np.full(LEVELS, np.nan)], [[0, 0]], {}

        def grow(at: np.ndarray, level: int) -> int:
            split = np.median(at, axis=0)
            fuller = np.maximum((at < split + SPILL).mean(0), (at >= split - SPILL).mean(0))
            # A dense cluster lies within the spill band whole and would only be copied.
            split[fuller > 0.75] = np.nan
            node = len(middle)
            middle.append(split)
            below.append([node, node])
            if level + 1 < LEVELS and len(at) >= 2 * FEWEST:
                if np.isnan(split[level]):
                    below[node] = [grow(at, level + 1)] * 2
                else:
                    x = at[:, level]
                    below[node] = [grow(at[x < split[level] + SPILL], level + 1), grow(at[x >= split[level] - SPILL], level + 1)]
            return node

        for rows, matrix in by_length(vectors):
            at, mine = places(matrix), buckets[rows]
            for bucket in [None, *np.unique(mine).tolist()]:
                own = at if bucket is None else at[mine == bucket]
                if bucket is None or len(own) >= FEWEST:
                    roots[matrix.shape[1], bucket] = [grow(own[:, tree], 0) for tree in range(TREES)]
        return cls(np.array(middle), np.array(below), roots)

    def leaves(self, vectors: np.ndarray, buckets: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and leaves, one for each leaf that a vector falls into after ``depths`` splits."""
        at, size = places(vectors), vectors.shape[1]
        common = self.roots.get((size, None), [0] * TREES)
        roots = np.array([self.roots.get((size, b), common) for b in buckets.tolist()])
        found = []
        for tree in range(TREES):
            row, node, due = np.arange(len(at)), roots[:, tree], depths
            leaf = mix(buckets.view(np.uint64) + np.uint64(tree))
            for level in range(LEVELS):
                middle, x = self.middle[node, level], at[row, tree, level]
                split = (due > 0) & ~np.isnan(middle)
                low, high = ~split | (x < middle + SPILL), split & (x >= middle - SPILL)
                due = due - split
                lower = np.where(split, mix(leaf + np.uint64(1)), leaf)
                leaf = np.concatenate([lower[low], mix(leaf[high] + np.uint64(2))])
                node = np.concatenate([self.below[node[low], 0], self.below[node[high], 1]])
                row, due = np.concatenate([row[low], row[high]]), np.concatenate([due[low], due[high]])
            found.append((row, leaf.view(np.int64)))
        return np.concatenate([r for r, _ in found]), np.concatenate([f for _, f in found])


def with_leaves(entries: DataFrame, leaf_size: int) -> DataFrame:
    """``(node, n, vector, leaves)``: every entry with its leaves in all trees."""
    sample = entries.select("bucket", "vector").orderBy(F.xxhash64("key")).limit(SAMPLE).toArrow()
    if not sample.num_rows:
        return entries.select("node", "n", "vector", F.array().cast("array<long>").alias("leaves"))
    forest = Forest.fit(sample["bucket"].to_numpy(), sample["vector"].combine_chunks())
    depth = F.ceil(F.log(F.count(F.lit(1)) / F.lit(leaf_size)) / F.lit(-math.log(SIDE)))
    depths = written(entries.groupBy("bucket").agg(F.greatest(depth, F.lit(0)).alias("depth")), "tree_depths")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            buckets, deep = batch["bucket"].to_numpy(), batch["depth"].to_numpy()
            parts = []
            for rows, matrix in by_length(batch["vector"]):
                row, leaf = forest.leaves(matrix, buckets[rows], deep[rows])
                parts.append((rows[row], leaf))
            row, leaf = (np.concatenate(p) for p in zip(*parts, strict=True))
            ends = np.append(0, np.cumsum(np.bincount(row, minlength=batch.num_rows))).astype(np.int32)
            leaves = pa.ListArray.from_arrays(pa.array(ends), pa.array(leaf[np.argsort(row, kind="stable")]))
            yield pa.RecordBatch.from_arrays([batch["node"], batch["n"], batch["vector"], leaves], names=names)

    names = ["node", "n", "vector", "leaves"]
    kinds = {f.name: f.dataType.simpleString() for f in entries.schema}
    rows = entries.join(small_side(depths, MAX_BROADCAST_BUCKETS), "bucket").select("node", "n", "vector", "bucket", "depth")
    return rows.mapInArrow(run, f"node {kinds['node']}, n long, vector {kinds['vector']}, leaves array<long>")


def link_leaf(table: pa.Table) -> pa.Table | None:
    """Links in one leaf: per entry, linked vectors and the smallest entry it is joined to."""
    leaf = table["leaf"][0].as_py()
    unit = np.array(table["vector"].to_pylist(), np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= SIMILARITY
    code: dict[int, int] = {}
    earlier = [[code.setdefault(x, len(code)) for x in own if x < leaf] for own in table["leaves"].to_pylist()]
    near &= shared_members(earlier, len(code)) == 0
    near &= due_pairs(table["side"].to_numpy())
    near |= near.T
    rows = np.flatnonzero(near.any(1))
    if not len(rows):
        return None
    near = near[np.ix_(rows, rows)]
    nodes = table["node"].to_numpy()[rows]
    linked = near @ table["n"].to_numpy()[rows]
    order = joined_to(near, np.argsort(np.argsort(nodes)))
    return pa.table({"a": nodes, "b": np.sort(nodes)[order], "linked": linked})


def near_vector_groups(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """``(id_col, n_links, component_id, kept)``, one row per input row in no set order.

    Two vectors are linked if their labels are equal and not null and their cosine,
    in double precision, is at least 0.98.  ``component_id`` is the smallest id
    reachable over links; ``kept`` marks the row that it names.  Null and zero
    vectors, vectors with null or non-finite components and vectors of different
    lengths link with nothing.  Ids are whole numbers; a row with a null id has
    links but names no group.  Repeated rows are linked copies.  Other columns are
    ignored; an empty table gives no rows.
    """
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    # Two 64-bit hashes stand for a label and vector, so only they are joined on.
    key = F.when(F.coalesce(usable, F.lit(False)), F.struct(F.xxhash64("label", "vector"), F.xxhash64("vector", "label")))
    rows = rows.withColumn("key", key)
    entries = rows.filter("key is not null").groupBy("key").agg(
        F.min("id").alias("node"),
        F.count(F.lit(1)).alias("n"),
        F.first("vector").alias("vector"),
        F.first(F.xxhash64("label", F.size("vector"))).alias("bucket"),
    )
    entries = written(entries.filter("node is not null"), "vectors")
    members = written(with_leaves(entries, LEAF_SIZE), "leaves").withColumn("leaf", F.explode("leaves"))
    node_type = entries.schema["node"].dataType.simpleString()
    found = compare_in_buckets(members, "leaf", "node", link_leaf, f"a {node_type}, b {node_type}, linked long")
    found = written(found, "vector_links")
    groups = connected_components(entries.select("node"), found.select("a", "b"))
    linked = found.groupBy(F.col("a").alias("node")).agg(F.sum("linked").alias("linked"))
    named = entries.select("key", "node", "n").join(groups, "node").join(linked, "node", "left")
    named = named.select("key", "component", (F.coalesce("linked", F.lit(0)) + F.col("n") - 1).alias("n_links"))
    component = F.coalesce("component", "id")
    return rows.select("id", "key").join(named, "key", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )
