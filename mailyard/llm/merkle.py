"""A Merkle manifest of a dataset, and proofs that single records belong to it.

Method: content-addressed DAG descent.  Each branch of the data (for example, a
language) is a tree over its records' digests, eight children to a node; the
branches' roots are the leaves of one more tree.  Inner nodes are stored as
records from a digest to its children's digests.  To prove a leaf, a request
starts at the root, follows the digits of its rank through the records, collects
the children that it passes by, and reverses the collected steps.

Records are kept in segments of four tree levels, up to 4096 leaves, so requests
meet the records that they need in one shuffle for each four levels, and a task
holds one segment at a time.  Upper segments are descended once for each lower
segment, not once for each leaf.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailyard.llm.work_tables import small_side, written

FAN_BITS, SEGMENT_LEVELS = 3, 4
FAN, SEGMENT = 1 << FAN_BITS, 1 << FAN_BITS * SEGMENT_LEVELS
MAX_BROADCAST_RUNS = 500_000


def record_digest(*columns: Column) -> Column:
    """SHA-256 of a record: each value as text behind its length in bytes, a null as ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


@dataclass
class Level:
    """Four tree levels: their input ``rows`` and the ``nodes`` made of them.

    ``rows`` has ``branch, rank, size`` (of the branch) and ``digest``, and above the
    first level ``below``, the segment that the digest stands for.
    """

    rows: DataFrame
    nodes: DataFrame


@dataclass
class Manifest:
    """``leaves`` with their ranks, the levels over branches and over their roots, and the digest of all."""

    leaves: DataFrame
    branch_levels: list[Level]
    root_levels: list[Level]
    root: str | None


def ranked(rows: DataFrame, branch: str, *order: str) -> DataFrame:
    """``rows`` with ``rank``, from 0 within each branch in ascending order, and ``size``, the branch's rows.

    Rows are dealt out by ranges of the whole order, so a large branch is spread
    over many tasks; only counts of each task's branches are summed up.
    """
    place = F.monotonically_increasing_id()
    in_order = rows.repartitionByRange(branch, *order).sortWithinPartitions(branch, *order).withColumn("_at", place)
    in_order = written(in_order, "ranked").withColumn("_task", F.shiftright("_at", 33))
    runs = in_order.groupBy("_task", branch).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(branch)
    before = F.sum("_n").over(whole.orderBy("_task")) - F.col("_n")
    runs = runs.select("_task", branch, "_first", before.alias("_before"), F.sum("_n").over(whole).alias("size"))
    found = in_order.join(small_side(written(runs, "runs"), MAX_BROADCAST_RUNS), ["_task", branch])
    return found.withColumn("rank", F.col("_at") - F.col("_first") + F.col("_before")).drop("_task", "_at", "_first", "_before")


def _segment_nodes(digests: list[str], last: bool) -> Iterator[tuple[str, list[str]]]:
    """Records of one segment, its top last: up to a single node, or four levels if the branch has more segments."""
    if last and len(digests) == 1:
        yield digests[0], []
    level = 0
    while len(digests) > 1 if last else level < SEGMENT_LEVELS:
        children = [digests[i : i + FAN] for i in range(0, len(digests), FAN)]
        digests = [hashlib.sha256("".join(c).encode()).hexdigest() for c in children]
        yield from zip(digests, children, strict=True)
        level += 1


def _nodes(rows: DataFrame) -> DataFrame:
    """Node records of all segments: ``branch, segment, segments, digest, children`` and ``top``, one a segment."""
    names = ["branch", "segment", "segments", "digest", "children", "top"]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.string()), pa.bool_()]
    schema = pa.schema(list(zip(names, kinds, strict=True)))

    def close(key: tuple[str, int, int], digests: list[str]) -> pa.RecordBatch:
        nodes = list(_segment_nodes(digests, key[2] == 1))
        made = [[part] * len(nodes) for part in key] + [list(column) for column in zip(*nodes, strict=True)]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip([*made, [False] * (len(nodes) - 1) + [True]], kinds, strict=True)], schema=schema
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digests = None, []
        for batch in batches:
            for *key, digest in zip(*(batch[n].to_pylist() for n in ("branch", "segment", "segments", "digest")), strict=True):
                if key != current:
                    if digests:
                        yield close(tuple(current), digests)
                    current, digests = key, []
                digests.append(digest)
        if digests:
            yield close(tuple(current), digests)

    segments = F.ceil(F.col("size") / SEGMENT).alias("segments")
    placed = rows.select("branch", _segment(), segments, "rank", "digest").repartition("branch", "segment")
    out = "branch string, segment long, segments long, digest string, children array<string>, top boolean"
    return placed.sortWithinPartitions("branch", "segment", "rank").drop("rank").mapInArrow(run, out)


def _segment() -> Column:
    return F.shiftright("rank", FAN_BITS * SEGMENT_LEVELS).alias("segment")


def _climb(rows: DataFrame) -> tuple[list[Level], DataFrame]:
    """The levels over ``rows`` until every branch has one node, and these nodes."""
    levels = []
    while True:
        levels.append(Level(rows, written(_nodes(rows), "merkle_nodes")))
        tops = levels[-1].nodes.filter("top")
        if tops.filter("segments > 1").isEmpty():
            return levels, tops
        below = F.struct("branch", "segment").alias("below")
        rows = tops.select("branch", F.col("segment").alias("rank"), F.col("segments").alias("size"), "digest", below)


def build_manifest(records: DataFrame, order: str) -> Manifest:
    """The manifest of ``records``, which have ``branch`` (string), ``digest`` and the column ``order``.

    Within a branch, leaves ascend by ``order``, nulls first, then by digest.
    Branches ascend bytewise, null first.  Repeated rows are leaves of their own.
    Other columns stay with the leaves, but ones named ``rank``, ``size``, ``path``
    or ``branch_root`` give way to the manifest's own.  An empty table has the root
    None.
    """
    # A branch's name gets a first letter, so that null has a place of its own before all others.
    named = records.drop("rank", "size", "path", "branch_root").withColumn("branch", F.coalesce(F.concat(F.lit("+"), "branch"), F.lit("")))
    leaves = written(ranked(named, "branch", order, "digest"), "merkle_leaves")
    branch_levels, roots = _climb(leaves)
    below = F.struct("branch", "segment").alias("below")
    rows = roots.select(F.lit("").alias("all"), "branch", "digest", below)
    rows = written(ranked(rows, "all", "branch").drop("branch").withColumnRenamed("all", "branch"), "merkle_roots")
    root_levels, top = _climb(rows)
    found = top.first()
    return Manifest(leaves, branch_levels, root_levels, found and found.digest)


def _descend(nodes: DataFrame, requests: DataFrame, above: DataFrame) -> DataFrame:
    """``requests`` with ``path``, the steps to the root, and ``branch_root``.

    ``above`` has these two for each segment.  A step is the digests of a node's
    siblings, with ``|`` where the node itself stands.
    """
    payload = F.struct(*requests.columns)
    nothing = {"segment": F.col("segment"), "kind": F.lit(0), "digest": F.lit(None).cast("string"), "children": F.lit(None).cast("array<string>")}
    nothing |= {"request": F.lit(None).cast(requests.select(payload).schema[0].dataType), "rank": F.lit(None).cast("long")}

    def part(rows: DataFrame, **given: Column) -> DataFrame:
        return rows.select("branch", *(c.alias(name) for name, c in (nothing | given).items()))

    # A segment's rows come in this order: its records, its top with the path above it, the requests.
    kind = F.when(F.col("top"), 1).otherwise(0)
    records = part(nodes, kind=kind, digest=F.col("digest"), children=F.col("children"))
    outer = part(above, kind=F.lit(2), digest=F.col("branch_root"), children=F.col("path"))
    asked = part(requests, segment=_segment(), kind=F.lit(3), request=payload, rank=F.col("rank"))
    rows = records.unionByName(outer).unionByName(asked).repartition("branch", "segment")
    rows = rows.sortWithinPartitions("branch", "segment", "kind")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        children: dict[str, list[str]] = {}
        top, height, path_above, branch_root, ended = "", 0, [], None, True
        for batch in batches:
            kinds, ranks = batch["kind"].to_pylist(), batch["rank"].to_pylist()
            digests, lists = batch["digest"].to_pylist(), batch["children"].to_pylist()
            at, paths, roots = [], [], []
            for i, kind in enumerate(kinds):
                if kind < 2:
                    if ended:
                        children, ended = {}, False
                    children[digests[i]] = lists[i]
                    if kind == 1:
                        top = digests[i]
                elif kind == 2:
                    path_above, branch_root, height, node = lists[i], digests[i], 0, top
                    while children.get(node):
                        node, height = children[node][0], height + 1
                else:
                    ended = True
                    node, steps = top, []
                    for shift in range(FAN_BITS * (height - 1), -1, -FAN_BITS):
                        digit = ranks[i] >> shift & FAN - 1
                        family = children[node]
                        steps.append("".join(family[:digit]) + "|" + "".join(family[digit + 1 :]))
                        node = family[digit]
                    at.append(i)
                    paths.append(steps[::-1] + path_above)
                    roots.append(branch_root)
            columns = [batch["request"].take(pa.array(at, pa.int64())), pa.array(paths, pa.list_(pa.string())), pa.array(roots, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["request", "path", "branch_root"])

    request = f"request {rows.schema['request'].dataType.simpleString()}"
    found = rows.drop("branch", "segment").mapInArrow(run, f"{request}, path array<string>, branch_root string")
    return found.select("request.*", "path", "branch_root")


def prove(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """``requests`` (rows of the manifest's leaves; default: all) with ``path`` and ``branch_root``.

    ``path`` has the steps from the leaf to the root; see :func:`fold`.
    """
    spark = manifest.leaves.sparkSession
    above = spark.createDataFrame([("", 0, [], None)], "branch string, segment long, path array<string>, branch_root string")

    def down(levels: list[Level], above: DataFrame, branch_root: str) -> DataFrame:
        for level in reversed(levels):
            found = _descend(level.nodes, level.rows, above)
            above = written(found.select("below.*", "path", F.col(branch_root).alias("branch_root")), "merkle_paths")
        return above

    above = down(manifest.root_levels, above, "digest")
    above = down(manifest.branch_levels[1:], above, "branch_root")
    return _descend(manifest.branch_levels[0].nodes, manifest.leaves if requests is None else requests, above)


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path give."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.replace(step, F.lit("|"), node), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf's to the root's, left to right."""
    return F.sha2(F.replace(F.array_join(path, ""), F.lit("|"), F.lit("")), 256)
