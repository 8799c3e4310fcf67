"""Compress vectors to short codes: one codebook entry for each part of a vector.

Method: cover-tree Lloyd.  Vectors are scaled to whole numbers and cut into equal
parts; each part position has a codebook, improved by Lloyd's rounds.  Every block
of rows gets one cover tree for each part position.  A node covers a run of points
around its first one and, through cumulative sums, knows the sum of any run.  If an
entry is nearer to the node's first point than every other by more than twice the
node's radius, the triangle inequality gives the whole run to that entry.  Only
ambiguous nodes hand the question down, and only the points of ambiguous leaves are
compared with all entries.

Trees are built once and written; a round reads them and returns sums alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.llm.work_tables import small_side, written

BLOCK_ROWS, LEAF_POINTS, MAX_CHILDREN = 8192, 16, 48
MAX_BROADCAST_LABELS = 1_000_000
#: More than the rounding error of any distance.
MARGIN = 1e-6


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-numbered points (rows) and entries (columns)."""
    p, e = points.astype(np.float64), entries.astype(np.float64)
    return (p * p).sum(1)[:, None] - 2 * (p @ e.T) + (e * e).sum(1)


@dataclass
class CoverTrees:
    """The trees of a block of rows, one for each part position, in shared arrays.

    ``points`` holds all parts, ordered so that every node is a run ``start`` to
    ``stop``; ``owner`` has the row of each.  A node's children are consecutive
    nodes from ``child`` on; the roots are the first nodes, in part order.
    """

    points: np.ndarray
    owner: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, rows: np.ndarray, parts: int) -> CoverTrees:
        """Trees over ``rows`` (whole numbers), split top-down until runs are short or of equal points."""
        n, length = rows.shape
        points = rows.reshape(n, parts, length // parts).transpose(1, 0, 2).reshape(n * parts, -1)
        owner = np.tile(np.arange(n), parts)
        start, stop = np.arange(parts) * n, (np.arange(parts) + 1) * n
        levels: list[list[np.ndarray]] = []
        below = parts
        while len(start):
            size = stop - start
            at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
            apart = np.sqrt(((points[at] - points[np.repeat(start, size)]) ** 2).sum(1))
            radius = np.maximum.reduceat(apart, np.cumsum(size) - size)
            split = (size > LEAF_POINTS) & (radius > 0)
            node = np.repeat(np.flatnonzero(split), size[split])
            at = at[np.repeat(split, size)]
            group = _near_groups(points[at], node, radius / 2)
            order = np.lexsort((group, node))
            points[at], owner[at] = points[at[order]], owner[at[order]]
            node, group = node[order], group[order]
            first = np.flatnonzero(np.diff(node, prepend=-1) | np.diff(group, prepend=-1))
            children = np.bincount(node[first], minlength=len(start))
            levels.append([start, stop, radius, below + np.cumsum(children) - children, children])
            below += len(first)
            start = at[first]
            last = np.append(first[1:], len(at)) - 1
            stop = at[last] + 1 if len(at) else start
        return cls(points, owner, *(np.concatenate(column) for column in zip(*levels, strict=True)))

    def assign(self, codebooks: np.ndarray) -> tuple[tuple[np.ndarray, ...], np.ndarray, np.ndarray]:
        """Give every point to its part's nearest entry, ties to the lower one.

        Returns the runs given away whole (start, stop, entry), then the single
        points compared one by one and their entries.
        """
        parts = len(codebooks)
        n = len(self.points) // parts
        runs, singles = [], []
        nodes = np.arange(parts)
        while len(nodes):
            near = self._distances(self.start[nodes], codebooks, n)
            entry = near.argmin(1)
            nearest = np.sqrt(np.partition(near, min(1, near.shape[1] - 1), 1)[:, :2])
            sure = (nearest[:, -1] - nearest[:, 0] > 2 * self.radius[nodes] + MARGIN) | (self.radius[nodes] == 0)
            sure |= near.shape[1] == 1
            runs.append((self.start[nodes[sure]], self.stop[nodes[sure]], entry[sure]))
            open_nodes = nodes[~sure]
            leaves = open_nodes[self.children[open_nodes] == 0]
            singles.append(_ranges(self.start[leaves], self.stop[leaves] - self.start[leaves]))
            nodes = np.sort(_ranges(self.child[open_nodes], self.children[open_nodes]))
        single = np.sort(np.concatenate(singles))
        chosen = self._distances(single, codebooks, n).argmin(1)
        return tuple(np.concatenate(column) for column in zip(*runs, strict=True)), single, chosen

    def _distances(self, at: np.ndarray, codebooks: np.ndarray, n: int) -> np.ndarray:
        """Squared distances of the points at the places ``at`` to their own part's entries."""
        out = np.empty((len(at), codebooks.shape[1]))
        part = at // n
        for i in np.unique(part):
            out[part == i] = squared_distances(self.points[at[part == i]], codebooks[i])
        return out

    def sums(self, codebooks: np.ndarray) -> np.ndarray:
        """Per part and entry: the sum of the points given to it and, last, their number."""
        runs, single, chosen = self.assign(codebooks)
        n = len(self.points) // len(codebooks)
        counted = np.concatenate([self.points, np.ones((len(self.points), 1), np.int64)], 1)
        below = np.concatenate([np.zeros((1, counted.shape[1]), np.int64), np.cumsum(counted, 0)])
        start, stop, entry = runs
        total = np.zeros((*codebooks.shape[:2], counted.shape[1]), np.int64)
        np.add.at(total, (start // n, entry), below[stop] - below[start])
        np.add.at(total, (single // n, chosen), counted[single])
        return total

    def codes(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's entry numbers in part order, and its squared distances summed over the parts."""
        (start, stop, entry), single, chosen = self.assign(codebooks)
        parts, n = len(codebooks), len(self.points) // len(codebooks)
        given = np.empty(len(self.points), np.int64)
        given[_ranges(start, stop - start)] = np.repeat(entry, stop - start)
        given[single] = chosen
        part = np.repeat(np.arange(parts), n)
        error = ((self.points - codebooks[part, given]) ** 2).sum(1)
        codes, errors = np.empty((n, parts), np.uint8), np.empty((n, parts), np.int64)
        codes[self.owner, part], errors[self.owner, part] = given, error
        return codes, errors.sum(1)


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``start`` and have ``size`` numbers."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def _near_groups(points: np.ndarray, node: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """Group each node's points (``node`` ascends) around points more than ``radius[node]`` apart.

    Each turn takes a node's first point without a group as the middle of a new
    one.  Points left after ``MAX_CHILDREN`` turns, which only scattered points of
    many dimensions need, form a last group.
    """
    group = np.full(len(points), MAX_CHILDREN)
    left = np.arange(len(points))
    for turn in range(MAX_CHILDREN):
        if not len(left):
            break
        fresh = np.diff(node[left], prepend=-1) != 0
        middle = left[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
        near = ((points[left] - points[middle]) ** 2).sum(1) <= radius[node[left]] ** 2
        group[left[near]] = turn
        left = left[~near]
    return group


def whole_numbers(vectors: pa.Array | np.ndarray, scale: int, length: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, one row a vector."""
    flat = vectors if isinstance(vectors, np.ndarray) else vectors.flatten().to_numpy(zero_copy_only=False)
    rows = np.floor(flat.astype(np.float64) * scale).reshape(-1, length)
    if rows.size and 4 * length * np.abs(rows).max() ** 2 >= 2.0**53:
        raise ValueError("components are too large for exact distances: lower the scale")
    return rows.astype(np.int64)


_TREES = "points array<long>, owner array<long>, start array<long>, stop array<long>, radius array<double>, "
_TREES += "child array<long>, children array<long>"


def _tree_table(rows: DataFrame, scale: int, length: int, parts: int) -> DataFrame:
    """One row per block of ``rows (id, label, vector)``: its ids, labels and trees."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(first, BLOCK_ROWS)
                trees = CoverTrees.build(whole_numbers(block["vector"], scale, length), parts)
                columns = [_one_list(block["id"]), _one_list(block["label"])]
                columns += [_one_list(pa.array(getattr(trees, f.name).reshape(-1))) for f in fields(CoverTrees)]
                yield pa.RecordBatch.from_arrays(columns, names=["ids", "labels", *(f.name for f in fields(CoverTrees))])

    kinds = [rows.schema[name].dataType.simpleString() for name in ("id", "label")]
    return rows.mapInArrow(run, f"ids array<{kinds[0]}>, labels array<{kinds[1]}>, {_TREES}")


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _trees_of(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, CoverTrees]]:
    """The blocks of a tree table, each with its trees; ``width`` is the length of a part."""
    for batch in batches:
        for i in range(batch.num_rows):
            arrays = [batch[f.name][i].values.to_numpy() for f in fields(CoverTrees)]
            yield batch.slice(i, 1), CoverTrees(arrays[0].reshape(-1, width), *arrays[1:])


def lloyd_round(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry the floored mean of its parts; unused ones stay.

    Tasks return one sum for each number of the codebooks, so the driver gets no
    more than a codebook's worth of rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((t.sums(codebooks) for _, t in _trees_of(batches, codebooks.shape[2])), np.int64(0))
        if total.ndim:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.reshape(-1))], names=["cell", "total"])

    cells = trees.drop("ids", "labels").mapInArrow(run, "cell long, total long").groupBy("cell").agg(F.sum("total"))
    total = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
    for cell, value in cells.collect():
        total.reshape(-1)[cell] = value
    count = total[..., -1:]
    return np.where(count > 0, total[..., :-1] // np.maximum(count, 1), codebooks)


def compress_vectors(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, position) that they refer to.

    The codes are ``(id_col, label_col, code string, error long)``: two hex digits
    for each part, and the squared distances to the chosen entries, in scaled
    units.  Codebooks start from the ``entries`` (at most 256) smallest ids, ties in
    order of their vectors and null ids last.  Left out are null and empty vectors,
    those with null or non-finite components, and those whose length differs from
    that of the smallest id's vector.  A length that ``parts`` does not divide, or
    components so large that distances are inexact, raise an error.  Repeated rows
    are rows like any other; other columns are ignored; a table without usable
    vectors gives no rows and empty codebooks.
    """
    if entries > 256:
        raise ValueError("a code has two hex digits for each part: at most 256 entries")
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter(F.col("vector").isNotNull() & (F.size("vector") > 0) & finite)
    order = [F.asc_nulls_last("id"), F.asc("vector")]
    opening = rows.orderBy(*order).select(F.size("vector")).first()
    names = f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, `{label_col}` {rows.schema['label'].dataType.simpleString()}"
    if opening is None:
        return spark.createDataFrame([], f"{names}, code string, error long"), np.zeros((parts, 0, 0), np.int64)
    length = opening[0]
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    rows = rows.filter(F.size("vector") == length)
    first = np.array([r.vector for r in rows.orderBy(*order).limit(entries).collect()], np.float64)
    codebooks = whole_numbers(first, scale, length).reshape(-1, parts, length // parts).transpose(1, 0, 2)
    trees = written(_tree_table(rows, scale, length, parts), "cover_trees")
    for _ in range(rounds):
        codebooks = lloyd_round(trees, codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, mine in _trees_of(batches, codebooks.shape[2]):
            codes, error = mine.codes(codebooks)
            text = codes.tobytes().hex()
            code = pa.array([text[i : i + 2 * parts] for i in range(0, len(text), 2 * parts)])
            columns = [block["ids"].flatten(), block["labels"].flatten(), code, pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, label_col, "code", "error"])

    return trees.mapInArrow(run, f"{names}, code string, error long"), codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' components in part, entry and position order, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()


def with_label_error(codes: DataFrame, label_col: str = "label") -> DataFrame:
    """``codes`` and ``label_error``: the error summed over all rows of the same label, nulls together."""
    codes = written(codes, "vector_codes")
    totals = written(codes.groupBy(F.col(label_col).alias("_label")).agg(F.sum("error").alias("label_error")), "label_errors")
    same = F.col(label_col).eqNullSafe(F.col("_label"))
    return codes.join(small_side(totals, MAX_BROADCAST_LABELS), same).drop("_label")
