"""Compare the members of many buckets, crowded ones included, without listing their pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Compare = Callable[[pa.Table], pa.Table | None]


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """One table for each run of equal ``cell`` values, over the batches' edges."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        cell = batch["cell"].to_numpy()
        edges = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1).tolist(), len(cell)]
        for a, b in zip(edges, edges[1:], strict=False):
            if a == b:
                continue
            if held and held[-1]["cell"][0] != batch["cell"][a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def compare_in_buckets(
    rows: DataFrame, bucket: str, member: str, compare: Compare, schema: str, block: int = 500
) -> DataFrame:
    """Call ``compare`` so that any two members of a bucket meet in exactly one call as a pair.

    A bucket of up to ``block`` members is one call.  A larger one is cut into
    blocks by the members' hashes, and each two blocks meet in a call of their
    own, so no task gets more than about two blocks of a bucket at a time.  The
    table passed has the columns of ``rows`` and ``side``: if it has two values,
    only pairs over both sides are due; if one, all pairs.
    """
    sizes = rows.groupBy(bucket).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    blocks = F.ceil(F.col("_n") / F.lit(block)).cast("int")
    placed = (
        rows.join(sizes, bucket)
        .withColumn("_blocks", blocks)
        .withColumn("side", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("cell", F.xxhash64(bucket, F.least("side", "_other"), F.greatest("side", "_other")))
        .drop("_n", "_blocks", "_other")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            if table.num_rows > 1 and (found := compare(table)) is not None:
                yield from found.combine_chunks().to_batches()

    return placed.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, schema)


def due_pairs(side: np.ndarray) -> np.ndarray:
    """Boolean matrix of the pairs that a call has to judge, each once."""
    upper = np.triu(np.ones((len(side), len(side)), bool), 1)
    return upper & (side[:, None] != side[None, :]) if side.min() != side.max() else upper


def shared_members(sets: list[list[int]], size: int, chunk: int = 4096) -> np.ndarray:
    """How many members each two sets of distinct numbers below ``size`` share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    member = np.fromiter((m for s in sets for m in s), np.int64, len(owner))
    order = np.argsort(member, kind="stable")
    owner, member = owner[order], member[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, size, chunk):
        a, b = np.searchsorted(member, [low, low + chunk])
        held = np.zeros((len(sets), min(chunk, size - low)), np.float32)
        held[owner[a:b], member[a:b] - low] = 1
        shared += held @ held.T
    return shared


def joined_to(near: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The smallest rank that each row reaches over the links of a symmetric matrix."""
    while True:
        least = np.minimum(rank, np.where(near, rank, len(rank)).min(1))
        if (least == rank).all():
            return rank
        rank = least
