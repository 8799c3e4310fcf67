"""Deal documents into shards of nearly equal bytes.

Method: histogram sort.  Rows are ordered by a 63-bit key: 32 bits of the text's
hash, then 31 bits of the id's.  Each round counts the exact bytes below
evenly spaced probes, over all partitions at once, and places finer probes
around the boundaries that are still off, until every splitter is within the
tolerance.  Only then do rows move, once, and only their keys and sizes do.

Equal texts are neighbours in that order, so they share a shard unless a
boundary within tolerance has to run through a large group of them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailyard.llm.work_tables import written

KEY_BITS, PROBE_BITS = 63, 10
#: Bytes that a row takes in a shard besides its text.
ROW_BYTES = 8


def _order_key(id_col: str) -> Column:
    text = F.shiftrightunsigned(F.xxhash64(F.coalesce("_text", F.lit(""))), 32)
    return F.shiftleft(text, 31).bitwiseOR(F.shiftrightunsigned(F.xxhash64(id_col), 33))


def byte_splitters(rows: DataFrame, shards: int, tolerance: float = 0.001) -> list[int]:
    """The ``shards - 1`` keys at which a new shard begins.

    ``rows`` has ``key`` and ``size``.  Each splitter is the probe nearest to its
    share of the bytes, refined until it is off by at most ``tolerance`` of a
    shard or no key lies nearer.  A round sends the driver at most
    ``shards * 2**PROBE_BITS`` counts, whatever the number of rows.
    """
    shift, open_bins, below = KEY_BITS, {0: 0}, {}
    total, splitters = 0, [0] * (shards - 1)
    pending = list(range(shards - 1))
    while pending and shift:
        step = min(PROBE_BITS, shift)
        inside = rows if shift == KEY_BITS else rows.filter(F.shiftright("key", shift).isin(list(open_bins)))
        counted = inside.groupBy(F.shiftright("key", shift - step).alias("bin")).agg(F.sum("size").alias("bytes"))
        bins = sorted((r["bin"], r["bytes"]) for r in counted.collect())
        if shift == KEY_BITS:
            total = sum(size for _, size in bins)
        shift -= step
        below, at = {}, dict(open_bins)
        for number, size in bins:
            start = at[number >> step]
            below[number] = (start, start + size)
            at[number >> step] = start + size
        again, next_bins = [], {}
        for i in pending:
            target = total * (i + 1) / shards
            number = next((b for b, (lo, hi) in below.items() if lo <= target < hi), None)
            if number is None:
                splitters[i] = 1 << KEY_BITS if total else 0
                continue
            lo, hi = below[number]
            edge = number if target - lo <= hi - target else number + 1
            splitters[i] = edge << shift
            if min(target - lo, hi - target) > tolerance * total / shards:
                again.append(i)
                next_bins[number] = lo
        pending, open_bins = again, next_bins
    return splitters


def shard_by_bytes(
    docs: DataFrame,
    shards: int = 24,
    id_col: str = "doc_id",
    text_col: str = "text",
    tolerance: float = 0.001,
    rows_per_task: int = 100_000,
) -> DataFrame:
    """``(id_col, size, text_crc32, shard, slot)``, one row per input row in no set order.

    ``size`` is the text's UTF-8 bytes plus 8; a null text has none and the
    checksum 0.  Shards are numbered from 0; the slots of each run from 0 without
    gaps.  A row's text is hashed once and never shuffled.  Repeated rows and
    null ids are rows like any other; other columns are ignored; an empty table
    gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("_text"))
    keyed = texts.select(
        "id",
        (F.coalesce(F.octet_length("_text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce("_text", F.lit("")).cast("binary")).alias("text_crc32"),
        _order_key("id").alias("key"),
    )
    rows = written(keyed, "shard_keys")
    splitters = byte_splitters(rows, shards, tolerance)

    # Splitters past the last key do not fit a signed long and hold no rows.
    reached = [F.when(F.col("key") >= F.lit(s), 1).otherwise(0) for s in splitters if s < 1 << KEY_BITS]
    lanes = max(1, math.ceil(rows.count() / (shards * rows_per_task)))
    placed = rows.withColumn("shard", sum(reached, F.lit(0)).cast("int")).withColumn("lane", F.pmod("key", F.lit(lanes)))
    before = Window.partitionBy("shard").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    lane_start = placed.groupBy("shard", "lane").agg(F.count(F.lit(1)).alias("n"))
    lane_start = lane_start.select("shard", "lane", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    in_lane = F.row_number().over(Window.partitionBy("shard", "lane").orderBy("key", "id")) - 1
    return (
        placed.withColumn("in_lane", in_lane)
        .join(lane_start, ["shard", "lane"])
        .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("first") + F.col("in_lane")).alias("slot"))
    )
