"""SimHash fingerprints, and groups of documents whose fingerprints nearly agree.

Method: pigeonring filtering.  A fingerprint is cut into segments that form a
ring.  If two fingerprints differ in at most ``t`` of their bits, some segment
starts a chain in which the first ``l`` segments together never differ in more
than their share, ``l * t / segments``, of the bits.  While that share is below
one the segments must agree exactly, so they make the join key; the shares of
the longer chains then prune candidates before the full Hamming check.

Only distinct fingerprints are compared.  A key that very many of them share is
not compared pair by pair: there each fingerprint is listed under every value
one bit away from it, and all fingerprints under one value (a few dozen at most)
lie within two bits of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailyard.llm.arrow_text import text_slices
from mailyard.operators.components import connected_components
from mailyard.llm.work_tables import small_side, written

BITS = 64
#: Lists of up to this many ids are broadcast; longer ones are joined by a shuffle.
MAX_BROADCAST_IDS = 4_000_000
SEED = 42


def fingerprint(text: str | None, shingle: int = 3, block: int = 1 << 16) -> int:
    """SimHash of a text's word shingles: bit b is 1 if set in over half of their hashes."""
    import xxhash

    words = (text or "").encode().lower().split()  # on bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    spans = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else iter([words])
    hashes = map(partial(xxhash.xxh64_intdigest, seed=SEED), map(b" ".join, spans))
    ones, total = np.zeros(BITS, np.int64), 0
    while len(part := np.fromiter(islice(hashes, block), "<u8")):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``(id_col, fp long)``: the fingerprint of each whole text, its 64 bits as a signed number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_text"):
            values = np.array([fingerprint(t, shingle) for t in batch["_text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["_id"], pa.array(values.view(np.int64))], names=[id_col, "fp"])

    rows = docs.select(docs[id_col].alias("_id"), docs[text_col].cast("string").alias("_text"))
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema['_id'].dataType.simpleString()}, fp long")


def _ring(max_bits: int) -> tuple[list[int], int]:
    """Masks of the ring's segments, and how many of a chain must agree exactly."""
    segments = 2 * max_bits + 1
    cuts = [round(i * BITS / segments) for i in range(segments + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:], strict=False)]
    return masks, max(n for n in range(1, segments + 1) if n * max_bits < segments)


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def _chain_mask(masks: list[int], start: int, length: int) -> int:
    return sum(masks[(start + k) % len(masks)] for k in range(length))


def near_fingerprints(prints: DataFrame, max_bits: int = 2, largest_bucket: int = 48) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``max_bits`` of each other.

    ``prints`` holds distinct ``(fp long, node)``; links are between nodes.  The
    links span the same groups as all pairs do, but a crowded key gives a few
    links per fingerprint instead of all its pairs.
    """
    if not 1 <= max_bits <= 2:
        raise ValueError("max_bits must be 1 or 2")
    masks, exact = _ring(max_bits)
    ring = range(len(masks))
    keys = F.array(
        *(F.struct(F.lit(i).alias("seg"), F.col("fp").bitwiseAND(_signed(_chain_mask(masks, i, exact))).alias("key")) for i in ring)
    )
    keyed = prints.select("fp", "node", F.inline(keys))
    size = keyed.groupBy("seg", "key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    shared = keyed.join(size, ["seg", "key"])

    few = shared.filter(F.col("size") <= largest_bucket)
    left = few.select("seg", "key", F.col("fp").alias("fa"), F.col("node").alias("a"))
    right = few.select("seg", "key", F.col("fp").alias("fb"), F.col("node").alias("b"))
    pairs = left.join(right, ["seg", "key"]).filter("fa < fb")
    differ = F.col("fa").bitwiseXOR(F.col("fb"))
    for length in range(exact + 1, len(masks) + 1):
        chain = F.array(*(_signed(_chain_mask(masks, i, length)) for i in ring))[F.col("seg")]
        pairs = pairs.filter(F.bit_count(differ.bitwiseAND(chain)) <= length * max_bits // len(masks))

    many = shared.filter(F.col("size") > largest_bucket)
    flips = F.array(_signed(0), *(_signed(1 << b) for b in range(BITS)))
    around = many.select("fp", "node").distinct().select("node", F.explode(flips).alias("flip"), "fp")
    around = around.select("node", F.col("fp").bitwiseXOR(F.col("flip")).alias("value"))
    hub = F.min("node").over(Window.partitionBy("value"))
    stars = around.select(F.col("node").alias("a"), hub.alias("b")).filter("a != b")
    if max_bits == 1:  # values one bit away from both would also join fingerprints two bits apart
        stars = around.join(prints.select(F.col("fp").alias("value"), F.col("node").alias("b")), "value")
        stars = stars.select(F.col("node").alias("a"), "b").filter("a != b")
    return pairs.select("a", "b").unionByName(stars).distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """``(id_col, fingerprint string, component_id)``, one row per input row in no set order.

    ``component_id`` is the smallest id reachable over fingerprints that differ
    in at most ``max_bits`` bits.  Texts without words (null, empty, blank) have
    the fingerprint zero and are linked like any other; texts with fewer words
    than a shingle count as one shingle.  Repeated rows repeat; a row without an
    id belongs to its text's group but never names it.  Other columns are
    ignored; an empty table gives no rows.
    """
    rows = written(fingerprints(docs, id_col, text_col, shingle).select(F.col(id_col).alias("id"), "fp"), "fingerprints")
    nodes = rows.groupBy("fp").agg(F.min("id").alias("node")).filter("node is not null")
    groups = connected_components(nodes.select("node"), near_fingerprints(nodes, max_bits))
    named = nodes.join(groups, "node").select(F.col("fp"), F.col("component").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return rows.join(named, "fp", "left").select(F.col("id").alias(id_col), digits.alias("fingerprint"), "component_id")


def keep_one_of_each_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicate_groups` names a group after, and rows with a null id."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle, max_bits)
    dropped = written(groups.filter(F.col(id_col) != F.col("component_id")).select(id_col), "dropped_documents")
    return docs.join(small_side(dropped, MAX_BROADCAST_IDS), id_col, "left_anti").select(docs.columns)
