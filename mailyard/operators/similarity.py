"""Near-duplicate detection over message bodies with MinHash LSH.

Bodies become sets of word 5-shingles (words: maximal runs of Unicode
letters or digits, lower-cased), each shingle hashed to 64 bits.  Messages
with exactly the same shingle set are collapsed into one *variant* first,
so a campaign of identical mails enters candidate generation once.  Each
variant gets a MinHash signature of ``bands * rows`` values, and variants
sharing any band bucket become candidate pairs.  Every candidate is then
scored with the exact Jaccard index of the two shingle sets, so nothing
below the threshold is ever reported; LSH only decides which pairs are
looked at (with 12 bands of 4 rows, a pair at similarity 0.8 becomes a
candidate with probability 0.998).

All steps are built-in array functions, hash aggregates and equi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
WORD_SEPARATORS = r"[^\p{L}\p{N}]+"


def shingle_sets(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """``(doc, shingles)``: sorted distinct 64-bit shingle hashes of docs with enough words.

    ``docs`` has columns ``doc`` (any orderable id) and ``text``.
    """
    words = F.filter(F.split(F.lower(F.col("text")), WORD_SEPARATORS), lambda w: w != "")
    with_words = docs.select("doc", words.alias("words")).filter(F.size("words") >= min_words)
    # Never below 1, even for short texts the optimizer may evaluate early.
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - SHINGLE_WORDS + 1, F.lit(1)))
    shingles = F.transform(
        starts, lambda i: F.xxhash64(F.concat_ws(" ", F.slice(F.col("words"), i, SHINGLE_WORDS)))
    )
    return with_words.select("doc", F.array_sort(F.array_distinct(shingles)).alias("shingles"))


def similar_pairs(
    docs: DataFrame,
    threshold: float = 0.8,
    bands: int = 12,
    rows: int = 4,
    min_words: int = 20,
) -> DataFrame:
    """Pairs ``(doc_a, doc_b, similarity)`` with ``doc_a < doc_b`` and exact Jaccard >= threshold."""
    ensure_checkpoint_dir(docs.sparkSession)
    sets = shingle_sets(docs, min_words)
    # Computed once and written out: every later branch reads the shingle sets.
    keyed = sets.select("doc", "shingles", F.xxhash64(F.col("shingles")).alias("variant_key")).checkpoint()
    variants = keyed.groupBy("variant_key", "shingles").agg(F.min("doc").alias("variant"))
    members = keyed.join(variants.select("variant_key", "shingles", "variant"), ["variant_key", "shingles"])
    members = members.select("variant", "doc")

    n_hashes = bands * rows
    # MinHash signature: one row per (variant, shingle), then one code-generated
    # hash aggregate of n_hashes min() columns, partially aggregated map-side.
    exploded = variants.select("variant", F.explode("shingles").alias("s"))
    signed = exploded.groupBy("variant").agg(
        *[F.min(F.xxhash64(F.col("s"), F.lit(j))).alias(f"h{j}") for j in range(n_hashes)]
    )
    buckets = signed.select(
        "variant",
        F.posexplode(
            F.array(
                *[
                    F.xxhash64(F.lit(b), *[F.col(f"h{b * rows + r}") for r in range(rows)])
                    for b in range(bands)
                ]
            )
        ).alias("band", "bucket"),
    )
    left = buckets.select(F.col("variant").alias("va"), "band", "bucket")
    right = buckets.select(F.col("variant").alias("vb"), "band", "bucket")
    candidates = left.join(right, ["band", "bucket"]).filter(F.col("va") < F.col("vb")).select("va", "vb").distinct()

    shingles = variants.select("variant", "shingles")
    scored = (
        candidates.join(shingles.select(F.col("variant").alias("va"), F.col("shingles").alias("sa")), "va")
        .join(shingles.select(F.col("variant").alias("vb"), F.col("shingles").alias("sb")), "vb")
        .select(
            "va",
            "vb",
            (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))).alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
    )
    across = (
        scored.join(members.select(F.col("variant").alias("va"), F.col("doc").alias("d1")), "va")
        .join(members.select(F.col("variant").alias("vb"), F.col("doc").alias("d2")), "vb")
        .select("d1", "d2", "similarity")
    )
    within = (
        members.select("variant", F.col("doc").alias("d1"))
        .join(members.select("variant", F.col("doc").alias("d2")), "variant")
        .filter(F.col("d1") < F.col("d2"))
        .select("d1", "d2", F.lit(1.0).alias("similarity"))
    )
    pairs = across.unionByName(within)
    return pairs.select(
        F.least("d1", "d2").alias("doc_a"), F.greatest("d1", "d2").alias("doc_b"), "similarity"
    ).filter(F.col("doc_a") < F.col("doc_b")).dropDuplicates(["doc_a", "doc_b"])
