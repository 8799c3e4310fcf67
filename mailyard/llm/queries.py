"""The operators applied to the corpus tables under a folder.

Each query takes ``(spark, root)``, reads ``<root>/<table>.parquet`` whole and
returns one row per input row (packing: per piece).  Texts come back as digests,
so results stay small; the operators themselves return texts, ids and spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm import (
    bpe_trie,
    merkle,
    packing,
    pages,
    passages,
    personal_data,
    quality,
    secrets,
    sentencepiece_codec,
    sharding,
    simhash,
    vector_codes,
    vectors,
)
from mailyard.llm.files import tokenizer_file


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _count_kind(spans: str, field: str, kind: int) -> Column:
    """How many of a row's spans have the number ``kind`` in ``field``."""
    # The function takes one argument only: a second one would be given the span's position.
    return F.size(F.filter(spans, lambda span: span[field] == kind)).cast("long")


def sentencepiece_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode its ids, and return digests of both."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    coded = sentencepiece_codec.encode_documents(_table(spark, root, "documents"), model)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's pieces lie in sequences of 1024 tokens."""
    vocabulary = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    pieces = packing.tokenize_pieces(_table(spark, root, "documents"), vocabulary, end_id=2, capacity=1024)
    return packing.best_fit_pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=1024)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Length and repetition counts of every document, and whether it is kept."""
    return quality.quality_report(_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, root, "documents"), shingle=3, max_bits=2)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes."""
    placed = sharding.shard_by_bytes(_table(spark, root, "documents"), shards=24)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts of the base kinds, and all spans."""
    rules = secrets.BASE_RULES + secrets.MORE_RULES
    kinds = [rule.kind for rule in rules]
    found = secrets.find_secrets(_table(spark, root, "documents").select("doc_id", "text"), rules)
    base = F.filter("secrets", lambda s: s["rule"] < len(secrets.BASE_RULES))
    counts = [
        _count_kind("secrets", "rule", i).alias(f"n_{rule.kind}") for i, rule in enumerate(secrets.BASE_RULES)
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secrets.spans_text(base, kinds), 256).alias("base_sha256"),
        secrets.spans_text(F.col("secrets"), kinds).alias("spans"),
    )


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that occur in more than one place, for every document that holds one."""
    found = passages.repeated_passages(_table(spark, root, "documents"))
    return found.withColumn("removed", F.size("removed") > 0)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of nearly equal embeddings within each label."""
    return vectors.near_vector_groups(_table(spark, root, "embeddings"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts of the exact patterns, and all spans."""
    kinds = F.array(*map(F.lit, personal_data.KINDS))
    found = personal_data.find_personal_data(_table(spark, root, "documents"))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")

    counts = [
        _count_kind("certain", "kind", i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)
    ]
    return found.select("doc_id", *counts, F.sha2(listed("certain"), 256).alias("base_sha256"), listed("found").alias("spans"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    texts = pages.extract_main_text(_table(spark, root, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def byte_bpe_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with a byte-level BPE, decode its ids, and return digests of both."""
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    coded = bpe_trie.encode_documents(_table(spark, root, "documents"), tokenizer)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """A 16-byte code for every usable embedding, with its error and its label's."""
    codes, codebooks = vector_codes.compress_vectors(_table(spark, root, "embeddings"), parts=16, entries=64, rounds=2)
    digest = F.lit(vector_codes.codebooks_digest(codebooks)).alias("codebooks_sha256")
    return vector_codes.with_label_error(codes).select("vec_id", "code", "error", "label_error", digest)


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """The manifest's proof for every document, tried on a text that a third of them had changed.

    The change, lower case for A to Z, stands for damage that a proof must reveal.
    """
    docs = _table(spark, root, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = merkle.record_digest(*map(F.col, fields), F.translate("text", letters, letters.lower()))
    leaves = docs.select(
        "doc_id",
        F.col("lang").alias("branch"),
        merkle.record_digest(*map(F.col, fields), F.col("text")).alias("digest"),
        F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, changed).alias("changed"),
    )
    manifest = merkle.build_manifest(leaves, "doc_id")
    whole = F.lit(manifest.root).cast("string")
    folded = merkle.fold(F.coalesce("changed", "digest"), F.col("path"))
    proved = merkle.prove(manifest).withColumns({"proof_sha256": merkle.path_digest(F.col("path")), "folded_root": folded})
    return proved.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        F.col("branch_root").alias("subroot"),
        whole.alias("root"),
        "proof_sha256",
        "folded_root",
        (F.col("folded_root") == whole).alias("verified"),
    )
