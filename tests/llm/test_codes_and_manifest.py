"""Byte-level BPE, vector codes and the Merkle manifest against plain versions.

All rows are made up for the tests: nulls, empty and long texts, ties, repeated
rows and extra columns named like the operators' own.
"""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from mailyard.llm import bpe_trie, merkle, vector_codes
from mailyard.llm.files import tokenizer_file

PATH = tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    tokenizer = tokenizers.Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    return tokenizer


def odd_texts() -> list[str | None]:
    pick = random.Random(7)
    letters = "ab  \n\t'sdtrelvm12.,-é ß漢字 　\x00\x01😀Âxyz<|>"
    texts = ["".join(pick.choice(letters) for _ in range(pick.randint(0, 60))) for _ in range(3000)]
    return [*texts, None, "", " ", "a" * 30000, "漢" * 5000, " " * 3000 + "x", "it's <|endoftext|> done "]


def test_trie_ids_equal_the_library(library):
    texts = odd_texts()
    codec = bpe_trie.TrieBpe(open(PATH, "rb").read())
    ids = codec.encode(pa.array(texts))
    want = library.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert ids.to_pylist() == [e.ids for e in want]
    assert codec.decode(ids).to_pylist() == [t or "" for t in texts]


def test_encode_and_decode_documents(spark, library):
    rows = [(1, "two words", [0]), (None, None, None), (1, "two words", [1]), (4, "", [])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids array<int>")
    got = bpe_trie.encode_documents(docs, PATH)
    want = [(i, library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t, _ in rows]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert bpe_trie.encode_documents(docs.limit(0), PATH).count() == 0

    # Any ids of the vocabulary, so that cut characters and the special token occur.
    pick = random.Random(1)
    lists = [(i, [pick.randrange(50257) for _ in range(i % 7)]) for i in range(500)] + [(500, None), (501, [50256])]
    texts = dict(bpe_trie.decode_ids(spark.createDataFrame(lists, "doc_id long, ids array<int>"), PATH).collect())
    assert texts == {i: library.decode(ids or [], skip_special_tokens=False) for i, ids in lists}


def plain_codes(rows, parts, entries, rounds, scale):
    """Lloyd's rounds with every part compared with every entry."""
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[2]))
    points = np.floor(np.array([r[2] for r in rows]) * scale).astype(int).reshape(len(rows), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    for k in range(rounds + 1):
        apart = ((points[:, :, None] - books) ** 2).sum(-1)
        code = apart.argmin(2)
        for p, e in np.ndindex(*books.shape[:2]) if k < rounds else ():
            if len(mine := points[code[:, p] == e, p]):
                books[p, e] = mine.sum(0) // len(mine)
    coded = zip(rows, code.tolist(), apart.min(2).sum(1).tolist(), strict=True)
    return [(r[0], r[1], "".join(f"{c:02x}" for c in cs), e) for r, cs, e in coded], books


@pytest.mark.parametrize("n", [5, 3000])
def test_vector_codes_equal_plain_rounds(spark, n):
    random_rows = np.random.default_rng(3).normal(size=(n, 8)).round(2)
    rows = [(i, i % 3 or None, v) for i, v in enumerate(random_rows.tolist())]
    rows += [(7, 1, [0.5] * 8)] * 40 + [(None, 2, [0.25] * 8)]
    left_out = [(-1, 1, None), (-2, 1, [None] * 8), (-3, 1, [float("nan")] * 8), (-4, 1, [float("inf")] * 8), (-5, 1, [])]
    table = [(*row, "x") for row in rows + left_out]
    vectors = spark.createDataFrame(table, "vec_id long, label int, embedding array<double>, code string")
    codes, books = vector_codes.compress_vectors(vectors, parts=4, entries=16, rounds=2, scale=100)
    want, want_books = plain_codes(rows, 4, 16, 2, 100)
    assert (books == want_books).all()
    got = vector_codes.with_label_error(codes).collect()
    assert sorted(((r.vec_id, r.label, r.code, r.error) for r in got), key=repr) == sorted(want, key=repr)
    totals = defaultdict(int)
    for _, label, _, error in want:
        totals[label] += error
    assert {r.label: r.label_error for r in got} == totals


def test_vector_codes_of_tables_without_usable_vectors(spark):
    empty = spark.createDataFrame([(1, 1, None)], "vec_id long, label int, embedding array<float>")
    codes, books = vector_codes.compress_vectors(empty)
    assert vector_codes.with_label_error(codes).count() == 0 and books.size == 0
    uneven = spark.createDataFrame([(1, 1, [1.0, 2.0])], empty.schema)
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress_vectors(uneven, parts=4)


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(digests: list[str]) -> tuple[str, list[list[str]]]:
    """The root over ``digests``, and each one's siblings from the bottom up."""
    siblings = [[] for _ in digests]
    level, width = digests, 1
    while len(level) > 1:
        for i, found in enumerate(siblings):
            own = i // width
            family = range(own // 8 * 8, min(own // 8 * 8 + 8, len(level)))
            found += [level[k] for k in family if k != own]
        level, width = [sha(*level[i : i + 8]) for i in range(0, len(level), 8)], width * 8
    return level[0], siblings


def test_manifest_equals_plain_trees(spark):
    # More than one segment of 4096 leaves, a lone leaf, a null branch, an empty name, repeated rows.
    sizes = {None: 9, "": 1, "de": 4100, "é": 64, "z": 65}
    records = [(b, i if i else None, sha(str(b), str(i))) for b, n in sizes.items() for i in range(n)]
    records += [("z", 3, sha("z", "3"))] * 2
    table = [(*r, "x", 5, 6) for r in records]
    schema = "branch string, at long, digest string, path string, segment int, rank int"
    manifest = merkle.build_manifest(spark.createDataFrame(table, schema), "at")
    got = merkle.prove(manifest)
    got = got.withColumns({"folded": merkle.fold(got.digest, got.path), "siblings": merkle.path_digest(got.path)}).collect()

    names = [None, "", "de", "z", "é"]
    branches = {b: sorted((r for r in records if r[0] == b), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for b in names}
    trees = {b: plain_tree([r[2] for r in rows]) for b, rows in branches.items()}
    root, above = plain_tree([trees[b][0] for b in names])
    want = [
        (r[2], trees[b][0], sha(*siblings, *above[k]), root)
        for k, b in enumerate(names)
        for r, siblings in zip(branches[b], trees[b][1], strict=True)
    ]
    assert manifest.root == root
    assert sorted((r.digest, r.branch_root, r.siblings, r.folded) for r in got) == sorted(want)


def test_manifest_of_one_and_no_record_and_a_changed_one(spark):
    schema = "branch string, at long, digest string"
    one = merkle.build_manifest(spark.createDataFrame([("a", 1, sha("1"))], schema), "at")
    assert one.root == sha("1") and [r.path for r in merkle.prove(one).collect()] == [[]]
    none = merkle.build_manifest(spark.createDataFrame([], schema), "at")
    assert none.root is None and merkle.prove(none).count() == 0

    several = merkle.build_manifest(spark.createDataFrame([("a", i, sha(str(i))) for i in range(20)], schema), "at")
    some = merkle.prove(several, several.leaves.filter("at in (3, 17)")).withColumn("digest", F.lit(sha("other")))
    assert [r.root != several.root for r in some.select(merkle.fold(some.digest, some.path).alias("root")).collect()] == [True] * 2
