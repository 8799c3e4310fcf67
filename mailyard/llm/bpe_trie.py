"""Byte-level BPE encoding and decoding of whole texts, through a trie of words.

Method: prefix-sharing trie traversal.  The encoding of a word is the encoding of
a prefix and one last token, and that token is the only one ending there that
fits the token before it: two tokens fit if their joined bytes are encoded as
just these two.  So the distinct words go into a trie, and each node, visited
depth-first, takes its last token from the states of the nodes above it.  A
prefix that words share is encoded once; a word's ids are read off from its node
back to the root.

The trie and the ids of its words live as long as the Python worker and start anew
when they reach ``MAX_NODES`` or ``MAX_WORDS``, so memory is bounded by them and by
the longest text.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mailyard.llm.arrow_text import text_slices, utf8
from mailyard.llm.files import read_bytes

#: How byte-level tokenizers cut texts into words: contractions, words, numbers, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_NODES, MAX_WORDS = 1_500_000, 500_000
#: Words repeat, so larger slices of text have fewer distinct ones.
SLICE_BYTES = 8 << 20

#: Bytes that no white space character holds: printable ASCII, and first bytes of letters.
_SOLID = np.zeros(256, bool)
_SOLID[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True
_WORKERS: dict[int, TrieBpe] = {}


def byte_of_character() -> dict[str, int]:
    """The characters that stand for single bytes in vocabulary files: printable ones for themselves, then 256 and up."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTrie:
    """Last-token states of all prefixes of the words met so far.

    ``fit(a, b)`` tells whether the joined bytes of two tokens are encoded as these two.
    """

    def __init__(self, tokens: dict[bytes, int], fit: Callable[[int, int], bool]):
        self.tokens, self.fit = tokens, fit
        #: Token lengths to try at a node, longest first, by the last (up to) three bytes before it.
        endings: dict[bytes, set[int]] = {}
        for token in tokens:
            endings.setdefault(token[-3:], set()).add(len(token))
        self.lengths: dict[bytes, list[int]] = {}
        for end in {token[i : i + 3] for token in tokens for i in range(max(1, len(token) - 2))} | set(endings):
            found = set().union(*(endings.get(end[i:], ()) for i in range(len(end))))
            self.lengths[end] = sorted(found, reverse=True)
        self.clear()

    def clear(self) -> None:
        """Forget all words.  Node 0 is the root."""
        self.child: dict[int, int] = {}
        self.last, self.before = [-1], [0]
        self.pairs: dict[int, bool] = {}

    def add(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each word with its packed ids; the words are inserted in depth-first order."""
        child, last, before = self.child, self.last, self.before
        for word in sorted(words):
            path = [0]
            for end, byte in enumerate(word, 1):
                edge = path[-1] << 8 | byte
                node = child.get(edge)
                if node is None:
                    token, start = self._last_token(word, end, path)
                    node = child[edge] = len(last)
                    last.append(token)
                    before.append(path[start])
                path.append(node)
            ids = []
            while node:
                ids.append(last[node])
                node = before[node]
            yield word, array("i", ids[::-1]).tobytes()

    def _last_token(self, word: bytes, end: int, path: list[int]) -> tuple[int, int]:
        """The last token of ``word[:end]`` and where it starts; ``path`` has the nodes of all shorter prefixes."""
        tokens, pairs, last = self.tokens, self.pairs, self.last
        near = word[end - 3 : end] if end > 2 else word[:end]
        for length in self.lengths.get(near) or self.lengths.get(near[-2:]) or (1,):
            start = end - length
            if start < 0:
                continue
            token = tokens.get(word[start:end])
            if token is None:
                continue
            if not start:
                return token, 0
            pair = last[path[start]] << 20 | token
            fits = pairs.get(pair)
            if fits is None:
                fits = pairs[pair] = self.fit(last[path[start]], token)
            if fits:
                return token, start
        raise ValueError(f"the vocabulary has no token for byte {word[end - 1]}")


class TrieBpe:
    """Encoder and decoder of a ``tokenizer.json`` with a byte-level BPE model."""

    def __init__(self, tokenizer_json: bytes):
        import regex
        import tokenizers

        spec = json.loads(tokenizer_json)
        kinds = (spec["model"]["type"], (spec["pre_tokenizer"] or {}).get("type"), spec["normalizer"])
        if kinds != ("BPE", "ByteLevel", None) or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("not a byte-level BPE tokenizer without a normalizer and added spaces")
        self.model = tokenizers.Tokenizer.from_str(tokenizer_json.decode()).model
        self.words = regex.compile(SPLIT).findall
        byte = byte_of_character()
        self.names = {i: name for name, i in spec["model"]["vocab"].items()}
        tokens = {bytes(map(byte.__getitem__, name)): i for i, name in self.names.items() if byte.keys() >= set(name)}
        self.trie = WordTrie(tokens, self._fit)
        self.ids: dict[str, bytes] = {}

        written = {i: token for token, i in tokens.items()}
        written |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        table = [written.get(i, b"") for i in range(max(written) + 1)]
        self.width = np.fromiter(map(len, table), np.int64, len(table))
        self.start = np.cumsum(self.width) - self.width
        self.bytes = np.frombuffer(b"".join(table), np.uint8)

    def _fit(self, a: int, b: int) -> bool:
        """Whether the bytes of two tokens, joined, are encoded as these two."""
        return [token.id for token in self.model.tokenize(self.names[a] + self.names[b])] == [a, b]

    def _chunk_ids(self, chunks: list[str]) -> list[bytes]:
        """Packed ids of each chunk; words not met before go through the trie."""
        if len(self.ids) > MAX_WORDS or len(self.trie.last) > MAX_NODES:
            self.ids.clear()
            self.trie.clear()
        words = list(map(self.words, chunks))
        new = {word.encode(): word for word in set(chain.from_iterable(words)) - self.ids.keys()}
        self.ids.update((new[word], ids) for word, ids in self.trie.add(new))
        ids = self.ids
        return [b"".join([ids[word] for word in found]) for found in words]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text (null: none).

        Texts are cut into chunks in front of single spaces between solid
        characters.  A word always starts there, so equal chunks have equal ids.
        """
        data, offsets = utf8(texts)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-2] = (data[1:-1] == 0x20) & _SOLID[data[2:]] & ((data[:-2] > 0x20) & (data[:-2] < 0x7F))
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        if len(bounds) < 2:
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        coded = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers).dictionary_encode()
        found = self._chunk_ids(coded.dictionary.to_pylist())
        length = np.fromiter(map(len, found), np.int64, len(found)) // 4
        flat = np.frombuffer(b"".join(found), np.int32)
        code = coded.indices.to_numpy()
        below = np.concatenate([[0], np.cumsum(length[code])])
        shift = (np.cumsum(length) - length)[code] - below[:-1]
        ids = flat[np.arange(below[-1]) + np.repeat(shift, length[code])]
        first = below[np.searchsorted(bounds, offsets)]
        return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; bytes that are not UTF-8 become replacement characters."""
        each = ids.flatten().to_numpy()
        width = self.width[each]
        below = np.concatenate([[0], np.cumsum(width)])
        data = self.bytes[np.arange(below[-1]) + np.repeat(self.start[each] - below[:-1], width)]
        offsets = ids.offsets.to_numpy().astype(np.int64)
        bounds = below[offsets - offsets[0]]
        texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        try:
            return texts.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.string())


def _codec(tokenizer_json: bytes) -> TrieBpe:
    """The worker's codec for a tokenizer, made once."""
    key = hash(tokenizer_json)
    if key not in _WORKERS:
        _WORKERS[key] = TrieBpe(tokenizer_json)
    return _WORKERS[key]


def encode_documents(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = True
) -> DataFrame:
    """Ids of each whole text and, with ``decode``, the text that they decode to.

    Returns ``(id_col, ids array<int>, decoded string)``, one row per input row in
    no set order.  No special ids are added, and a special token's string in a
    text is ordinary text.  A null or empty text has no ids and decodes to the
    empty string; repeated rows give repeated rows; null ids stay; other columns
    are ignored; an empty table gives no rows.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_bytes(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer.value)
        for batch in text_slices(batches, "_text", SLICE_BYTES):
            ids = codec.encode(batch["_text"])
            decoded = codec.decode(ids) if decode else pa.nulls(len(ids), pa.string())
            yield pa.RecordBatch.from_arrays([batch["_id"], ids, decoded], names=[id_col, "ids", "decoded"])

    rows = docs.select(docs[id_col].alias("_id"), docs[text_col].cast("string").alias("_text"))
    id_type = rows.schema["_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {id_type}, ids array<int>, decoded string")


def decode_ids(rows: DataFrame, tokenizer_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``(id_col, text)`` of stored id lists, any ids of the vocabulary; a null list gives the empty text."""
    tokenizer = rows.sparkSession.sparkContext.broadcast(read_bytes(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["_id"], codec.decode(batch["_ids"])], names=[id_col, "text"])

    plain = rows.selectExpr(f"`{id_col}` as _id", f"coalesce(`{ids_col}`, array()) as _ids")
    plain = plain.withColumn("_ids", plain["_ids"].cast("array<int>"))
    return plain.mapInArrow(run, f"`{id_col}` {plain.schema['_id'].dataType.simpleString()}, text string")
