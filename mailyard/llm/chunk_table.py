"""Tokenize texts through a table of distinct chunks.

A subword tokenizer whose tokens never reach over the start of a word gives the
same ids for a word wherever it stands.  So a slice of texts is cut into words,
each distinct word is segmented once, and the ids are joined back by position.
The table lives as long as the Python worker, so later slices and tasks find
most of their words in it; it starts anew when it reaches ``max_chunks`` words.
Texts that such a cut could change are segmented whole, as one chunk.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Encode = Callable[[list[str]], list[list[int]]]


class ChunkTable:
    """``encode`` segments a list of chunks.

    ``whole`` is a regular expression (RE2) that finds texts which must be
    segmented whole.  The tokenizer itself marks the start of every chunk.
    """

    def __init__(self, encode: Encode, whole: str, max_chunks: int = 400_000):
        self.encode = encode
        self.whole = whole
        self.max_chunks = max_chunks
        self.table: dict[str, bytes] = {}

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; a null text has none."""
        texts = pc.fill_null(texts, "").cast(pa.string())
        whole = pc.match_substring_regex(texts, self.whole)
        if not pc.any(whole).as_py():
            return self._by_words(texts)
        is_whole = whole.to_numpy(zero_copy_only=False)
        parts = [self._by_words(texts.filter(pc.invert(whole))), self._by_text(texts.filter(whole))]
        order = np.empty(len(texts), np.int64)
        order[np.concatenate([np.flatnonzero(~is_whole), np.flatnonzero(is_whole)])] = np.arange(len(texts))
        return pa.concat_arrays(parts).take(pa.array(order))

    def _by_text(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(self.encode(texts.to_pylist()), pa.list_(pa.int32()))

    def _by_words(self, texts: pa.Array) -> pa.ListArray:
        if not len(texts):
            return pa.array([], pa.list_(pa.int32()))
        split = pc.split_pattern(texts, " ")
        offsets = split.offsets.to_numpy().astype(np.int64)
        words = split.flatten().dictionary_encode()
        codes = words.indices.to_numpy().astype(np.int64)
        chunks = words.dictionary.to_pylist()
        found = self._lookup(chunks)
        length = np.fromiter(map(len, found), np.int64, len(found)) // 4
        flat = np.frombuffer(b"".join(found), np.int32)
        start = np.cumsum(length) - length
        each = length[codes]
        end = np.cumsum(each)
        ids = flat[np.arange(end[-1]) + np.repeat(start[codes] - (end - each), each)]
        bounds = np.concatenate([[0], end])[offsets]
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))

    def _lookup(self, chunks: list[str]) -> list[bytes]:
        """Packed ids of each chunk, segmenting those not met before."""
        if len(self.table) > self.max_chunks:
            self.table.clear()
        table = self.table
        new = [chunk for chunk in chunks if chunk not in table]
        table.update(zip(new, (array("i", ids).tobytes() for ids in self.encode(new)), strict=True))
        return [table[chunk] for chunk in chunks]
