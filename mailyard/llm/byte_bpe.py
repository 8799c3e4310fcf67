"""Byte-level BPE ids of whole texts, segmenting each distinct word of a slice once.

The split pattern of this tokenizer family starts a new piece at every single
space between two words, so a word with the space before it has the same ids
wherever it stands.  All distinct words of a slice are segmented in one call, as
one string; the byte lengths of the tokens tell where each word's ids end.
Texts with other white space around their spaces are segmented whole.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: How texts are cut before merging: contractions, words, numbers, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE = r"[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_UNEVEN_SPACES = f"{_SPACE} | {_SPACE}|^ | $"


class ByteBpe:
    """A vocabulary in rank form: one line per token, its bytes in base64 and its id."""

    def __init__(self, ranks: bytes):
        import tiktoken

        tokens = {base64.b64decode(token): int(i) for token, i in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})
        self.width = np.zeros(max(tokens.values()) + 1, np.int64)
        self.width[list(tokens.values())] = [len(token) for token in tokens]

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many each text has (null: none)."""
        texts = pc.fill_null(texts, "").cast(pa.string())
        uneven = pc.match_substring_regex(texts, _UNEVEN_SPACES)
        whole = np.flatnonzero(uneven.to_numpy(zero_copy_only=False))
        if not len(whole):
            return self._by_words(texts)
        ids, counts = self._by_words(pc.if_else(uneven, "", texts))
        each = [self.encoding.encode_ordinary(text) for text in texts.take(pa.array(whole)).to_pylist()]
        at = (np.cumsum(counts) - counts)[whole]
        counts[whole] = [len(x) for x in each]
        return np.insert(ids, np.repeat(at, counts[whole]), np.array(sum(each, []), np.int64)), counts

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        split = pc.split_pattern(texts, " ")
        first = split.offsets.to_numpy().astype(np.int64)
        words = split.flatten().dictionary_encode()
        spaced = " " + pc.binary_join(pa.ListArray.from_arrays([0, len(words.dictionary)], words.dictionary), " ")[0].as_py()
        flat = self.encoding.encode_to_numpy(spaced, disallowed_special=()).astype(np.int64)
        word_end = np.cumsum(pc.binary_length(words.dictionary).to_numpy().astype(np.int64) + 1)
        end = np.searchsorted(np.cumsum(self.width[flat]), word_end) + 1

        # A text's first word has no space before it, so its ids are its own.
        opening = [self.encoding.encode_ordinary(w) for w in split.flatten().take(pa.array(first[:-1])).to_pylist()]
        n_opening = np.fromiter(map(len, opening), np.int64, len(opening))
        start = np.concatenate([[0], end[:-1], len(flat) + np.cumsum(n_opening) - n_opening])
        length = np.concatenate([np.diff(end, prepend=0), n_opening])
        flat = np.concatenate([flat, np.fromiter((i for ids in opening for i in ids), np.int64, n_opening.sum())])

        code = words.indices.to_numpy().astype(np.int64)
        code[first[:-1]] = len(end) + np.arange(len(opening))
        each = length[code]
        below = np.concatenate([[0], np.cumsum(each)])
        ids = flat[np.arange(below[-1]) + np.repeat(start[code] - below[:-1], each)]
        return ids, np.diff(below[first])
