"""Reject documents that are too short or repeat themselves.

Method: repetition coverage.  Rolling hashes find every n-gram of several
lengths, and every line, that a text holds more than once; the verdict is the
share of the text's characters that lie inside them.  All counts are taken in
numpy over slices of whole texts; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mailyard.llm.arrow_text import SpanHasher, Words, mix, sums, text_slices, utf8, window_hashes

#: Largest share of a text's word characters inside repeated n-grams, by n.
MAX_NGRAM_SHARE = {5: 0.5, 10: 0.3}
#: Largest share of word characters on lines that repeat an earlier line.
MAX_LINE_SHARE = 0.3
#: Words in a window of the base repetition rule, its largest percentage, and the fewest words.
BASE_WINDOW, BASE_PERCENT, MIN_WORDS = 8, 30, 20

_SYMBOL = np.zeros(256, bool)
_SYMBOL[np.frombuffer(b"#*$%&|<>", np.uint8)] = True


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.isin(keys, again) if len(again) else np.zeros(len(keys), bool)


def later_copies(keys: np.ndarray) -> np.ndarray:
    """Which keys occurred before."""
    out = np.ones(len(keys), bool)
    out[np.unique(keys, return_index=True)[1]] = False
    return out


def repeated_word_mask(words: Words, hashes: np.ndarray, text_of: np.ndarray, n: int) -> np.ndarray:
    """Which words lie in an ``n``-word window that their text holds more than once."""
    windows = window_hashes(hashes, n)
    count = len(windows)
    mask = np.zeros(len(hashes) + 1, np.int64)
    if count:
        inside = np.flatnonzero(text_of[:count] == text_of[n - 1 :])
        again = inside[repeated(mix(windows[inside] + text_of[inside].astype(np.uint64)))]
        mask[again] += 1
        mask[again + n] -= 1
    return np.cumsum(mask[:-1]) > 0


def measure(texts: pa.Array, ngram_lengths: tuple[int, ...]) -> dict[str, np.ndarray]:
    """Counts of each text; ``chars_n`` are the characters inside repeated n-grams."""
    data, offsets = utf8(texts)
    words = Words.of(data, offsets)
    hasher = SpanHasher(data)
    text_of = np.repeat(np.arange(len(texts)), words.counts())
    hashes = hasher(words.starts, words.ends)
    char_below = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = char_below[words.ends] - char_below[words.starts]

    breaks = np.flatnonzero(data == 10)
    line_start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    line_end = np.sort(np.concatenate([breaks, offsets[1:]]))
    line_text = np.repeat(np.arange(len(texts)), sums(data == 10, offsets) + 1)
    first, last = np.searchsorted(words.starts, line_start), np.searchsorted(words.starts, line_end)
    full = np.flatnonzero(last > first)
    copies = full[later_copies(mix(hasher(line_start[full], line_end[full]) + line_text[full].astype(np.uint64)))]
    line_chars = np.concatenate([[0], np.cumsum(chars)])
    out = {
        "n_words": words.counts(),
        "word_chars": sums(chars, words.first),
        "n_symbols": sums(_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(line_text[copies], minlength=len(texts)),
        "dup_line_chars": np.bincount(
            line_text[copies], line_chars[last[copies]] - line_chars[first[copies]], len(texts)
        ).astype(np.int64),
        "n_repeat_words": sums(repeated_word_mask(words, hashes, text_of, BASE_WINDOW), words.first),
    }
    for n in ngram_lengths:
        out[f"chars_{n}"] = sums(chars * repeated_word_mask(words, hashes, text_of, n), words.first)
    return out


def judge(
    m: dict[str, np.ndarray], max_ngram_share: Mapping[int, float], max_line_share: float
) -> tuple[np.ndarray, np.ndarray]:
    """Which texts fail the base rule, and which are kept."""
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > BASE_PERCENT * m["n_words"])
    kept = ~failed & (m["dup_line_chars"] <= max_line_share * m["word_chars"])
    for n, share in max_ngram_share.items():
        kept &= m[f"chars_{n}"] <= share * m["word_chars"]
    return failed, kept


def quality_report(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_ngram_share: Mapping[int, float] = MAX_NGRAM_SHARE,
    max_line_share: float = MAX_LINE_SHARE,
) -> DataFrame:
    """Counts and verdict of each whole text, one row per input row in no set order.

    ``base_failed``: fewer than 20 words, or over 30 % of the words in 8-word
    windows that the text repeats.  ``kept`` is false for those and for texts
    with more of their characters in repeated n-grams or lines than the limits
    allow.  A null, empty or blank text has no words and so fails.  Repeated
    rows get a row each; other columns are ignored; an empty table gives none.
    """
    limits = dict(max_ngram_share)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_text"):
            m = measure(batch["_text"], tuple(limits))
            failed, kept = judge(m, limits, max_line_share)
            yield pa.RecordBatch.from_arrays(
                [batch["_id"], *(pa.array(m[c].astype(np.int64)) for c in counts), pa.array(failed), pa.array(kept)],
                names=[id_col, *counts, "base_failed", "kept"],
            )

    rows = docs.select(docs[id_col].alias("_id"), docs[text_col].cast("string").alias("_text"))
    id_type = rows.schema["_id"].dataType.simpleString()
    longs = ", ".join(f"{c} long" for c in counts)
    return rows.mapInArrow(run, f"`{id_col}` {id_type}, {longs}, base_failed boolean, kept boolean")


def keep_good_documents(
    docs: DataFrame,
    text_col: str = "text",
    max_ngram_share: Mapping[int, float] = MAX_NGRAM_SHARE,
    max_line_share: float = MAX_LINE_SHARE,
) -> DataFrame:
    """The rows of ``docs`` whose text :func:`quality_report` keeps, with all their columns."""
    limits = dict(max_ngram_share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            yield batch.filter(pa.array(judge(measure(batch[text_col], tuple(limits)), limits, max_line_share)[1]))

    return docs.mapInArrow(run, docs.schema)
