"""Find e-mail addresses, IP addresses, card and phone numbers in whole texts.

Method: skip-chain conditional random field.  Exact patterns give the certain
spans.  Tokens with a digit or an ``@`` are the field's variables; every other
token is known to be ordinary text.  Neighbours share a potential, and so do
distant tokens with the same digits or letters; loopy message passing then makes
labels agree over the document, so a number written once in full is also found
where it stands in part.  Tokens labelled so are added to the certain spans.

The potentials are fitted on a bounded sample of documents, piece by piece,
with the certain spans as labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.llm.arrow_text import text_slices

KINDS = ("email", "ip", "card", "phone")
#: Documents that the field is fitted on.
SAMPLE_DOCUMENTS = 1000
ROUNDS, THRESHOLD = 8, 0.8

_LOCAL = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_START = re.compile(rf"(?<!{_LOCAL}){_LOCAL}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_IP_START = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _runs(pattern: re.Pattern, start: re.Pattern, text: str) -> Iterator[re.Match]:
    """``pattern.finditer(text)`` in linear time: a run is tried once, not from each of its characters."""
    at = 0
    while found := pattern.match(text, at) or start.search(text, at):
        yield found
        at = found.end()


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in digits[::-1]]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of the exact patterns, leftmost and non-overlapping within a kind."""
    found = []
    if "@" in text:
        found += [(0, m.start(), m.end()) for m in _runs(_EMAIL, _EMAIL_START, text)]
    for m in _runs(_IP, _IP_START, text):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
            found.append((1, m.start(), m.end()))
    for kind, pattern in ((2, _CARD), (3, _PHONE)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if 8 <= len(digits) <= 15 if kind == 3 else 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((kind, m.start(), m.end()))
    return found


@dataclass
class Tokens:
    """The variable tokens of one text; ``label`` is a certain span's kind plus 1, or 0."""

    start: list[int]
    end: list[int]
    shape: list[str]
    core: list[str]
    label: np.ndarray

    @classmethod
    def of(cls, text: str, spans: list[tuple[int, int, int]]) -> Tokens:
        found = [(m.start(), m.end(), m[0]) for m in _words_with_digits(text)]
        shape = [re.sub("[A-Za-z]+", "a", re.sub("[0-9]+", lambda d: f"<{min(len(d[0]), 20)}>", t))[:40] for *_, t in found]
        core = [re.sub("[^0-9a-z@]", "", t.lower()) for *_, t in found]
        label = np.zeros(len(found), np.int64)
        starts = np.array([a for a, *_ in found])
        ends = np.array([b for _, b, _ in found])
        for kind, a, b in spans:
            label[np.searchsorted(ends, a, "right") : np.searchsorted(starts, b)] = kind + 1
        return cls([a for a, *_ in found], [b for _, b, _ in found], shape, core, label)

    def features(self) -> list[tuple[str, str, str]]:
        near = [b - a <= 2 for a, b in zip(self.end, self.start[1:], strict=False)]
        before = [""] + [s if n else "" for s, n in zip(self.shape, near, strict=False)]
        after = [s if n else "" for s, n in zip(self.shape[1:], near, strict=True)] + [""]
        return [(f"s{s}", f"b{b}", f"a{a}") for s, b, a in zip(self.shape, before, after, strict=False)]

    def edges(self) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
        """Neighbouring tokens, and each token with the last one before it that has the same core."""
        chain = [(i, i + 1) for i in range(len(self.start) - 1) if self.start[i + 1] - self.end[i] <= 2]
        last: dict[str, int] = {}
        skip = []
        for i, core in enumerate(self.core):
            if len(core) >= 5:
                if core in last:
                    skip.append((last[core], i))
                last[core] = i
        return chain, skip


def _words_with_digits(text: str) -> Iterator[re.Match]:
    """Tokens with a digit or ``@``; only the words around such a character are looked at."""
    at = 0
    word = re.compile(r"[^\s,;]+")
    for hit in re.finditer("[0-9@]", text):
        if hit.start() >= at:
            begin = hit.start()
            while begin > at and not (text[begin - 1].isspace() or text[begin - 1] in ",;"):
                begin -= 1
            found = word.match(text, begin)
            yield found
            at = found.end()


class SkipChainField:
    """Log potentials: of each feature and label, of neighbours' labels, and of similar tokens' labels."""

    def __init__(self, documents: list[Tokens], steps: int = 150, rate: float = 1.0, penalty: float = 1e-3):
        size = len(KINDS) + 1
        self.code: dict[str, int] = {}
        rows = [[self.code.setdefault(f, len(self.code) + 1) for f in fs] for d in documents for fs in d.features()]
        label = np.concatenate([d.label for d in documents] or [np.zeros(0, np.int64)])
        self.weight = np.zeros((len(self.code) + 1, size))
        if rows:
            index, want = np.array(rows), np.eye(size)[label]
            for _ in range(steps):
                error = want - _softmax(self.weight[index].sum(1))
                gradient = np.stack(
                    [np.bincount(index.ravel(), np.repeat(error[:, k], index.shape[1]), len(self.weight)) for k in range(size)], 1
                )
                self.weight += rate * (gradient / np.maximum(np.bincount(index.ravel(), minlength=len(self.weight)), 1)[:, None] - penalty * self.weight)
        self.weight[0] = 0
        self.chain = self._agreement([(d, d.edges()[0]) for d in documents], prior=0.1)
        self.skip = self._agreement([(d, d.edges()[1]) for d in documents], prior=2.0)

    @staticmethod
    def _agreement(pairs: list[tuple[Tokens, list[tuple[int, int]]]], prior: float) -> np.ndarray:
        """Log ratio of how often two linked tokens have two labels to how often chance would."""
        size = len(KINDS) + 1
        count = np.full((size, size), 0.1) + prior * np.eye(size)
        for tokens, edges in pairs:
            for i, j in edges:
                count[tokens.label[i], tokens.label[j]] += 1
        count = (count + count.T) / count.sum() / 2
        return np.clip(np.log(count / np.outer(count.sum(1), count.sum(0))), -4, 4)

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Label probabilities of each token after loopy message passing."""
        index = np.array([[self.code.get(f, 0) for f in fs] for fs in tokens.features()])
        own = self.weight[index].sum(1)
        certain = tokens.label > 0
        own[certain] = np.where(np.eye(own.shape[1])[tokens.label[certain]] > 0, 0, -50)
        chain, skip = tokens.edges()
        if not chain and not skip:
            return _softmax(own)
        pair = np.array(chain + skip)
        potential = np.concatenate([np.repeat(p[None], len(e), 0) for p, e in ((self.chain, chain), (self.skip, skip))])
        source, target = np.concatenate([pair, pair[:, ::-1]]).T
        potential = np.concatenate([potential, potential.transpose(0, 2, 1)])
        back = np.concatenate([np.arange(len(pair)) + len(pair), np.arange(len(pair))])
        message = np.zeros((len(source), own.shape[1]))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, message)
            send = (belief[source] - message[back])[:, :, None] + potential
            top = send.max(1)
            new = top + np.log(np.exp(send - top[:, None]).sum(1))
            message = 0.5 * message + 0.5 * (new - new.max(1, keepdims=True))
        belief = own.copy()
        np.add.at(belief, target, message)
        return _softmax(belief)

    def added_spans(self, text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Spans of neighbouring tokens that the field labels alike and no certain span covers."""
        tokens = Tokens.of(text, spans)
        if not tokens.start:
            return []
        likely = self.marginals(tokens)
        label = np.where((likely.max(1) >= THRESHOLD) & (tokens.label == 0), likely.argmax(1), 0)
        added: list[tuple[int, int, int]] = []
        for i in np.flatnonzero(label):
            kind, start, end = int(label[i]) - 1, tokens.start[i], tokens.end[i]
            if added and added[-1][0] == kind and start - added[-1][2] <= 2 and label[i - 1]:
                start = added.pop()[1]
            added.append((kind, start, end))
        return added


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit_field(docs: DataFrame, id_col: str, text_col: str, sample: int = SAMPLE_DOCUMENTS) -> SkipChainField:
    """Fit on up to ``sample`` documents with a digit or ``@``, the ones whose ids have the smallest hashes.

    Only hashes are ranked; the texts of the chosen documents alone reach the driver.
    """
    rows = docs.select(F.xxhash64(id_col).alias("rank"), F.col(text_col).cast("string").alias("text"))
    rows = rows.filter(F.regexp_like("text", F.lit("[0-9@]")))
    last = rows.select("rank").orderBy("rank").limit(sample).agg(F.max("rank")).first()[0]
    some = rows.filter(F.col("rank") <= last).limit(sample).collect() if last is not None else []
    return SkipChainField([Tokens.of(r["text"], certain_spans(r["text"])) for r in some])


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """``(id_col, certain, found)``, one row per input row in no set order.

    Both are ``array<struct<kind int, start int, end int>>`` ordered by kind and
    start, in code points with ``end`` exclusive; ``kind`` is a position in
    ``KINDS``.  ``certain`` holds the exact patterns' spans, ``found`` those and
    the field's.  A null or empty text has none; repeated rows repeat; other
    columns are ignored; an empty table gives no rows.
    """
    field = docs.sparkSession.sparkContext.broadcast(fit_field(docs, id_col, text_col, sample))
    span = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_text"):
            certain: list[list] = [[] for _ in range(batch.num_rows)]
            found: list[list] = [[] for _ in range(batch.num_rows)]
            possible = pc.fill_null(pc.match_substring_regex(batch["_text"], "[0-9@]"), False)
            for i in np.flatnonzero(possible.to_numpy(zero_copy_only=False)).tolist():
                text = batch["_text"][i].as_py()
                spans = certain_spans(text)
                both = sorted(spans + field.value.added_spans(text, spans))
                certain[i] = [dict(zip(("kind", "start", "end"), s, strict=True)) for s in sorted(spans)]
                found[i] = [dict(zip(("kind", "start", "end"), s, strict=True)) for s in both]
            yield pa.RecordBatch.from_arrays(
                [batch["_id"], pa.array(certain, span), pa.array(found, span)], names=[id_col, "certain", "found"]
            )

    rows = docs.select(docs[id_col].alias("_id"), docs[text_col].cast("string").alias("_text"))
    kind = "array<struct<kind:int,start:int,end:int>>"
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema['_id'].dataType.simpleString()}, certain {kind}, found {kind}")
