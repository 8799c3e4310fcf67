"""Split replies into the writer's own text, the quoted message and the signature.

The reply's lines are held against those of the message that it answers, so quotes
are found with or without quote marks, in one block or between the writer's lines.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Tasks get these helpers by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTS = ["new_text", "quoted", "signature"]
_MARK = re.compile(r"^(?:>[ \t]?)+")
#: A quoted line that was wrapped anew is known by this many words in a row.
REWRAPPED_WORDS = 4


def _lines(text: str | None) -> list[str]:
    return re.split(r"\r?\n", text or "")


def split_reply(text: str | None, answered: str | None) -> tuple[str, str, str]:
    """New text, quoted text and signature of one reply: non-blank lines, joined by line feeds.

    A line is quoted if the answered message has it, or has it without the quote
    mark in front; a marked line also if its words stand there in a row.  Other
    marked lines are the writer's, and marks without text are blank lines.  The signature follows the last ``-- `` line
    that is not itself quoted.  Quote marks of quoted lines are left out.
    """
    known = {line for line in _lines(answered) if line.strip()}
    words = f" {' '.join((answered or '').split())} "

    def quoted(line: str) -> str | None:
        """The line as the answered message has it, or None."""
        bare = _MARK.sub("", line)
        for form in (line, line[2:] if line.startswith("> ") else line, bare):
            if form in known:
                return form
        own = bare.split()
        return bare if bare != line and len(own) >= REWRAPPED_WORDS and f" {' '.join(own)} " in words else None

    lines = _lines(text)
    marks = [i for i, line in enumerate(lines) if line == "-- "]
    end = next((i for i in reversed(marks) if any(x.strip() and quoted(x) is None for x in lines[i + 1 :])), None)
    if end is None:
        end = marks[-1] if marks and "-- " not in known else len(lines)
    own, old = [], []
    for line in lines[:end]:
        if _MARK.sub("", line).strip():
            form = quoted(line)
            (own if form is None else old).append(line if form is None else form)
    return "\n".join(own), "\n".join(old), "\n".join(x for x in lines[end + 1 :] if x.strip())


def split_replies(replies: DataFrame) -> DataFrame:
    """``(mailbox, uid, new_text, quoted, signature)`` of each row of ``mailbox, uid, text, answered_body``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [split_reply(*pair) for pair in zip(*(batch[c].to_pylist() for c in ("text", "answered_body")), strict=True)]
            parts = [pa.array([row[i] for row in found], pa.string()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([batch["mailbox"], batch["uid"], *parts], names=["mailbox", "uid", *PARTS])

    rows = replies.select("mailbox", "uid", "text", "answered_body")
    return rows.mapInArrow(run, "mailbox string, uid long, new_text string, quoted string, signature string")
