"""Pack tokenized documents into sequences of a fixed length.

Method: bounded-space online best-fit.  Each packing task keeps a fixed number
of open sequences.  A bitset holds one bit for each amount of free space that an
open sequence has, so the tightest one that still takes a piece is the lowest
set bit at or above the piece's length.  When too many are open, the fullest
closes first.

Rows are dealt to the packing tasks by a hash, about the same amount to each, so
the work is spread at any size and each task leaves at most its last open
sequences part-filled.  Whole documents are dealt as texts and tokenized where
they are packed, so their token ids are never shuffled or stored on the way.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm.arrow_text import text_slices
from mailyard.llm.byte_bpe import ByteBpe
from mailyard.llm.files import read_bytes
from mailyard.llm.work_tables import written

#: Words repeat, so larger slices of text have fewer distinct ones to segment, but arrays over a slice's tokens take
#: some ten times its size.
SLICE_BYTES = 1 << 20
#: Placed pieces that leave a worker at a time; with their ids, 4 MB at 1024 tokens each.
ROWS_OUT = 1000
#: Text that a task tokenizes and packs: little enough to sort in memory, enough to fill nearly all sequences.
TEXT_BYTES_PER_TASK = 32 << 20
#: What a row takes in a sort beside its text.
ROW_BYTES = 64
#: Sequences that a task keeps open.
MAX_OPEN = 4096
Batches = Iterator[pa.RecordBatch]
_VOCABULARIES: dict[int, ByteBpe] = {}


def _vocabulary(ranks: bytes) -> ByteBpe:
    """The worker's copy of a vocabulary, made once."""
    key = hash(ranks)
    if key not in _VOCABULARIES:
        _VOCABULARIES[key] = ByteBpe(ranks)
    return _VOCABULARIES[key]


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(docs[id_col].alias("_id"), docs[text_col].cast("string").alias("_text"))


def _piece_schema(rows: DataFrame, id_col: str) -> str:
    id_type = rows.schema["_id"].dataType.simpleString()
    return f"`{id_col}` {id_type}, piece int, start long, length long, ids binary"


def _tokenizer(
    spark: SparkSession, vocabulary_path: str, end_id: int, capacity: int, id_col: str
) -> Callable[[Batches], Batches]:
    """What turns batches of ``(_id, _text)`` into pieces within a task."""
    vocabulary = spark.sparkContext.broadcast(read_bytes(vocabulary_path))

    def run(batches: Batches) -> Batches:
        bpe = _vocabulary(vocabulary.value)
        for batch in text_slices(batches, "_text", SLICE_BYTES):
            ids, count = bpe.ids(batch["_text"])
            flat = np.insert(ids.astype("<u4"), np.cumsum(count), end_id)
            total = count + 1
            pieces = -(-total // capacity)
            row = np.repeat(np.arange(len(total)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            end = total[row] - capacity * (pieces[row] - 1 - piece)
            start = np.maximum(end - capacity, 0)
            start[piece == 0] = 0
            cuts = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int32) * 4
            packed = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(cuts), pa.py_buffer(flat)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["_id"].take(pa.array(row)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(start),
                    pa.array(end - start),
                    packed,
                ],
                names=[id_col, "piece", "start", "length", "ids"],
            )

    return run


def tokenize_pieces(
    docs: DataFrame,
    vocabulary_path: str,
    end_id: int,
    capacity: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Token ids of each document, cut into pieces that fit a sequence.

    Returns ``(id_col, piece int, start long, length long, ids binary)``.  ``ids``
    holds the piece's ids as little-endian unsigned 32-bit numbers.  A document is
    its text's ids and ``end_id``.  One longer than ``capacity`` is cut from its
    end into full pieces, so only its first may be shorter.  A null or empty text
    is one piece holding ``end_id`` alone; repeated rows give repeated pieces;
    other columns are ignored; an empty table gives no rows.
    """
    rows = _texts(docs, id_col, text_col)
    run = _tokenizer(docs.sparkSession, vocabulary_path, end_id, capacity, id_col)
    return rows.mapInArrow(run, _piece_schema(rows, id_col))


class BestFit:
    """Bounded-space online best-fit: ``place`` gives each piece a sequence and an offset."""

    def __init__(self, capacity: int, max_open: int, first: int = 0, step: int = 1):
        self.capacity, self.max_open, self.step = capacity, max_open, step
        self.next = first
        self.free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.bits = 0
        self.open = 0

    def _take(self, space: int) -> int:
        bins = self.free[space]
        sequence = bins.pop()
        if not bins:
            self.bits ^= 1 << space
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        if not 0 < length <= self.capacity:
            raise ValueError(f"a piece of {length} tokens does not fit {self.capacity}")
        fits = self.bits >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.next
            self.next += self.step
        left = space - length
        if left:
            self.free[left].append(sequence)
            self.bits |= 1 << left
            self.open += 1
            if self.open > self.max_open:
                self._take((self.bits & -self.bits).bit_length() - 1)
        return sequence, self.capacity - space


def _dealt(rows: DataFrame, tasks: int) -> DataFrame:
    """``rows`` in ``tasks`` partitions, each in a fixed order.

    Places depend on a row's task and on the order; a hash fixes both and keeps long and short pieces mixed.
    """
    mixed = F.xxhash64(*rows.columns)
    return rows.repartition(tasks, mixed).sortWithinPartitions(mixed, *rows.columns)


def _placed(batches: Batches, capacity: int, max_open: int, tasks: int) -> Batches:
    """One task's pieces with ``sequence_id`` and ``offset``, placed in the order they come."""
    from pyspark import TaskContext

    packer = BestFit(capacity, max_open, TaskContext.get().partitionId(), tasks)
    for batch in batches:
        places = np.array([packer.place(n) for n in batch["length"].to_pylist()], np.int64).reshape(-1, 2)
        placed = pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(places[:, 0].copy()), pa.array(places[:, 1].copy())],
            names=[*batch.schema.names, "sequence_id", "offset"],
        )
        for start in range(0, placed.num_rows, ROWS_OUT):
            yield placed.slice(start, ROWS_OUT)


def best_fit_pack(
    pieces: DataFrame, capacity: int = 1024, max_open: int = MAX_OPEN, pieces_per_task: int = 200_000
) -> DataFrame:
    """Give each row of ``pieces`` its place: ``sequence_id long`` and ``offset long``.

    ``pieces`` has a column ``length`` (1 to ``capacity``; anything else raises an
    error) and any others, which stay.  Within a sequence the pieces lie end to
    end from 0.  ``sequence_id`` has gaps.  ``pieces`` is written to the work
    folder first.  Rows are dealt by their hash and sorted by it, so the same pieces get
    the same places in every run.
    """
    fixed = written(pieces, "pieces")
    tasks = max(1, math.ceil(fixed.count() / pieces_per_task))

    def run(batches: Batches) -> Batches:
        return _placed(batches, capacity, max_open, tasks)

    out = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return _dealt(fixed, tasks).mapInArrow(run, f"{out}, sequence_id long, offset long")


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    end_id: int = 2,
    capacity: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize and pack whole documents.

    Returns ``(id_col, piece, start, length, ids, ids_crc32, sequence_id, offset)``:
    where each piece comes from, its token ids (see :func:`tokenize_pieces`) with a
    checksum, and where they go.  A sequence is its pieces' ids in order of ``offset``.
    The same documents get the same places in every run.  ``docs`` is read twice, first
    for the size of its texts.
    """
    rows = _texts(docs, id_col, text_col)
    size = F.coalesce(F.octet_length("_text"), F.lit(0)).cast("long") + ROW_BYTES
    tasks = max(1, math.ceil((rows.agg(F.sum(size)).first()[0] or 0) / TEXT_BYTES_PER_TASK))
    tokenize = _tokenizer(docs.sparkSession, vocabulary_path, end_id, capacity, id_col)

    def run(batches: Batches) -> Batches:
        return _placed(tokenize(batches), capacity, MAX_OPEN, tasks)

    packed = _dealt(rows, tasks).mapInArrow(run, f"{_piece_schema(rows, id_col)}, sequence_id long, offset long")
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(f"`{id_col}`", "piece", "start", "length", "ids", checksum, "sequence_id", "offset")
