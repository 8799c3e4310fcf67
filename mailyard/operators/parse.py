"""The parse job: raw message bytes to stored message columns.

Each raw message is parsed once, in Python, inside ``mapInArrow`` so that the
bytes cross the JVM/Python boundary in Arrow batches and never as single rows.
Everything around it (cleaning keys, de-duplicating, the send-time parse,
routing rejects) is built-in Spark.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from mailyard.functions import mime
from mailyard.functions.dates import with_sent_timestamp
from mailyard.functions.mime import HEADER_FIELDS, attachments, parse_message

# Ship the per-message helpers to executors by value, so Python workers need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(mime)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TEXT_COLUMNS = [*HEADER_FIELDS.keys(), "body", "error"]

PARSE_OUTPUT = StructType(
    [
        StructField("mailbox", StringType(), True),
        StructField("uid", LongType(), True),
        StructField("internal_ts", TimestampType(), True),
        *[StructField(name, StringType(), True) for name in _TEXT_COLUMNS],
    ]
)


#: Bytes of messages that are taken apart at a time.
SLICE_BYTES = 4 << 20


def message_slices(batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most ``max_bytes`` of ``content`` (or one message).

    Parsed messages take many times their size, so a worker's memory depends on
    the slice and not on the number of messages in a batch.
    """
    for batch in batches:
        start = held = 0
        for row, size in enumerate(pc.binary_length(batch.column("content")).to_pylist()):
            if row > start and held + (size or 0) > max_bytes:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size or 0
        if start < batch.num_rows:
            yield batch.slice(start)


def _parse_batches(with_body: bool, keep: tuple[str, ...] = ()):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in message_slices(batches):
            contents = batch.column("content").to_pylist()
            parsed = [parse_message(c, with_body) for c in contents]
            arrays = [batch.column("mailbox"), batch.column("uid"), batch.column("internal_ts")]
            arrays += [pa.array([p[name] for p in parsed], pa.string()) for name in _TEXT_COLUMNS]
            arrays += [batch.column(name) for name in keep]
            yield pa.RecordBatch.from_arrays(arrays, names=[*PARSE_OUTPUT.fieldNames(), *keep])

    return run


def parse_raw(raw: DataFrame, with_body: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse ``(mailbox, uid, internal_ts, content)`` rows.

    Returns the key, ``internal_ts``, the stored message columns, ``sent_ts``
    and ``error`` ('empty message', 'unknown charset' or NULL).  With an
    error every message column is NULL.  ``with_body=False`` skips body
    decoding for jobs that only need headers.  The columns named in ``keep``
    come back unchanged beside the parsed ones.
    """
    schema = StructType([*PARSE_OUTPUT.fields, *(raw.schema[name] for name in keep)])
    parsed = raw.select("mailbox", "uid", "internal_ts", "content", *keep).mapInArrow(
        _parse_batches(with_body, keep), schema
    )
    return with_sent_timestamp(parsed)


STORED_ORDER = [
    "uid",
    "mailbox",
    "to_raw",
    "from_raw",
    "subject",
    "cc_raw",
    "sent",
    "received",
    "body",
    "sent_ts",
]


def stored_rows(parsed: DataFrame) -> DataFrame:
    """Parsed rows that can be stored, in the synced-message column order."""
    return parsed.filter(F.col("error").isNull()).select(*STORED_ORDER)


def reject_rows(parsed: DataFrame) -> DataFrame:
    """Parsed rows that cannot be stored: ``(mailbox, uid, error)``."""
    return parsed.filter(F.col("error").isNotNull()).select("mailbox", "uid", "error")


ATTACHMENTS = StructType(
    [
        StructField("mailbox", StringType()),
        StructField("uid", LongType()),
        StructField("part", IntegerType()),
        StructField("file_name", StringType()),
        StructField("content_type", StringType()),
        StructField("size_bytes", LongType()),
        StructField("sha256", StringType()),
        StructField("content", BinaryType()),
    ]
)


def attached_files(raw: DataFrame, with_content: bool = True) -> DataFrame:
    """One row per attached file of each raw message; ``content`` is left out on request."""
    schema = ATTACHMENTS if with_content else StructType(ATTACHMENTS.fields[:-1])
    names = schema.fieldNames()
    arrow = pa.schema([(f.name, _ARROW[type(f.dataType)]) for f in schema.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in message_slices(batches):
            for mailbox, uid, content in zip(*(batch.column(c).to_pylist() for c in ("mailbox", "uid", "content"))):
                files = [{"mailbox": mailbox, "uid": uid, **file} for file in attachments(content)]
                if files:
                    yield pa.RecordBatch.from_pylist([{n: f[n] for n in names} for f in files], schema=arrow)

    return raw.select("mailbox", "uid", "content").mapInArrow(run, schema)


_ARROW = {StringType: pa.string(), LongType: pa.int64(), IntegerType: pa.int32(), BinaryType: pa.binary()}
