"""SentencePiece encoding and decoding of whole texts.

Method: distinct-chunk table.  SentencePiece marks each space; when no piece of
the model has anything before a marker, pieces cannot cross from one word into
the next, so each distinct marked word is segmented once per worker and the ids
are joined back by position (see :mod:`.chunk_table`).  The model is checked for
that property, for identity normalisation and for the marker in front of the
text; a model without them is applied to whole texts, with the same result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from mailyard.llm.arrow_text import text_slices
from mailyard.llm.chunk_table import ChunkTable
from mailyard.llm.files import read_bytes

#: Texts whose spaces are not plain single separators, or that hold the marker itself.
_UNEVEN_SPACES = "^ |  | $|▁"
#: Words repeat, so larger slices of text have fewer distinct ones.
SLICE_BYTES = 2 << 20
_TABLES: dict[int, tuple] = {}


def words_are_independent(model: bytes) -> bool:
    """Whether the model segments every space-separated word by itself."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    norm, kinds = proto.normalizer_spec, proto.trainer_spec.ModelType
    return (
        proto.trainer_spec.model_type in (kinds.Value("BPE"), kinds.Value("UNIGRAM"))
        and not proto.trainer_spec.treat_whitespace_as_suffix
        and norm.add_dummy_prefix
        and norm.escape_whitespaces
        and not norm.remove_extra_whitespaces
        and not norm.precompiled_charsmap
        and not any(re.search("[^▁]▁", p.piece) or p.type == p.USER_DEFINED for p in proto.pieces)
    )


def _codec(model: bytes, by_words: bool):
    """The worker's processor and chunk table for a model, made once."""
    key = hash(model)
    if key not in _TABLES:
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)

        def encode(texts: list[str]) -> list[list[int]]:
            return processor.encode(texts, num_threads=1) if texts else []

        _TABLES[key] = processor, ChunkTable(encode, _UNEVEN_SPACES if by_words else "")
    return _TABLES[key]


def encode_documents(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = True
) -> DataFrame:
    """Ids of each whole text and, with ``decode``, the text that they decode to.

    Returns ``(id_col, ids array<int>, decoded string)``, one row per input row
    in no set order.  Begin and end ids are not added and nothing is sampled.  A
    null or empty text has no ids and decodes to the empty string; repeated rows
    give repeated rows; other columns are ignored; an empty table gives no rows.
    The model file (some hundred kilobytes) is read once and sent with the tasks.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_bytes(model_path))
    by_words = words_are_independent(model.value)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor, table = _codec(model.value, by_words)
        for batch in text_slices(batches, "_text", SLICE_BYTES):
            ids = table.ids(batch["_text"])
            back = processor.decode(ids.to_pylist()) if decode else [None] * len(ids)
            yield pa.RecordBatch.from_arrays(
                [batch["_id"], ids, pa.array(back, pa.string())], names=[id_col, "ids", "decoded"]
            )

    rows = docs.select(docs[id_col].alias("_id"), docs[text_col].cast("string").alias("_text"))
    id_type = rows.schema["_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {id_type}, ids array<int>, decoded string")
