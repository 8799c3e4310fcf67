"""Find and remove passages that documents share.

Method: paragraph MinHash banding.  Texts are cut into short paragraphs at
places that depend only on the words just before them, so a passage gives the
same paragraphs in whatever text it stands.  Each paragraph's 5-word shingles
give a few minimum hashes, one per band; one row to a band keeps recall high
(over 99 % at a similarity of 0.8 with three bands).  Paragraphs that collide in
a band are joined and verified by their exact Jaccard similarity; components of
similar paragraphs are clusters, of which the first occurrence stays.

Paragraphs end with sentences and lines.  Texts without full stops, lists and long
sentences have too few of these, so there a paragraph ends at words chosen by a
hash of the word and the one before it: those with the smallest hash among their
neighbours.

A single repeated sentence is ordinary language.  Only runs of touching repeated
paragraphs with at least ``min_words`` words count as a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.llm.arrow_text import SpanHasher, Words, mix, text_slices, utf8, window_hashes
from mailyard.llm.buckets import compare_in_buckets, due_pairs, joined_to, shared_members
from mailyard.llm.work_tables import small_side, written
from mailyard.operators.components import connected_components

SHINGLE, SIMILARITY, BANDS = 5, 0.8, 3
#: A chosen end has the smallest hash among this many words on either side, so paragraphs keep five words.
NEIGHBOURS = SHINGLE - 1
#: Words are chosen only this far from the end of a sentence or line, which keeps sentences of up to 32 words whole.
QUIET = 16
#: Fewest words in a run of repeated paragraphs.  A repeated passage may lose its ends
#: to the text around it, so this is half of the 50 words looked for.
MIN_WORDS = 25
#: Tables of up to this many 8-byte keys are broadcast; larger ones are joined by a shuffle.
MAX_BROADCAST_KEYS = 3_000_000
#: Paragraphs that hold more than one in this many of all rows are joined by broadcast: there are fewer than this.
MAX_COMMON_KEYS = 20_000

_STOP = np.zeros(256, bool)
_STOP[np.frombuffer(b".!?", np.uint8)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LAST = np.uint64(2**64 - 1)


def _around(pick: np.ufunc, values: np.ndarray, n: int, beyond: int | bool) -> np.ndarray:
    """``pick`` (minimum or maximum) over each value and ``n`` on either side; ``beyond`` lies past the edges."""
    edge = np.full(n, beyond, values.dtype)
    values = np.concatenate([edge, values, edge])
    reach = 1
    while reach < 2 * n + 1:
        step = min(reach, 2 * n + 1 - reach)
        values = pick(values[:-step], values[step:])
        reach += step
    return values


def paragraph_ends(hashes: np.ndarray, closing: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Numbers of the words that end a paragraph.

    ``ends`` marks words that end a sentence or line, ``closing`` those that end a
    text.  An end fewer than five words after the one before does not count.
    """
    stop = np.flatnonzero(ends)
    stop = stop[(np.diff(stop, prepend=-1) >= SHINGLE) | closing[stop]]
    ended = np.zeros(len(hashes), bool)
    ended[stop] = True
    pairs = np.append(_LAST, window_hashes(hashes, 2))
    pairs[_around(np.logical_or, ended, QUIET, True)] = _LAST
    chosen = np.flatnonzero((_around(np.minimum, pairs, NEIGHBOURS, _LAST) == pairs) & (pairs != _LAST))
    # Repeated words may tie within a few words of each other; the first of such a row ends a paragraph.
    chosen = chosen[np.diff(chosen, prepend=-SHINGLE) >= SHINGLE]
    ended[chosen] = True
    return np.flatnonzero(ended)


def cut_paragraphs(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
    """Paragraphs of a slice of texts, each with its place and hashes.

    Paragraphs lie end to end; those of fewer than five words, at the end of a text, are left out.
    """
    data, offsets = utf8(texts)
    data = _LOWER[data]
    words = Words.of(data, offsets)
    count = len(words.starts)
    if not count:
        return {}
    closing = np.zeros(count, bool)
    closing[words.first[1:][words.counts() > 0] - 1] = True
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    ends = closing | _STOP[data[words.ends - 1]]
    ends[:-1] |= breaks[words.starts[1:]] > breaks[words.ends[:-1]]
    hashes = SpanHasher(data)(words.starts, words.ends)
    stop = paragraph_ends(hashes, closing, ends)

    first, last = np.concatenate([[0], stop[:-1] + 1]), stop
    full = np.flatnonzero(last - first + 1 >= SHINGLE)
    first, last = first[full], last[full]
    if not len(first):
        return {}
    windows = window_hashes(hashes, SHINGLE)
    below = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(windows))])
    same = below[last - SHINGLE + 2] - below[first]
    ranges = np.stack([first, last - SHINGLE + 2], 1).ravel()
    text_of = np.repeat(np.arange(len(texts)), words.counts())
    out = {}
    for band in range(BANDS):
        values = np.append(mix(windows ^ np.uint64(0x5851F42D4C957F2D * (band + 1) % 2**64)), _LAST)
        out[f"band{band}"] = np.minimum.reduceat(values, ranges)[::2].view(np.int64)
    raw = data.tobytes()
    parts = [raw[a:b] for a, b in zip(words.starts[first], words.ends[last], strict=True)]
    out["text"] = pa.array(parts, pa.binary())
    row = text_of[first]
    begin = np.where(first == words.first[row], offsets[row], words.starts[first])
    end = np.where(last + 1 == words.first[row + 1], offsets[row + 1], words.starts[np.minimum(last + 1, count - 1)])
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return out | {
        "row": row,
        "part": first - words.first[row],
        "start": chars[begin] - chars[offsets[row]],
        "end": chars[end] - chars[offsets[row]],
        "n_words": last - first + 1,
        "same": same.view(np.int64),
    }


def paragraphs(docs: DataFrame) -> DataFrame:
    """The table of paragraphs of ``(id, text)`` rows; ``part`` is the number of the first word."""
    names = ["part", "start", "end", "n_words", "same", *(f"band{b}" for b in range(BANDS))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            if found := cut_paragraphs(batch["text"]):
                columns = [pa.array(found[n], pa.int64()) for n in names]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(found["row"])), *columns, found["text"]], names=["id", *names, "text"]
                )

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(run, f"id {id_type}, {', '.join(f'{n} long' for n in names)}, text binary")


def similar_texts(table: pa.Table) -> pa.Table | None:
    """One link for each text that a Jaccard similarity of 0.8 or more joins to an earlier one, directly or not."""
    words = [t.split() for t in table["text"].to_pylist()]
    code: dict[tuple, int] = {}
    sets = [[code.setdefault(s, len(code)) for s in set(zip(*(w[i:] for i in range(SHINGLE)), strict=False))] for w in words]
    shared, size = shared_members(sets, len(code)), np.array([len(s) for s in sets])
    alike = shared >= SIMILARITY * (size[:, None] + size[None, :] - shared) - 1e-4
    linked = alike & due_pairs(table["side"].to_numpy())
    group = joined_to(linked | linked.T, np.arange(len(sets)))
    rows = np.flatnonzero(group != np.arange(len(sets)))
    same = table["same"].to_numpy()
    return pa.table({"a": same[rows], "b": same[group[rows]]}) if len(rows) else None


def _touching(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last number of each run of touching ranges, sorted by ``begin``, and the run's end."""
    reach = np.maximum.accumulate(end)
    opens = np.flatnonzero(np.append(True, begin[1:] > reach[:-1])[: len(begin)])
    shuts = np.append(opens[1:], len(begin))[: len(opens)] - 1
    return opens, shuts, reach[shuts]


def join_passages(ids: pa.Array, found: pa.ListArray, min_words: int) -> list[pa.Array]:
    """Columns of :func:`repeated_passages` from each document's repeated parts, sorted by place."""
    parts = found.flatten()
    part, n_words, start, end = (parts.field(n).to_numpy() for n in ("part", "n_words", "start", "end"))
    first, near = (parts.field(n).to_numpy(zero_copy_only=False) for n in ("first", "near"))
    # Documents lie far apart on one line, so ranges of two never touch.
    row = np.repeat(np.arange(len(found)), found.value_lengths().to_numpy())
    far = row << 32
    opens, shuts, stop = _touching(start + far, end + far)
    length = np.maximum.accumulate(part + n_words + far)[shuts] - (part + far)[opens]
    long = length >= min_words

    # A near copy that holds the first occurrence of other repeated words is not cut whole.
    kept = np.flatnonzero(first)
    inside = np.append((end + far)[kept], np.iinfo(np.int64).max)[np.searchsorted((start + far)[kept], start + far)]
    cut = np.flatnonzero(~first & ~(near & (inside <= end + far)))
    cut_opens, _, cut_stop = _touching((start + far)[cut], (end + far)[cut])
    cut_opens = cut[cut_opens]
    passage = np.searchsorted(opens, cut_opens, "right") - 1
    used = long[passage]
    ranges = [pa.array(start[cut_opens][used]), pa.array((cut_stop - far[cut_opens])[used])]
    n_cuts = np.bincount(passage, minlength=len(opens))[long]
    opens, stop = opens[long], stop[long]
    return [
        ids.take(pa.array(row[opens])),
        pa.array(start[opens]),
        pa.array(stop - far[opens]),
        pa.array(length[long]),
        parts.field("first_id").take(pa.array(opens)),
        pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(n_cuts)).astype(np.int32)), pa.StructArray.from_arrays(ranges, names=["start", "end"])
        ),
    ]


def first_places(found: DataFrame, clusters: DataFrame) -> DataFrame:
    """``(same, n, _first)``: each text of a repeated cluster, its occurrences, and the cluster's first place.

    Occurrences are counted for each text before clusters are joined, so no task gets all places of a common one.
    """
    texts = found.groupBy("same").agg(F.min(F.struct("id", "part", "same")).alias("_first"), F.count(F.lit(1)).alias("n"))
    texts = texts.join(clusters.withColumnRenamed("node", "same"), "same", "left")
    texts = written(texts.withColumn("cluster", F.coalesce("component", "same")), "paragraph_texts")
    first = texts.groupBy("cluster").agg(F.min("_first").alias("_first"), F.sum("n").alias("total"))
    first = first.filter("total > 1").drop("total")
    return written(texts.select("same", "n", "cluster").join(first, "cluster").drop("cluster"), "first_places")


def joined_on_common_key(rows: DataFrame, facts: DataFrame, key: str, common: int) -> DataFrame:
    """``rows`` with the ``facts`` of their key, which has ``n`` rows.

    Facts of keys with more than ``common`` rows go to every task; only rows of other keys are shuffled.
    """
    often = F.broadcast(facts.filter(F.col("n") > common))
    rest = rows.join(often.select(key), key, "left_anti").join(facts.filter(F.col("n") <= common), key)
    return rows.join(often, key).unionByName(rest)


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """One row for each passage of a document that also occurs elsewhere.

    Returns ``(id_col, start, end, n_words, first_id, removed)``: the passage's
    place in code points (``end`` exclusive), the smallest id of a document that
    holds its first repeated part, and the ranges to cut, ``array<struct<start, end>>``.
    Words are cut only where an earlier place, by id and position, holds them or a near copy.
    In texts without full stops, some 98 in 100 of the shared passages of 50 words are found,
    and practically all of 60.  Next to a full stop of the text around it, a passage that
    starts or ends within a sentence may lose 16 words more there.
    Documents without a repeated passage, null, empty and very short texts, and
    rows with a null id have no rows; repeated rows count once; an empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).filter("id is not null")
    table = written(paragraphs(texts), "paragraphs")
    bands = F.array(*(F.col(f"band{b}") for b in range(BANDS)))
    values = table.select(F.explode(bands).alias("band")).groupBy("band").agg(F.count(F.lit(1)).alias("n"))
    values = written(values.filter("n > 1").select("band"), "repeated_bands")
    place = ["id", "part", "start", "end", "n_words", "same"]
    hits = table.select(*place, F.explode(bands).alias("band")).join(small_side(values, MAX_BROADCAST_KEYS), "band")
    hits = written(hits, "colliding_paragraphs")

    # Equal paragraphs need no check; different ones in one band do, one text for each.
    variants = hits.select("band", "same").distinct()
    mixed = variants.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("band")
    variants = written(variants.join(mixed, "band"), "paragraph_variants")
    wanted = small_side(written(variants.select("same").distinct(), "compared_paragraphs"), MAX_BROADCAST_KEYS)
    wanted = table.select("same", "text").join(wanted, "same", "left_semi").groupBy("same").agg(F.min("text").alias("text"))
    links = compare_in_buckets(variants.join(wanted, "same"), "band", "same", similar_texts, "a long, b long")
    links = written(links.distinct(), "paragraph_links")
    clusters = connected_components(links.select(F.explode(F.array("a", "b")).alias("node")), links)

    found = written(hits.select(*place).distinct(), "repeated_paragraphs")
    found = joined_on_common_key(found, first_places(found, clusters), "same", found.count() // MAX_COMMON_KEYS)
    found = found.select(
        "id",
        F.struct(
            "part",
            "n_words",
            "start",
            "end",
            F.col("_first.id").alias("first_id"),
            (F.struct("id", "part") == F.struct("_first.id", "_first.part")).alias("first"),
            (F.col("same") != F.col("_first.same")).alias("near"),
        ).alias("found"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(join_passages(batch["id"], batch["found"], min_words), names=names)

    names = [id_col, "start", "end", "n_words", "first_id", "removed"]
    id_type = texts.schema["id"].dataType.simpleString()
    return found.groupBy("id").agg(F.sort_array(F.collect_list("found")).alias("found")).mapInArrow(
        run,
        f"`{id_col}` {id_type}, start long, end long, n_words long, first_id {id_type}, removed array<struct<start: long, end: long>>",
    )


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """``docs`` with repeated passages cut from the text; every row and column stays."""
    found = repeated_passages(docs, id_col, text_col, min_words)
    cuts = found.filter(F.size("removed") > 0).groupBy(F.col(id_col).alias("id"))
    cuts = cuts.agg(F.array_sort(F.flatten(F.collect_list("removed"))).alias("cuts"))
    cuts = small_side(written(cuts, "passage_cuts"), MAX_BROADCAST_KEYS // 15)
    # The row is one column here, so its own names never meet those used below.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(id_col).alias("id"))
    text = F.col("row")[text_col]

    def keep(done, cut):
        part = F.substring(text, done["at"] + 1, (cut["start"] - done["at"]).cast("int"))
        return F.struct(cut["end"].cast("int").alias("at"), F.concat(done["kept"], part).alias("kept"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))
    rest = F.aggregate("cuts", start, keep, lambda d: F.concat(d["kept"], F.substring(text, d["at"] + 1, F.length(text))))
    shortened = F.when(F.col("cuts").isNull(), text).otherwise(rest)
    return rows.join(cuts, "id", "left").select(
        *(shortened.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns)
    )
