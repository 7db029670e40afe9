"""Removal of long repeated byte strings, found by the hashes of their first 200 bytes.

A position is repeated when its suffix shares its first 200 bytes with the
suffix of another position. Suffixes are ordered by a 64-bit hash of those
bytes and then by position: equal beginnings are neighbours, and the nearest
smaller position in that order is an earlier match. How far a match goes beyond
200 bytes isn't measured, and strings of equal hashes are taken for equal.

Most suffixes never enter that order. The smallest hash among the 64-byte
strings of a 200-byte window is its anchor, which copies of the window share,
and the windows around one anchor form a segment:

1. Segments are matched by anchor. One whose anchor occurs once has no repeats.
   One that equals an earlier segment in full is a copy.
2. Only segments whose anchor also stands in different text are opened, and
   their windows take part in the suffix order one by one.

Tasks combine equal keys before anything is shuffled, so that a string which
half of all documents share arrives once per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.components import saved
from eventlens.llm.textbytes import Slice, dealt, gathered, prefix_sums, slices, span_hashes, spread
from eventlens.session import table_path

MIN_BYTES = 200
# At most so many span rows, of some 30 bytes, are broadcast to the texts; beyond that, the texts are shuffled.
BROADCAST_SPANS = 1 << 21

_ANCHOR = 64
_RUN = 1 << 19
_NO_ID = -(1 << 63)

Batches = Iterator[pa.RecordBatch]

# Where something starts, and how many windows of the minimum length start from there on.
_PLACE = {"id": np.int64, "start": np.int64, "windows": np.int32}
_ENTRY = {"key": np.uint64, "whole": np.uint64, "many": np.uint8, **_PLACE}
_PACKED = "shard int, key binary, whole binary, many binary, id binary, start binary, windows binary"
_FOUND = "shard int, many binary, id binary, start binary, windows binary"


def _segments(part: Slice, size: int) -> tuple[np.ndarray, ...]:
    """For each anchor of a slice: its hash, the hash of its whole segment, the first window, and their number."""
    grams = len(part.data) - _ANCHOR + 1
    if len(part.data) < size:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    sums, place = prefix_sums(part.data), np.arange(grams)
    hashes = span_hashes(sums, place, place + _ANCHOR)
    # The hash above the position: the minimum is the leftmost of the smallest hashes.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | place.astype(np.uint64)
    width, reach = size - _ANCHOR + 1, 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    if reach < width:
        least = np.minimum(least[:len(least) - width + reach], least[width - reach:])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.searchsorted(part.offsets, np.arange(len(anchor)), "right") - 1
    inside = part.offsets[text + 1] >= np.arange(len(anchor)) + size
    joined = inside[1:] & inside[:-1] & (anchor[1:] == anchor[:-1]) & (text[1:] == text[:-1])
    first = np.flatnonzero(inside & np.concatenate(([True], ~joined)))
    last = np.flatnonzero(inside & np.concatenate((~joined, [True])))
    at = anchor[first]
    return hashes[at], span_hashes(sums, first, last + size) + (at - first).astype(np.uint64), first, last - first + 1


def _starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where a new combination of keys begins."""
    new = np.zeros(len(sorted_keys[0]), bool)
    new[:1] = True
    for keys in sorted_keys:
        new[1:] |= keys[1:] != keys[:-1]
    return new


def _combined(held: list[tuple], shards: int) -> Iterator[pa.RecordBatch]:
    """Entries of one run by key, each with its first place; later copies are passed on as found."""
    key, whole, many, ids, start, windows = (np.concatenate(x) for x in zip(*held))
    order = np.lexsort((start, ids, whole, key))
    key, whole, many, ids, start, windows = (x[order] for x in (key, whole, many, ids, start, windows))
    new = _starts(key, whole)
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(key)))
    columns = {"key": key[first], "whole": whole[first],
               "many": ((counts > 1) | (np.maximum.reduceat(many, first) > 0)).astype(np.uint8),
               "id": ids[first], "start": start[first], "windows": windows[first].astype(np.int32)}
    yield dealt(columns, spread(columns["key"], shards), shards)
    if not new.all():
        place = {"id": ids[~new], "start": start[~new], "windows": windows[~new].astype(np.int32)}
        passed = dealt(place, spread(place["start"], shards), shards)
        empty = pa.nulls(len(passed), pa.binary())
        yield pa.RecordBatch.from_arrays([passed.column(0), empty, empty, empty, *passed.columns[1:]],
                                         ["shard", *_ENTRY])


def _runs(entries: Callable[[pa.RecordBatch], Iterator[tuple]], shards: int) -> Callable[[Batches], Batches]:
    def emit(batches: Batches) -> Batches:
        held, total = [], 0
        for batch in batches:
            for found in entries(batch):
                if len(found[0]):
                    held.append(found)
                    total += len(found[0])
                if total >= _RUN:
                    yield from _combined(held, shards)
                    held, total = [], 0
        if held:
            yield from _combined(held, shards)
    return emit


def _segment_entries(size: int) -> Callable[[pa.RecordBatch], Iterator[tuple]]:
    def entries(batch: pa.RecordBatch) -> Iterator[tuple]:
        ids = batch.column(0).to_numpy()
        for part in slices(batch.column(1)):
            key, whole, first, windows = _segments(part, size)
            text = np.searchsorted(part.offsets, first, "right") - 1
            yield key, whole, np.zeros(len(key), np.uint8), ids[part.first + text], first - part.offsets[text], windows
    return entries


def _window_entries(size: int) -> Callable[[pa.RecordBatch], Iterator[tuple]]:
    """Every window of the opened segments of each text, with the hash that places it in the suffix order."""
    def entries(batch: pa.RecordBatch) -> Iterator[tuple]:
        ids, opened = batch.column(0).to_numpy(), batch.column(2)
        for part in slices(batch.column(1)):
            mine = opened.slice(part.first, part.last - part.first)
            text = np.repeat(np.arange(len(mine)), np.diff(mine.offsets.to_numpy()))
            fields = mine.flatten()
            start, windows, many = (fields.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            end = part.offsets[text + 1] - part.offsets[text] - size + 1
            windows = np.clip(end - start, 0, windows)
            at = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows - start, windows)
            text, many = np.repeat(text, windows), np.repeat(many.astype(np.uint8), windows)
            first = part.offsets[text] + at
            hashes = span_hashes(prefix_sums(part.data), first, first + size)
            yield hashes, np.zeros(len(at), np.uint64), many, ids[part.first + text], at, np.ones(len(at), np.int64)
    return entries


def _matched(shards: int, keep_first: bool, opening: bool) -> Callable[[pa.Table], pa.Table]:
    """Places with an earlier match, and with any other match unless the first of all is kept.

    With ``opening``, also the segments that must be looked into: their
    ``many`` is filled, and tells whether other segments equal them.
    """
    def match(table: pa.Table) -> pa.Table:
        key, whole, many, ids, start, windows = gathered(table.filter(table.column("key").is_valid()), _ENTRY)
        passed = gathered(table.filter(table.column("key").is_null()), _PLACE)
        order = np.lexsort((start, ids, whole, key))
        key, whole, many, ids, start, windows = (x[order] for x in (key, whole, many, ids, start, windows))
        new = _starts(key, whole)
        out = []
        if len(key):
            first = np.flatnonzero(new)
            counts = np.diff(np.append(first, len(key)))
            repeated = (counts > 1) | (np.maximum.reduceat(many, first) > 0)
            found = ~new if keep_first else np.repeat(repeated, counts)
            passed = [np.concatenate((x, y[found])) for x, y in zip(passed, (ids, start, windows))]
            if opening:
                group = np.cumsum(_starts(key)[first]) - 1
                several = np.bincount(group)[group] > 1
                pick = first[several]
                out.append(dealt({"many": repeated[several].astype(np.uint8), "id": ids[pick], "start": start[pick],
                                  "windows": windows[pick]}, spread(ids[pick], shards), shards))
        place = dealt(dict(zip(_PLACE, passed)), spread(passed[0], shards), shards)
        out.append(pa.RecordBatch.from_arrays([place.column(0), pa.nulls(len(place), pa.binary()), *place.columns[1:]],
                                              ["shard", "many", *_PLACE]))
        return pa.Table.from_batches(out)
    return match


def _opened(table: pa.Table) -> pa.Table:
    """Segments to look into, listed per text."""
    many, ids, start, windows = gathered(table, {"many": np.uint8, **_PLACE})
    order = np.lexsort((start, ids))
    first = np.flatnonzero(_starts(ids[order]))
    fields = [pa.array(x[order]) for x in (start, windows.astype(np.int64), many.astype(np.int64))]
    items = pa.StructArray.from_arrays(fields, ["start", "windows", "many"])
    return pa.table({"id": ids[order][first],
                     "spans": pa.ListArray.from_arrays(pa.array(np.append(first, len(ids)).astype(np.int32)), items)})


def _spans(size: int) -> Callable[[pa.Table], pa.Table]:
    """Maximal runs of bytes to remove, listed per text."""
    def merge(table: pa.Table) -> pa.Table:
        ids, start, windows = gathered(table, _PLACE)
        order = np.lexsort((start, ids))
        ids, start, end = ids[order], start[order], (start + windows + size - 1)[order]
        text = np.cumsum(_starts(ids))
        # Ends so far within the text: texts are kept apart by an offset above any length.
        far = np.int64(end.max() + 1) if len(end) else np.int64(1)
        reach = np.maximum.accumulate(end + text * far)
        first = np.flatnonzero(np.concatenate(([True], (start + text * far)[1:] > reach[:-1]))) if len(ids) else text
        last = np.append(first[1:], len(ids)) - 1 if len(ids) else first
        items = pa.StructArray.from_arrays(
            [pa.array(start[first]), pa.array(reach[last] - text[last] * far)], ["start", "end"])
        texts = np.flatnonzero(_starts(ids[first]))
        return pa.table({"id": ids[first][texts],
                         "spans": pa.ListArray.from_arrays(pa.array(np.append(texts, len(first)).astype(np.int32)),
                                                           items)})
    return merge


def _cut(batches: Batches) -> Batches:
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, found in zip(batch.column(1), batch.column(2).to_pylist()):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            found = [(x["start"], min(x["end"], len(data))) for x in found or () if x["start"] < len(data)]
            edges = [0, *(edge for span in found for edge in span), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])) if found else data)
            removed.append(len(data) - len(kept[-1]))
            spans.append(len(found))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
            ["id", "kept", "n_removed", "n_spans"])


def _with_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Texts joined with their spans: by broadcast while these are few, else by a shuffle."""
    size = spans.agg(F.sum(F.size("spans") + 1)).first()[0] or 0
    return texts.join(F.broadcast(spans) if size <= BROADCAST_SPANS else spans, "id", how)


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   min_bytes: int = MIN_BYTES, keep_first: bool = True) -> DataFrame:
    """Per row: ``id``, ``kept`` (the bytes that remain), ``n_removed`` and ``n_spans`` (maximal removed runs).

    Texts are taken as UTF-8 bytes; a byte goes when a string of ``min_bytes``
    bytes that covers it also starts earlier, by id and position, in the same
    or another text. Without ``keep_first`` it goes when the string starts
    anywhere else, so the first copy goes too. Matches never cross texts and
    are judged on the input. Null texts are empty. Rows that repeat an id,
    or have none, count as one document: what repeats in one of them is cut
    from each. Other columns are ignored. ``min_bytes`` is 100 or more.
    """
    if min_bytes < 100:
        raise ValueError("min_bytes must be at least 100")
    texts = documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("id"),
                             F.col(text_column).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // (64 * _RUN)
    segments = saved(texts.mapInArrow(_runs(_segment_entries(min_bytes), shards), _PACKED).groupBy("shard")
                     .applyInArrow(_matched(shards, keep_first, True), _FOUND))
    opened = saved(segments.where("many is not null").groupBy("shard").applyInArrow(
        _opened, "id long, spans array<struct<start:long,windows:long,many:long>>"))
    windows = (_with_spans(texts, opened, "inner").select("id", "text", "spans")
               .mapInArrow(_runs(_window_entries(min_bytes), shards), _PACKED).groupBy("shard")
               .applyInArrow(_matched(shards, keep_first, False), _FOUND))
    spans = saved(segments.where("many is null").union(windows).groupBy("shard").applyInArrow(
        _spans(min_bytes), "id long, spans array<struct<start:long,end:long>>"))
    return (_with_spans(texts, spans, "left").select("id", "text", "spans")
            .mapInArrow(_cut, "id long, kept binary, n_removed long, n_spans long")
            .withColumn("id", F.nullif("id", F.lit(_NO_ID))))


def run_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of all documents without any string of 200 bytes that occurs more than once."""
    cut = remove_repeats(spark.read.parquet(table_path(tables_dir, "documents")), keep_first=False)
    return cut.select(F.col("id").alias("doc_id"), (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"),
                      "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
