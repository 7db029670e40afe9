"""Whole Arrow text columns as flat UTF-8 bytes, with words and hashes computed for many rows at once.

Tasks that hash every word or n-gram of a corpus work on slices of a column:
one byte array with the offsets of its rows. Nothing is done per character or
per word in Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from zstandard import ZstdCompressor, ZstdDecompressor

SLICE_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Words are runs of anything but space, tab, newline, vertical tab, form feed and carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False


class Slice(NamedTuple):
    """Rows ``first`` to ``last`` (exclusive) of a batch: their bytes and each row's offset in them."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Split a string or binary column into runs of whole rows of about ``size`` bytes; nulls count as empty."""
    if not len(column):
        return
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)
                                  else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)
    ends = ends[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
        yield Slice(first, last, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), _BASE)
        steps[0] = 1
        _powers = np.cumprod(steps)
        steps[1:] = _BASE_INVERSE
        _inverse_powers = np.cumprod(steps)
    return _powers, _inverse_powers


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of ``data``, from which :func:`span_hashes` gets the hash of any span."""
    powers, _ = _tables(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``[start, end)``; equal bytes give equal hashes wherever they stand."""
    _, inverse = _tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def spans(kept: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true bytes that don't cross rows: starts, ends, and the first run of each row."""
    starts, lasts = kept.copy(), kept.copy()
    starts[1:] &= ~kept[:-1]
    lasts[:-1] &= ~kept[1:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(kept))]
    starts[inner] = kept[inner]
    lasts[inner - 1] = kept[inner - 1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(lasts) + 1, np.searchsorted(starts, offsets)


def word_hashes(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a slice, A-Z taken as a-z, and the index of each row's first word (one more at the end)."""
    data = LOWER[part.data]
    starts, ends, rows = spans(NOT_SPACE[data], part.offsets)
    return span_hashes(prefix_sums(data), starts, ends), rows


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` neighbouring words, in the order of their first words."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = words[:count].copy()
    for step in range(1, n):
        out *= np.uint64(0x9FB21C651E98DF25)
        out += words[step:step + count]
    return mix(out)


def planes(values: np.ndarray) -> bytes:
    """Integers as bytes, all lowest bytes first: steady high bytes then compress to nothing."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    """The integers that :func:`planes` wrote."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def spread(keys: np.ndarray, shards: int) -> np.ndarray:
    """A shard from 0 to ``shards`` - 1 for each key, evenly for any set of distinct keys."""
    return ((mix(keys.astype(np.uint64)) >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def squeezed(values: np.ndarray) -> bytes:
    """Integers as a zstd frame; wide ones by their differences, which are small where they ascend."""
    return ZstdCompressor(level=1).compress(planes(np.diff(values, prepend=values.dtype.type(0))
                                                   if values.itemsize == 8 else values))


def from_squeezed(data: bytes, kind: type) -> np.ndarray:
    """The integers that :func:`squeezed` wrote."""
    values = from_planes(ZstdDecompressor().decompress(data), kind)
    return np.cumsum(values, dtype=kind) if values.itemsize == 8 else values


def dealt(columns: dict[str, np.ndarray], shard: np.ndarray, shards: int,
          pack: Callable[[np.ndarray], bytes] = planes) -> pa.RecordBatch:
    """Integer columns packed into one row per shard, so that a shuffle moves few and compact rows."""
    order = np.argsort(shard, kind="stable")
    ends = np.searchsorted(shard[order], np.arange(shards + 1, dtype=shard.dtype))
    full = np.flatnonzero(np.diff(ends))
    packed = [[pack(values[order[ends[i]:ends[i + 1]]]) for i in full] for values in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32))] + [pa.array(x, pa.binary()) for x in packed],
                                      ["shard", *columns])


def gathered(table: pa.Table, kinds: dict[str, type],
             unpack: Callable[[bytes, type], np.ndarray] = from_planes) -> list[np.ndarray]:
    """The columns of all rows that :func:`dealt` packed for one shard."""
    return [np.concatenate([np.empty(0, kind)] + [unpack(x.as_buffer(), kind)
                                                  for x in table.column(name) if x.is_valid])
            for name, kind in kinds.items()]
