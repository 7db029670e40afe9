"""Counts of 64-bit keys over a whole table, merged by key range and written as sorted files.

Tasks pack the counts of each run of rows into one row per range, and one task
merges a range. No count passes through the calling process, which only learns
the names of the files; other tasks memory-map these with ``files.Table``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventlens.llm.files import write_file
from eventlens.llm.textbytes import from_planes, planes

PACKED = "shard int, keys binary, counts binary, file string, stats array<long>"


def dealt_counts(keys: np.ndarray, counts: np.ndarray, lead: np.ndarray, shards: int, size: int) -> list[dict]:
    """Ascending keys and their counts, packed by shard; ``lead`` below ``size`` orders the shards."""
    bounds = np.searchsorted(lead, -(-np.arange(shards + 1) * size // shards).astype(np.uint64))
    return [{"shard": i, "keys": planes(keys[a:b]), "counts": planes(counts[a:b].astype(np.uint64))}
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a]


def packed_rows(rows: list[dict]) -> pa.RecordBatch:
    """Rows of the ``PACKED`` schema; fields that a row lacks are null."""
    return pa.RecordBatch.from_pylist(rows, SCHEMA)


SCHEMA = pa.schema([("shard", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()), ("file", pa.string()),
                     ("stats", pa.list_(pa.int64()))])


def merged_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ascending keys of one range, with the sums of their counts."""
    keys, counts = (np.concatenate([from_planes(x.as_buffer(), np.uint64) for x in table.column(c)])
                    for c in ("keys", "counts"))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts[order], first)


def write_counts(folder: str) -> Callable[[pa.Table], pa.Table]:
    """Merge one range and write it; returns the file with its number of keys and the sum of all counts."""
    def write(table: pa.Table) -> pa.Table:
        keys, counts = merged_counts(table)
        file = write_file(folder, "words", keys, counts)
        return pa.Table.from_batches([packed_rows([{"shard": table.column("shard")[0].as_py(), "file": file,
                                                  "stats": [len(keys), int(counts.sum())]}])])
    return write


def written(frame: DataFrame) -> list:
    """The files that a merge wrote, in the order of their key ranges."""
    return frame.where("file is not null").select("shard", "file", "stats").orderBy("shard").collect()
