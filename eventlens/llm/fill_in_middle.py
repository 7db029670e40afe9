"""Fill-in-middle training texts: a document's middle moves behind its prefix and suffix.

Documents are cut at code points but stored as UTF-8 bytes. A learned index
finds the byte of each cut: straight lines, fitted to the offsets of all code
points within a fixed error, predict it, and a stored one-byte residual makes
the prediction exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.textbytes import slices
from eventlens.session import table_path

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

_RUN_BYTES = 1 << 22
_BLOCK = 1 << 20
_ERROR = 127


def _lines(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First ranks, last ranks and residuals of lines that miss no ascending offset by more than ``_ERROR``.

    Each line joins the offsets of its two ends. Lines that miss one by more are halved.
    """
    residuals = np.zeros(len(offsets), np.int8)
    first, last, done = np.array([0]), np.array([len(offsets) - 1]), []
    while len(first):
        lengths = last - first + 1
        begins = np.cumsum(lengths) - lengths
        rank = np.repeat(first - begins, lengths) + np.arange(lengths.sum())
        missed = offsets[rank] - _predicted(rank, *(np.repeat(x, lengths) for x in (
            first, last, offsets[first], offsets[last])))
        good = np.maximum.reduceat(np.abs(missed), begins) <= _ERROR
        kept = np.repeat(good, lengths)
        residuals[rank[kept]] = missed[kept]
        done.append((first[good], last[good]))
        first, last = first[~good], last[~good]
        middle = (first + last) // 2
        first, last = np.concatenate((first, middle + 1)), np.concatenate((middle, last))
    first, last = (np.sort(np.concatenate(x)) for x in zip(*done))
    return first, last, residuals


def _predicted(rank: np.ndarray, first: np.ndarray, last: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return low + (rank - first) * (high - low) // np.maximum(last - first, 1)


class RankIndex:
    """The byte offset of every code point of UTF-8 data, in one byte per code point and a few lines."""

    def __init__(self, data: np.ndarray):
        parts, ranks = [], 0
        for start in range(0, len(data) + 1, _BLOCK):
            offsets = np.flatnonzero((data[start:start + _BLOCK] & 0xC0) != 0x80) + start
            if start + _BLOCK > len(data):
                offsets = np.append(offsets, len(data))
            if len(offsets):
                first, last, residuals = _lines(offsets)
                parts.append((first + ranks, last + ranks, offsets[first], offsets[last], residuals))
                ranks += len(offsets)
        *self.lines, self._residuals = (np.concatenate(x) for x in zip(*parts))

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """The first byte of the code points with these ranks; the end of the data has the rank after the last one."""
        line = np.searchsorted(self.lines[0], ranks, "right") - 1
        return _predicted(ranks, *(x[line] for x in self.lines)) + self._residuals[ranks]


def _cuts(seed: str, key: int | None, n: int) -> tuple[int, int, int, int]:
    """Ends of prefix and middle in code points, and two numbers below 100 that choose the form."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    h = [int.from_bytes(digest[i:i + 4]) for i in (0, 4, 8, 12)]
    return *sorted((h[0] % (n + 1), h[1] % (n + 1))), h[2] % 100, h[3] % 100


def _transform(seed: str, plain: int, suffix_first: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    marks = [x.encode() for x in (PREFIX, SUFFIX, MIDDLE)]

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1), _RUN_BYTES):
                keys = batch.column(0).slice(part.first, part.last - part.first)
                ends = part.offsets.tolist()
                texts = [part.data[a:b].tobytes() for a, b in zip(ends, ends[1:])]
                sizes = [len(x) - np.count_nonzero((part.data[a:b] & 0xC0) == 0x80) for x, a, b in zip(texts, ends, ends[1:])]
                cuts = [_cuts(seed, key, n) for key, n in zip(keys.to_pylist(), sizes)]
                before = np.cumsum([0, *sizes])[:-1, None]
                at = (RankIndex(part.data).offsets(before + np.array([x[:2] for x in cuts]))
                      - part.offsets[:-1, None]).tolist()
                rows = []
                for text, n, (start, end, form, order), (a, b) in zip(texts, sizes, cuts, at):
                    if not text or form >= 100 - plain or any(x in text for x in marks):
                        rows.append((n, "plain", None, None, text))
                        continue
                    prefix, middle, suffix = text[:a], text[a:b], text[b:]
                    if order < suffix_first:
                        rows.append((n, "spm", start, end - start, b"".join(
                            (marks[1], suffix, marks[0], prefix, marks[2], middle))))
                    else:
                        rows.append((n, "psm", start, end - start, b"".join(
                            (marks[0], prefix, marks[1], suffix, marks[2], middle))))
                n, form, start, middle, output = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(n, pa.int64()), pa.array(form), pa.array(start, pa.int64()),
                     pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                    ["id", "n", "form", "prefix_chars", "middle_chars", "output"])
    return emit


def fill_in_middle(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: str = "1",
                   plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Each text with its middle moved to the end.

    Returns ``id``, ``n`` (code points), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``. A text is cut at two places drawn from
    ``seed`` and its id, so repeated runs agree, and equal ids cut texts of
    equal length alike. The form is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle) or ``plain``: the text as it is, without cuts.
    Plain are some ``plain_percent`` of texts, empty ones, and those that hold a
    marker themselves. A null text is empty; a null id draws as an empty one.
    Other columns are ignored.
    """
    return documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(
        _transform(seed, plain_percent, suffix_first_percent),
        "id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(form: Column, output: Column) -> Column:
    """The text that :func:`fill_in_middle` was given, from its form and output alone."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def run_fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in fill-in-middle form, with checksums of the new text and of the text restored from it."""
    moved = fill_in_middle(spark.read.parquet(table_path(tables_dir, "documents")))
    sha = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    return moved.select(F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars",
                        sha(F.col("output")).alias("output_sha256"),
                        sha(restored(F.col("form"), F.col("output"))).alias("restored_sha256"))
