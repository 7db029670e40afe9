"""Compression of embeddings to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned by Lloyd's rounds over all vectors. A round knows which
entries the last one moved. A part whose own entry stayed where it was compares
its stored distance with the moved entries only, as all others are no nearer
than before; a part whose entry moved is compared with the whole codebook.
All arithmetic is on integers and exact, so results don't depend on how the
rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.components import saved
from eventlens.llm.textbytes import from_planes, planes
from eventlens.session import store, table_path

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Squared distances of components below this fit 64 bits for up to 2**16 components.
_LARGEST = 1 << 22
# So many components are packed into one row.
_RUN = 1 << 21
_TILE = 1 << 12
_BROADCAST_LABELS = 1 << 20

_STATE = ("ids binary, labels binary, vectors binary, codes binary, distances binary, "
          "totals array<struct<part: int, entry: int, n: long, sums: array<long>>>")

Batches = Iterator[pa.RecordBatch]


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors to integer entries.

    They come from matrix products in double precision while all sums stay
    below 2**53, and from 64-bit integers beyond.
    """
    largest = max(np.abs(x).max(initial=0) for x in (parts, entries))
    kind = np.float64 if 4 * parts.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64
    a, b = parts.astype(kind), entries.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest entry of each part, and its distance."""
    codes, least = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for i in range(0, len(parts), _TILE):
        distance = squared_distances(parts[i:i + _TILE], entries)
        codes[i:i + _TILE] = distance.argmin(axis=1)
        least[i:i + _TILE] = distance.min(axis=1)
    return codes, least


def reassign(parts: np.ndarray, codes: np.ndarray, distances: np.ndarray, entries: np.ndarray,
             moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`nearest` returns, from the codes and distances that held before the ``moved`` entries moved."""
    codes, distances = codes.copy(), distances.copy()
    lost = moved[codes]
    codes[lost], distances[lost] = nearest(parts[lost], entries)
    active, still = np.flatnonzero(moved), np.flatnonzero(~lost)
    if len(active) and len(still):
        near, distance = nearest(parts[still], entries[active])
        near = active[near]
        better = (distance < distances[still]) | (distance == distances[still]) & (near < codes[still])
        codes[still[better]], distances[still[better]] = near[better], distance[better]
    return codes, distances


def _totals(vectors: np.ndarray, codes: np.ndarray, entries: int) -> list[dict]:
    """How many parts each entry has, and the sums of their components."""
    out = []
    for part in range(codes.shape[1]):
        order = np.argsort(codes[:, part], kind="stable")
        used, first = np.unique(codes[order, part], return_index=True)
        sums = np.add.reduceat(vectors[order, part], first, axis=0)
        out += [{"part": part, "entry": e, "n": n, "sums": s} for e, n, s in zip(
            used.tolist(), np.diff(first, append=len(order)).tolist(), sums.tolist())]
    return out


def _packed(width: int, ids, labels, vectors: np.ndarray, codes: np.ndarray, distances: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{
        "ids": ids, "labels": labels, "vectors": planes(vectors.ravel().astype(np.int32)),
        "codes": planes(codes.ravel().astype(np.int32)), "distances": planes(distances.ravel()),
        "totals": _totals(vectors, codes, width)}], _ARROW)


_ARROW = pa.schema([(x, pa.binary()) for x in ("ids", "labels", "vectors", "codes", "distances")] + [
    ("totals", pa.list_(pa.struct([("part", pa.int32()), ("entry", pa.int32()), ("n", pa.int64()),
                                   ("sums", pa.list_(pa.int64()))])))])


def _start(books: np.ndarray) -> Callable[[Batches], Batches]:
    """Pack runs of vectors and assign their parts to the first codebooks."""
    parts, entries, width = books.shape

    def emit(batches: Batches) -> Batches:
        for batch in batches:
            size = max(1, _RUN // (parts * width))
            for i in range(0, batch.num_rows, size):
                ids, labels, column = batch.slice(i, size).columns
                vectors = column.flatten().to_numpy().astype(np.int64).reshape(-1, parts, width)
                found = [nearest(vectors[:, p], books[p]) for p in range(parts)]
                codes, distances = (np.stack(x, axis=1) for x in zip(*found))
                yield _packed(entries, _bytes(ids), _bytes(labels), vectors, codes, distances)
    return emit


def _bytes(column: pa.Array) -> bytes:
    """An integer column with its nulls, as it is packed beside the vectors."""
    return (planes(column.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
            + column.is_null().to_numpy(zero_copy_only=False).tobytes())


def _integers(data: bytes) -> pa.Array:
    n = len(data) // 9
    return pa.array(from_planes(data[:8 * n], np.int64), mask=np.frombuffer(data[8 * n:], bool))


def _unpacked(batches: Batches, books: np.ndarray, moved: np.ndarray) -> Iterator[tuple]:
    """Runs of packed vectors with their parts assigned to the new codebooks."""
    parts, _, width = books.shape
    for batch in batches:
        for row in range(batch.num_rows):
            ids, labels, vectors, codes, distances = (batch.column(i)[row].as_buffer().to_pybytes() for i in range(5))
            vectors = from_planes(vectors, np.int32).astype(np.int64).reshape(-1, parts, width)
            codes = from_planes(codes, np.int32).astype(np.int64).reshape(-1, parts)
            distances = from_planes(distances, np.int64).reshape(-1, parts)
            found = [reassign(vectors[:, p], codes[:, p], distances[:, p], books[p], moved[p]) for p in range(parts)]
            yield ids, labels, vectors, *(np.stack(x, axis=1) for x in zip(*found))


def _round(books: np.ndarray, moved: np.ndarray) -> Callable[[Batches], Batches]:
    def emit(batches: Batches) -> Batches:
        for run in _unpacked(batches, books, moved):
            yield _packed(books.shape[1], *run)
    return emit


def _finish(books: np.ndarray, moved: np.ndarray) -> Callable[[Batches], Batches]:
    def emit(batches: Batches) -> Batches:
        for ids, labels, _, codes, distances in _unpacked(batches, books, moved):
            yield pa.RecordBatch.from_arrays(
                [_integers(ids), _integers(labels), pa.array(codes.tolist(), pa.list_(pa.int32())),
                 pa.array(distances.sum(axis=1))], ["id", "label", "codes", "error"])
    return emit


def _moved_books(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each used entry at the mean of its parts, rounded down. The totals of an entry are one row to this process."""
    sums = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(books.shape[2])]
    totals = state.select(F.explode("totals").alias("t")).select("t.*").groupBy("part", "entry").agg(F.sum("n"), *sums)
    books = books.copy()
    for part, entry, n, *total in totals.collect():
        books[part, entry] = np.array(total) // n
    return books


def compress_vectors(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                     label_column: str = "label", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, position) to read them with.

    The frame has ``id``, ``label``, ``codes`` (an entry per part) and
    ``error`` (squared distance of the vector to what its codes stand for, in
    steps of 1 / ``scale``). Codebooks start as the parts of the vectors with
    the ``entries`` smallest ids, of all if there are fewer; null ids come last
    and equal ones in the order of their vectors. Ties go to the lower entry.

    Left out are vectors that are null or empty, that hold null or non-finite
    components or some too large for exact distances (over 4,000 at the default
    scale), and those whose length isn't that of the first vector or no
    multiple of ``parts``. With none left, both results are empty. Repeated rows
    each get their code. Other columns are ignored.
    """
    spark, vector = embeddings.sparkSession, F.col(vector_column).cast("array<double>")
    usable = (F.size(vector) > 0) & (F.size(vector) % parts == 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < _LARGEST))
    rows = embeddings.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                             F.when(usable, F.transform(vector, lambda x: F.floor(x * scale).cast("int"))).alias("vector")
                             ).where("vector is not null")
    first = rows.select("id", "vector").orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    if not first:
        return spark.createDataFrame([], "id long, label long, codes array<int>, error long"), np.empty((parts, 0, 0), int)
    length = len(first[0].vector)
    books = np.array([x.vector for x in first if len(x.vector) == length]).reshape(-1, parts, length // parts)
    books = np.ascontiguousarray(books.transpose(1, 0, 2)).astype(np.int64)
    moved = np.zeros(books.shape[:2], bool)
    state = store(spark, "vector-codes", rows.where(F.size("vector") == length).mapInArrow(_start(books), _STATE))
    for step in range(rounds):
        if step:
            state = store(spark, "vector-codes", state.mapInArrow(_round(books, moved), _STATE))
        before, books = books, _moved_books(state, books)
        moved = (books != before).any(axis=2)
    return state.mapInArrow(_finish(books, moved), "id long, label long, codes array<int>, error long"), books


def with_label_errors(coded: DataFrame) -> DataFrame:
    """``coded`` with the sum of errors over all rows of the same label in ``label_error``; nulls are one label."""
    coded = saved(coded)
    totals = saved(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    few = totals.limit(_BROADCAST_LABELS + 1).count() <= _BROADCAST_LABELS
    return coded.join(F.broadcast(totals) if few else totals, F.col("label").eqNullSafe(F.col("of"))).drop("of")


def run_vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes and errors of all embeddings, with a checksum of the codebooks."""
    coded, books = compress_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
    checksum = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.concat_ws("", F.transform("codes", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))))
    return with_label_errors(coded).select(F.col("id").alias("vec_id"), code.alias("code"), "error", "label_error",
                                           F.lit(checksum).alias("codebooks_sha256"))
