"""Near-duplicate embeddings by cosine, with int8 tile products and exact rechecks.

Distinct vectors are dealt into bands of a bounded size, and every pair of
bands is one task. There each vector is stored as int8 steps of its own scale,
and the quantised vectors are multiplied tile by tile. The rounding error of
each vector is measured, which bounds how far a product can be from the true
cosine. Only pairs that could reach the threshold within that bound are
computed again from the full vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.components import components, local_roots, saved
from eventlens.session import table_path

SIMILAR = 0.95
BAND_VECTORS = 4096
_TILE = 1024
_RECHECK = 1 << 16


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as int8 steps, the step of each vector, and the length of each one's rounding error."""
    steps = np.abs(vectors).max(axis=1) / 127
    quantised = np.rint(vectors / steps[:, None]).astype(np.int8)
    return quantised, steps, np.linalg.norm(vectors - quantised * steps[:, None], axis=1)


def similar_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row indices of all pairs of unit vectors with a dot product of at least ``threshold``.

    For vectors x = p + d and y = q + e with quantised parts p and q, the
    product x.y differs from p.q by at most |e| + |d| + |d||e| when x and y
    have length one. The sums of int8 products stay below 2**24 for up to 1024
    dimensions at a time, so that single precision adds them exactly.
    """
    a, a_step, a_error = quantise(left)
    b, b_step, b_error = quantise(right)
    rows, columns = [], []
    for i in range(0, len(a), _TILE):
        for j in range(0, len(b), _TILE):
            product = sum(a[i:i + _TILE, k:k + 1024].astype(np.float32)
                          @ b[j:j + _TILE, k:k + 1024].astype(np.float32).T for k in range(0, a.shape[1], 1024))
            d, e = a_error[i:i + _TILE], b_error[j:j + _TILE].max()
            least = (threshold - 1e-5 - d - e - d * e) / a_step[i:i + _TILE]
            product *= b_step[j:j + _TILE].astype(np.float32)
            maybe = np.flatnonzero(product >= least.astype(np.float32)[:, None])
            for k in range(0, len(maybe), _RECHECK):
                x, y = np.divmod(maybe[k:k + _RECHECK], product.shape[1])
                x, y = x + i, y + j
                close = np.einsum("ij,ij->i", left[x], right[y]) >= threshold
                rows.append(x[close])
                columns.append(y[close])
    none = [np.empty(0, np.int64)]
    return np.concatenate(rows or none), np.concatenate(columns or none)


def _unit(column: pa.ChunkedArray) -> np.ndarray:
    vectors = np.stack([np.asarray(x) for x in column.to_numpy()]).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _match(threshold: float) -> Callable[[pa.Table], pa.Table]:
    """Links within one pair of bands: per vector, how many rows it is linked with, and one vector it is joined to."""
    def match(rows: pa.Table) -> pa.Table:
        ids, copies, second = (rows.column(x).to_numpy() for x in ("id", "copies", "second"))
        vectors = _unit(rows.column("vector"))
        alone = not second.any() and rows.column("same")[0].as_py()
        left, right = (np.arange(len(ids)),) * 2 if alone else (np.flatnonzero(~second), np.flatnonzero(second))
        a, b = similar_pairs(vectors[left], vectors[right], threshold)
        a, b = left[a], right[b]
        a, b = (a[a < b], b[a < b]) if alone else (a, b)
        links = (np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))).astype(np.int64)
        order = np.argsort(ids)
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        roots = ids[order][local_roots(len(ids), place[a], place[b])][place]
        linked = links > 0
        return pa.table({"id": ids[linked], "links": links[linked], "root": roots[linked]})
    return match


def similar_embeddings(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                       threshold: float = SIMILAR, band_vectors: int = BAND_VECTORS) -> DataFrame:
    """One row per vector: ``id``, ``n_links``, ``component`` and ``kept``.

    ``n_links`` counts the other rows with a cosine of at least ``threshold``,
    ``component`` is the smallest id reachable by links, and ``kept`` marks the
    row with that id. Vectors that are null, empty or zero, or that hold null
    or non-finite components, link with nothing; so do vectors of different
    lengths. Rows with a null id link with nothing and aren't kept. Vectors that
    repeat an id count as one that is linked wherever any of them is.
    """
    vector = F.col(vector_column).cast("array<double>")
    usable = (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(vector, lambda x: x != 0) & F.col(id_column).isNotNull())
    rows = embeddings.select(F.col(id_column).cast("long").alias("id"), F.when(usable, vector).alias("vector"))
    rows = rows.select("id", "vector", F.when(F.col("vector").isNotNull(), F.sha2(
        F.concat_ws(",", "vector"), 256)).alias("key"))
    distinct = saved(rows.where("key is not null").groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    bands = 1 + distinct.count() // band_vectors
    dealt = distinct.select("id", "copies", "vector", F.size("vector").alias("dims"),
                            F.pmod(F.xxhash64("key"), F.lit(bands)).alias("band"))
    pairs = dealt.select("*", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("other")).select(
        "id", "copies", "vector", "dims", F.least("band", "other").alias("low"), F.greatest("band", "other").alias("high"),
        (F.col("band") > F.col("other")).alias("second"), (F.col("band") == F.col("other")).alias("same"))
    linked = saved(pairs.groupBy("dims", "low", "high").applyInArrow(
        _match(threshold), "id long, links long, root long"))
    near = components(linked.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = linked.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (distinct.select("key", "id", "copies").join(links, "id", "left")
               .join(near, F.col("id") == near.node, "left")
               .select("key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "id")
    return (rows.select("id", "key").join(classes, "key", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component"),
                    F.coalesce(component == F.col("id"), F.lit(False)).alias("kept")))


def run_similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings, whatever their labels."""
    embeddings = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return similar_embeddings(embeddings).withColumnsRenamed({"id": "vec_id", "component": "component_id"})
