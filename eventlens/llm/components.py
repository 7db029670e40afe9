"""Connected components of graphs that are spread over a cluster, or that fit in one task."""

from __future__ import annotations

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import shared_dir

# At most so many ids of 8 bytes are broadcast to pick rows.
BROADCAST_IDS = 1 << 22


def saved(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and written to the shared folder, so that later steps survive lost executors."""
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(frame.sparkSession))
    return frame.checkpoint()


def with_row_keys(frame: DataFrame, column: str) -> DataFrame:
    """``frame`` with a long in ``column`` that no two rows share, and that a row keeps however often it is read.

    Rows of a Parquet table are known by their file and place. Other frames are
    saved first, as they might be computed in another order the next time.
    """
    if frame._jdf.queryExecution().analyzed().getClass().getSimpleName() == "LogicalRelation":
        try:
            placed = frame.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
        except AnalysisException:
            placed = None
        if placed is not None:
            files = sorted(row[0] for row in placed.select("_file").distinct().collect())
            numbers = frame.sparkSession.createDataFrame(list(enumerate(files)), "_number long, _file string")
            return placed.join(F.broadcast(numbers), "_file").select(
                *frame.columns, F.shiftleft("_number", 40).bitwiseOR(F.col("_row")).alias(column))
    return saved(frame).withColumn(column, F.monotonically_increasing_id())


def rows_with(frame: DataFrame, column: str, ids: DataFrame, keep: bool = True) -> DataFrame:
    """Rows of ``frame`` whose ``column`` is in the one column of ``ids``, or without ``keep`` the others.

    The ids are broadcast while they are few, else both sides are shuffled.
    """
    ids = saved(ids.toDF(column).where(F.col(column).isNotNull()).distinct())
    few = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return frame.join(F.broadcast(ids) if few else ids, column, "left_semi" if keep else "left_anti")


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes ``0..size-1`` and the given links, the smallest node of each node's component."""
    label = np.arange(size)
    while len(left):
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            break
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label != (up := label[label])).any():
            label = up
    return label


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``edges`` has two long columns, ``a`` and ``b``; rows with a null or with
    equal ends link nothing. Returns ``node`` and ``component`` for every node
    with a link. Each round gives all nodes the smallest label among their
    neighbours and then their label's own label, so the number of rounds grows
    with the logarithm of the longest path. Nothing is gathered per node: hubs
    are joined and aggregated, and adaptive execution splits their joins.
    """
    both = edges.where("a <> b").select("a", "b")
    both = saved(both.union(both.select("b", "a")).distinct())
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                   .select("node", F.least("node", "near").alias("component")))
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near")))
        moved = (labels.join(near, labels.node == near.a, "left")
                 .select("node", F.col("component").alias("was"),
                         F.least("component", "near").alias("step")))
        up = labels.select(F.col("node").alias("up"), F.col("component").alias("far"))
        moved = saved(moved.join(up, moved.step == up.up, "left")
                      .select("node", "was", F.least("step", "far").alias("component")))
        labels = moved.select("node", "component")
        if moved.where("was <> component").isEmpty():
            return labels
