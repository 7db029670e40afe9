"""Replaying an archived table through a live job, and running bounded streams.

``stage_replay`` lays a table out as a sequence of Parquet slices in a chosen
order (arrival position, or event time for tables that have none). A file
stream with ``maxFilesPerTrigger=1`` then receives one slice per micro-batch,
in order, as the live job would have. ``run_bounded`` starts a query with the
``availableNow`` trigger and waits for it: every staged row is processed, in
as many micro-batches as there are slices, and the query stops by itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


ROWS_PER_FILE = 1_000_000


def stage_replay(df: DataFrame, order: str, folder: str, slices: int = 4,
                 rows_per_file: int = ROWS_PER_FILE) -> int:
    """Write ``df`` as ``slices`` consecutive ranges of the numeric column ``order``.

    Range bounds are approximate quantiles of ``order``, so slices hold
    similar numbers of rows even when a few values lie far away. Rows with a
    null ``order`` go to the first slice. Each slice is written by its own job,
    so file times follow the order, as equally many files for every slice: one
    for some ``rows_per_file`` rows, dealt evenly, and sorted by ``order``.
    Returns that number; ``read_replay`` with it gives one slice per
    micro-batch.
    """
    files = 1 + df.count() // (slices * rows_per_file)
    probs = [i / slices for i in range(1, slices)]
    cuts = sorted(set(df.approxQuantile(order, probs, 0.001))) if slices > 1 else []
    bounds: list[tuple[float | None, float | None]] = []
    lower = None
    for cut in cuts:
        bounds.append((lower, cut))
        lower = cut
    bounds.append((lower, None))
    written = False
    for i, (lo, hi) in enumerate(bounds):
        part: Column = F.lit(True)
        if lo is not None:
            part = part & (F.col(order) >= lo)
        if hi is not None:
            part = part & (F.col(order) < hi)
        if i == 0:
            part = part | F.col(order).isNull()
        chunk = df.where(part)
        if chunk.limit(1).count() == 0:
            continue
        chunk.repartition(files).sortWithinPartitions(order).write.mode("append").parquet(folder)
        written = True
    if not written:
        df.limit(0).write.mode("append").parquet(folder)
    return files


def read_replay(spark, folder: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """Stream a staged replay folder, ``files_per_batch`` slices per micro-batch."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def run_bounded(writer: DataStreamWriter, checkpoint: str,
                on_finish: Callable[[], None] | None = None) -> StreamingQuery:
    """Run a query over everything available now, then call ``on_finish``.

    ``on_finish`` plays the role of the end-of-input watermark of a bounded
    source: it releases results that were waiting for later event time.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if on_finish is not None:
        on_finish()
    return query
