"""Streaming window counts that emit each window once, when it closes.

Spark's watermarked aggregation in append mode counts the windows, keeps the
open ones as its state and hands each over once it is final. A ``foreachBatch``
sink only turns what closed in a batch into the rows to store.

A sliding window of 1 hour by 5 minutes would copy every event 12 times, one by
5 seconds 720 times, and keep as many counts in the state. There Spark counts
tumbling panes as wide as the slide, and ``SlidingWindowSink`` appends the final
panes to a ``PaneTable``, from which it sums the windows that they close.

A bounded input ends with windows open that no later event closes. They are
read from the state in the query's checkpoint and released by ``finish_input``.
Every write is keyed by batch id and overwrites, so a batch replayed after a
failure rewrites the same files: the output is exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import duration_seconds, int_floor_div
from eventlens.operators.windows import sliding_counts_from_panes
from eventlens.session import path_exists, read_written
from eventlens.streaming.deadlines import END, EventClock
from eventlens.streaming.replay import run_bounded
from eventlens.streaming.sinks import write_by_hour

# Batch number of the windows released at the end of a bounded input.
LAST_BATCH = 1 << 40

WindowFinisher = Callable[[DataFrame], DataFrame]


def window_counts(events: DataFrame, keys: Sequence[str], time_col: str, size: str, slide: str,
                  delay: str) -> DataFrame:
    """Streaming count per key and window: ``keys, window_end, cnt``. Rows over ``delay`` late are dropped."""
    return (events.withWatermark(time_col, delay)
            .groupBy(*keys, F.window(time_col, size, slide).alias("_window"))
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select(*keys, F.col("_window.end").alias("window_end"), "cnt"))


def pane_counts(events: DataFrame, keys: Sequence[str], time_col: str, slide: str, delay: str) -> DataFrame:
    """Streaming count per (keys, pane of width ``slide``): ``keys, pane_end, n``."""
    return (window_counts(events, keys, time_col, slide, slide, delay)
            .withColumnsRenamed({"window_end": "pane_end", "cnt": "n"}))


def open_windows(like: DataFrame, checkpoint: str) -> DataFrame:
    """The windows that a stopped ``window_counts`` query, ``like``, still keeps open."""
    spark = like.sparkSession
    if not path_exists(spark, f"{checkpoint}/state"):
        return spark.createDataFrame([], like.schema)
    *keys, end, count = like.columns
    return (spark.read.format("statestore").load(checkpoint).select("key.*", "value.*").toDF(*keys, "_window", count)
            .select(*keys, F.col("_window.end").alias(end), count))


class ClosedWindowSink:
    """``foreachBatch`` sink over final window counts, storing what ``finish`` makes of them.

    All windows of one end close in the same batch, so ``finish`` may rank or add
    up the counts of a window. ``publish`` is called with the rows of a batch
    after they are stored (for example to send them to a message topic). A batch
    that runs again, since the query stopped before committing it, isn't published again.
    """

    def __init__(self, spark: SparkSession, folder: str, finish: WindowFinisher | None = None,
                 publish: Callable[[DataFrame, int], None] | None = None):
        self.spark, self.folder, self.finish, self.publish = spark, folder, finish, publish

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        target = f"{self.folder}/windows/batch={batch_id}"
        (self.finish(batch) if self.finish else batch).write.mode("overwrite").parquet(target)
        sent = f"{self.folder}/sent/{batch_id}"
        if self.publish is not None and (batch_id == LAST_BATCH or not path_exists(self.spark, f"{sent}/_SUCCESS")):
            self.publish(self.spark.read.parquet(target), batch_id)
            self.spark.range(0).write.mode("overwrite").parquet(sent)

    def finish_input(self, still_open: DataFrame) -> None:
        """End of a bounded input: the windows still open close as they stand."""
        self(still_open, LAST_BATCH)

    def result(self, schema: str) -> DataFrame:
        """Everything emitted so far, with ``schema`` (the finisher's output columns)."""
        return read_written(self.spark, f"{self.folder}/windows", f"{schema}, batch long").drop("batch")


class PaneTable:
    """Counts per key and pane that micro-batches append, in folders by hour.

    ``first`` is the first window, by index, that a count may enter: late rows miss
    those that had closed. Windows are summed from the hours that they cover.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: dict[str, str], size: str, slide: str):
        self.spark, self.folder, self.keys = spark, folder, list(keys)
        self.size, self.slide = size, slide
        self.size_s, self.slide_s = duration_seconds(size), duration_seconds(slide)
        columns = [*(f"`{k}` {t}" for k, t in keys.items()), "pane long", "first long", "n long"]
        self.schema = ", ".join([*columns, "batch long", "hour long"])

    def append(self, counts: DataFrame, batch_id: int) -> None:
        """Add ``keys, pane, first, n``; a batch that runs again replaces its own counts."""
        write_by_hour(counts, int_floor_div(F.col("pane") * self.slide_s, 3600), f"{self.folder}/batch={batch_id}")

    def appended(self, batch_id: int) -> DataFrame:
        """The counts that one batch appended."""
        return read_written(self.spark, f"{self.folder}/batch={batch_id}", self.schema)

    def windows(self, after: int, upto: int, last_batch: int) -> DataFrame:
        """Counts by the batches up to ``last_batch``, of windows with ``after`` < end <= ``upto`` in epoch seconds."""
        start = F.col("pane") * self.slide_s
        panes = (read_written(self.spark, self.folder, self.schema)
                 .where((F.col("batch") <= last_batch) & F.col("hour").between((after - self.size_s) // 3600, upto // 3600)
                        & (start + self.size_s > after) & (start < upto))
                 .withColumn("first", F.greatest("first", F.lit(after // self.slide_s + 1)))
                 .groupBy(*self.keys, "pane", "first").agg(F.sum("n").alias("n")))
        return (sliding_counts_from_panes(panes, self.keys, "pane", "n", self.size, self.slide, first_window_col="first")
                .where(F.unix_seconds("window_end") <= upto))


class SlidingWindowSink(ClosedWindowSink):
    """``foreachBatch`` sink over final pane counts (``keys, window_end, cnt``), storing the sliding windows they close."""

    def __init__(self, spark: SparkSession, folder: str, keys: dict[str, str], size: str, slide: str,
                 finish: WindowFinisher | None = None, publish: Callable[[DataFrame, int], None] | None = None):
        super().__init__(spark, folder, finish, publish)
        self.panes = PaneTable(spark, f"{folder}/panes", keys, size, slide)
        self.clock = EventClock(spark, f"{folder}/clock")

    def _append(self, batch: DataFrame, batch_id: int) -> None:
        pane = int_floor_div(F.unix_seconds("window_end"), self.panes.slide_s) - 1
        self.panes.append(batch.select(*self.panes.keys, pane.alias("pane"), (pane + 1).alias("first"),
                                       F.col("cnt").alias("n")), batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._append(batch, batch_id)
        ends = self.panes.appended(batch_id).select(((F.col("pane") + 1) * self.panes.slide_s).alias("epoch_s"))
        before, now = self.clock.advance(ends, batch_id)
        super().__call__(self.panes.windows(before, now, batch_id), batch_id)

    def finish_input(self, still_open: DataFrame) -> None:
        self._append(still_open, LAST_BATCH)
        super().__call__(self.panes.windows(self.clock.latest(), END, LAST_BATCH), LAST_BATCH)


def run_closed_windows(counts: DataFrame, sink: ClosedWindowSink, checkpoint: str, ended: bool = True) -> None:
    """Count what a stream holds now, from where the checkpoint stands; ``ended``: no more input will come."""
    run_bounded(counts.writeStream.outputMode("append").foreachBatch(sink), checkpoint,
                (lambda: sink.finish_input(open_windows(counts, checkpoint))) if ended else None)
