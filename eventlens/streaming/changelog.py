"""Rankings as changelogs: additions and withdrawals while windows fill.

A downstream table that mirrors a live top-N ranking needs to know, for each
micro-batch, which ranked rows appeared and which were withdrawn. The sink
keeps running pane counts (update mode), recomputes the ranking of every
window a batch touched, and compares it with the last ranking it stored for
those windows: rows only in the new ranking are emitted with ``added = true``,
rows only in the old one with ``added = false``. Applying all changes in
batch order reproduces the current ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import duration_micros, int_floor_div
from eventlens.operators.ranking import rank_by_count
from eventlens.operators.windows import sliding_counts_from_panes
from eventlens.session import path_exists, read_written
from eventlens.streaming.sinks import write_by_hour


HOUR_US = duration_micros("1 hour")


def ranking_changes(previous: DataFrame, current: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``added`` plus ``columns``: rows gained (true) and lost (false) between two rankings."""
    old, new = previous.select(*columns), current.select(*columns)
    gained = new.exceptAll(old).withColumn("added", F.lit(True))
    lost = old.exceptAll(new).withColumn("added", F.lit(False))
    return lost.unionByName(gained).select("added", *columns)


def _hour(end: str) -> Column:
    return int_floor_div(F.unix_micros(end), HOUR_US)


def _hours(lo_us: int, hi_us: int) -> Column:
    """Whether a row's folder lies between two times, so that the others aren't read."""
    return F.col("hour").between(lo_us // HOUR_US, hi_us // HOUR_US)


class RankingChangelogSink:
    """``foreachBatch`` sink emitting a top-``n`` ranking's changes per batch.

    Input rows are pane counts ``keys, pane_end, n`` from ``pane_counts`` in
    update mode. Output folders: ``changes/batch=N`` and ``snapshots/batch=N``.
    Panes and snapshots are stored by hour, and a batch reads only the hours of
    the windows that it touches.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str], size: str, slide: str, n: int,
                 tie_keys: Sequence[str], columns: Sequence[str]):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.keys = list(keys)
        self.size, self.slide = size, slide
        self.size_us, self.slide_us = duration_micros(size), duration_micros(slide)
        self.n = n
        self.tie_keys = list(tie_keys)
        self.columns = list(columns)

    def _ranking(self, lo_us: int, hi_us: int) -> DataFrame:
        panes = self.spark.read.parquet(f"{self.folder}/panes")
        end_us = F.unix_micros("pane_end")
        panes = panes.where(_hours(lo_us - self.size_us, hi_us) & (end_us > lo_us - self.size_us) & (end_us <= hi_us))
        index = int_floor_div(F.unix_micros("pane_end"), self.slide_us) - 1
        by_pane = panes.groupBy(*self.keys, index.alias("_pane")).agg(F.max("n").alias("_n"))
        windows = sliding_counts_from_panes(by_pane, self.keys, "_pane", "_n", self.size, self.slide)
        w_end = F.unix_micros("window_end")
        windows = windows.where((w_end >= lo_us) & (w_end <= hi_us))
        return rank_by_count(windows, self.tie_keys, self.n).select(*self.columns)

    def _previous(self, batch_id: int, lo_us: int, hi_us: int) -> DataFrame:
        if not path_exists(self.spark, f"{self.folder}/snapshots"):
            return self.spark.createDataFrame([], self._ranking(lo_us, lo_us).schema)
        snaps = self.spark.read.parquet(f"{self.folder}/snapshots")
        w_end = F.unix_micros("window_end")
        snaps = snaps.where(_hours(lo_us, hi_us) & (F.col("batch") < batch_id) & (w_end >= lo_us) & (w_end <= hi_us))
        newest = F.max("batch").over(Window.partitionBy("window_end"))
        return snaps.withColumn("_newest", newest).where(F.col("batch") == F.col("_newest")).select(*self.columns)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        written = f"{self.folder}/panes/batch={batch_id}"
        write_by_hour(batch, _hour("pane_end"), written)
        # Read back: another action on the batch would count the stream's rows again.
        bounds = self.spark.read.schema(batch.schema).parquet(written).agg(F.min(F.unix_micros("pane_end")), F.max(F.unix_micros("pane_end"))).first()
        if bounds[0] is None:
            return
        # A pane ending at p is in the windows ending at p .. p + size - slide.
        lo_us, hi_us = bounds[0], bounds[1] + self.size_us - self.slide_us
        current = self._ranking(lo_us, hi_us)
        write_by_hour(current, _hour("window_end"), f"{self.folder}/snapshots/batch={batch_id}")
        current = self.spark.read.parquet(f"{self.folder}/snapshots/batch={batch_id}").select(*self.columns)
        changes = ranking_changes(self._previous(batch_id, lo_us, hi_us), current, self.columns)
        changes.write.mode("overwrite").parquet(f"{self.folder}/changes/batch={batch_id}")

    def latest(self, schema: str) -> DataFrame:
        """The current ranking: for every window, the rows of its newest snapshot."""
        snaps = read_written(self.spark, f"{self.folder}/snapshots", f"{schema}, batch long")
        newest = F.max("batch").over(Window.partitionBy("window_end"))
        return snaps.withColumn("_newest", newest).where(F.col("batch") == F.col("_newest")) \
            .select(*self.columns)

    def changes(self, schema: str) -> DataFrame:
        """All changes so far, with their batch id."""
        return read_written(self.spark, f"{self.folder}/changes", f"added boolean, {schema}, batch long")
