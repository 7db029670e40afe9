"""Tumbling and sliding event-time window counts.

Windows are half-open ``[end - size, end)`` and aligned to the epoch. A sliding
window of ``size`` advancing by ``slide`` (``size`` a multiple of ``slide``)
is a run of ``k = size / slide`` consecutive panes of width ``slide``; an event
in pane ``p`` lies in the windows with end index ``p + 1 .. p + k`` (window end
``index * slide``).

``sliding_counts`` does not copy every event into its ``k`` windows, which
costs ``k`` times the input (720 for 1 hour by 5 seconds). It

1. counts events per (key, pane), with map-side partial aggregation, so the
   rest of the plan sees at most one row per key and pane whatever the data
   volume;
2. turns each pane count into two deltas, ``+n`` at its first window index and
   ``-n`` one past its last;
3. takes a running sum of the deltas per key in window-index order, which is
   the count of every window between two consecutive delta points, and
4. expands each run with a positive count into its window ends.

The work is proportional to the number of panes plus the output. Step 3 runs
per key and per chunk of window indices (a day by default): a pane's deltas
are clipped to each chunk its windows touch, so one hot key spread over a long
time range still splits into many independent tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import SECONDS_PER_DAY, MICROS_PER_SECOND, duration_micros, int_floor_div


def _index_of(time_col: str, unit_micros: int) -> Column:
    return int_floor_div(F.unix_micros(F.col(time_col)), unit_micros)


def tumbling_counts(df: DataFrame, keys: Sequence[str], time_col: str, size: str | int,
                    count_col: str = "cnt") -> DataFrame:
    """Rows per key and tumbling window: ``keys + [window_end, count_col]``."""
    size_us = duration_micros(size)
    end = F.timestamp_micros((_index_of(time_col, size_us) + 1) * size_us)
    return (df.where(F.col(time_col).isNotNull())
            .groupBy(*keys, end.alias("window_end"))
            .agg(F.count(F.lit(1)).alias(count_col)))


def tumbling_window_end(time_col: str, size: str | int) -> Column:
    size_us = duration_micros(size)
    return F.timestamp_micros((_index_of(time_col, size_us) + 1) * size_us)


def default_chunk_windows(size: str | int, slide: str | int) -> int:
    """Window ends per chunk of the running sums: a day of them, at least one window's worth."""
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    return max(size_us // slide_us, SECONDS_PER_DAY * MICROS_PER_SECOND // slide_us)


def sliding_runs(df: DataFrame, keys: Sequence[str], time_col: str, size: str | int, slide: str | int,
                 first_window_col: str | None = None, chunk_windows: int | None = None) -> DataFrame:
    """Runs of equal sliding-window counts from events: ``keys, _j, _next, _c``."""
    slide_us = duration_micros(slide)
    rows = df.where(F.col(time_col).isNotNull())
    group = [*keys, _index_of(time_col, slide_us).alias("_pane")]
    if first_window_col:
        group.append(F.col(first_window_col).alias("_first"))
    panes = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    return sliding_runs_from_panes(panes, keys, "_pane", "_n", size, slide,
                                   "_first" if first_window_col else None, chunk_windows)


def sliding_counts(df: DataFrame, keys: Sequence[str], time_col: str, size: str | int,
                   slide: str | int, count_col: str = "cnt",
                   first_window_col: str | None = None,
                   chunk_windows: int | None = None) -> DataFrame:
    """Rows per key and sliding window: ``keys + [window_end, count_col]``.

    Only windows with at least one row are returned. Null keys form their own
    groups; rows with a null time are ignored.

    ``first_window_col`` optionally names a long column holding, per row, the
    smallest window end *index* the row may still be counted in (a late row is
    dropped from the windows that had already closed when it arrived). Rows
    whose first accepted index lies past their last window count nowhere.
    """
    slide_us = duration_micros(slide)
    pane = _index_of(time_col, slide_us)
    rows = df.where(F.col(time_col).isNotNull())
    group = [*keys, pane.alias("_pane")]
    if first_window_col:
        group.append(F.col(first_window_col).alias("_first"))
    panes = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    return sliding_counts_from_panes(panes, keys, "_pane", "_n", size, slide, count_col,
                                     "_first" if first_window_col else None, chunk_windows)


def sliding_counts_from_panes(panes: DataFrame, keys: Sequence[str], pane_col: str, n_col: str,
                              size: str | int, slide: str | int, count_col: str = "cnt",
                              first_window_col: str | None = None,
                              chunk_windows: int | None = None) -> DataFrame:
    """Sliding window counts from counts per (key, pane index).

    ``pane_col`` holds the pane index (pane start / slide) and ``n_col`` its
    count; several rows of one pane are added up. See ``sliding_counts``.
    """
    runs = sliding_runs_from_panes(panes, keys, pane_col, n_col, size, slide, first_window_col, chunk_windows)
    return expand_runs(runs, keys, duration_micros(slide), count_col)


def sliding_runs_from_panes(panes: DataFrame, keys: Sequence[str], pane_col: str, n_col: str,
                            size: str | int, slide: str | int, first_window_col: str | None = None,
                            chunk_windows: int | None = None) -> DataFrame:
    """Runs of equal counts: ``keys, _j, _next, _c``.

    The count of ``keys`` is ``_c`` in every window whose end index lies in
    ``[_j, _next)``; runs never cross a chunk boundary and only positive counts
    are returned.
    """
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    k = size_us // slide_us
    chunk = int(chunk_windows or default_chunk_windows(size, slide))

    start = F.col(pane_col) + 1
    if first_window_col:
        start = F.greatest(start, F.col(first_window_col))
    stop = F.col(pane_col) + (k + 1)  # exclusive
    panes = panes.select(*keys, start.alias("_start"), stop.alias("_stop"), F.col(n_col).alias("_n")).where(
        F.col("_start") < F.col("_stop"))

    def chunk_of(c: Column) -> Column:
        return int_floor_div(c, chunk)

    clipped = panes.select(
        *keys, "_start", "_stop", "_n",
        F.explode(F.sequence(chunk_of(F.col("_start")), chunk_of(F.col("_stop") - 1))).alias("_chunk"))
    lo = F.greatest(F.col("_start"), F.col("_chunk") * chunk)
    hi = F.least(F.col("_stop"), (F.col("_chunk") + 1) * chunk)
    deltas = clipped.select(
        *keys, "_chunk",
        F.explode(F.array(
            F.struct(lo.alias("j"), F.col("_n").alias("d")),
            F.struct(hi.alias("j"), (-F.col("_n")).alias("d")))).alias("_delta"))

    part = [*keys, "_chunk"]
    # One exchange on (keys, chunk) serves both the per-point sum and the
    # running sum: hash partitioning on the keys clusters (keys, chunk, j) too.
    # Its partition count is fixed so that adaptive execution does not merge
    # these small inputs into a few tasks: each delta expands into up to
    # size / slide output rows downstream of this exchange.
    partitions = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = (deltas.repartition(partitions, *[F.col(c) for c in part])
              .groupBy(*part, F.col("_delta.j").alias("_j"))
              .agg(F.sum("_delta.d").alias("_d")))
    w = Window.partitionBy(*part).orderBy("_j")
    runs = points.select(
        *keys,
        F.col("_j"),
        F.sum("_d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_c"),
        F.lead("_j").over(w).alias("_next"))
    return runs.where(F.col("_c") > 0)


def expand_runs(runs: DataFrame, keys: Sequence[str], slide_us: int, count_col: str = "cnt") -> DataFrame:
    """One row per window of each run: ``keys, window_end, count_col``."""
    windows = runs.select(
        *keys,
        F.explode(F.sequence(F.col("_j"), F.col("_next") - 1)).alias("_w"),
        F.col("_c").alias(count_col))
    return windows.select(
        *keys,
        F.timestamp_micros(F.col("_w") * slide_us).alias("window_end"),
        F.col(count_col))
