"""Top-N per group.

``row_number() <= n`` is planned by Spark as a ``WindowGroupLimit``: each map
task keeps only its own top ``n`` rows per group before the shuffle, so a
group's ranking costs ``n`` rows per task on the wire however large the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import duration_micros, int_floor_div
from eventlens.operators.windows import default_chunk_windows, expand_runs, sliding_runs


def top_n(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], n: int,
          rank_col: str = "rnk") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order_cols`` order, numbered 1..n.

    Ties must be broken inside ``order_cols`` (for example by the key, ascending)
    for the result to be deterministic.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def rank_by_count(counts: DataFrame, key_cols: Sequence[str], n: int, window_col: str = "window_end",
                  count_col: str = "cnt", rank_col: str = "rnk") -> DataFrame:
    """Top ``n`` keys per window by count, ties by the keys ascending."""
    order = [F.col(count_col).desc(), *[F.col(k).asc() for k in key_cols]]
    return top_n(counts, [window_col], order, n, rank_col)


def collect_ranking(ranked: DataFrame, key_col: str, window_col: str = "window_end",
                    count_col: str = "cnt", rank_col: str = "rnk") -> DataFrame:
    """One row per window with its ranked rows as an array sorted by rank.

    The array is bounded by the ranking's ``n``, never by the group size.
    """
    return (ranked.groupBy(window_col)
            .agg(F.sort_array(F.collect_list(F.struct(
                F.col(rank_col).alias("rnk"), F.col(key_col).alias(key_col),
                F.col(count_col).alias("cnt")))).alias("ranked")))


def sliding_top_n(df: DataFrame, keys: Sequence[str], time_col: str, size: str | int, slide: str | int,
                  n: int, tie_keys: Sequence[str], first_window_col: str | None = None,
                  rank_col: str = "rnk") -> DataFrame:
    """Top ``n`` keys per sliding window by row count, without expanding the long tail.

    Equal to ranking every (key, window) count, but most keys are seen once in
    a window (count 1) and can only reach a window's top ``n`` when fewer than
    ``n`` keys there are seen at least twice. So:

    1. count runs of equal window counts per key (``sliding_runs``);
    2. expand only runs with a count of 2 or more into their windows;
    3. call a window *full* when ``n`` or more such keys cover it, and number
       each stretch of consecutive full windows (per chunk of window ends, so
       no single task sees all windows);
    4. drop every count-1 run that starts and ends in the same full stretch:
       all of its windows are full, so it ranks nowhere. The remaining count-1
       runs are expanded and ranked together with the rest.

    Steps 3 and 4 are equi-joins on window indices; the full-window table has
    at most one row per window end in the data's time span. It pays off when
    windows overlap heavily (hundreds of windows per event) and most windows
    hold ``n`` repeated keys; with a dozen windows per event, expanding every
    run and ranking with ``rank_by_count`` is cheaper than the two joins.
    """
    keys = list(keys)
    slide_us = duration_micros(slide)
    chunk = default_chunk_windows(size, slide)
    runs = sliding_runs(df, keys, time_col, size, slide, first_window_col)
    heavy = runs.where(F.col("_c") >= 2)
    light = runs.where(F.col("_c") == 1)

    heavy_windows = heavy.select(F.explode(F.sequence(F.col("_j"), F.col("_next") - 1)).alias("_w"))
    full = heavy_windows.groupBy("_w").count().where(F.col("count") >= n).select("_w")
    stretch_order = Window.partitionBy(int_floor_div(F.col("_w"), chunk)).orderBy("_w")
    stretches = full.select("_w", (F.col("_w") - F.row_number().over(stretch_order)).alias("_stretch"))
    first_in = stretches.select(F.col("_w").alias("_a"), F.col("_stretch").alias("_sa"))
    last_in = stretches.select(F.col("_w").alias("_b"), F.col("_stretch").alias("_sb"))
    useful_light = (light.join(first_in, light["_j"] == first_in["_a"], "left")
                    .join(last_in, (light["_next"] - 1) == last_in["_b"], "left")
                    .where(F.col("_sa").isNull() | F.col("_sb").isNull() | (F.col("_sa") != F.col("_sb")))
                    .select(*keys, "_j", "_next", "_c"))

    candidates = expand_runs(heavy.unionByName(useful_light), keys, slide_us)
    order = [F.col("cnt").desc(), *[F.col(k).asc() for k in tie_keys]]
    return top_n(candidates, ["window_end"], order, n, rank_col)
