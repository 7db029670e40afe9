"""Keyed two-sided matching within a time bound (payment reconciliation).

Each side is first reduced to its earliest row per key with a ``min`` over a
struct of ``(time, position, payload)``, a plain aggregation with map-side
partial results, so repeated keys cost nothing downstream. The reduced sides
are hash-partitioned on the key by that aggregation, and the full outer join
on the key reuses that partitioning: one shuffle per side in total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def earliest_per_key(df: DataFrame, key: str, order: Sequence[str], payload: Sequence[str],
                     alias: str) -> DataFrame:
    """One row per ``key``: the first row in ``order``, as struct column ``alias``."""
    fields = list(dict.fromkeys([*order, *payload]))
    return df.groupBy(key).agg(F.min(F.struct(*fields)).alias(alias))


def match_within(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                 lower: int, upper: int) -> DataFrame:
    """Full outer match of two one-row-per-key tables.

    ``left`` and ``right`` carry struct columns ``l`` and ``r``. A pair matches
    when ``lower <= r.right_time - l.left_time <= upper`` (inclusive). Returns
    ``key, l, r, matched``; unmatched sides keep their struct and the other is
    still present, so the caller can emit one row per side.
    """
    joined = left.join(right, on=key, how="full_outer")
    diff = F.col(f"r.{right_time}") - F.col(f"l.{left_time}")
    matched = (F.col("l").isNotNull() & F.col("r").isNotNull()
               & (diff >= lower) & (diff <= upper))
    return joined.withColumn("matched", F.coalesce(matched, F.lit(False)))
