"""Per-group quotas: the first ``limit`` events of each group pass.

Both the pass filter and the "event number ``limit + 1``" lookup are a
``row_number`` bounded by a constant, which Spark executes as a
``WindowGroupLimit`` on each side of the shuffle. A fraud pair that makes a
third of all clicks therefore ships at most ``limit + 1`` rows per map task
instead of all of its clicks to one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.ranking import top_n


def within_quota(df: DataFrame, groups: Sequence[str], order: Sequence[Column], limit: int) -> DataFrame:
    """The rows ranked ``1..limit`` in their group by ``order``."""
    return top_n(df, groups, order, limit, rank_col="_quota_rank").drop("_quota_rank")


def nth_in_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """The row ranked exactly ``n`` in each group that has at least ``n`` rows."""
    ranked = top_n(df, groups, order, n, rank_col="_quota_rank")
    return ranked.where(F.col("_quota_rank") == n).drop("_quota_rank")
