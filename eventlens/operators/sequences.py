"""Order-dependent operators over keyed event sequences.

``with_previous`` is the building block: it attaches to every row the values
of the ``k`` rows before it in the same key, in a given order. A plain
``lag`` over ``Window.partitionBy(key)`` would put every row of a key into
one task, and one key (an attacked account, a bot) may hold a large share of
all rows. Here each key is split into ordered buckets (a range of arrival
positions or of event time):

1. ``lag`` runs inside each (key, bucket);
2. the last ``k`` rows of every (key, bucket) form a small ``tail`` array;
3. a ``lag`` over the tails of the same key (one row per non-empty bucket)
   gives, per bucket, the ``k`` rows that precede it;
4. rows near the start of a bucket take their predecessors from that carry.

The join in step 4 is on (key, bucket), the partitioning the row side already
has after step 1, so only the small carry table is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                  values: Sequence[str], k: int = 1, prefix: str = "prev") -> DataFrame:
    """Add ``{prefix}{i}_{v}`` for ``i`` in 1..k and each value column ``v``.

    ``order`` columns must order rows totally within a key, and ``bucket`` must
    be non-decreasing in that order (for example ``seq div 1000000`` for
    ``order=["seq"]``). A row with fewer than ``i`` predecessors gets nulls.
    """
    keys, order, values = list(keys), list(order), list(values)
    fields = list(dict.fromkeys(order + values))
    base = df.withColumn("_bucket", bucket)
    part = [*keys, "_bucket"]
    w = Window.partitionBy(*part).orderBy(*order)
    cols = [F.row_number().over(w).alias("_pos")]
    for i in range(1, k + 1):
        cols += [F.lag(v, i).over(w).alias(f"_l{i}_{v}") for v in values]
    rows = base.select("*", *cols)

    w_desc = Window.partitionBy(*part).orderBy(*[F.col(c).desc() for c in order])
    tails = (base.withColumn("_r", F.row_number().over(w_desc))
             .where(F.col("_r") <= k)
             .groupBy(*part)
             .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("_tail")))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    earlier = [F.coalesce(F.lag("_tail", i).over(wb), F.array().cast(tails.schema["_tail"].dataType))
               for i in range(k, 0, -1)]
    joined = F.concat(*earlier) if len(earlier) > 1 else earlier[0]
    carry = tails.select(*part, joined.alias("_all")).select(
        *part,
        F.slice("_all", F.greatest(F.size("_all") - k + 1, F.lit(1)), k).alias("_carry"))

    out = rows.join(carry, on=part, how="left")
    extra = []
    for i in range(1, k + 1):
        back = F.lit(i) - F.col("_pos") + 1  # how far back into the carry
        index = F.size("_carry") - back + 1
        from_carry = F.try_element_at(F.col("_carry"), F.greatest(index, F.lit(1)))
        for v in values:
            extra.append(F.when(F.col("_pos") > i, F.col(f"_l{i}_{v}"))
                         .otherwise(F.when(index >= 1, from_carry[v]))
                         .alias(f"{prefix}{i}_{v}"))
    drop = ["_bucket", "_pos", "_carry"] + [f"_l{i}_{v}" for i in range(1, k + 1) for v in values]
    return out.select("*", *extra).drop(*drop)


def with_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, begins: Column,
              name: str = "run") -> DataFrame:
    """Number the runs of each key in a new column: a row for which ``begins`` holds starts the next one.

    Rows are counted within their (key, bucket), as in ``with_previous``, and the
    runs of earlier buckets are added, so that a run may cover any number of
    buckets and no task needs all rows of a key.
    """
    part = [*keys, "_bucket"]
    marked = df.withColumns({"_bucket": bucket, "_begins": begins.cast("long")})
    own = marked.withColumn("_own", F.sum("_begins").over(Window.partitionBy(*part).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0)))
    earlier = F.sum("_runs").over(Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    carry = marked.groupBy(*part).agg(F.sum("_begins").alias("_runs")).select(*part, earlier.alias("_earlier"))
    return (own.join(carry, part).withColumn(name, F.col("_own") + F.coalesce("_earlier", F.lit(0)))
            .drop("_bucket", "_begins", "_own", "_earlier"))


def first_following(df: DataFrame, key: str, order: Sequence[str], is_start: Column,
                    is_next: Column) -> DataFrame:
    """For each key: its first start row, and the first ``is_next`` row after it.

    Rows are compared in ``order``; rows matching neither condition are skipped
    (a relaxed "followed by"). Returns ``key``, ``start`` and ``next`` structs of
    the order columns, ``next`` null when nothing follows. One key holds the
    events of one business entity (an order), so a key-partitioned window is
    the natural plan here.
    """
    order = list(order)
    ordered = F.struct(*[F.col(c) for c in order])
    w = Window.partitionBy(key)
    marked = df.select(
        key, ordered.alias("_o"), is_start.alias("_is_start"), is_next.alias("_is_next"),
        F.min(F.when(is_start, ordered)).over(w).alias("start"))
    return (marked.where(F.col("start").isNotNull())
            .groupBy(key)
            .agg(F.first("start").alias("start"),
                 F.min(F.when(F.col("_is_next") & (F.col("_o") > F.col("start")), F.col("_o"))).alias("next")))
