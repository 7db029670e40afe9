"""Replaying a stream's watermark over an arrival-ordered table.

A streaming job decides lateness from the largest event time seen so far. To
reproduce that decision for every row of an arrival log, each row needs the
maximum event time over all rows that arrived before it: a prefix maximum
over the arrival position. Computed as one ordered window over the whole table
it would run in a single task; here it is a two-level scan:

1. rows are grouped into buckets of consecutive arrival positions, and each
   bucket computes the running maximum of its own rows (one task per bucket);
2. the maximum of every bucket is aggregated into a table with one row per
   bucket, and a running maximum over that small table gives, per bucket, the
   maximum of all earlier buckets;
3. the two are combined.

The bucket table has at most ``(last position - first position) / bucket_size
+ 1`` rows. Rows are already dealt out by bucket when it is joined to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import int_floor_div

DEFAULT_BUCKET_SIZE = 1 << 20


def with_prior_max(df: DataFrame, order_col: str, value: Column, out_col: str,
                   counts: Column | None = None, bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Add ``out_col``: the maximum of ``value`` over rows with a smaller ``order_col``.

    Only rows where ``counts`` is true contribute (all rows by default). The
    first row, or a row with no contributing predecessor, gets null.
    ``order_col`` must be unique.
    """
    contrib = value if counts is None else F.when(counts, value)
    base = df.withColumn("_wm_bucket", int_floor_div(F.col(order_col), bucket_size)) \
             .withColumn("_wm_value", contrib)
    w = (Window.partitionBy("_wm_bucket").orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, -1))
    local = base.withColumn("_wm_local", F.max("_wm_value").over(w))

    per_bucket = base.groupBy("_wm_bucket").agg(F.max("_wm_value").alias("_wm_bmax"))
    wb = Window.orderBy("_wm_bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_bucket.select("_wm_bucket", F.max("_wm_bmax").over(wb).alias("_wm_earlier"))

    out = local.join(earlier, on="_wm_bucket", how="left")
    prior = F.greatest(F.col("_wm_local"), F.col("_wm_earlier"))
    return out.withColumn(out_col, prior).drop("_wm_bucket", "_wm_value", "_wm_local", "_wm_earlier")
