"""Site traffic per tumbling UTC hour: page views and unique visitors.

A page view is a behaviour row whose ``behavior`` is exactly ``'pv'`` with a
known ``epoch_s``. Counts are plain grouped aggregates: Spark counts partially
in every map task before the shuffle, so one busy hour is never a hot key.
Distinct visitors shuffle on (hour, user) first and then count per hour.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import from_epoch_seconds
from eventlens.operators.windows import tumbling_window_end
from eventlens.session import run_folder
from eventlens.sources import ingest
from eventlens.sources.tables import read_table

HOUR = "1 hour"


def page_views_stamped(behavior: DataFrame) -> DataFrame:
    return (behavior.where((F.col("behavior") == "pv") & F.col("epoch_s").isNotNull())
            .select("user_id", from_epoch_seconds("epoch_s").alias("ts")))


def page_views(behavior: DataFrame, size: str = HOUR) -> DataFrame:
    """``label='pv', window_end, cnt``: page views per tumbling window."""
    views = page_views_stamped(behavior)
    return (views.groupBy(tumbling_window_end("ts", size).alias("window_end"))
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select(F.lit("pv").alias("label"), "window_end", "cnt"))


def unique_visitors(behavior: DataFrame, size: str = HOUR) -> DataFrame:
    """``label='uv', window_end, cnt``: exact distinct viewing users per window."""
    views = page_views_stamped(behavior)
    return (views.groupBy(tumbling_window_end("ts", size).alias("window_end"))
            .agg(F.count_distinct("user_id").alias("cnt"))
            .select(F.lit("uv").alias("label"), "window_end", "cnt"))


def unique_visitors_approx(behavior: DataFrame, size: str = HOUR, rsd: float = 0.01) -> DataFrame:
    """``window_end, uv_approx``: HyperLogLog++ distinct users per window.

    The sketch is a fixed-size register array merged across tasks, so memory
    does not grow with the number of users, and the estimate does not depend
    on row order, partitioning or repeated rows. ``rsd`` is the relative
    standard deviation (0.01 keeps estimates well within a few percent).
    """
    views = page_views_stamped(behavior)
    return (views.groupBy(tumbling_window_end("ts", size).alias("window_end"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("uv_approx")))


def hourly_traffic(behavior: DataFrame, size: str = HOUR) -> DataFrame:
    """``window_end, pv, uv, views_per_visitor`` per window with any page view."""
    views = page_views_stamped(behavior)
    out = (views.groupBy(tumbling_window_end("ts", size).alias("window_end"))
           .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("uv")))
    return out.withColumn(
        "views_per_visitor",
        F.when(F.col("uv") > 0, F.col("pv").cast("double") / F.col("uv")))


BEHAVIOR_INGEST_SCHEMA = ("user_id long, item_id long, category_id int, behavior string, ts timestamp, "
                          "event_date date, accepted boolean")
BEHAVIOR_INGEST_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "ts", "event_date", "accepted"]


def run_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_views(read_table(spark, tables_dir, "behavior_log"))


def run_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_visitors(read_table(spark, tables_dir, "behavior_log"))


def run_unique_visitors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_visitors_approx(read_table(spark, tables_dir, "behavior_log"))


def run_hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_traffic(read_table(spark, tables_dir, "behavior_log"))


def run_ingest_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest behaviour records into a date-partitioned table and a quarantine; return both.

    The numbers of accepted and rejected rows are written beside them.
    """
    out = run_folder(spark, "ingest_behavior")
    checked = ingest.ingest_behavior(read_table(spark, tables_dir, "behavior_log"), with_reason=True)
    ingest.write_ingested(checked, os.path.join(out, "behavior"), os.path.join(out, "quarantine"))
    ingested = ingest.read_ingested(spark, BEHAVIOR_INGEST_SCHEMA, os.path.join(out, "behavior"),
                                    os.path.join(out, "quarantine"), BEHAVIOR_INGEST_COLUMNS)
    ingested.groupBy("accepted").count().write.parquet(os.path.join(out, "counts"))
    return ingested
