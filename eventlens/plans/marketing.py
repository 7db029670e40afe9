"""App promotion statistics over marketing events.

Events are ``user_id, behavior, channel, epoch_ms``; event time keeps its
milliseconds. Uninstalls (``behavior`` exactly ``'UNINSTALL'``) are left out
of the window counts; null and other spellings are kept as their own values.
Windows are 1 hour sliding by 5 seconds: 720 windows per event, counted with
``sliding_counts`` in work proportional to panes plus output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import from_epoch_millis, int_floor_div, utc_date
from eventlens.operators.windows import sliding_counts
from eventlens.session import run_folder, store
from eventlens.sources import ingest
from eventlens.sources.tables import read_table

MARKETING_WINDOW = "1 hour"
MARKETING_SLIDE = "5 seconds"
FUNNEL_STEPS = (("clicks", "CLICK"), ("downloads", "DOWNLOAD"), ("installs", "INSTALL"),
                ("uninstalls", "UNINSTALL"))


def promotion_events(events: DataFrame) -> DataFrame:
    """Events other than uninstalls, stamped as ``ts``."""
    return (events.where(~F.col("behavior").eqNullSafe("UNINSTALL"))
            .select("channel", "behavior", from_epoch_millis("epoch_ms").alias("ts")))


def marketing_by_channel(events: DataFrame, size: str = MARKETING_WINDOW,
                         slide: str = MARKETING_SLIDE) -> DataFrame:
    """``channel, behavior, window_end, cnt`` per non-empty window."""
    counts = sliding_counts(promotion_events(events), ["channel", "behavior"], "ts", size, slide)
    return counts.select("channel", "behavior", "window_end", "cnt")


def marketing_total(events: DataFrame, size: str = MARKETING_WINDOW, slide: str = MARKETING_SLIDE) -> DataFrame:
    """``channel='total', behavior='total', window_end, cnt`` per non-empty window."""
    counts = sliding_counts(promotion_events(events), [], "ts", size, slide)
    return counts.select(F.lit("total").alias("channel"), F.lit("total").alias("behavior"),
                         "window_end", "cnt")


def marketing_funnel_daily(events: DataFrame) -> DataFrame:
    """Per UTC day and channel: clicks, downloads, installs, uninstalls, net installs."""
    rows = events.where(F.col("channel").isNotNull() & F.col("epoch_ms").isNotNull())
    day = utc_date(from_epoch_millis("epoch_ms"))
    counts = [F.count(F.when(F.col("behavior") == value, True)).alias(name) for name, value in FUNNEL_STEPS]
    return (rows.groupBy(day.alias("day"), "channel").agg(*counts)
            .withColumn("net_installs", F.col("installs") - F.col("uninstalls")))


MARKETING_INGEST_SCHEMA = ("user_id long, behavior string, channel string, ts timestamp, event_date date, "
                           "accepted boolean")
MARKETING_INGEST_COLUMNS = ["user_id", "behavior", "channel", "ts", "event_date", "accepted"]


def run_marketing_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the counts to an output table and return them."""
    counts = marketing_by_channel(read_table(spark, tables_dir, "marketing_events"))
    return store(spark, "marketing_by_channel", counts)


def run_marketing_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marketing_total(read_table(spark, tables_dir, "marketing_events"))


def run_marketing_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marketing_funnel_daily(read_table(spark, tables_dir, "marketing_events"))


def run_ingest_marketing_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "ingest_marketing_events")
    checked = ingest.ingest_marketing_events(read_table(spark, tables_dir, "marketing_events"), with_reason=True)
    ingest.write_ingested(checked, os.path.join(out, "events"), os.path.join(out, "quarantine"))
    return ingest.read_ingested(spark, MARKETING_INGEST_SCHEMA, os.path.join(out, "events"),
                                os.path.join(out, "quarantine"), MARKETING_INGEST_COLUMNS)


def channel_conversion_daily(events: DataFrame, within_ms: int = 86_400_000, bucket_ms: int = 3_600_000) -> DataFrame:
    """Clicks per UTC day and channel that the same user follows with an install: ``clicks, converted_clicks, conversion``.

    The next install after a click is looked up among the user's events of the
    same hour, and else it is the first install of a later hour. Each hour of a
    user is a task's work at most, and no click meets more than one install.
    """
    hour = int_floor_div(F.col("epoch_ms"), bucket_ms).alias("hour")
    installed = F.when(F.col("behavior") == "INSTALL", F.col("epoch_ms"))
    rows = events.where("behavior = 'INSTALL' or behavior = 'CLICK' and channel is not null").select(
        "user_id", "channel", "behavior", "epoch_ms", hour)
    # In falling order, so that the rows before one are those after it in time.
    later = Window.partitionBy("user_id", "hour").orderBy(F.col("epoch_ms").desc()).rangeBetween(Window.unboundedPreceding, -1)
    later_hours = Window.partitionBy("user_id").orderBy(F.col("hour").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hours = (rows.groupBy("user_id", "hour").agg(F.min(installed).alias("first"))
             .select("user_id", "hour", F.min("first").over(later_hours).alias("later")))
    clicks = rows.withColumn("next", F.min(installed).over(later)).where("behavior = 'CLICK'").join(hours, ["user_id", "hour"])
    converted = F.coalesce("next", "later") - F.col("epoch_ms") < within_ms
    return (clicks.groupBy(utc_date(from_epoch_millis("epoch_ms")).alias("day"), "channel")
            .agg(F.count("*").alias("clicks"), F.count(F.when(converted, True)).alias("converted_clicks"))
            .withColumn("conversion", F.col("converted_clicks") / F.col("clicks")))


def run_channel_conversion_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_conversion_daily(read_table(spark, tables_dir, "marketing_events"))
