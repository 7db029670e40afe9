"""Ad click statistics with a click-fraud quota.

Each (user, ad) pair may click ``limit`` times per UTC day; later clicks of
that day are blocked and the pair is blacklisted for the day, with one
warning at click ``limit + 1``. Clicks are ordered by ``(epoch_s, seq)``; a
repeated delivery is a separate click. Passing clicks are counted per
province in 1-hour windows sliding by 5 seconds.

The quota is a bounded ``row_number`` (see ``eventlens.operators.quota``), so
a fraud pair holding a large share of all clicks never lands in one task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import duration_seconds, from_epoch_seconds, int_floor_div, utc_date_of_seconds
from eventlens.operators.quota import nth_in_group, within_quota
from eventlens.operators.watermark import with_prior_max
from eventlens.operators.windows import sliding_counts
from eventlens.session import run_folder, store
from eventlens.sources import ingest
from eventlens.sources.tables import read_table

CLICK_LIMIT = 100
PROVINCE_WINDOW = "1 hour"
PROVINCE_SLIDE = "5 seconds"
QUOTA_GROUP = ["user_id", "ad_id", "day"]


def _click_order():
    return [F.col("epoch_s"), F.col("seq")]


def with_day(clicks: DataFrame) -> DataFrame:
    return clicks.withColumn("day", utc_date_of_seconds("epoch_s"))


def clicks_within_quota(clicks: DataFrame, limit: int = CLICK_LIMIT) -> DataFrame:
    """Passing clicks: ``seq, user_id, ad_id, province, city, ts``."""
    passing = within_quota(with_day(clicks), QUOTA_GROUP, _click_order(), limit)
    return passing.select("seq", "user_id", "ad_id", "province", "city",
                          from_epoch_seconds("epoch_s").alias("ts"))


def blacklist_message(limit: int):
    return F.lit(f"click limit of {limit} per day exceeded; further clicks blocked")


def ad_blacklist(clicks: DataFrame, limit: int = CLICK_LIMIT) -> DataFrame:
    """One warning per (user, ad, day) over the limit, at click ``limit + 1``.

    ``user_id, ad_id, day, blocked_at, clicks, message``.
    """
    dated = with_day(clicks)
    first_blocked = nth_in_group(dated, QUOTA_GROUP, _click_order(), limit + 1)
    totals = dated.groupBy(*QUOTA_GROUP).agg(F.count(F.lit(1)).alias("clicks"))
    return (first_blocked.join(totals, on=QUOTA_GROUP, how="inner")
            .select("user_id", "ad_id", "day", from_epoch_seconds("epoch_s").alias("blocked_at"),
                    "clicks", blacklist_message(limit).alias("message")))


def ad_blacklist_no_reset(clicks: DataFrame, limit: int = CLICK_LIMIT) -> DataFrame:
    """The quota without a daily reset: ``user_id, ad_id, blocked_at, clicks, passed``."""
    group = ["user_id", "ad_id"]
    first_blocked = nth_in_group(clicks, group, _click_order(), limit + 1)
    totals = clicks.groupBy(*group).agg(F.count(F.lit(1)).alias("clicks"))
    return (first_blocked.join(totals, on=group, how="inner")
            .select("user_id", "ad_id", from_epoch_seconds("epoch_s").alias("blocked_at"), "clicks",
                    F.lit(limit).cast("long").alias("passed")))


def ad_clicks_by_province(clicks: DataFrame, limit: int = CLICK_LIMIT, size: str = PROVINCE_WINDOW,
                          slide: str = PROVINCE_SLIDE) -> DataFrame:
    """``province, window_end, cnt`` of passing clicks with a known province."""
    passing = clicks_within_quota(clicks, limit).where(F.col("province").isNotNull())
    counts = sliding_counts(passing, ["province"], "ts", size, slide)
    return counts.select("province", "window_end", "cnt")


def ad_quota_impact(clicks: DataFrame, limit: int = CLICK_LIMIT) -> DataFrame:
    """Per UTC day and province: clicks received, passed, blocked, and blacklisted users."""
    dated = with_day(clicks)
    key = [*QUOTA_GROUP, "province"]
    received = dated.groupBy(*key).agg(F.count("*").alias("received")).withColumn("passed", F.lit(0))
    passed = (within_quota(dated, QUOTA_GROUP, _click_order(), limit)
              .groupBy(*key).agg(F.count("*").alias("passed")).withColumn("received", F.lit(0)))
    blocked = F.col("received") - F.col("passed")
    return (received.unionByName(passed).groupBy(*key)
            .agg(F.sum("received").alias("received"), F.sum("passed").alias("passed"))
            .groupBy("day", "province")
            .agg(F.sum("received").alias("total_clicks"), F.sum("passed").alias("passed_clicks"),
                 F.sum(blocked).alias("blocked_clicks"),
                 F.count_distinct(F.when(blocked > 0, F.col("user_id"))).alias("blacklisted_users")))


def replayed_clicks_by_province(clicks: DataFrame, limit: int = CLICK_LIMIT, size: str = PROVINCE_WINDOW,
                                slide: str = PROVINCE_SLIDE) -> DataFrame:
    """Province counts as a live job reading clicks in ``seq`` order ends up.

    The quota passes the first ``limit`` arrivals per (user, ad, day); a
    passing click counts in a window only if the window ends after the latest
    event time seen before the click arrived.
    """
    slide_s = duration_seconds(slide)
    dated = with_prior_max(with_day(clicks), "seq", F.col("epoch_s"), "max_seen")
    passing = within_quota(dated, QUOTA_GROUP, [F.col("seq")], limit).where(F.col("province").isNotNull())
    first = int_floor_div(F.col("max_seen"), slide_s) + 1
    passing = passing.select("province", from_epoch_seconds("epoch_s").alias("ts"),
                             F.coalesce(first, F.lit(-(1 << 62))).alias("_first_window"))
    counts = sliding_counts(passing, ["province"], "ts", size, slide, first_window_col="_first_window")
    return counts.select("province", "window_end", "cnt")


def arrival_blacklist(clicks: DataFrame, limit: int = CLICK_LIMIT) -> DataFrame:
    """Warnings of a live job counting clicks in ``seq`` order: ``user_id, ad_id, day, blocked_at, message``."""
    first_blocked = nth_in_group(with_day(clicks), QUOTA_GROUP, [F.col("seq")], limit + 1)
    return first_blocked.select("user_id", "ad_id", "day", from_epoch_seconds("epoch_s").alias("blocked_at"),
                                blacklist_message(limit).alias("message"))


AD_INGEST_SCHEMA = ("seq long, user_id long, ad_id long, province string, city string, ts timestamp, "
                    "event_date date, accepted boolean")
AD_INGEST_COLUMNS = ["seq", "user_id", "ad_id", "province", "city", "ts", "event_date", "accepted"]


def _clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ad_clicks")


def run_ad_clicks_within_quota(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clicks_within_quota(_clicks(spark, tables_dir))


def run_ad_blacklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the warnings to an output of their own and return them."""
    return store(spark, "ad_blacklist", ad_blacklist(_clicks(spark, tables_dir)))


def run_ad_blacklist_no_reset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ad_blacklist_no_reset(_clicks(spark, tables_dir))


def run_ad_clicks_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write province counts and quota warnings to tables of their own, and return the counts."""
    run_ad_blacklist(spark, tables_dir)
    return store(spark, "ad_clicks_by_province", ad_clicks_by_province(_clicks(spark, tables_dir)))


def run_ad_quota_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ad_quota_impact(_clicks(spark, tables_dir))


def run_replayed_clicks_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replayed_clicks_by_province(_clicks(spark, tables_dir))


def run_arrival_blacklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrival_blacklist(_clicks(spark, tables_dir))


def run_ingest_ad_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "ingest_ad_clicks")
    checked = ingest.ingest_ad_clicks(_clicks(spark, tables_dir), with_reason=True)
    ingest.write_ingested(checked, os.path.join(out, "clicks"), os.path.join(out, "quarantine"))
    return ingest.read_ingested(spark, AD_INGEST_SCHEMA, os.path.join(out, "clicks"),
                                os.path.join(out, "quarantine"), AD_INGEST_COLUMNS)
