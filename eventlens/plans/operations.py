"""The nightly report over all logs: one row per UTC day.

Each log is counted per day on its own, so only a few numbers a day are
combined in the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import utc_date
from eventlens.plans.ads import ad_quota_impact
from eventlens.plans.logins import login_failures
from eventlens.plans.marketing import promotion_events
from eventlens.plans.orders import order_status
from eventlens.plans.payments import reconcile
from eventlens.plans.traffic import page_views_stamped
from eventlens.sources import access_log
from eventlens.sources.tables import read_table

COUNTS = ["page_views", "visitors", "requests", "promotions", "clicks", "blocked_clicks", "login_warnings", "orders",
          "missed_deadlines", "unmatched_pays", "unmatched_receipts"]


def _daily(rows: DataFrame, time: Column | str, **counts: Column) -> DataFrame:
    return rows.groupBy(utc_date(time).alias("day")).agg(*[c.alias(name) for name, c in counts.items()])


def operations_daily(behavior: DataFrame, lines: DataFrame, marketing_events: DataFrame, clicks: DataFrame,
                     logins: DataFrame, orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """``day`` and ``COUNTS`` of every UTC day with any of them; rows without a time count nowhere."""
    every = F.count(F.lit(1))
    status = order_status(orders).where("create_ts is not null")
    leftovers = reconcile(orders, receipts)
    parts = [
        _daily(page_views_stamped(behavior), "ts", page_views=every, visitors=F.count_distinct("user_id")),
        _daily(access_log.requests(lines), "ts", requests=every),
        _daily(promotion_events(marketing_events), "ts", promotions=every),
        ad_quota_impact(clicks).groupBy("day").agg(F.sum("total_clicks").alias("clicks"),
                                                   F.sum("blocked_clicks").alias("blocked_clicks")),
        _daily(login_failures(logins), "last_fail_ts", login_warnings=every),
        _daily(status, "create_ts", orders=every, missed_deadlines=F.count_if(F.col("status").isin("timeout", "paid_late"))),
        _daily(leftovers.where("status = 'unmatched_pay'"), "pay_ts", unmatched_pays=every),
        _daily(leftovers.where("status = 'unmatched_receipt'"), "receipt_ts", unmatched_receipts=every),
    ]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    return (together.where("day is not null").groupBy("day")
            .agg(*[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in COUNTS]))


def run_operations_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ["behavior_log", "access_log", "marketing_events", "ad_clicks", "login_log", "order_log", "receipt_log"]
    return operations_daily(*[read_table(spark, tables_dir, name) for name in names])
