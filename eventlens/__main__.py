"""Run one eventlens job over a folder of raw tables and write its result.

    python -m eventlens --list
    python -m eventlens hot_items /data/tables /data/out/hot_items [--format parquet]

The session is created with the recommended settings (``session.build_session``);
pass ``--master`` for a local run. Outputs of jobs that write side tables go
under the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from eventlens.plans import ads, items, logins, marketing, operations, orders, pages, payments, shoppers, traffic
from eventlens.session import build_session
from eventlens.streaming import jobs as live
from eventlens.streaming import reminders

JOBS = {
    "hot_items": items.run_hot_items,
    "hot_items_sql": items.run_hot_items_sql,
    "item_view_counts": items.run_item_view_counts,
    "category_hot_items": items.run_category_hot_items,
    "hot_items_report": items.run_hot_items_report,
    "hot_items_backfill": items.run_hot_items_backfill,
    "page_views": traffic.run_page_views,
    "unique_visitors": traffic.run_unique_visitors,
    "unique_visitors_approx": traffic.run_unique_visitors_approx,
    "hourly_traffic": traffic.run_hourly_traffic,
    "ingest_behavior": traffic.run_ingest_behavior,
    "ingest_access_log": pages.run_ingest_access_log,
    "hot_pages": pages.run_hot_pages,
    "page_view_counts": pages.run_page_view_counts,
    "hot_pages_sql": pages.run_hot_pages_sql,
    "hot_requests": pages.run_hot_requests,
    "late_page_events": pages.run_late_page_events,
    "late_page_events_daily": pages.run_late_page_events_daily,
    "next_pages": pages.run_next_pages,
    "hot_pages_report": pages.run_hot_pages_report,
    "replayed_hot_pages": pages.run_replayed_hot_pages,
    "marketing_by_channel": marketing.run_marketing_by_channel,
    "marketing_total": marketing.run_marketing_total,
    "marketing_funnel_daily": marketing.run_marketing_funnel_daily,
    "ingest_marketing_events": marketing.run_ingest_marketing_events,
    "ad_clicks_within_quota": ads.run_ad_clicks_within_quota,
    "ad_blacklist": ads.run_ad_blacklist,
    "ad_blacklist_no_reset": ads.run_ad_blacklist_no_reset,
    "ad_clicks_by_province": ads.run_ad_clicks_by_province,
    "ad_quota_impact": ads.run_ad_quota_impact,
    "ingest_ad_clicks": ads.run_ingest_ad_clicks,
    "login_failures": logins.run_login_failures,
    "login_failure_pattern": logins.run_login_failure_pattern,
    "login_failure_bursts": logins.run_login_failure_bursts,
    "login_risk_daily": logins.run_login_risk_daily,
    "ingest_logins": logins.run_ingest_logins,
    "login_takeovers": logins.run_login_takeovers,
    "linked_accounts": logins.run_linked_accounts,
    "shopper_sessions": shoppers.run_shopper_sessions,
    "bought_together": shoppers.run_bought_together,
    "purchase_funnel": shoppers.run_purchase_funnel,
    "visitor_retention": shoppers.run_visitor_retention,
    "channel_conversion_daily": marketing.run_channel_conversion_daily,
    "order_status": orders.run_order_status,
    "order_timeouts": orders.run_order_timeouts,
    "order_payment_hourly": orders.run_order_payment_hourly,
    "order_status_merge": orders.run_order_status_merge,
    "ingest_orders": orders.run_ingest_orders,
    "reconcile": payments.run_reconcile,
    "unmatched_pays": payments.run_unmatched_pays,
    "unmatched_receipts": payments.run_unmatched_receipts,
    "reconcile_daily": payments.run_reconcile_daily,
    "order_settlement": payments.run_order_settlement,
    "ingest_receipts": payments.run_ingest_receipts,
    "operations_daily": operations.run_operations_daily,
    "stream_hot_items": live.run_stream_hot_items,
    "stream_item_view_counts": live.run_stream_item_view_counts,
    "stream_page_views": live.run_stream_page_views,
    "stream_unique_visitors": live.run_stream_unique_visitors,
    "stream_marketing_by_channel": live.run_stream_marketing_by_channel,
    "stream_marketing_total": live.run_stream_marketing_total,
    "stream_login_failures": live.run_stream_login_failures,
    "stream_ad_blacklist": live.run_stream_ad_blacklist,
    "stream_order_status": live.run_stream_order_status,
    "stream_reconcile": live.run_stream_reconcile,
    "stream_ingest_behavior": live.run_stream_ingest_behavior,
    "stream_ingest_access_log": live.run_stream_ingest_access_log,
    "hot_items_changelog": live.run_hot_items_changelog,
    "hot_pages_changelog": live.run_hot_pages_changelog,
    "stream_hot_pages": live.run_stream_hot_pages,
    "stream_hot_pages_sql": live.run_stream_hot_pages_sql,
    "stream_hot_requests": live.run_stream_hot_requests,
    "stream_hot_pages_live": live.run_stream_hot_pages_live,
    "stream_late_requests": live.run_stream_late_requests,
    "stream_failure_pattern": live.run_stream_failure_pattern,
    "stream_order_timeouts": live.run_stream_order_timeouts,
    "stream_cart_reminders": reminders.run_stream_cart_reminders,
    "stream_clicks_by_province": live.run_stream_clicks_by_province,
    "stream_order_events_to_status": live.run_order_events_to_status,
    "replayed_hot_pages_sql": pages.run_replayed_hot_pages_sql,
    "replayed_hot_requests": pages.run_replayed_hot_requests,
    "replayed_clicks_by_province": ads.run_replayed_clicks_by_province,
    "replayed_failure_pattern": logins.run_replayed_failure_pattern,
    "replayed_order_timeouts": orders.run_replayed_order_timeouts,
    "arrival_blacklist": ads.run_arrival_blacklist,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m eventlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, csv, ...)")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables_dir or not args.output:
        parser.error("give a known job, a tables folder and an output path")
    spark = build_session(args.master, app_name=f"eventlens-{args.job}")
    JOBS[args.job](spark, args.tables_dir).write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
