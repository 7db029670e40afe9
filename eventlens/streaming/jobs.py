"""Live jobs as Structured Streaming queries, and bounded replays of archived tables.

Every ``run_stream_*`` runner stages a raw table as an ordered replay (see
``replay``), runs the live job over it with a checkpoint until the input is
exhausted, releases what waits for later event time (the end of a bounded
input), and returns what the job wrote. Tables without an arrival column are
replayed in event-time order; the others in arrival order.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import from_epoch_millis, from_epoch_seconds
from eventlens.functions.urls import SQL_STATIC_SUFFIXES, STATIC_SUFFIXES
from eventlens.operators.ranking import rank_by_count
from eventlens.plans.ads import CLICK_LIMIT, PROVINCE_SLIDE, PROVINCE_WINDOW, with_day
from eventlens.plans.items import ITEM_SLIDE, ITEM_WINDOW
from eventlens.plans.marketing import MARKETING_SLIDE, MARKETING_WINDOW
from eventlens.plans.pages import (ALLOWED_LATENESS, OUT_OF_ORDERNESS, PAGE_SLIDE, PAGE_WINDOW, get_requests,
                                   past_all_windows)
from eventlens.session import read_written, run_folder
from eventlens.sources import access_log, ingest
from eventlens.sources.tables import SCHEMAS, read_table
from eventlens.streaming.arrivals import (AdjacentFailureSink, ArrivalClock, ArrivalWindowSink, FailurePatternSink,
                                          OrderDeadlineSink)
from eventlens.streaming.changelog import RankingChangelogSink
from eventlens.streaming.deadlines import END, EventClock
from eventlens.streaming.quota import ClickQuotaSink
from eventlens.streaming.replay import read_replay, run_bounded, stage_replay
from eventlens.streaming.settlement import LiveOrders, SettlementSink, settlement_feed
from eventlens.streaming.sinks import write_batch_under_id
from eventlens.streaming.windowed import (ClosedWindowSink, SlidingWindowSink, pane_counts, run_closed_windows,
                                          window_counts)

REPLAY_SLICES = 4
BEHAVIOR_DELAY = "10 minutes"
MARKETING_DELAY = "30 seconds"
PROMOTIONS_SCHEMA = "channel string, behavior string, window_end timestamp, cnt long"


def replay_source(spark: SparkSession, tables_dir: str, table: str, order: str, folder: str,
                  slices: int = REPLAY_SLICES) -> DataFrame:
    """Stage ``table`` in ``order`` under ``folder`` and stream it back, one slice per batch."""
    source = os.path.join(folder, "source")
    files = stage_replay(read_table(spark, tables_dir, table), order, source, slices)
    return read_replay(spark, source, SCHEMAS[table], files)


def run_window_job(spark: SparkSession, events: DataFrame, folder: str, keys: Sequence[str], size: str, slide: str,
                   finish=None) -> ClosedWindowSink:
    """Count windows of a bounded stream with event time ``ts``, each emitted when it closes."""
    sink = ClosedWindowSink(spark, os.path.join(folder, "out"), finish)
    run_closed_windows(window_counts(events, keys, "ts", size, slide, BEHAVIOR_DELAY), sink,
                       os.path.join(folder, "checkpoint"))
    return sink


# Items and traffic ----------------------------------------------------------------

def _page_views(behavior: DataFrame) -> DataFrame:
    return (behavior.where((F.col("behavior") == "pv") & F.col("epoch_s").isNotNull())
            .select("user_id", "item_id", from_epoch_seconds("epoch_s").alias("ts")))


def live_item_views(spark: SparkSession, tables_dir: str, folder: str, finish=None) -> SlidingWindowSink:
    """Page views per item and sliding hour, counted in panes of 5 minutes."""
    events = _page_views(replay_source(spark, tables_dir, "behavior_log", "epoch_s", folder)) \
        .where(F.col("item_id").isNotNull())
    sink = SlidingWindowSink(spark, os.path.join(folder, "out"), {"item_id": "long"}, ITEM_WINDOW, ITEM_SLIDE, finish)
    run_closed_windows(window_counts(events, ["item_id"], "ts", ITEM_SLIDE, ITEM_SLIDE, BEHAVIOR_DELAY), sink,
                       os.path.join(folder, "checkpoint"))
    return sink


def run_stream_item_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink = live_item_views(spark, tables_dir, run_folder(spark, "stream_item_view_counts"))
    return sink.result("item_id long, window_end timestamp, cnt long")


def run_stream_hot_items(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    def rank(windows: DataFrame) -> DataFrame:
        return rank_by_count(windows, ["item_id"], n).select("window_end", "rnk", "item_id", "cnt")

    sink = live_item_views(spark, tables_dir, run_folder(spark, "stream_hot_items"), rank)
    return sink.result("window_end timestamp, rnk int, item_id long, cnt long")


PAGE_VIEW_SALTS = 16


def run_stream_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly page views counted in ``PAGE_VIEW_SALTS`` partial sums per hour, then added up."""
    folder = run_folder(spark, "stream_page_views")
    events = _page_views(replay_source(spark, tables_dir, "behavior_log", "epoch_s", folder))
    salted = events.withColumn("salt", F.pmod(F.xxhash64("user_id", "item_id", "ts"), F.lit(PAGE_VIEW_SALTS)))

    def add_up(windows: DataFrame) -> DataFrame:
        return (windows.groupBy("window_end").agg(F.sum("cnt").alias("cnt"))
                .select(F.lit("pv").alias("label"), "window_end", "cnt"))

    sink = run_window_job(spark, salted, folder, ["salt"], "1 hour", "1 hour", add_up)
    return sink.result("label string, window_end timestamp, cnt long")


def run_stream_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact hourly visitors: one state row per (hour, user), counted when the hour closes."""
    folder = run_folder(spark, "stream_unique_visitors")
    events = _page_views(replay_source(spark, tables_dir, "behavior_log", "epoch_s", folder)) \
        .where(F.col("user_id").isNotNull())

    def count_users(windows: DataFrame) -> DataFrame:
        return (windows.groupBy("window_end").agg(F.count(F.lit(1)).alias("cnt"))
                .select(F.lit("uv").alias("label"), "window_end", "cnt"))

    sink = run_window_job(spark, events, folder, ["user_id"], "1 hour", "1 hour", count_users)
    return sink.result("label string, window_end timestamp, cnt long")


# Marketing ---------------------------------------------------------------------------

def _promotions(events: DataFrame) -> DataFrame:
    return (events.where(~F.col("behavior").eqNullSafe("UNINSTALL") & F.col("epoch_ms").isNotNull())
            .select("channel", "behavior", from_epoch_millis("epoch_ms").alias("ts")))


def live_promotions(events: DataFrame, folder: str, keys: Sequence[str], finish=None,
                    ended: bool = True) -> SlidingWindowSink:
    """Promotion events per sliding hour and ``keys``, from where the checkpoint in ``folder`` stands."""
    sink = SlidingWindowSink(events.sparkSession, os.path.join(folder, "out"), dict.fromkeys(keys, "string"),
                             MARKETING_WINDOW, MARKETING_SLIDE, finish)
    panes = window_counts(_promotions(events), keys, "ts", MARKETING_SLIDE, MARKETING_SLIDE, MARKETING_DELAY)
    run_closed_windows(panes, sink, os.path.join(folder, "checkpoint"), ended)
    return sink


def run_stream_marketing_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promotion events per channel and behaviour in hours sliding by 5 seconds."""
    folder = run_folder(spark, "stream_marketing_by_channel")
    events = replay_source(spark, tables_dir, "marketing_events", "epoch_ms", folder)
    return live_promotions(events, folder, ["channel", "behavior"]).result(PROMOTIONS_SCHEMA)


def run_stream_marketing_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promotion events of all channels in hours sliding by 5 seconds."""
    folder = run_folder(spark, "stream_marketing_total")
    events = replay_source(spark, tables_dir, "marketing_events", "epoch_ms", folder)

    def label(windows: DataFrame) -> DataFrame:
        return windows.select(F.lit("total").alias("channel"), F.lit("total").alias("behavior"), "window_end", "cnt")

    return live_promotions(events, folder, [], label).result(PROMOTIONS_SCHEMA)


# Detectors --------------------------------------------------------------------

def run_stream_login_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two failed logins of a user in a row, in arrival order."""
    folder = run_folder(spark, "stream_login_failures")
    sink = AdjacentFailureSink(spark, os.path.join(folder, "out"))
    logins = replay_source(spark, tables_dir, "login_log", "seq", folder)
    run_bounded(logins.writeStream.foreachBatch(sink), os.path.join(folder, "checkpoint"))
    return sink.result()


def run_stream_ad_blacklist(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    folder = run_folder(spark, "stream_ad_blacklist")
    clicks = with_day(replay_source(spark, tables_dir, "ad_clicks", "seq", folder))
    sink = ClickQuotaSink(spark, os.path.join(folder, "out"), limit)
    run_bounded(clicks.writeStream.foreachBatch(sink), os.path.join(folder, "checkpoint"))
    return sink.warnings()


# Orders and payments ---------------------------------------------------------------------

def settle_orders(spark: SparkSession, tables_dir: str, folder: str) -> SettlementSink:
    """Run both inputs through one settlement job, from where its checkpoint in ``folder`` stands."""
    orders = replay_source(spark, tables_dir, "order_log", "seq", os.path.join(folder, "orders"))
    receipts = replay_source(spark, tables_dir, "receipt_log", "seq", os.path.join(folder, "receipts"))
    sink = SettlementSink(spark, os.path.join(folder, "out"))
    run_bounded(settlement_feed(orders, receipts).writeStream.foreachBatch(sink), os.path.join(folder, "checkpoint"),
                sink.finish)
    return sink


def run_stream_order_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status table of a live job that reports each order when it is paid or its deadline passes."""
    folder = run_folder(spark, "stream_order_status")
    orders = replay_source(spark, tables_dir, "order_log", "seq", folder)
    live, clock, last = LiveOrders(spark, os.path.join(folder, "out")), EventClock(spark, f"{folder}/clock"), []

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        live.update(f"{batch_id:012d}", batch, *clock.advance(batch, batch_id))
        last[:] = [batch_id]
        batch.unpersist()

    def finish() -> None:
        if last:
            nothing = spark.createDataFrame([], orders.schema)
            live.update(f"{last[0]:012d}-end", nothing, clock.after(last[0]), END)

    run_bounded(orders.writeStream.foreachBatch(process), os.path.join(folder, "checkpoint"), finish)
    return live.statuses()


def run_stream_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments and receipts of two streams, matched by the first of each per transaction."""
    return settle_orders(spark, tables_dir, run_folder(spark, "stream_reconcile")).payments.reconciliation()


# Ingestion -----------------------------------------------------------------------------

def run_stream_ingest_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two exactly-once file sinks: accepted rows by ``event_date``, rejected rows to a quarantine."""
    folder = run_folder(spark, "stream_ingest_behavior")
    raw = replay_source(spark, tables_dir, "behavior_log", "epoch_s", folder)
    checked = ingest.ingest_behavior(raw, with_reason=True)
    table, quarantine = os.path.join(folder, "behavior"), os.path.join(folder, "quarantine")
    run_bounded(checked.where("accepted").drop("reason").writeStream.format("parquet")
                .partitionBy("event_date").option("path", table), os.path.join(folder, "ck-accepted"))
    run_bounded(checked.where(~F.col("accepted")).writeStream.format("parquet").option("path", quarantine),
                os.path.join(folder, "ck-rejected"))
    cols = ["user_id", "item_id", "category_id", "behavior", "ts", "event_date", "accepted"]
    return spark.read.parquet(table).select(*cols).unionByName(spark.read.parquet(quarantine).select(*cols))


def run_stream_ingest_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests and quarantined lines, each through an exactly-once file sink."""
    folder = run_folder(spark, "stream_ingest_access_log")
    raw = replay_source(spark, tables_dir, "access_log", "offset", folder)
    parsed = access_log.parse_access_log(raw, with_reason=True)
    table, quarantine = os.path.join(folder, "requests"), os.path.join(folder, "quarantine")
    run_bounded(parsed.where("valid").drop("line", "reason").writeStream.format("parquet")
                .option("path", table), os.path.join(folder, "ck-valid"))
    run_bounded(parsed.where(~F.col("valid")).writeStream.format("parquet").option("path", quarantine),
                os.path.join(folder, "ck-invalid"))
    cols = ["offset", "ip", "user_ref", "ts", "method", "url", "valid"]
    return spark.read.parquet(table).select(*cols).unionByName(spark.read.parquet(quarantine).select(*cols))


# Ranking changelogs ----------------------------------------------------------------------

def run_hot_items_changelog(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Additions and withdrawals of the top-5 item ranking, batch by batch of the replay."""
    folder = run_folder(spark, "hot_items_changelog")
    events = _page_views(replay_source(spark, tables_dir, "behavior_log", "epoch_s", folder)) \
        .where(F.col("item_id").isNotNull())
    columns = ["window_end", "rnk", "item_id", "cnt"]
    sink = RankingChangelogSink(spark, os.path.join(folder, "out"), ["item_id"], "1 hour", "5 minutes", n,
                                ["item_id"], columns)
    panes = pane_counts(events, ["item_id"], "ts", "5 minutes", BEHAVIOR_DELAY)
    run_bounded(panes.writeStream.outputMode("update").foreachBatch(sink), os.path.join(folder, "checkpoint"))
    return sink.changes("window_end timestamp, rnk int, item_id long, cnt long")


PAGE_RANKING_SCHEMA = "window_end timestamp, rnk int, url string, cnt long"


def hot_pages_live(spark: SparkSession, tables_dir: str, folder: str, n: int = 5,
                   slices: int = REPLAY_SLICES) -> RankingChangelogSink:
    """The live hot-page job: revisable top-N pages as requests and late rows arrive.

    Pane counts run in update mode with a watermark of one minute of
    out-of-orderness plus one minute of allowed lateness; rows behind it are
    dropped and their panes' state expires. Every batch re-ranks the windows it
    touched and records the changes.
    """
    raw = replay_source(spark, tables_dir, "access_log", "offset", folder, slices)
    kept = get_requests(access_log.requests(raw))
    sink = RankingChangelogSink(spark, os.path.join(folder, "out"), ["url"], PAGE_WINDOW, PAGE_SLIDE, n,
                                ["url"], ["window_end", "rnk", "url", "cnt"])
    panes = pane_counts(kept, ["url"], "ts", PAGE_SLIDE, "2 minutes")
    run_bounded(panes.writeStream.outputMode("update").foreachBatch(sink), os.path.join(folder, "checkpoint"))
    return sink


def run_hot_pages_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Additions and withdrawals of the hot-page ranking as requests and late rows arrive."""
    sink = hot_pages_live(spark, tables_dir, run_folder(spark, "hot_pages_changelog"))
    return sink.changes(PAGE_RANKING_SCHEMA)


def run_stream_hot_pages_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live hot-page job's final revised top 5 per window (lateness decided per micro-batch)."""
    sink = hot_pages_live(spark, tables_dir, run_folder(spark, "stream_hot_pages_live"), slices=8)
    return sink.latest(PAGE_RANKING_SCHEMA)


# All order outputs from one query -------------------------------------------------------


def run_order_events_to_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order statuses and reconciliation from one streaming query that reads both inputs once."""
    sink = settle_orders(spark, tables_dir, run_folder(spark, "order_events_to_status"))
    return sink.orders.statuses().withColumn("output", F.lit("status")).unionByName(
        sink.payments.reconciliation().withColumn("output", F.lit("reconciliation")), allowMissingColumns=True).select(
        "output", "order_id", "tx_id", "status", "create_ts", "pay_ts", "pay_channel", "receipt_ts")


# Lateness decided per arrival ------------------------------------------------------------

def live_page_ranking(lines: DataFrame, folder: str, size: str = PAGE_WINDOW, lateness: str = "0 seconds",
                      keys: Sequence[str] = ("url",), suffixes: tuple[str, ...] | None = STATIC_SUFFIXES,
                      n: int = 5) -> ArrivalWindowSink:
    """Top ``n`` GET requests per window of a stream of access-log lines, from where the checkpoint stands.

    Windows are due a minute after their end and are ranked again while late
    requests arrive within ``lateness``. Requests too late for all of their
    windows are written to ``folder/late``.
    """
    spark = lines.sparkSession

    def rank(windows: DataFrame) -> DataFrame:
        return rank_by_count(windows, ["url"], n).select("window_end", "rnk", *keys, "cnt")

    clock = ArrivalClock(spark, os.path.join(folder, "clock"))
    sink = ArrivalWindowSink(spark, os.path.join(folder, "out"), clock, dict.fromkeys(keys, "string"), size,
                             PAGE_SLIDE, OUT_OF_ORDERNESS, lateness, rank)

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = (access_log.parse_access_log(batch).withColumn("epoch_s", F.unix_seconds("ts"))
                  .select("offset", "ip", "method", "url", "ts", "epoch_s", "valid").persist())
        stamped = clock.stamp(parsed, batch_id, "offset", F.col("epoch_s"), F.col("valid"))
        kept = get_requests(stamped.where("valid"), suffixes)
        sink.add(kept, batch_id)
        write_batch_under_id(os.path.join(folder, "late"))(
            past_all_windows(kept, size, PAGE_SLIDE, OUT_OF_ORDERNESS, lateness), batch_id)
        parsed.unpersist()

    run_bounded(lines.writeStream.foreachBatch(process), os.path.join(folder, "checkpoint"))
    return sink


def run_stream_hot_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 5 pages per 10 minutes, revised for a minute by late requests."""
    folder = run_folder(spark, "stream_hot_pages")
    lines = replay_source(spark, tables_dir, "access_log", "offset", folder)
    return live_page_ranking(lines, folder, lateness=ALLOWED_LATENESS).result(PAGE_RANKING_SCHEMA)


def run_stream_hot_pages_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 5 pages per minute, static files of ten kinds left out."""
    folder = run_folder(spark, "stream_hot_pages_sql")
    lines = replay_source(spark, tables_dir, "access_log", "offset", folder)
    return live_page_ranking(lines, folder, "1 minute", suffixes=SQL_STATIC_SUFFIXES).result(PAGE_RANKING_SCHEMA)


def run_stream_hot_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 5 GET requests per 10 minutes, static files included."""
    folder = run_folder(spark, "stream_hot_requests")
    lines = replay_source(spark, tables_dir, "access_log", "offset", folder)
    sink = live_page_ranking(lines, folder, keys=("method", "url"), suffixes=None)
    return sink.result("window_end timestamp, rnk int, method string, url string, cnt long")


def run_stream_late_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that the live page ranking finds too late for all their windows, as its side output."""
    folder = run_folder(spark, "stream_late_requests")
    lines = replay_source(spark, tables_dir, "access_log", "offset", folder)
    live_page_ranking(lines, folder, lateness=ALLOWED_LATENESS)
    return read_written(spark, os.path.join(folder, "late"),
                        "offset long, ip string, url string, ts timestamp, batch long").drop("batch")


def live_clicks_by_province(clicks: DataFrame, folder: str, limit: int = CLICK_LIMIT) -> ArrivalWindowSink:
    """Clicks per province and sliding hour that pass the daily quota in arrival order.

    Warnings of the quota go to ``folder/quota``.
    """
    spark = clicks.sparkSession
    clock = ArrivalClock(spark, os.path.join(folder, "clock"))
    quota = ClickQuotaSink(spark, os.path.join(folder, "quota"), limit)
    sink = ArrivalWindowSink(spark, os.path.join(folder, "out"), clock, {"province": "string"}, PROVINCE_WINDOW,
                             PROVINCE_SLIDE, "0 seconds", "0 seconds",
                             lambda windows: windows.select("province", "window_end", "cnt"))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = with_day(batch).persist()
        stamped = clock.stamp(batch, batch_id, "seq", F.col("epoch_s"))
        quota(batch, batch_id)
        sink.add(quota.passing(stamped, batch_id).where("province is not null"), batch_id)
        batch.unpersist()

    run_bounded(clicks.writeStream.foreachBatch(process), os.path.join(folder, "checkpoint"))
    return sink


def run_stream_clicks_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_clicks_by_province")
    sink = live_clicks_by_province(replay_source(spark, tables_dir, "ad_clicks", "seq", folder), folder)
    return sink.result("province string, window_end timestamp, cnt long")


def run_stream_failure_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two failed logins in a row under 2 seconds apart, in event time."""
    folder = run_folder(spark, "stream_failure_pattern")
    sink = FailurePatternSink(spark, os.path.join(folder, "out"))
    logins = replay_source(spark, tables_dir, "login_log", "seq", folder)
    run_bounded(logins.writeStream.foreachBatch(sink), os.path.join(folder, "checkpoint"))
    return sink.result()


def run_stream_order_timeouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders paid within 15 minutes or not; those that ran out of time also have an output of their own."""
    folder = run_folder(spark, "stream_order_timeouts")
    sink = OrderDeadlineSink(spark, os.path.join(folder, "out"))
    orders = replay_source(spark, tables_dir, "order_log", "seq", folder)
    run_bounded(orders.writeStream.foreachBatch(sink), os.path.join(folder, "checkpoint"))
    return sink.result()
