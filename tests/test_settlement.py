"""Live order, payment and click jobs keep rows that arrive late or repeatedly, and resume after a stop."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventlens.plans import orders, pages, payments
from eventlens.sources.access_log import requests
from eventlens.sources.tables import SCHEMAS
from eventlens.streaming.quota import ClickQuotaSink
from eventlens.streaming.replay import read_replay, run_bounded, stage_replay
from eventlens.streaming.settlement import SettlementSink, settlement_feed
from eventlens.streaming.sinks import upsert_latest

DAY = 86_400

# Made up for the test: payments that are delivered a day late, and a transaction id that comes three times.
ORDERS = [(0, 1, "create", "", 1000), (1, 2, "create", "", 1000), (2, 9, "create", "", 1000 + 2 * DAY),
          (3, 1, "pay", "a", 1060), (4, 3, "pay", "b", 2005), (5, 3, "pay", "b", 2000), (6, 4, "pay", "c", 5000)]
RECEIPTS = [(0, "z", "card", 1000 + 2 * DAY), (1, "a", "card", 1062), (2, "b", "card", 2030), (3, "b", "wallet", 2001)]


def rows(frame) -> Counter:
    return Counter(tuple(r) for r in frame.collect())


def test_late_and_repeated_rows_settle_as_in_batch_across_a_restart(spark, tmp_path):
    orders_df = spark.createDataFrame(ORDERS, SCHEMAS["order_log"])
    receipts_df = spark.createDataFrame(RECEIPTS, SCHEMAS["receipt_log"])
    places = [str(tmp_path / x) for x in ("orders", "receipts")]

    def run() -> SettlementSink:
        sink = SettlementSink(spark, str(tmp_path / "out"))
        feed = settlement_feed(read_replay(spark, places[0], SCHEMAS["order_log"]),
                               read_replay(spark, places[1], SCHEMAS["receipt_log"]))
        run_bounded(feed.writeStream.foreachBatch(sink), str(tmp_path / "checkpoint"))
        return sink

    for frame, place in zip((orders_df, receipts_df), places):
        stage_replay(frame.where("seq < 3"), "seq", place, slices=2)
    run()
    for frame, place in zip((orders_df, receipts_df), places):
        stage_replay(frame.where("seq >= 3"), "seq", place, slices=2)
    sink = run()
    sink.finish()
    assert rows(sink.orders.statuses()) == rows(orders.order_status(orders_df))
    assert rows(sink.payments.reconciliation()) == rows(payments.reconcile(orders_df, receipts_df))


def test_outcomes_are_reported_when_event_time_decides_them(spark, tmp_path):
    sink = SettlementSink(spark, str(tmp_path / "out"))
    schema = "is_order boolean, seq long, order_id long, event_type string, tx_id string, pay_channel string, epoch_s long"
    create, pay = "create", "pay"
    # Made up for the test: each batch with the order rows and transaction rows that it must report.
    batches = [
        ([(True, 0, 1, create, "", None, 1000), (True, 1, 2, create, "", None, 1000)], [], []),
        ([(True, 2, 1, pay, "a", None, 1890), (False, 0, None, None, "b", "card", 1890)], [(1, "paid")], []),
        # Five seconds after the payment nothing is late yet; three seconds after the receipt it is.
        ([(True, 3, 9, "modify", None, None, 1895)], [], [("b", "unmatched_receipt", False)]),
        ([(True, 4, 9, "modify", None, None, 1900)], [(2, "timeout")], [("a", "unmatched_pay", False)]),
        ([(True, 5, 9, "modify", None, None, 9000)], [], []),
        # Late rows supersede what was reported.
        ([(True, 6, 2, pay, "b", None, 1891), (False, 1, None, None, "a", "card", 1892)], [(2, "paid")],
         [("a", "matched", False), ("a", "unmatched_pay", True), ("b", "matched", False), ("b", "unmatched_receipt", True)]),
        ([(True, 7, 3, create, "", None, 9000)], [], []),
    ]
    for batch_id, (events, order_rows, payment_rows) in enumerate(batches):
        for _ in range(2 if batch_id in (3, 5) else 1):
            # Some batches run twice, as after a failure.
            sink(spark.createDataFrame(events, schema), batch_id)
        step = f"step = '{batch_id:012d}'"
        assert rows(sink.orders.changes().where(step).select("order_id", "status")) == Counter(order_rows)
        assert rows(sink.payments.changes().where(step).select("tx_id", "status", "withdrawn")) == Counter(payment_rows)
    assert rows(sink.orders.statuses().select("order_id", "status")) == Counter([(1, "paid"), (2, "paid")])
    sink.finish()
    assert (3, "timeout") in rows(sink.orders.statuses().select("order_id", "status"))
    assert rows(sink.payments.reconciliation().select("tx_id", "status")) == Counter([("a", "matched"), ("b", "matched")])


def test_a_merge_stopped_halfway_loses_no_order(spark, tmp_path):
    table = orders.OrderStatusTable(spark, str(tmp_path / "status"), partition_width=2)
    events = spark.createDataFrame(ORDERS, SCHEMAS["order_log"])
    table.merge("a", events.where("seq < 4"))
    log = tmp_path / "status" / "slices"
    before = {x.name for x in log.iterdir()}
    table.merge("b", events.where("seq >= 4"))
    # As if the job had died after it removed the old partitions that "b" changes, before the new ones stood.
    for gone in [*(tmp_path / "status" / "table").glob("part=[12]/*.parquet"), *(x for x in log.iterdir() if x.name not in before)]:
        gone.unlink()
    assert table.firsts().count() == 2 and not table.is_merged("b")
    table.merge("b", events.where("seq >= 4"))
    assert rows(table.status()) == rows(orders.order_status(events))


def test_late_clicks_count_towards_the_quota(spark, tmp_path):
    clicks = spark.range(120).selectExpr("id seq", "7L user_id", "3L ad_id", "date'2024-05-07' day",
                                         "1715040000 + id epoch_s")
    other = spark.range(200, 210).selectExpr("id seq", "8L user_id", "3L ad_id", "date'2024-05-09' day",
                                             "1715250000 + id epoch_s")
    place = str(tmp_path / "clicks")
    for part in (clicks.where("seq < 60"), other, clicks.where("seq >= 60")):
        part.coalesce(1).write.mode("append").parquet(place)
    sink = ClickQuotaSink(spark, str(tmp_path / "out"))
    schema = "seq long, user_id long, ad_id long, day date, epoch_s long"
    run_bounded(read_replay(spark, place, schema).writeStream.foreachBatch(sink), str(tmp_path / "checkpoint"))
    found = sink.warnings().select("user_id", F.unix_timestamp("blocked_at")).collect()
    assert [tuple(r) for r in found] == [(7, 1715040100)]


def test_an_upsert_with_other_columns_is_refused(spark, tmp_path):
    table, schema = str(tmp_path / "status"), "order_id long, status string"
    upsert_latest(spark, spark.createDataFrame([(1, "paid"), (2, "paid")], schema), table, "order_id", schema)
    with pytest.raises(Exception, match="(?i)column"):
        upsert_latest(spark, spark.createDataFrame([(3, "paid", 1)], schema + ", more int"), table, "order_id", schema)
    assert spark.read.parquet(table).count() == 2


def test_a_merge_without_needed_columns_is_refused(spark, tmp_path):
    table = orders.OrderStatusTable(spark, str(tmp_path / "status"))
    events = spark.createDataFrame(ORDERS, SCHEMAS["order_log"])
    table.merge("a", events)
    before = rows(table.status())
    with pytest.raises(Exception, match="(?i)column"):
        table.merge("b", events.drop("epoch_s"))
    assert rows(table.status()) == before


def test_page_requests_parse_each_time_once(spark):
    raw = spark.createDataFrame([(1, "1.2.3.4 u - 06/05/2024:10:00:00 +0000 GET /a")], SCHEMAS["access_log"])
    plan = pages.get_requests(requests(raw))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("gettimestamp(") == 1
