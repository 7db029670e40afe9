"""Streaming jobs over a replay of the odd tables (nulls, repeats, late rows) equal the batch results."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from eventlens.streaming import jobs


@pytest.mark.parametrize("by_panes", [False, True])
def test_window_job_resumes_from_checkpoint_without_repeats(spark, tmp_path, by_panes):
    import random

    from pyspark.sql import functions as F

    from eventlens.operators.windows import sliding_counts
    from eventlens.streaming.replay import read_replay, stage_replay
    from eventlens.streaming.windowed import ClosedWindowSink, SlidingWindowSink, run_closed_windows, window_counts

    rnd = random.Random(3)
    rows = [(i, rnd.choice(["a", "b", "c"]), 1_000_000 + rnd.randint(0, 7200)) for i in range(300)]
    events = spark.createDataFrame(rows, "seq long, k string, t long")
    source, folder = str(tmp_path / "source"), str(tmp_path / "job")

    def run(flush: bool) -> ClosedWindowSink:
        stream = read_replay(spark, source, "seq long, k string, t long") \
            .withColumn("ts", F.timestamp_seconds("t"))
        if by_panes:
            sink = SlidingWindowSink(spark, folder + "/out", {"k": "string"}, "10 minutes", "1 minute")
        else:
            sink = ClosedWindowSink(spark, folder + "/out")
        counts = window_counts(stream, ["k"], "ts", "1 minute" if by_panes else "10 minutes", "1 minute", "5 minutes")
        run_closed_windows(counts, sink, folder + "/checkpoint", ended=flush)
        return sink

    stage_replay(events.where("t < 1003600"), "t", source, slices=3)
    first = run(flush=False).result("k string, window_end timestamp, cnt long").count()
    assert first > 0
    stage_replay(events.where("t >= 1003600"), "t", source, slices=3)
    got = run(flush=True).result("k string, window_end timestamp, cnt long")
    expected = sliding_counts(events.withColumn("ts", F.timestamp_seconds("t")), ["k"], "ts",
                              "10 minutes", "1 minute")
    got_rows = Counter(tuple(r) for r in got.collect())
    assert got_rows == Counter(tuple(r) for r in expected.collect())
    assert max(got_rows.values()) == 1


def test_reports_are_sent_once_if_the_job_stops_before_committing(spark, tmp_path):
    from pyspark.errors import StreamingQueryException

    from eventlens.streaming.topics import hot_items_topic

    topic, folder, sent = str(tmp_path / "in"), str(tmp_path / "job"), []
    messages = [(f"1,{i % 3},1,pv,{1_714_953_600 + i * 60}",) for i in range(300)]  # made up
    spark.createDataFrame(messages, "value string").coalesce(1).write.parquet(topic)
    counts, sink = hot_items_topic(spark, topic, str(tmp_path / "out"), folder)
    sink.publish = lambda rows, batch_id: sent.extend(r.window_end for r in rows.collect())

    def run(stop: bool) -> None:
        def process(batch, batch_id):
            sink(batch, batch_id)
            if stop and sent:
                raise RuntimeError("stopped after sending")
        counts.writeStream.foreachBatch(process).option("checkpointLocation", f"{folder}/checkpoint") \
            .trigger(availableNow=True).start().awaitTermination()

    with pytest.raises(StreamingQueryException):
        run(stop=True)
    before = len(sent)
    run(stop=False)
    assert before and len(sent) == len(set(sent)) == sink.result("window_end timestamp, report string").count()


def test_live_late_requests_are_those_of_the_arrival_log(spark, data_dir):
    from eventlens.plans import pages

    tables = os.path.join(data_dir, "sf0.01")
    live = Counter(tuple(r) for r in jobs.run_stream_late_requests(spark, tables).collect())
    assert live and live == Counter(tuple(r) for r in pages.run_late_page_events(spark, tables).collect())


def test_combined_order_stream_gives_status_and_reconciliation(spark, data_dir):
    from pyspark.sql import functions as F

    from eventlens.plans import orders, payments

    tables = os.path.join(data_dir, "odd")
    out = jobs.run_order_events_to_status(spark, tables)
    statuses = out.where(F.col("output") == "status") \
        .select("order_id", "status", "create_ts", "pay_ts")
    assert Counter(tuple(r) for r in statuses.collect()) == \
        Counter(tuple(r) for r in orders.run_order_status(spark, tables).collect())
    recon = out.where(F.col("output") == "reconciliation") \
        .select("tx_id", "order_id", "pay_ts", "pay_channel", "receipt_ts", "status")
    assert Counter(tuple(r) for r in recon.collect()) == \
        Counter(tuple(r) for r in payments.run_reconcile(spark, tables).collect())


def test_page_changelog_replays_into_the_live_ranking(spark, data_dir):
    from eventlens.plans import pages
    from eventlens.session import run_folder

    tables = os.path.join(data_dir, "sf0.01")
    sink = jobs.hot_pages_live(spark, tables, run_folder(spark, "test_page_changelog"))
    state = Counter()
    for r in sorted(sink.changes(jobs.PAGE_RANKING_SCHEMA).collect(), key=lambda r: (r.batch, r.added)):
        state[(r.window_end, r.rnk, r.url, r.cnt)] += 1 if r.added else -1
    assert min(state.values()) >= 0
    final = Counter({k: v for k, v in state.items() if v})
    latest = Counter(tuple(r) for r in sink.latest(jobs.PAGE_RANKING_SCHEMA).collect())
    assert final == latest
    # Nothing in this replay is behind the watermark, so the live ranking is the full one.
    assert latest == Counter(tuple(r) for r in pages.run_hot_pages(spark, tables).collect())


def test_changelog_computes_a_batch_once(spark, tmp_path):
    from datetime import datetime

    from eventlens.streaming.changelog import RankingChangelogSink

    read = spark.sparkContext.accumulator(0)

    def pane(i: int) -> tuple:
        read.add(1)
        return f"/{i % 7}", datetime(2024, 5, 6, 1 + i % 3, i), i

    batch = spark.createDataFrame(spark.sparkContext.parallelize(range(60), 2).map(pane), "url string, pane_end timestamp, n long")
    sink = RankingChangelogSink(spark, str(tmp_path), ["url"], "10 minutes", "1 minute", 5, ["url"],
                                ["window_end", "rnk", "url", "cnt"])
    sink(batch, 0)
    assert read.value == 60
    assert sink.latest(jobs.PAGE_RANKING_SCHEMA).count() > 0
