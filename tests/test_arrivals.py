"""Live jobs that stop and resume, with late and repeated rows, end up as the batch jobs do over the whole log."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from eventlens.plans import ads, logins, orders, pages
from eventlens.sources.access_log import parse_access_log
from eventlens.sources.tables import SCHEMAS
from eventlens.streaming import jobs
from eventlens.streaming.arrivals import AdjacentFailureSink, FailurePatternSink, OrderDeadlineSink
from eventlens.streaming.replay import read_replay, run_bounded, stage_replay

START = 1_714_953_600  # 2024-05-06 00:00:00 UTC


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def arrivals(n: int, seed: int, step: int = 3, late: int = 600) -> list[int]:
    """Made-up event times that mostly rise; one in five is up to ``late`` seconds old."""
    rng = random.Random(seed)
    return [START + i * step - (rng.randint(0, late) if rng.random() < 0.2 else 0) for i in range(n)]


def in_two_runs(spark, tmp_path, df, order: str, table: str, job):
    """Give ``job`` the first half of ``df``, then the rest in a second run on the same folder."""
    source, folder = str(tmp_path / "source"), str(tmp_path / "job")
    half = df.count() // 2
    for part in (df.where(f"{order} < {half}"), df.where(f"{order} >= {half}")):
        stage_replay(part, order, source, slices=2)
        result = job(read_replay(spark, source, SCHEMAS[table]), folder)
    return result


def sink_job(spark, kind):
    def job(stream, folder):
        sink = kind(spark, f"{folder}/out")
        run_bounded(stream.writeStream.foreachBatch(sink), f"{folder}/checkpoint")
        return sink
    return job


@pytest.mark.parametrize("lateness,allowance", [("1 minute", 120), ("0 seconds", 60)])
def test_page_ranking_resumes(spark, tmp_path, lateness, allowance):
    from datetime import datetime, timezone

    rng = random.Random(5)
    # Lines made up for the test; one in fifty is broken.
    lines = [(i, "broken" if i % 50 == 7 else
              f"10.0.0.1 - - {datetime.fromtimestamp(t, timezone.utc):%d/%m/%Y:%H:%M:%S} +0000 GET /p/{rng.randint(1, 8)}")
             for i, t in enumerate(arrivals(400, 1, late=1200))]
    log = spark.createDataFrame(lines, SCHEMAS["access_log"])
    sink = in_two_runs(spark, tmp_path, log, "offset", "access_log",
                       lambda stream, folder: jobs.live_page_ranking(stream, folder, lateness=lateness))
    parsed = parse_access_log(log)
    assert rows(sink.result(jobs.PAGE_RANKING_SCHEMA)) == rows(pages.replayed_hot_pages(parsed, allowance=allowance))
    late = spark.read.parquet(str(tmp_path / "job/late")).drop("batch")
    expected = rows(pages.late_page_events(parsed, lateness=lateness))
    assert expected and rows(late) == expected


def test_province_counts_resume(spark, tmp_path):
    rng = random.Random(6)
    clicks = spark.createDataFrame(
        [(i, rng.randint(1, 3), 1, rng.choice(["North", "South", None]), "c", t)
         for i, t in enumerate(arrivals(300, 2, step=30, late=9000))], SCHEMAS["ad_clicks"])
    sink = in_two_runs(spark, tmp_path, clicks, "seq", "ad_clicks",
                       lambda stream, folder: jobs.live_clicks_by_province(stream, folder, limit=40))
    assert rows(sink.result("province string, window_end timestamp, cnt long")) == \
        rows(ads.replayed_clicks_by_province(clicks, limit=40))
    warnings = spark.read.parquet(str(tmp_path / "job/quota/warnings"))
    assert rows(warnings.select("user_id", "ad_id", "day")) == \
        rows(ads.arrival_blacklist(clicks, 40).select("user_id", "ad_id", "day"))


def made_up_logins(spark):
    rng = random.Random(7)
    return spark.createDataFrame([(i, rng.randint(1, 2), "10.0.0.1", rng.choice(["fail", "fail", "success", None]), t)
                                  for i, t in enumerate(arrivals(400, 3, step=1, late=5))], SCHEMAS["login_log"])


def test_failure_pattern_resumes(spark, tmp_path):
    log = made_up_logins(spark)
    sink = in_two_runs(spark, tmp_path, log, "seq", "login_log", sink_job(spark, FailurePatternSink))
    expected = rows(logins.login_failure_pattern(logins.drop_late(log, 2)))
    assert expected and rows(sink.result()) == expected


def test_adjacent_failures_resume_and_ignore_a_repeated_batch(spark, tmp_path):
    log = made_up_logins(spark)
    sink = in_two_runs(spark, tmp_path, log, "seq", "login_log", sink_job(spark, AdjacentFailureSink))
    sink(log.where("seq >= 300"), 3)  # the last batch once more, as after a failure
    expected = rows(logins.login_failures(log))
    assert expected and rows(sink.result()) == expected


def test_order_timeouts_resume(spark, tmp_path):
    rng = random.Random(8)
    log = spark.createDataFrame([(i, rng.randint(1, 60), rng.choice(["create", "pay", "modify"]), "", t)
                                 for i, t in enumerate(arrivals(300, 4, step=30, late=60))], SCHEMAS["order_log"])
    sink = in_two_runs(spark, tmp_path, log, "seq", "order_log", sink_job(spark, OrderDeadlineSink))
    expected = rows(orders.order_timeouts(orders.drop_behind_watermark(log)))
    assert rows(sink.result()) == expected
    latest = max(r.epoch_s for r in log.collect())
    fired = Counter({r: n for r, n in expected.items() if r[1] == "timeout" and r[2].timestamp() <= latest})
    assert fired and rows(sink.timeouts()) == fired
