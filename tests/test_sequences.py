"""Predecessor lookups, login failure detectors and watermark replay on small inputs."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.operators.sequences import with_previous
from eventlens.operators.watermark import with_prior_max
from eventlens.plans import logins

LOGIN_SCHEMA = "seq long, user_id long, ip string, login_state string, epoch_s long"


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 50)), min_size=1, max_size=40),
       st.integers(1, 3), st.integers(1, 7))
def test_with_previous_matches_plain_lag(spark, rows, k, bucket):
    data = [(i, u, v) for i, (u, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, u long, v long")
    got = with_previous(df, ["u"], ["seq"], F.floor(F.col("seq") / bucket), ["v"], k=k).collect()
    by_user = {}
    for seq, u, v in data:
        by_user.setdefault(u, []).append((seq, v))
    expected = {}
    for u, seq_v in by_user.items():
        for pos, (seq, _) in enumerate(seq_v):
            expected[seq] = tuple(seq_v[pos - i][1] if pos - i >= 0 else None for i in range(1, k + 1))
    assert {r.seq: tuple(r[f"prev{i}_v"] for i in range(1, k + 1)) for r in got} == expected


def test_prior_max_matches_running_max(spark):
    rnd = random.Random(7)
    data = [(i, rnd.randint(0, 1000), rnd.random() < 0.8) for i in range(200)]
    df = spark.createDataFrame(data, "pos long, t long, ok boolean")
    got = {r.pos: r.m for r in with_prior_max(df, "pos", F.col("t"), "m", counts=F.col("ok"), bucket_size=16)
           .collect()}
    running, expected = None, {}
    for pos, t, ok in data:
        expected[pos] = running
        if ok:
            running = t if running is None else max(running, t)
    assert got == expected


def _logins(spark, rows):
    return spark.createDataFrame([(i, u, "10.0.0.1", s, t) for i, (u, s, t) in enumerate(rows)], LOGIN_SCHEMA)


def test_arrival_order_failures(spark):
    rows = [(1, "fail", 100), (1, "fail", 102),          # gap 2: warns
            (2, "fail", 100), (2, "fail", 103),          # gap 3: no warning
            (3, "fail", 100), (3, "success", 100), (3, "fail", 101),   # broken by a success
            (4, "fail", 200), (4, "fail", 150),          # negative gap: warns
            (5, "fail", 10), (5, "fail", 10), (5, "fail", 11),         # three quick: two warnings
            (6, "fail", 10), (6, "FAIL", 10), (6, "fail ", 10), (6, None, 10)]
    got = logins.login_failures(_logins(spark, rows)).collect()
    assert sorted((r.user_id, r.seq) for r in got) == [(1, 1), (4, 8), (5, 10), (5, 11)]
    assert {r.message for r in got} == {"login fail in 2s"}


def test_event_time_pattern_is_strict(spark):
    rows = [(1, "fail", 100), (1, "fail", 102),          # exactly 2 s: no match
            (2, "fail", 101), (2, "fail", 100),          # out of order, adjacent in time: match
            (3, "fail", 100), (3, "fail", 100), (3, "fail", 101)]
    got = logins.login_failure_pattern(_logins(spark, rows)).collect()
    assert sorted((r.user_id, r.seq) for r in got) == [(2, 2), (3, 5), (3, 6)]


def test_bursts_of_three(spark):
    rows = [(1, "fail", 0), (1, "fail", 2), (1, "fail", 5), (1, "fail", 6),   # two bursts (0..5, 2..6)
            (2, "fail", 0), (2, "fail", 3), (2, "fail", 6)]                   # spans 6 s: none
    got = logins.login_failure_bursts(_logins(spark, rows)).collect()
    assert sorted(r.seq for r in got) == [2, 3]
    assert {r.failures for r in got} == {3}


def test_late_logins_are_dropped_by_replayed_watermark(spark):
    rows = [(1, "fail", 100), (2, "success", 110), (1, "fail", 107), (1, "fail", 108)]
    kept = logins.drop_late(_logins(spark, rows), 2).collect()
    assert sorted(r.seq for r in kept) == [0, 1, 3]
