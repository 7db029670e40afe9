"""Sliding and tumbling window counts on small inputs built here."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventlens.operators.windows import sliding_counts, tumbling_counts

UTC = dt.timezone.utc


def brute_sliding(rows, size_s, slide_s):
    out = Counter()
    for key, t in rows:
        pane = t // slide_s
        for i in range(1, size_s // slide_s + 1):
            out[(key, (pane + i) * slide_s)] += 1
    return out


def as_counter(df):
    return Counter({(r["k"], int(r["window_end"].timestamp())): r["cnt"] for r in df.collect()})


def test_event_on_window_end_falls_in_next_window(spark):
    df = spark.createDataFrame([("a", 600)], "k string, t long").selectExpr("k", "timestamp_seconds(t) AS ts")
    got = as_counter(sliding_counts(df, ["k"], "ts", "10 minutes", "5 minutes"))
    assert got == Counter({("a", 900): 1, ("a", 1200): 1})


def test_empty_windows_give_no_rows_and_null_keys_group(spark):
    rows = [("a", 0), ("a", 7200), (None, 10), ("b", None)]
    df = spark.createDataFrame(rows, "k string, t long").selectExpr("k", "timestamp_seconds(t) AS ts")
    got = as_counter(sliding_counts(df, ["k"], "ts", "10 minutes", "5 minutes"))
    assert got == Counter({("a", 300): 1, ("a", 600): 1, ("a", 7500): 1, ("a", 7800): 1,
                           (None, 300): 1, (None, 600): 1})


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), st.integers(0, 400)), min_size=1, max_size=60),
       st.sampled_from([(20, 5), (60, 5), (15, 15)]),
       st.sampled_from([None, 3, 50]))
def test_sliding_counts_match_brute_force(spark, rows, window, chunk):
    size_s, slide_s = window
    df = spark.createDataFrame(rows, "k string, t long").selectExpr("k", "timestamp_seconds(t) AS ts")
    got = as_counter(sliding_counts(df, ["k"], "ts", size_s, slide_s, chunk_windows=chunk))
    assert got == brute_sliding(rows, size_s, slide_s)


def test_first_window_drops_late_rows_from_closed_windows(spark):
    # Windows of 20 s sliding by 5 s; the second row may only count from index 3 (end 15 s) on.
    rows = [("a", 7, None), ("a", 7, 3), ("a", 7, 99)]
    df = spark.createDataFrame(rows, "k string, t long, first long") \
        .selectExpr("k", "timestamp_seconds(t) AS ts", "coalesce(first, -1000) AS first")
    got = as_counter(sliding_counts(df, ["k"], "ts", 20, 5, first_window_col="first"))
    assert got == Counter({("a", 10): 1, ("a", 15): 2, ("a", 20): 2, ("a", 25): 2})


def test_tumbling_hour_counts_repeats(spark):
    df = spark.createDataFrame([("a", 3599), ("a", 3599), ("a", 3600)], "k string, t long") \
        .selectExpr("k", "timestamp_seconds(t) AS ts")
    got = as_counter(tumbling_counts(df, ["k"], "ts", "1 hour"))
    assert got == Counter({("a", 3600): 2, ("a", 7200): 1})


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 12), st.integers(0, 300)), min_size=1, max_size=120),
       st.integers(1, 4))
def test_sliding_top_n_equals_ranking_every_count(spark, rows, n):
    from eventlens.operators.ranking import rank_by_count, sliding_top_n

    df = spark.createDataFrame(rows, "k long, t long").selectExpr("k", "timestamp_seconds(t) AS ts")
    pruned = sliding_top_n(df, ["k"], "ts", 60, 5, n, ["k"]).select("window_end", "rnk", "k", "cnt")
    full = rank_by_count(sliding_counts(df, ["k"], "ts", 60, 5), ["k"], n).select("window_end", "rnk", "k", "cnt")
    assert Counter(tuple(r) for r in pruned.collect()) == Counter(tuple(r) for r in full.collect())
