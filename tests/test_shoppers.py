"""Visits, takeovers, common buyers and conversions on small made-up rows with one very busy user each."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from eventlens.plans.logins import login_takeovers
from eventlens.plans.marketing import channel_conversion_daily
from eventlens.plans.shoppers import bought_together, purchase_funnel, shopper_sessions, visitor_retention
from eventlens.sources.tables import SCHEMAS


def test_a_buyer_of_thousands_of_products_counts_in_full(spark):
    random.seed(1)
    baskets = {1: set(range(3000)), **{user: {random.randrange(40) for _ in range(4)} for user in range(2, 60)}}
    rows = [(user, item, None, "buy", None) for user, items in baskets.items() for item in items]
    rows += rows[-20:] + [(99, 1, None, "BUY", 5), (99, 2, None, "buy", 5)]
    found = defaultdict(list)
    for r in bought_together(spark.createDataFrame(rows, SCHEMAS["behavior_log"]), block=100).orderBy("item_id", "rnk").collect():
        found[r.item_id].append((r.rnk, r.other_item_id, r.buyers))
    assert len(found) == 3000
    for item in (*range(45), 2999):
        counts = Counter(x for items in baskets.values() if item in items for x in items if x != item)
        best = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:5]
        assert found[item] == [(i, other, n) for i, (other, n) in enumerate(best, 1)]


def test_a_visit_may_cover_many_buckets(spark):
    # An event every half hour for ten days is one visit; one second more begins another.
    times = [i * 1800 for i in range(480)] + [480 * 1800 + 1, 480 * 1800 + 1]
    rows = [(1, 1, None, random.choice(["pv", "PV", None, "buy"]), t) for t in times] + [(2, 1, None, "pv", None)]
    found = shopper_sessions(spark.createDataFrame(rows, SCHEMAS["behavior_log"])).select(
        F.unix_seconds("session_start"), F.unix_seconds("session_end"), "events", "page_views", "purchases").collect()
    count = lambda part, kind: sum(x[3] == kind for x in part)
    assert sorted(map(tuple, found)) == [
        (0, 479 * 1800, 480, count(rows[:480], "pv"), count(rows[:480], "buy")),
        (480 * 1800 + 1, 480 * 1800 + 1, 2, count(rows[480:482], "pv"), count(rows[480:482], "buy"))]


def test_visits_of_many_shoppers_stay_spread_over_tasks(spark):
    random.seed(3)
    rows = [(random.randrange(200), 1, None, "pv", random.randrange(-86_400, 2 * 86_400)) for _ in range(8000)]
    found = shopper_sessions(spark.createDataFrame(rows, SCHEMAS["behavior_log"])).select(
        "user_id", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "events",
        F.spark_partition_id().alias("task")).collect()
    expected, last = [], None
    for user, time in sorted((r[0], r[4]) for r in rows):
        if last is None or last[0] != user or time - last[2] > 1800:
            expected.append(last := [user, time, time, 0])
        last[2:] = [time, last[3] + 1]
    assert sorted(list(r)[:4] for r in found) == expected
    assert len({r.task for r in found}) > 1


def test_a_run_of_failures_over_many_buckets_counts_in_full(spark):
    states = ["fail"] * 500 + ["success", "success", "fail", "success", "fail", "FAIL", "fail", "success", "fail", "fail"]
    rows = [(i, 7, None if i == 500 else "ip", state, 2 * i) for i, state in enumerate(states)]
    # The last run's success comes too late.
    rows.append((len(rows), 7, "ip", "success", 2 * len(rows) + 1))
    found = login_takeovers(spark.createDataFrame(rows, SCHEMAS["login_log"]), bucket_s=60).collect()
    assert [(r.seq, r.user_id, r.ip, r.failures) for r in found] == [(500, 7, None, 500)]


def test_clicks_convert_by_the_next_install(spark):
    day, hour = 86_400_000, 3_600_000
    rows = [(1, "CLICK", "forum", 0), (1, "INSTALL", None, 0), (1, "CLICK", "forum", 1), (1, "INSTALL", "x", day),
            (1, "CLICK", "forum", day), (1, "INSTALL", None, day + 5), (1, "INSTALL", None, day + 5),
            (2, "CLICK", "forum", 3 * hour), (2, "INSTALL", None, 3 * hour + day), (3, "CLICK", None, 0)]
    found = channel_conversion_daily(spark.createDataFrame(rows, SCHEMAS["marketing_events"])).orderBy("day").collect()
    assert [(r.clicks, r.converted_clicks) for r in found] == [(3, 1), (1, 1)]


def test_funnel_steps_come_in_order(spark):
    steps = {1: ["pv", "cart", "buy"], 2: ["buy", "pv", "cart"], 3: ["cart", "pv", "buy"], 4: ["cart", "pv", "cart", "buy"], 5: ["buy"]}
    rows = [(user, i, 1, kind, i) for user, kinds in steps.items() for i, kind in enumerate(kinds)]
    found = purchase_funnel(spark.createDataFrame(rows, SCHEMAS["behavior_log"])).collect()
    assert [tuple(r) for r in found] == [(1, 4, 3, 2, 0.5)]


def test_cohorts_add_up_to_all_visitors(spark):
    random.seed(2)
    rows = [(random.randrange(50), 1, None, random.choice(["pv", "buy"]), random.randrange(5 * 86_400)) for _ in range(300)]
    found = visitor_retention(spark.createDataFrame(rows, SCHEMAS["behavior_log"])).collect()
    assert sum(r.cohort_size for r in found if r.day == r.cohort_day) == len({x[0] for x in rows if x[3] == "pv"})
    assert all(r.visitors <= r.cohort_size and (r.day > r.cohort_day or r.retention == 1) for r in found)
