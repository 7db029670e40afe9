"""Cart reminders of a job that stops and resumes equal those worked out from all events."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from eventlens.operators.watermark import with_prior_max
from eventlens.sources.tables import SCHEMAS, read_table
from eventlens.streaming.reminders import remind
from eventlens.streaming.replay import read_replay, stage_replay

START = 1_714_953_600  # 2024-05-06 00:00:00 UTC


def left_in_cart(rows) -> list[tuple]:
    bought = {}
    for r in rows:
        if r.behavior == "buy":
            bought.setdefault((r.user_id, r.item_id), []).append(r.epoch_s)
    carts = {(r.user_id, r.item_id, r.epoch_s) for r in rows if r.behavior == "cart"}
    return sorted((u, i, t, t + 3600) for u, i, t in carts
                  if not any(t <= b < t + 3600 for b in bought.get((u, i), ())))


def made_up(spark):
    """Three hours of events, some up to 9 minutes late, some repeated, with purchases on both edges of the hour."""
    rng = random.Random(9)
    rows = [(rng.randint(1, 6), rng.randint(1, 6), 1, rng.choice(["cart", "cart", "buy", "pv", "CART", None]),
             START + i * 30 - rng.choice([0, 0, 0, rng.randint(0, 540)])) for i in range(360)]
    rows += [(50, 1, 1, "cart", START + 10800), (50, 1, 1, "buy", START + 14400),
             (51, 1, 1, "cart", START + 14400), (51, 1, 1, "buy", START + 14400), (52, 1, 1, "buy", START + 14400),
             (52, 1, 1, "cart", START + 14401)]
    rows = [r for r in rows for _ in range(1 + (r[4] % 7 == 0))]
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SCHEMAS["behavior_arrivals"])


def on_time(spark, data_dir):
    """Events under 10 minutes late: only these must count."""
    log = with_prior_max(read_table(spark, os.path.join(data_dir, "sf0.01"), "behavior_arrivals"), "seq",
                         F.col("epoch_s"), "latest")
    return log.where("latest is null or latest - epoch_s < 600").drop("latest")


@pytest.mark.parametrize("made", [True, False])
def test_each_reminder_is_sent_once_when_due(spark, data_dir, tmp_path, made):
    log = (made_up(spark) if made else on_time(spark, data_dir)).persist()
    source, folder = str(tmp_path / "source"), str(tmp_path / "job")
    half = log.approxQuantile("seq", [0.5], 0.01)[0]
    seconds = [F.unix_seconds(c).alias(c) for c in ("cart_ts", "due_ts")]
    for part, ended in ((log.where(F.col("seq") < half), False), (log.where(F.col("seq") >= half), True)):
        stage_replay(part, "seq", source, slices=2)
        found = remind(read_replay(spark, source, SCHEMAS["behavior_arrivals"]), folder, ended=ended)
        sent = sorted(map(tuple, found.select("user_id", "item_id", *seconds).collect()))
        if not ended:
            latest = part.agg(F.max("epoch_s")).first()[0]
            assert sent and all(due <= latest for *_, due in sent)
    assert sent == left_in_cart(log.collect())
