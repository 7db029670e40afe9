"""Written outputs: backfilled day partitions, report files, ingestion tables and quarantines."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from eventlens.sources import ingest
from eventlens.sources.tables import read_table

RANKING_SCHEMA = "window_end timestamp, rnk int, item_id long, cnt long, day date"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingestion_partitions_by_date_and_keeps_reasons(spark, data_dir, tmp_path):
    raw = read_table(spark, os.path.join(data_dir, "odd"), "behavior_log")
    checked = ingest.ingest_behavior(raw, with_reason=True)
    table, quarantine = str(tmp_path / "behavior"), str(tmp_path / "quarantine")
    ingest.write_ingested(checked, table, quarantine)
    assert any(d.startswith("event_date=") for d in os.listdir(table))
    rejected = spark.read.parquet(quarantine)
    assert rejected.count() == raw.count() - spark.read.parquet(table).count()
    assert rejected.where(F.col("reason").isNull() | ~F.col("reason").startswith("missing: ")).count() == 0


def test_upsert_replaces_rows_by_key_and_is_idempotent(spark, tmp_path):
    from eventlens.streaming.sinks import upsert_latest

    schema = "order_id long, status string"
    table = str(tmp_path / "status")
    first = spark.createDataFrame([(1, "timeout"), (2, "paid"), (5_000_000, "paid")], schema)
    upsert_latest(spark, first, table, "order_id", schema, partition_width=1000)
    later = spark.createDataFrame([(1, "paid_late"), (3, "timeout")], schema)
    upsert_latest(spark, later, table, "order_id", schema, partition_width=1000)
    upsert_latest(spark, later, table, "order_id", schema, partition_width=1000)
    rows = sorted(tuple(r) for r in spark.read.schema(schema + ", part long").parquet(table)
                  .select("order_id", "status").collect())
    assert rows == [(1, "paid_late"), (2, "paid"), (3, "timeout"), (5_000_000, "paid")]
    assert sorted(d for d in os.listdir(table) if d.startswith("part=")) == ["part=0", "part=5000"]


def test_streams_print_under_a_name(spark, tmp_path):
    from eventlens.streaming.sinks import console

    spark.range(3).coalesce(1).write.parquet(str(tmp_path / "in"))
    query = console(spark.readStream.schema("id long").parquet(str(tmp_path / "in")), label="printed") \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    assert query.name == "printed" and query.exception() is None
    assert sum(p["numInputRows"] for p in query.recentProgress) == 3
