"""Reconciliation of order payments with payment-provider receipts.

Payments are order events with a non-empty ``tx_id`` (whatever their type);
receipts are ``seq, tx_id, pay_channel, epoch_s``. Per ``tx_id`` only the
earliest payment and the earliest receipt, by ``(epoch_s, seq)``, take part.
They match when the receipt is at most ``receipt_wait`` seconds before and at
most ``pay_wait`` seconds after the payment, both bounds inclusive. Unmatched
payments and unmatched receipts are reported on their own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import from_epoch_seconds, utc_date
from eventlens.operators.matching import earliest_per_key, match_within
from eventlens.plans.orders import PAY_WITHIN_S, classify, first_events
from eventlens.session import run_folder
from eventlens.sources import ingest
from eventlens.sources.tables import read_table

PAY_WAIT_S = 5
RECEIPT_WAIT_S = 3
RECONCILE_COLUMNS = ["tx_id", "order_id", "pay_ts", "pay_channel", "receipt_ts", "status"]


def payments(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))


def reconcile(orders: DataFrame, receipts: DataFrame, pay_wait: int = PAY_WAIT_S,
              receipt_wait: int = RECEIPT_WAIT_S) -> DataFrame:
    """``tx_id, order_id, pay_ts, pay_channel, receipt_ts, status``.

    ``status`` is ``matched``, ``unmatched_pay`` or ``unmatched_receipt``; a
    transaction whose two sides are too far apart gives one row of each.
    """
    pays = earliest_per_key(payments(orders), "tx_id", ["epoch_s", "seq"], ["order_id"], "l")
    recs = earliest_per_key(receipts.where(F.col("tx_id").isNotNull()), "tx_id", ["epoch_s", "seq"],
                            ["pay_channel"], "r")
    joined = match_within(pays, recs, "tx_id", "epoch_s", "epoch_s", -receipt_wait, pay_wait)
    pay_ts = from_epoch_seconds("l.epoch_s")
    receipt_ts = from_epoch_seconds("r.epoch_s")
    null_ts = F.lit(None).cast("timestamp")
    row = F.struct
    outcomes = F.array(
        F.when(F.col("matched"),
               row(F.col("l.order_id").alias("order_id"), pay_ts.alias("pay_ts"),
                   F.col("r.pay_channel").alias("pay_channel"), receipt_ts.alias("receipt_ts"),
                   F.lit("matched").alias("status"))),
        F.when(~F.col("matched") & F.col("l").isNotNull(),
               row(F.col("l.order_id").alias("order_id"), pay_ts.alias("pay_ts"),
                   F.lit(None).cast("string").alias("pay_channel"), null_ts.alias("receipt_ts"),
                   F.lit("unmatched_pay").alias("status"))),
        F.when(~F.col("matched") & F.col("r").isNotNull(),
               row(F.lit(None).cast("long").alias("order_id"), null_ts.alias("pay_ts"),
                   F.col("r.pay_channel").alias("pay_channel"), receipt_ts.alias("receipt_ts"),
                   F.lit("unmatched_receipt").alias("status"))))
    exploded = joined.select("tx_id", F.explode(F.filter(outcomes, lambda o: o.isNotNull())).alias("o"))
    return exploded.select("tx_id", "o.order_id", "o.pay_ts", "o.pay_channel", "o.receipt_ts", "o.status")


def unmatched_pays(reconciled: DataFrame) -> DataFrame:
    return reconciled.where(F.col("status") == "unmatched_pay").select("tx_id", "order_id", "pay_ts")


def unmatched_receipts(reconciled: DataFrame) -> DataFrame:
    return reconciled.where(F.col("status") == "unmatched_receipt").select("tx_id", "pay_channel", "receipt_ts")


def reconcile_daily(reconciled: DataFrame) -> DataFrame:
    """Per UTC day and payment channel: matched, unmatched payments, unmatched receipts."""
    ts = F.when(F.col("status") == "unmatched_receipt", F.col("receipt_ts")).otherwise(F.col("pay_ts"))
    return (reconciled.groupBy(utc_date(ts).alias("day"), "pay_channel")
            .agg(*[F.count(F.when(F.col("status") == s, True)).alias(name)
                   for name, s in (("matched", "matched"), ("unmatched_pays", "unmatched_pay"),
                                   ("unmatched_receipts", "unmatched_receipt"))]))


def order_settlement(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per order: deadline status, first pay's ``tx_id``, whether its receipt matched, settled flag."""
    tx = F.when(F.col("p.tx_id") != "", F.col("p.tx_id"))
    # Orders without a transaction join by their own id, so that they don't all meet in one task; they match nothing.
    key = F.coalesce(tx, F.concat(F.lit("order "), F.col("order_id")))
    status = classify(first_events(orders), PAY_WITHIN_S, tx.alias("tx_id"), key.alias("_key"))
    matched = (reconcile(orders, receipts).where(F.col("status") == "matched")
               .select(F.col("tx_id").alias("_key"), F.col("order_id").alias("_matched_order")))
    out = status.join(matched, on="_key", how="left")
    receipt_status = (F.when(F.col("tx_id").isNull(), F.lit(None).cast("string"))
                      .when(F.col("_matched_order") == F.col("order_id"), "matched")
                      .otherwise("no_receipt"))
    out = out.select("order_id", "status", "tx_id", receipt_status.alias("receipt_status"))
    return out.withColumn("settled", F.coalesce((F.col("status") == "paid")
                                                & (F.col("receipt_status") == "matched"), F.lit(False)))


RECEIPT_INGEST_SCHEMA = ("seq long, tx_id string, pay_channel string, ts timestamp, event_date date, "
                         "accepted boolean")
RECEIPT_INGEST_COLUMNS = ["seq", "tx_id", "pay_channel", "ts", "event_date", "accepted"]


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "order_log"), read_table(spark, tables_dir, "receipt_log")


def run_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile, routing unmatched payments and receipts to their own outputs."""
    result = reconcile(*_inputs(spark, tables_dir))
    out = run_folder(spark, "reconcile")
    (result.write.mode("overwrite").partitionBy("status")
     .parquet(os.path.join(out, "reconciliation")))
    schema = ("tx_id string, order_id long, pay_ts timestamp, pay_channel string, receipt_ts timestamp, "
              "status string")
    return spark.read.schema(schema).parquet(os.path.join(out, "reconciliation")).select(*RECONCILE_COLUMNS)


def run_unmatched_pays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_pays(reconcile(*_inputs(spark, tables_dir)))


def run_unmatched_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_receipts(reconcile(*_inputs(spark, tables_dir)))


def run_reconcile_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile_daily(reconcile(*_inputs(spark, tables_dir)))


def run_order_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_settlement(*_inputs(spark, tables_dir))


def run_ingest_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "ingest_receipts")
    checked = ingest.ingest_receipts(read_table(spark, tables_dir, "receipt_log"), with_reason=True)
    ingest.write_ingested(checked, os.path.join(out, "receipts"), os.path.join(out, "quarantine"))
    return ingest.read_ingested(spark, RECEIPT_INGEST_SCHEMA, os.path.join(out, "receipts"),
                                os.path.join(out, "quarantine"), RECEIPT_INGEST_COLUMNS)
