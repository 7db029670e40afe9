"""Order statuses and reconciliation, reported by micro-batches as soon as event time decides them.

Orders and transactions are reduced to what decides an outcome: the first create
and pay of each order, and the first payment and receipt of each transaction.
These merge in any order, so rows may arrive late, repeatedly, or again after a
restart. An order that isn't paid by its deadline, or a payment or receipt whose
partner doesn't come, is reported when the latest event time passes its time,
and a later row that changes the outcome supersedes the report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import from_epoch_seconds
from eventlens.plans.orders import PAY_WITHIN_S, OrderStatusTable, payment_status
from eventlens.plans.payments import PAY_WAIT_S, RECEIPT_WAIT_S, RECONCILE_COLUMNS, reconcile
from eventlens.session import read_written
from eventlens.streaming.deadlines import END, START, Deadlines, EventClock
from eventlens.streaming.sinks import upsert_latest

STATUS_SCHEMA = "order_id long, status string, create_ts timestamp, pay_ts timestamp"
SIDES_SCHEMA = ("is_pay boolean, tx_id string, order_id long, pay_channel string, epoch_s long, seq long, "
                "step string")
OUTCOME_SCHEMA = ("tx_id string, order_id long, pay_ts timestamp, pay_channel string, receipt_ts timestamp, "
                  "status string")
# Marks the step after the last batch of an input that has ended.
_END = "-end"
FEED_COLUMNS = ["is_order", "seq", "order_id", "event_type", "tx_id", "pay_channel", "epoch_s"]


def settlement_feed(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Order events and receipts as one stream, told apart by ``is_order``."""
    null = F.lit(None)
    return (orders.withColumns({"is_order": F.lit(True), "pay_channel": null.cast("string")}).select(*FEED_COLUMNS)
            .unionByName(receipts.withColumns({"is_order": F.lit(False), "order_id": null.cast("long"),
                                               "event_type": null.cast("string")}).select(*FEED_COLUMNS)))


def _reported(c: Column, p: Column, now: int, within: int) -> Column:
    """What is known of an order at ``now``: null while it may still be paid in time."""
    waits = p.isNull() & (c["epoch_s"] + within > now)
    return F.when((c.isNotNull() | p.isNotNull()) & ~F.coalesce(waits, F.lit(False)), F.struct(
        payment_status(c, p, within).alias("status"), from_epoch_seconds(c["epoch_s"]).alias("create_ts"),
        from_epoch_seconds(p["epoch_s"]).alias("pay_ts")))


class LiveOrders:
    """The status of every order that is decided, and each change of it as it is found.

    ``folder/changes`` has the rows that each step reported, and
    ``folder/status`` the latest row of every order.
    """

    def __init__(self, spark: SparkSession, folder: str, within: int = PAY_WITHIN_S):
        self.spark, self.folder, self.within = spark, folder, within
        self.firsts = OrderStatusTable(spark, f"{folder}/firsts")
        self.waiting = Deadlines(spark, f"{folder}/waiting", "order_id", "long")

    def update(self, step: str, events: DataFrame, before: int, now: int) -> None:
        """Take in a step's events, and report what they or the time from ``before`` to ``now`` decide."""
        self.firsts.merge(step, events)
        changed = self.firsts.changes(step)
        c, p, was = F.col("c"), F.col("p"), F.col("was")
        new, old = _reported(c, p, now, self.within), _reported(was["c"], was["p"], before, self.within)
        decided = changed.where(new.isNotNull() & ~new.eqNullSafe(old)).select("order_id", new.alias("found"))
        overdue = (self.firsts.firsts().where("p is null").join(self.waiting.due(before, now), "order_id")
                   .where(c["epoch_s"] + self.within == F.col("due"))
                   .join(changed.select("order_id"), "order_id", "left_anti")
                   .select("order_id", _reported(c, p, now, self.within).alias("found")))
        log = f"{self.folder}/changes/step={step}"
        decided.unionByName(overdue).select("order_id", "found.*").write.mode("overwrite").parquet(log)
        upsert_latest(self.spark, self.spark.read.schema(STATUS_SCHEMA).parquet(log), f"{self.folder}/status", "order_id",
                      STATUS_SCHEMA, step=step)
        self.waiting.wait(step, changed.where(c.isNotNull() & p.isNull() & new.isNull())
                          .select("order_id", (c["epoch_s"] + self.within).alias("due")))

    def changes(self) -> DataFrame:
        """All rows reported so far, with their ``step``."""
        return read_written(self.spark, f"{self.folder}/changes", f"{STATUS_SCHEMA}, step string")

    def statuses(self) -> DataFrame:
        """The latest row of every order reported so far."""
        return read_written(self.spark, f"{self.folder}/status", f"{STATUS_SCHEMA}, part long").drop("part")


class LiveReconciliation:
    """Matched and unmatched payments and receipts, reported when they match or their time is up.

    ``folder/changes`` has the rows that each step reported. A row with
    ``withdrawn`` takes back one of an earlier step: a leftover whose partner
    came after all, or a match that an earlier row replaced.
    """

    def __init__(self, spark: SparkSession, folder: str, pay_wait: int = PAY_WAIT_S, receipt_wait: int = RECEIPT_WAIT_S):
        self.spark, self.folder, self.waits = spark, folder, (pay_wait, receipt_wait)
        self.waiting = Deadlines(spark, f"{folder}/waiting", "tx_id", "string")

    def _outcomes(self, sides: DataFrame) -> DataFrame:
        """Outcomes with the time from which each may be reported; matches may be at once."""
        due = (F.when(F.col("status") == "unmatched_pay", F.unix_seconds("pay_ts") + self.waits[0] + 1)
               .when(F.col("status") == "unmatched_receipt", F.unix_seconds("receipt_ts") + self.waits[1] + 1)
               .otherwise(START))
        return reconcile(sides.where("is_pay"), sides.where("not is_pay"), *self.waits).withColumn("due", due)

    def update(self, step: str, batch: DataFrame, before: int, now: int) -> None:
        """Take in a step's payments and receipts, and report what they or the time from ``before`` to ``now`` decide."""
        first = Window.partitionBy("is_order", "tx_id").orderBy("epoch_s", "seq")
        own = f"{self.folder}/sides/step={step}"
        (batch.where(F.col("tx_id").isNotNull() & ~(F.col("is_order") & (F.col("tx_id") == ""))).withColumn("_place", F.row_number().over(first)).where("_place = 1")
         .select(F.col("is_order").alias("is_pay"), "tx_id", "order_id", "pay_channel", "epoch_s", "seq")
         .write.mode("overwrite").parquet(own))
        touched = (self.spark.read.schema(SIDES_SCHEMA).parquet(own).select("tx_id")
                   .union(self.waiting.due(before, now).select("tx_id")).distinct())
        sides = (read_written(self.spark, f"{self.folder}/sides", SIDES_SCHEMA).where(F.col("step") <= step)
                 .join(touched, "tx_id", "left_semi"))
        found = self._outcomes(sides)
        new = found.where(F.col("due") <= now).drop("due")
        old = self._outcomes(sides.where(F.col("step") < step)).where(F.col("due") <= before).drop("due")
        (new.exceptAll(old).withColumn("withdrawn", F.lit(False))
         .unionByName(old.exceptAll(new).withColumn("withdrawn", F.lit(True)))
         .write.mode("overwrite").parquet(f"{self.folder}/changes/step={step}"))
        self.waiting.wait(step, found.where(F.col("due") > now))

    def changes(self) -> DataFrame:
        """All rows reported or withdrawn so far, with their ``step``."""
        return read_written(self.spark, f"{self.folder}/changes", f"{OUTCOME_SCHEMA}, withdrawn boolean, step string")

    def reconciliation(self) -> DataFrame:
        """The rows reported so far that stand; what ``finish`` released waits again if more rows came."""
        changes = self.changes()
        last = changes.agg(F.max("step")).first()[0]
        latest = F.max_by(F.struct("withdrawn", *RECONCILE_COLUMNS), F.struct("step", ~F.col("withdrawn")))
        return (changes.where(~F.col("step").endswith(_END) | (F.col("step") == last)).groupBy("tx_id", "status").agg(latest.alias("row"))
                .where("not row.withdrawn").select(*(f"row.{x}" for x in RECONCILE_COLUMNS)))


class SettlementSink:
    """``foreachBatch`` sink over a ``settlement_feed``, or over order events with ``is_order``; see the classes above.

    A batch that runs twice changes nothing. ``finish`` tells that no more
    rows will come: all that waits is reported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.orders = LiveOrders(spark, f"{folder}/orders")
        self.payments = LiveReconciliation(spark, f"{folder}/payments")
        self.clock = EventClock(spark, f"{folder}/clock")
        self.last: tuple[int, DataFrame] | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        self._update(f"{batch_id:012d}", batch, *self.clock.advance(batch, batch_id))
        self.last = batch_id, batch.sparkSession.createDataFrame([], batch.schema)
        batch.unpersist()

    def _update(self, step: str, batch: DataFrame, before: int, now: int) -> None:
        self.orders.update(step, batch.where("is_order"), before, now)
        self.payments.update(step, batch, before, now)

    def finish(self) -> None:
        if self.last:
            batch_id, nothing = self.last
            self._update(f"{batch_id:012d}{_END}", nothing, self.clock.after(batch_id), END)
