"""Order payment deadlines.

Order events are ``seq, order_id, event_type, tx_id, epoch_s``. Only
``event_type`` values exactly ``'create'`` and ``'pay'`` matter. Per order,
the first create and the first pay are taken in ``(epoch_s, seq)`` order and
later ones are ignored. The deadline is the create time plus 15 minutes,
exclusive.

Every result is a per-order aggregate: an order has a handful of events, so
grouping by ``order_id`` spreads evenly, and partial aggregation happens
before the shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import from_epoch_seconds, int_floor_div, utc_hour_start
from eventlens.operators.sequences import first_following
from eventlens.operators.watermark import with_prior_max
from eventlens.session import path_exists, read_written, run_folder, store
from eventlens.sources import ingest
from eventlens.sources.tables import read_table

PAY_WITHIN_S = 900
STATUS_SCHEMA = "order_id long, status string, create_ts timestamp, pay_ts timestamp"


def _is(kind: str):
    return F.col("event_type") == kind


def first_events(orders: DataFrame) -> DataFrame:
    """Per order with a create or a pay: ``order_id, c, p`` as ``(epoch_s, seq[, tx_id])`` structs."""
    rows = orders.where(_is("create") | _is("pay"))
    return rows.groupBy("order_id").agg(
        F.min(F.when(_is("create"), F.struct("epoch_s", "seq"))).alias("c"),
        F.min(F.when(_is("pay"), F.struct("epoch_s", "seq", "tx_id"))).alias("p"))


def payment_status(c: Column, p: Column, within: int) -> Column:
    """The status of an order by its first create and first pay."""
    return (F.when(c.isNotNull() & p.isNotNull() & (p["epoch_s"] < c["epoch_s"] + within), "paid")
            .when(c.isNotNull() & p.isNotNull(), "paid_late")
            .when(c.isNotNull(), "timeout")
            .otherwise("paid_without_create"))


def classify(firsts: DataFrame, within: int = PAY_WITHIN_S, *more: Column) -> DataFrame:
    """``order_id, status, create_ts, pay_ts`` and ``more`` from first create ``c`` and first pay ``p``."""
    return firsts.select("order_id", payment_status(F.col("c"), F.col("p"), within).alias("status"),
                         from_epoch_seconds("c.epoch_s").alias("create_ts"),
                         from_epoch_seconds("p.epoch_s").alias("pay_ts"), *more)


def order_status(orders: DataFrame, within: int = PAY_WITHIN_S) -> DataFrame:
    """Every order with a create or a pay: ``paid``, ``paid_late``, ``timeout`` or ``paid_without_create``."""
    return classify(first_events(orders), within)


def create_and_pay(orders: DataFrame) -> DataFrame:
    """Per order with a create: the first one as ``start``, and the first pay after it as ``next``."""
    return first_following(orders.where(_is("create") | _is("pay")), "order_id", ["epoch_s", "seq"],
                           _is("create"), _is("pay"))


def order_timeouts(orders: DataFrame, within: int = PAY_WITHIN_S) -> DataFrame:
    """``order_id, status, deadline`` for each order with a create.

    ``paid`` when the first pay after the first create (in ``(epoch_s, seq)``
    order) comes before the deadline, else ``timeout``; a pay stamped before
    its create does not count.
    """
    return paid_in_time(create_and_pay(orders), within)


def paid_in_time(matched: DataFrame, within: int) -> DataFrame:
    """``order_id, status, deadline`` of the rows of ``create_and_pay``."""
    deadline = F.col("start.epoch_s") + within
    paid = F.col("next").isNotNull() & (F.col("next.epoch_s") < deadline)
    return matched.select("order_id", F.when(paid, "paid").otherwise("timeout").alias("status"),
                          from_epoch_seconds(deadline).alias("deadline"))


def order_payment_hourly(orders: DataFrame, within: int = PAY_WITHIN_S) -> DataFrame:
    """Per UTC hour of creation: orders created, paid, paid late, timed out, mean delay of paid ones."""
    status = order_status(orders, within).where(F.col("create_ts").isNotNull())
    delay = F.unix_seconds("pay_ts") - F.unix_seconds("create_ts")
    return (status.groupBy(utc_hour_start("create_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("created"),
                 F.count(F.when(F.col("status") == "paid", True)).alias("paid"),
                 F.count(F.when(F.col("status") == "paid_late", True)).alias("paid_late"),
                 F.count(F.when(F.col("status") == "timeout", True)).alias("timed_out"),
                 F.avg(F.when(F.col("status") == "paid", delay)).alias("avg_delay_s")))


def drop_behind_watermark(orders: DataFrame) -> DataFrame:
    """Rows an ascending-time live job keeps: none older than an earlier arrival."""
    seen = with_prior_max(orders, "seq", F.col("epoch_s"), "_max_seen")
    return seen.where(F.col("_max_seen").isNull() | (F.col("epoch_s") >= F.col("_max_seen"))).drop("_max_seen")


# Merging slices of order events into a status table.

FIRSTS_SCHEMA = ("order_id long, c struct<epoch_s: long, seq: long>, "
                 "p struct<epoch_s: long, seq: long, tx_id: string>")


def merge_firsts(current: DataFrame, slice_firsts: DataFrame) -> DataFrame:
    """Combine first events: the earlier of each side wins, so merging is idempotent."""
    both = current.alias("a").join(slice_firsts.alias("b"), on="order_id", how="full_outer")

    def earlier(field: str):
        a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
        return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.least(a, b)).alias(field)

    return both.select("order_id", earlier("c"), earlier("p"))


class OrderStatusTable:
    """An order-status table kept as Parquet partitioned by ranges of ``order_id``.

    ``merge(slice_id, events)`` folds a slice of order events in: it computes
    the slice's first events per order, reads only the partitions the slice
    touches (partition pruning), merges them (the earlier event wins, so
    merging twice changes nothing), stages the result and overwrites exactly
    those partitions. Merged slice ids are recorded next to the table, and a
    recorded slice is skipped. The work per merge grows with the slice and the
    partitions it touches, not with the whole table.

    A merge that was stopped while it overwrote partitions loses nothing: the
    staged result is whole, and the same merge, which must be repeated before
    any other, writes it again instead of reading the damaged partitions.
    """

    schema = FIRSTS_SCHEMA
    fields = ("c", "p")

    def __init__(self, spark: SparkSession, root: str, partition_width: int = 1 << 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.width = partition_width
        self.table = f"{self.root}/table"
        self.log = f"{self.root}/slices"

    def is_merged(self, slice_id: str) -> bool:
        return not read_written(self.spark, self.log, "slice_id string").where(F.col("slice_id") == slice_id).isEmpty()

    def firsts(self) -> DataFrame:
        return read_written(self.spark, self.table, self.schema + ", part long")

    def fold(self, current: DataFrame, events: DataFrame) -> DataFrame:
        """The rows of ``current`` after ``events``."""
        return merge_firsts(current, first_events(events))

    def merge(self, slice_id: str, events: DataFrame) -> bool:
        if self.is_merged(slice_id):
            return False
        part = int_floor_div(F.col("order_id"), self.width)
        staging = f"{self.root}/staging/{slice_id}"
        if not path_exists(self.spark, f"{staging}/_SUCCESS"):
            touched = events.where(_is("create") | _is("pay")).select(part.alias("part")).distinct()
            current = self.firsts().join(touched, "part", "left_semi").drop("part")
            before = current.select("order_id", F.struct(*self.fields).alias("was"))
            (self.fold(current, events).join(before, "order_id", "left").withColumn("part", part)
             .write.mode("overwrite").parquet(staging))
        (self._staged(slice_id).drop("was")
         .repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("part").parquet(self.table))
        self.spark.createDataFrame([(slice_id,)], "slice_id string").write.mode("append").parquet(self.log)
        return True

    def _staged(self, slice_id: str) -> DataFrame:
        old = self.schema.removeprefix("order_id long, ").replace(" struct", ": struct")
        return self.spark.read.schema(f"{self.schema}, was struct<{old}>, part long").parquet(
            f"{self.root}/staging/{slice_id}")

    def changes(self, slice_id: str) -> DataFrame:
        """Orders that a merged slice changed, with what held before in ``was``."""
        return self._staged(slice_id).where(~F.struct(*self.fields).eqNullSafe(F.col("was"))).drop("part")

    def status(self, within: int = PAY_WITHIN_S) -> DataFrame:
        return classify(self.firsts().drop("part"), within)


class OrderDeadlineTable(OrderStatusTable):
    """The first create and the first pay after it of every order, for events that come in time order."""

    schema = "order_id long, start struct<epoch_s: long, seq: long>, next struct<epoch_s: long, seq: long>"
    fields = ("start", "next")

    def fold(self, current: DataFrame, events: DataFrame) -> DataFrame:
        known = current.select("order_id", F.inline(F.array(
            F.struct(F.lit("create").alias("event_type"), F.col("start").alias("at")),
            F.struct(F.lit("pay").alias("event_type"), F.col("next").alias("at")))))
        known = known.where("at is not null").select("order_id", "event_type", "at.epoch_s", "at.seq")
        return create_and_pay(known.unionByName(events.select(*known.columns)))

    def status(self, within: int = PAY_WITHIN_S, where: Column | None = None) -> DataFrame:
        """``order_id, status, deadline`` of all orders, or of those ``where`` holds."""
        orders = self.firsts().drop("part")
        return paid_in_time(orders if where is None else orders.where(where), within)


def seq_slices(orders: DataFrame, count: int) -> list[tuple[int, int]]:
    """``count`` consecutive ``seq`` ranges covering the table (one small aggregate job)."""
    bounds = orders.agg(F.min("seq"), F.max("seq")).first()
    if bounds[0] is None:
        return []
    lo, hi = int(bounds[0]), int(bounds[1])
    step = max(1, (hi - lo + count) // count)
    return [(start, min(start + step - 1, hi)) for start in range(lo, hi + 1, step)]


ORDER_INGEST_SCHEMA = ("seq long, order_id long, event_type string, tx_id string, ts timestamp, "
                       "event_date date, accepted boolean")
ORDER_INGEST_COLUMNS = ["seq", "order_id", "event_type", "tx_id", "ts", "event_date", "accepted"]


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_log")


def run_order_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_status(_orders(spark, tables_dir))


def run_order_timeouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order outcomes; timed-out orders are also written to their own output."""
    result = store(spark, "order_outcomes", order_timeouts(_orders(spark, tables_dir)))
    store(spark, "order_timeouts", result.where(F.col("status") == "timeout"))
    return result


def run_order_payment_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_payment_hourly(_orders(spark, tables_dir))


def run_order_status_merge(spark: SparkSession, tables_dir: str, slices: int = 4) -> DataFrame:
    """Merge the order log into a status table slice by slice, re-running one slice."""
    orders = _orders(spark, tables_dir)
    table = OrderStatusTable(spark, os.path.join(run_folder(spark, "order_status_merge"), "status"))
    ranges = seq_slices(orders, slices)
    for lo, hi in ranges + ranges[:1]:
        table.merge(f"{lo}-{hi}", orders.where(F.col("seq").between(lo, hi)))
    return table.status()


def run_replayed_order_timeouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order timeouts as an ascending-time live job ends up: older arrivals are dropped."""
    return order_timeouts(drop_behind_watermark(_orders(spark, tables_dir)))


def run_ingest_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "ingest_orders")
    checked = ingest.ingest_orders(_orders(spark, tables_dir), with_reason=True)
    ingest.write_ingested(checked, os.path.join(out, "orders"), os.path.join(out, "quarantine"))
    return ingest.read_ingested(spark, ORDER_INGEST_SCHEMA, os.path.join(out, "orders"),
                                os.path.join(out, "quarantine"), ORDER_INGEST_COLUMNS)
