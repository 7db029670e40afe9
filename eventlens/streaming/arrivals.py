"""Live jobs that decide for every single arrival whether it is late.

Spark's own watermark moves once per micro-batch. Here a row is late when rows
that arrived before it, in its own batch or an earlier one, are stamped late
enough. ``ArrivalClock`` finds that latest time per row and keeps it from batch
to batch; the sinks keep only what later arrivals can still change.

Each sink stores the state after batch N in a folder of its own and reads the
one of batch N - 1, so a batch that runs again after a failure gives the same
result, and the work per batch doesn't grow with the number of batches. Older
state folders are never read again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import duration_seconds, from_epoch_seconds, int_floor_div
from eventlens.operators.watermark import with_prior_max
from eventlens.plans.logins import login_failure_pattern, login_failures
from eventlens.plans.orders import PAY_WITHIN_S, OrderDeadlineTable
from eventlens.session import path_exists, read_written
from eventlens.streaming.deadlines import END, START
from eventlens.streaming.sinks import upsert_latest
from eventlens.streaming.windowed import PaneTable

LOGIN_SCHEMA = "seq long, user_id long, login_state string, epoch_s long"
MATCH_SCHEMA = "seq long, user_id long, first_fail_ts timestamp, last_fail_ts timestamp, message string"


class ArrivalClock:
    """The latest event time in epoch seconds after each micro-batch; null while no row had one."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def after(self, batch_id: int) -> int | None:
        """The latest time among all rows up to this batch, which must have been stored."""
        if batch_id < 0:
            return None
        return self.spark.read.schema("latest long").parquet(f"{self.folder}/batch={batch_id}").first()["latest"]

    def stamp(self, batch: DataFrame, batch_id: int, order: str, time: Column,
              counts: Column | None = None) -> DataFrame:
        """Store this batch's latest time, and add to each row the latest before it as ``max_seen``.

        Rows where ``counts`` is false don't move the clock.
        """
        before = F.lit(self.after(batch_id - 1)).cast("long")
        moved = time if counts is None else F.when(counts, time)
        (batch.agg(F.greatest(F.max(moved), before).alias("latest"))
         .write.mode("overwrite").parquet(f"{self.folder}/batch={batch_id}"))
        return (with_prior_max(batch, order, time, "max_seen", counts)
                .withColumn("max_seen", F.greatest("max_seen", before)))

    def last_batch(self) -> int:
        """The last batch stored, or -1."""
        last = read_written(self.spark, self.folder, "latest long, batch long").agg(F.max("batch")).first()[0]
        return -1 if last is None else last


class ArrivalWindowSink:
    """Sliding window counts that take a late row while its window's end plus an allowance lies ahead of the clock.

    ``add`` stores windows once the clock passes their end by ``bound``, and
    again with every batch until it passes ``lateness`` more; that version is
    marked ``final``. ``finish`` turns counts (``keys, window_end, cnt``) into
    the rows to store, such as a ranking per window.
    """

    def __init__(self, spark: SparkSession, folder: str, clock: ArrivalClock, keys: dict[str, str], size: str,
                 slide: str, bound: str, lateness: str, finish: Callable[[DataFrame], DataFrame]):
        self.spark, self.folder, self.clock, self.finish = spark, folder, clock, finish
        self.panes = PaneTable(spark, f"{folder}/panes", keys, size, slide)
        self.bound_s = duration_seconds(bound)
        self.allowance_s = self.bound_s + duration_seconds(lateness)

    def _final_upto(self, latest: int | None) -> int:
        return START if latest is None else latest - self.allowance_s

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Count ``rows`` (the keys, ``epoch_s`` and ``max_seen``), and store the windows that are due."""
        keys, slide_s = self.panes.keys, self.panes.slide_s
        pane = int_floor_div(F.col("epoch_s"), slide_s)
        first = int_floor_div(F.col("max_seen") - self.allowance_s, slide_s) + 1
        accepted = (rows.select(*keys, pane.alias("pane"), F.greatest(first, pane + 1).alias("first"))
                    .where(F.col("first") <= F.col("pane") + self.panes.size_s // slide_s))
        self.panes.append(accepted.groupBy(*keys, "pane", "first").agg(F.count(F.lit(1)).alias("n")), batch_id)
        latest = self.clock.after(batch_id)
        if latest is None:
            return
        due = self.panes.windows(self._final_upto(self.clock.after(batch_id - 1)), latest - self.bound_s, batch_id)
        (self.finish(due).withColumn("final", F.unix_seconds("window_end") <= self._final_upto(latest))
         .write.mode("overwrite").partitionBy("final").parquet(f"{self.folder}/windows/batch={batch_id}"))

    def result(self, schema: str) -> DataFrame:
        """Every window as it stands: final ones as stored, the others by the rows received so far."""
        last = self.clock.last_batch()
        still_open = self.finish(self.panes.windows(self._final_upto(self.clock.after(last)), END, last))
        final = read_written(self.spark, f"{self.folder}/windows", f"{schema}, batch long, final boolean").where("final")
        return final.select(*still_open.columns).unionByName(still_open)


class AdjacentFailureSink:
    """``foreachBatch`` sink over logins: two failures of a user in a row, as they arrive.

    The last attempt of every user is kept in a table, of which a batch only
    touches the parts that hold its users. A batch that runs again after its
    warnings were stored completely doesn't look for them again.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: int = 2):
        self.spark, self.folder, self.gap = spark, folder, gap

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("user_id", "seq", "login_state", "epoch_s").persist()
        warnings = f"{self.folder}/warnings/batch={batch_id}"
        if not path_exists(self.spark, f"{warnings}/_SUCCESS"):
            earlier = (read_written(self.spark, f"{self.folder}/last", f"{LOGIN_SCHEMA}, part long")
                       .join(batch.select("user_id").distinct(), "user_id", "left_semi"))
            found = login_failures(earlier.drop("part").unionByName(batch), self.gap)
            found.write.mode("overwrite").parquet(warnings)
        last = batch.groupBy("user_id").agg(F.max(F.struct("seq", "login_state", "epoch_s")).alias("last"))
        upsert_latest(self.spark, last.select("user_id", "last.*"), f"{self.folder}/last", "user_id", LOGIN_SCHEMA)
        batch.unpersist()

    def result(self) -> DataFrame:
        """All warnings so far."""
        return read_written(self.spark, f"{self.folder}/warnings", f"{MATCH_SCHEMA}, batch long").drop("batch")


class FailurePatternSink:
    """``foreachBatch`` sink over logins: two adjacent failures of a user in time order, late rows dropped.

    A row is late when it is over ``bound`` seconds older than an earlier
    arrival. Rows wait until none can come before them. Only those of the last
    ``bound + within`` seconds are kept, since older ones can't be half of a match.
    """

    def __init__(self, spark: SparkSession, folder: str, bound: int = 2, within: int = 2):
        self.spark, self.folder, self.bound, self.within = spark, folder, bound, within
        self.clock = ArrivalClock(spark, f"{folder}/clock")

    def _waiting(self, batch_id: int) -> DataFrame:
        if batch_id < 0:
            return self.spark.createDataFrame([], LOGIN_SCHEMA)
        return self.spark.read.schema(LOGIN_SCHEMA).parquet(f"{self.folder}/waiting/batch={batch_id}")

    def _matches(self, rows: DataFrame, since: int | None) -> DataFrame:
        """Matches whose second failure wasn't settled when the clock stood at ``since``."""
        found = login_failure_pattern(rows, self.within)
        return found if since is None else found.where(F.unix_seconds("last_fail_ts") >= since - self.bound)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("seq", "user_id", "login_state", "epoch_s").persist()
        stamped = self.clock.stamp(batch, batch_id, "seq", F.col("epoch_s"))
        in_time = stamped.where(F.col("max_seen").isNull() | (F.col("epoch_s") >= F.col("max_seen") - self.bound))
        rows = self._waiting(batch_id - 1).unionByName(in_time.drop("max_seen"))
        before, latest = self.clock.after(batch_id - 1), self.clock.after(batch_id)
        settled = F.unix_seconds("last_fail_ts") < F.lit(latest) - self.bound
        (self._matches(rows, before).where(settled)
         .write.mode("overwrite").parquet(f"{self.folder}/matches/batch={batch_id}"))
        (rows.where(F.col("epoch_s") >= F.lit(latest) - self.bound - self.within)
         .write.mode("overwrite").parquet(f"{self.folder}/waiting/batch={batch_id}"))
        batch.unpersist()

    def result(self) -> DataFrame:
        """All matches among the rows received so far."""
        last = self.clock.last_batch()
        settled = read_written(self.spark, f"{self.folder}/matches", f"{MATCH_SCHEMA}, batch long").drop("batch")
        return settled.unionByName(self._matches(self._waiting(last), self.clock.after(last)))


class OrderDeadlineSink:
    """``foreachBatch`` sink over order events: whether each order was paid in time, older arrivals dropped.

    An order whose deadline the clock passes unpaid is written to ``timeouts``
    once, by the batch that moved the clock.
    """

    def __init__(self, spark: SparkSession, folder: str, within: int = PAY_WITHIN_S):
        self.spark, self.folder, self.within = spark, folder, within
        self.clock = ArrivalClock(spark, f"{folder}/clock")
        self.orders = OrderDeadlineTable(spark, f"{folder}/orders")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        stamped = self.clock.stamp(batch, batch_id, "seq", F.col("epoch_s"))
        in_time = stamped.where(F.col("max_seen").isNull() | (F.col("epoch_s") >= F.col("max_seen")))
        self.orders.merge(f"batch-{batch_id}", in_time.drop("max_seen"))
        before, latest = self.clock.after(batch_id - 1), self.clock.after(batch_id)
        deadline = F.col("start.epoch_s") + self.within
        passed = deadline <= F.lit(latest)
        if before is not None:
            passed = passed & (deadline > before)
        (self.orders.status(self.within, passed).where("status = 'timeout'")
         .write.mode("overwrite").parquet(f"{self.folder}/timeouts/batch={batch_id}"))
        batch.unpersist()

    def timeouts(self) -> DataFrame:
        """Orders that ran out of time, as written by the batches."""
        schema = "order_id long, status string, deadline timestamp, batch long"
        return read_written(self.spark, f"{self.folder}/timeouts", schema).drop("batch")

    def result(self) -> DataFrame:
        """Every order with a create: paid in time or, by the rows received so far, not."""
        return self.orders.status(self.within)
