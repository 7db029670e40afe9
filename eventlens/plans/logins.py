"""Repeated login failure detection.

Login attempts are ``seq, user_id, ip, login_state, epoch_s``; a failure is a
``login_state`` of exactly ``'fail'``, and any other value (including
``'FAIL'`` and null) breaks a run of failures like a success does.

- ``login_failures``: consecutive attempts of a user in *arrival* order, both
  failures, the second at most ``gap`` seconds after the first (a negative
  gap, from an out-of-order arrival, always warns).
- ``login_failure_pattern``: consecutive attempts in *event-time* order, both
  failures, strictly less than ``within`` seconds apart.
- ``login_failure_bursts``: runs of ``failures`` consecutive failures in
  event-time order spanning at most ``within`` seconds.

Predecessors come from ``with_previous``, which splits every user into
ordered buckets, so an attacked account with a large share of all attempts
still spreads over many tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import from_epoch_seconds, int_floor_div, utc_date_of_seconds
from eventlens.operators.components import connected_groups
from eventlens.operators.sequences import with_previous, with_runs
from eventlens.operators.watermark import with_prior_max
from eventlens.session import run_folder
from eventlens.sources import ingest
from eventlens.sources.tables import read_table

FAIL = "fail"
ARRIVAL_BUCKET = 1 << 20          # arrival positions per bucket
EVENT_TIME_BUCKET_S = 3_600       # seconds of event time per bucket


def _warnings(pairs: DataFrame, condition, message: str, first_col: str) -> DataFrame:
    return pairs.where(condition).select(
        "seq", "user_id",
        from_epoch_seconds(first_col).alias("first_fail_ts"),
        from_epoch_seconds("epoch_s").alias("last_fail_ts"),
        F.lit(message).alias("message"))


def login_failures(logins: DataFrame, gap: int = 2, bucket_size: int = ARRIVAL_BUCKET) -> DataFrame:
    """Arrival-order warnings: ``seq, user_id, first_fail_ts, last_fail_ts, message``."""
    pairs = with_previous(logins, ["user_id"], ["seq"], int_floor_div(F.col("seq"), bucket_size),
                          ["login_state", "epoch_s"])
    cond = ((F.col("login_state") == FAIL) & (F.col("prev1_login_state") == FAIL)
            & (F.col("epoch_s") - F.col("prev1_epoch_s") <= gap))
    return _warnings(pairs, cond, f"login fail in {gap}s", "prev1_epoch_s")


def login_failure_pattern(logins: DataFrame, within: int = 2,
                          bucket_s: int = EVENT_TIME_BUCKET_S) -> DataFrame:
    """Event-time matches of two adjacent failures under ``within`` seconds apart."""
    pairs = with_previous(logins, ["user_id"], ["epoch_s", "seq"], int_floor_div(F.col("epoch_s"), bucket_s),
                          ["login_state", "epoch_s"])
    cond = ((F.col("login_state") == FAIL) & (F.col("prev1_login_state") == FAIL)
            & (F.col("epoch_s") - F.col("prev1_epoch_s") < within))
    return _warnings(pairs, cond, "login fail!", "prev1_epoch_s")


def login_failure_bursts(logins: DataFrame, failures: int = 3, within: int = 5,
                         bucket_s: int = EVENT_TIME_BUCKET_S) -> DataFrame:
    """Runs of ``failures`` adjacent failures (event-time order) within ``within`` seconds.

    ``seq`` (of the run's last attempt), ``user_id, first_fail_ts, last_fail_ts, failures``.
    """
    k = failures - 1
    prev = with_previous(logins, ["user_id"], ["epoch_s", "seq"], int_floor_div(F.col("epoch_s"), bucket_s),
                         ["login_state", "epoch_s"], k=k)
    cond = F.col("login_state") == FAIL
    for i in range(1, k + 1):
        cond = cond & (F.col(f"prev{i}_login_state") == FAIL)
    cond = cond & (F.col("epoch_s") - F.col(f"prev{k}_epoch_s") <= within)
    return prev.where(cond).select(
        "seq", "user_id",
        from_epoch_seconds(f"prev{k}_epoch_s").alias("first_fail_ts"),
        from_epoch_seconds("epoch_s").alias("last_fail_ts"),
        F.lit(failures).cast("int").alias("failures"))


def login_takeovers(logins: DataFrame, failures: int = 2, gap: int = 2,
                    bucket_s: int = EVENT_TIME_BUCKET_S) -> DataFrame:
    """Successes that end a run of quick failures: ``seq, user_id, ip, failures, first_fail_ts, success_ts``.

    In event-time order, every failure of the run and the success come at most
    ``gap`` seconds after the attempt before; the run has ``failures`` or more.
    """
    order, bucket = ["epoch_s", "seq"], int_floor_div(F.col("epoch_s"), bucket_s)
    before = with_previous(logins, ["user_id"], order, bucket, ["login_state", "epoch_s"])
    goes_on = (F.col("login_state").isin(FAIL, "success") & (F.col("prev1_login_state") == FAIL)
               & (F.col("epoch_s") - F.col("prev1_epoch_s") <= gap))
    runs = with_runs(before, ["user_id"], order, bucket, ~F.coalesce(goes_on, F.lit(False)))
    failed = F.col("login_state") == FAIL
    return (runs.groupBy("user_id", "run").agg(
        F.count(F.when(failed, True)).alias("failures"), F.min(F.when(failed, F.col("epoch_s"))).alias("first"),
        F.max(F.when(F.col("login_state") == "success", F.struct("seq", "ip", "epoch_s"))).alias("success"))
            .where((F.col("failures") >= failures) & F.col("success").isNotNull())
            .select("success.seq", "user_id", "success.ip", "failures", from_epoch_seconds("first").alias("first_fail_ts"),
                    from_epoch_seconds("success.epoch_s").alias("success_ts")))


def linked_accounts(logins: DataFrame) -> DataFrame:
    """Accounts that log in from shared addresses: ``user_id, ring_id, accounts, addresses``.

    Accounts are in one ring if a chain of shared addresses connects them; its
    ``ring_id`` is its smallest account. Only successful logins from a known
    address count. Each account is linked to the smallest one at the same
    address, so an address that many share gives no more links than accounts.
    """
    used = (logins.where("login_state = 'success' and ip is not null and ip <> ''").select("user_id", "ip").distinct())
    smallest = used.groupBy("ip").agg(F.min("user_id").alias("b"))
    groups = connected_groups(used.join(smallest, "ip").select(F.col("user_id").alias("a"), "b"))
    members = groups.select(F.col("node").alias("user_id"), F.col("root").alias("ring_id"))
    # All accounts of an address are in one ring, so each address counts once, with its smallest account.
    addresses = (smallest.join(members, smallest.b == members.user_id)
                 .groupBy("ring_id").agg(F.count(F.lit(1)).alias("addresses")))
    sizes = members.groupBy("ring_id").agg(F.count(F.lit(1)).alias("accounts"))
    return (members.join(sizes.join(addresses, "ring_id"), "ring_id")
            .select("user_id", "ring_id", "accounts", "addresses"))


def login_risk_daily(logins: DataFrame, gap: int = 2) -> DataFrame:
    """Per user and UTC day: attempts, failures, arrival-order warnings, distinct IPs."""
    group = ["user_id", "day"]
    daily = (logins.withColumn("day", utc_date_of_seconds("epoch_s"))
             .groupBy(*group)
             .agg(F.count(F.lit(1)).alias("attempts"),
                  F.count(F.when(F.col("login_state") == FAIL, True)).alias("failures"),
                  F.count_distinct("ip").alias("distinct_ips")))
    warnings = (login_failures(logins, gap)
                .groupBy("user_id", utc_date_of_seconds(F.unix_seconds("last_fail_ts")).alias("day"))
                .agg(F.count(F.lit(1)).alias("warnings")))
    return (daily.join(warnings, on=group, how="left")
            .select("user_id", "day", "attempts", "failures",
                    F.coalesce("warnings", F.lit(0)).cast("long").alias("warnings"), "distinct_ips"))


def drop_late(logins: DataFrame, out_of_orderness: int = 2, order_col: str = "seq") -> DataFrame:
    """Rows a live event-time job keeps: not behind the latest earlier arrival by more than the bound."""
    seen = with_prior_max(logins, order_col, F.col("epoch_s"), "_max_seen")
    return seen.where(F.col("_max_seen").isNull()
                      | (F.col("epoch_s") >= F.col("_max_seen") - out_of_orderness)).drop("_max_seen")


LOGIN_INGEST_SCHEMA = ("seq long, user_id long, ip string, login_state string, ts timestamp, "
                       "event_date date, accepted boolean")
LOGIN_INGEST_COLUMNS = ["seq", "user_id", "ip", "login_state", "ts", "event_date", "accepted"]


def _logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "login_log")


def run_login_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return login_failures(_logins(spark, tables_dir))


def run_login_failure_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    return login_failure_pattern(_logins(spark, tables_dir))


def run_login_failure_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return login_failure_bursts(_logins(spark, tables_dir))


def run_login_risk_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return login_risk_daily(_logins(spark, tables_dir))


def run_replayed_failure_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event-time pattern as a live job with a 2-second out-of-orderness bound ends up."""
    return login_failure_pattern(drop_late(_logins(spark, tables_dir), 2))


def run_ingest_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "ingest_logins")
    checked = ingest.ingest_logins(_logins(spark, tables_dir), with_reason=True)
    ingest.write_ingested(checked, os.path.join(out, "logins"), os.path.join(out, "quarantine"))
    return ingest.read_ingested(spark, LOGIN_INGEST_SCHEMA, os.path.join(out, "logins"),
                                os.path.join(out, "quarantine"), LOGIN_INGEST_COLUMNS)


def run_login_takeovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return login_takeovers(read_table(spark, tables_dir, "login_log"))


def run_linked_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linked_accounts(_logins(spark, tables_dir))
