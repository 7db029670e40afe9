"""Validated ingestion: stamp event time and split accepted from rejected rows.

Each ``ingest_*`` function keeps one output row per input row, values
verbatim, with ``ts`` (event time), ``event_date`` (its UTC date) and an
``accepted`` flag. ``write_ingested`` stores accepted rows in a table
partitioned by ``event_date`` (so later jobs prune whole days) and rejected
rows, with the reason, in a quarantine folder; neither step collects data on
Spark's driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import from_epoch_millis, from_epoch_seconds, utc_date
from eventlens.sources import access_log


def _all_present(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def missing_fields(cols: Sequence[str]) -> Column:
    """Comma-separated names of the required fields that are null."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])


@dataclass(frozen=True)
class RecordRules:
    """What a record type must carry and how its event time is stamped."""
    required: tuple[str, ...]
    time_col: str
    millis: bool = False


BEHAVIOR_RULES = RecordRules(("user_id", "item_id", "category_id", "behavior", "epoch_s"), "epoch_s")
MARKETING_RULES = RecordRules(("user_id", "behavior", "channel", "epoch_ms"), "epoch_ms", millis=True)
AD_CLICK_RULES = RecordRules(("user_id", "ad_id", "province", "city", "epoch_s"), "epoch_s")
LOGIN_RULES = RecordRules(("user_id", "ip", "login_state", "epoch_s"), "epoch_s")
ORDER_RULES = RecordRules(("order_id", "event_type", "epoch_s"), "epoch_s")
RECEIPT_RULES = RecordRules(("tx_id", "pay_channel", "epoch_s"), "epoch_s")


def _stamp(df: DataFrame, rules: RecordRules, keep: Sequence[Column | str],
           extra_condition: Column | None = None, with_reason: bool = False) -> DataFrame:
    ts = from_epoch_millis(rules.time_col) if rules.millis else from_epoch_seconds(rules.time_col)
    accepted = F.coalesce(_all_present(rules.required), F.lit(False))
    reason = F.concat(F.lit("missing: "), missing_fields(rules.required))
    if extra_condition is not None:
        ok = F.coalesce(extra_condition, F.lit(False))
        reason = F.when(accepted & ~ok, F.lit("invalid value")).otherwise(reason)
        accepted = accepted & ok
    cols = [*keep, ts.alias("ts"), utc_date(ts).alias("event_date"), accepted.alias("accepted")]
    if with_reason:
        cols.append(F.when(~accepted, reason).alias("reason"))
    return df.select(*cols)


def ingest_behavior(raw: DataFrame, with_reason: bool = False) -> DataFrame:
    return _stamp(raw, BEHAVIOR_RULES, ["user_id", "item_id", "category_id", "behavior"],
                  with_reason=with_reason)


def ingest_marketing_events(raw: DataFrame, with_reason: bool = False) -> DataFrame:
    return _stamp(raw, MARKETING_RULES, ["user_id", "behavior", "channel"], with_reason=with_reason)


def ingest_ad_clicks(raw: DataFrame, with_reason: bool = False) -> DataFrame:
    return _stamp(raw, AD_CLICK_RULES, ["seq", "user_id", "ad_id", "province", "city"],
                  with_reason=with_reason)


def ingest_logins(raw: DataFrame, with_reason: bool = False) -> DataFrame:
    return _stamp(raw, LOGIN_RULES, ["seq", "user_id", "ip", "login_state"], with_reason=with_reason)


def ingest_orders(raw: DataFrame, with_reason: bool = False) -> DataFrame:
    tx = F.when(F.col("tx_id") != "", F.col("tx_id")).alias("tx_id")
    return _stamp(raw, ORDER_RULES, ["seq", "order_id", "event_type", tx], with_reason=with_reason)


def ingest_receipts(raw: DataFrame, with_reason: bool = False) -> DataFrame:
    return _stamp(raw, RECEIPT_RULES, ["seq", "tx_id", "pay_channel"],
                  extra_condition=F.col("tx_id") != "", with_reason=with_reason)


def write_ingested(checked: DataFrame, table_dir: str, quarantine_dir: str,
                   partition_col: str = "event_date") -> None:
    """Write accepted rows partitioned by ``partition_col``, rejected rows with their reason.

    ``checked`` is the output of an ``ingest_*`` function with ``with_reason=True``.
    """
    checked.where("accepted").drop("reason").write.mode("append") \
        .partitionBy(partition_col).parquet(table_dir)
    checked.where(~F.col("accepted")).write.mode("append").parquet(quarantine_dir)


def read_ingested(spark: SparkSession, schema: str, table_dir: str, quarantine_dir: str,
                  columns: Sequence[str]) -> DataFrame:
    """Accepted and rejected rows back together, in ``columns`` order."""
    accepted = spark.read.schema(schema).parquet(table_dir).select(*columns)
    rejected = spark.read.schema(schema + ", reason string").parquet(quarantine_dir).select(*columns)
    return accepted.unionByName(rejected)


def write_parsed_access_log(raw: DataFrame, table_dir: str, quarantine_dir: str) -> None:
    """Valid requests to the request table, invalid lines with a reason to the quarantine."""
    parsed = access_log.parse_access_log(raw, with_reason=True)
    parsed.where("valid").drop("line", "reason").write.mode("append").parquet(table_dir)
    parsed.where(~F.col("valid")).write.mode("append").parquet(quarantine_dir)
