"""Live reminders for products that shoppers put in the cart and didn't buy in time.

Carts wait for a purchase in a left outer join of two streams. Spark keeps both
sides as state until the watermark says that no purchase in time can follow; then
it hands over the carts without one, and forgets both.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import duration_seconds, from_epoch_seconds
from eventlens.session import path_exists, read_written, run_folder
from eventlens.streaming.jobs import replay_source
from eventlens.streaming.replay import run_bounded
from eventlens.streaming.sinks import write_batch_under_id
from eventlens.streaming.windowed import LAST_BATCH

REMIND_AFTER = "1 hour"
ARRIVAL_DELAY = "10 minutes"
REMINDERS_SCHEMA = "user_id long, item_id long, cart_ts timestamp, due_ts timestamp"


def cart_reminders(behavior: DataFrame, wait: str = REMIND_AFTER, delay: str = ARRIVAL_DELAY) -> DataFrame:
    """Streaming ``user_id, item_id, cart_ts``: carts whose product the user didn't buy within ``wait``.

    A repeated cart event counts once. Events over ``delay`` late may be dropped.
    """
    def events(kind: str) -> DataFrame:
        return (behavior.where(F.col("behavior") == kind)
                .select("user_id", "item_id", from_epoch_seconds("epoch_s").alias(f"{kind}_ts"))
                .withWatermark(f"{kind}_ts", delay))

    carts = events("cart").dropDuplicates(["user_id", "item_id", "cart_ts"]).alias("c")
    bought_in_time = F.expr("b.user_id = c.user_id and b.item_id = c.item_id and buy_ts >= cart_ts "
                            f"and buy_ts < cart_ts + interval {duration_seconds(wait)} seconds")
    return (carts.join(events("buy").alias("b"), bought_in_time, "left_outer").where("buy_ts is null")
            .select("c.user_id", "c.item_id", "cart_ts"))


def waiting_carts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The carts without a purchase that a stopped ``cart_reminders`` query still keeps waiting."""
    if not path_exists(spark, f"{checkpoint}/state"):
        return spark.createDataFrame([], "user_id long, item_id long, cart_ts timestamp")
    state = spark.read.format("statestore").option("storeName", "left-keyWithIndexToValue").load(checkpoint)
    return state.select("value.*").where("not matched").select("user_id", "item_id", "cart_ts")


def remind(behavior: DataFrame, folder: str, wait: str = REMIND_AFTER, ended: bool = True) -> DataFrame:
    """Write the reminders due by what a stream holds now, from where the checkpoint in ``folder`` stands.

    Returns all reminders so far. ``ended``: no more input will come, so that the
    carts still waiting are due as well.
    """
    spark, out, checkpoint = behavior.sparkSession, os.path.join(folder, "reminders"), os.path.join(folder, "checkpoint")
    store = write_batch_under_id(out)

    def write(carts: DataFrame, batch_id: int) -> None:
        store(carts.withColumn("due_ts", F.col("cart_ts") + F.expr(f"interval {duration_seconds(wait)} seconds")), batch_id)

    run_bounded(cart_reminders(behavior, wait).writeStream.outputMode("append").foreachBatch(write), checkpoint,
                (lambda: write(waiting_carts(spark, checkpoint), LAST_BATCH)) if ended else None)
    return read_written(spark, out, f"{REMINDERS_SCHEMA}, batch long").drop("batch")


def run_stream_cart_reminders(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_cart_reminders")
    return remind(replay_source(spark, tables_dir, "behavior_arrivals", "seq", folder), folder)
