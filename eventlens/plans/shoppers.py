"""What shoppers do over time: visits, returning visitors, the way to a purchase, products bought together.

Input: behaviour records (``user_id, item_id, category_id, behavior, epoch_s``).
Values of ``behavior`` count only if they are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import from_epoch_seconds, int_floor_div, utc_date_of_seconds
from eventlens.operators.ranking import top_n
from eventlens.sources.tables import read_table

SESSION_GAP_S = 1800
# A buyer's products are compared in blocks of some so many with all others.
BASKET_BLOCK = 1000


def _join_visits(parts: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Join the parts of visits (``first, last`` and counts) of ``keys`` that are at most ``gap`` seconds apart."""
    order = Window.partitionBy(*keys).orderBy("first")
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True)).cast("long")
    return (parts.withColumn("begins", begins)
            .withColumn("visit", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "visit")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                 *(F.sum(x).alias(x) for x in ("events", "page_views", "purchases"))))


def shopper_sessions(behavior: DataFrame, gap: int = SESSION_GAP_S, bucket_s: int = 86_400) -> DataFrame:
    """Visits: ``user_id, session_start, session_end, events, page_views, purchases``.

    An event more than ``gap`` seconds after the shopper's last one begins a new
    visit. Events of one moment are added up first, so that repeated rows cost
    little. Visits are then found within each day (``bucket_s``), so that a shopper
    with very many events is spread over several tasks, and those that go on over
    midnight are joined. Partition counts are fixed, as adaptive execution would
    merge these well compressed rows into a few tasks that need much memory.
    """
    partitions = int(behavior.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count = lambda kind: F.count(F.when(F.col("behavior") == kind, True))
    moments = (behavior.where("epoch_s is not null").select("user_id", "epoch_s", "behavior")
               .repartition(partitions, "user_id", "epoch_s").groupBy("user_id", "epoch_s")
               .agg(F.count("*").alias("events"), count("pv").alias("page_views"), count("buy").alias("purchases")))
    days = (moments.select("user_id", F.col("epoch_s").alias("first"), F.col("epoch_s").alias("last"), "events",
                           "page_views", "purchases", int_floor_div(F.col("epoch_s"), bucket_s).alias("bucket"))
            .repartition(partitions, "user_id", "bucket"))
    parts = _join_visits(days, ["user_id", "bucket"], gap).repartition(partitions, "user_id")
    return (_join_visits(parts, ["user_id"], gap)
            .select("user_id", from_epoch_seconds("first").alias("session_start"),
                    from_epoch_seconds("last").alias("session_end"), "events", "page_views", "purchases"))


def bought_together(behavior: DataFrame, n: int = 5, block: int = BASKET_BLOCK) -> DataFrame:
    """The ``n`` products that most buyers of a product also bought: ``item_id, rnk, other_item_id, buyers``.

    Ties go to the smaller ``other_item_id``. Pairs are counted once, by their
    smaller product, and added up before they are shuffled. The products of a
    buyer with very many are dealt into blocks, each joined with all of them in
    a task of its own.
    """
    bought = behavior.where("behavior = 'buy'").select("user_id", "item_id").distinct()
    blocks = bought.groupBy("user_id").agg((1 + F.floor(F.count("*") / block)).cast("int").alias("blocks"))
    dealt = bought.join(blocks, "user_id")
    left = dealt.select("user_id", "item_id", F.pmod(F.xxhash64("item_id"), F.col("blocks")).cast("int").alias("block"))
    right = dealt.select("user_id", F.col("item_id").alias("other_item_id"),
                         F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    pairs = (left.join(right, ["user_id", "block"]).where("item_id < other_item_id")
             .groupBy("item_id", "other_item_id").agg(F.count("*").alias("buyers")))
    both = F.inline(F.array(F.struct("item_id", "other_item_id", "buyers"), F.struct(
        F.col("other_item_id").alias("item_id"), F.col("item_id").alias("other_item_id"), "buyers")))
    return top_n(pairs.select(both), ["item_id"], [F.col("buyers").desc(), F.col("other_item_id")], n).select(
        "item_id", "rnk", "other_item_id", "buyers")


def purchase_funnel(behavior: DataFrame) -> DataFrame:
    """Per category, shoppers who viewed, then put in the cart, then bought: ``viewers, carters, buyers, buy_rate``.

    Steps may happen at the same moment, and with different products of the
    category. Only the first view, the first cart after it and the last purchase
    of a shopper matter.
    """
    own = ["user_id", "category_id"]
    rows = behavior.where("category_id is not null and epoch_s is not null and behavior in ('pv', 'cart', 'buy')")
    first = lambda found: F.min(F.when(found, F.col("epoch_s")))
    seen = rows.groupBy(*own).agg(first(F.col("behavior") == "pv").alias("viewed"),
                                  F.max(F.when(F.col("behavior") == "buy", F.col("epoch_s"))).alias("bought"))
    seen = seen.where("viewed is not null")
    carts = (rows.where("behavior = 'cart'").select(*own, "epoch_s").distinct().join(seen.select(*own, "viewed"), own)
             .groupBy(*own).agg(first(F.col("epoch_s") >= F.col("viewed")).alias("carted")))
    return (seen.join(carts, own, "left").groupBy("category_id")
            .agg(F.count("viewed").alias("viewers"), F.count("carted").alias("carters"),
                 F.count(F.when(F.col("bought") >= F.col("carted"), True)).alias("buyers"))
            .withColumn("buy_rate", F.col("buyers") / F.col("viewers")))


def visitor_retention(behavior: DataFrame) -> DataFrame:
    """Visitors first seen on a day who view pages on it and later days: ``cohort_day, day, cohort_size, visitors, retention``."""
    days = (behavior.where("behavior = 'pv' and epoch_s is not null")
            .groupBy("user_id").agg(F.collect_set(utc_date_of_seconds("epoch_s")).alias("days")))
    counts = (days.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
              .groupBy("cohort_day", "day").agg(F.count("*").alias("visitors")))
    sizes = counts.where("day = cohort_day").select("cohort_day", F.col("visitors").alias("cohort_size"))
    return counts.join(sizes, "cohort_day").select(
        "cohort_day", "day", "cohort_size", "visitors", (F.col("visitors") / F.col("cohort_size")).alias("retention"))


def run_purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_funnel(read_table(spark, tables_dir, "behavior_log"))


def run_visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitor_retention(read_table(spark, tables_dir, "behavior_log"))


def run_shopper_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shopper_sessions(read_table(spark, tables_dir, "behavior_log"))


def run_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bought_together(read_table(spark, tables_dir, "behavior_log"))
