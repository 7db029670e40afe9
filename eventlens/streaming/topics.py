"""Message-topic jobs: hot-item reports from behaviour messages.

Input messages carry one behaviour record as text,
``user_id,item_id,category_id,behavior,epoch_s``, in a ``value`` column (the
shape of a Kafka record value). Messages that do not parse are skipped.
Reports go to an output topic that must differ from the input topic: a Kafka
topic when ``kafka.bootstrap.servers`` is given (the Kafka connector must be on
the classpath), otherwise a folder of Parquet ``key, value`` records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.text import ranking_report
from eventlens.functions.time import from_epoch_seconds, utc_text
from eventlens.operators.ranking import collect_ranking, rank_by_count
from eventlens.plans.items import ITEM_SLIDE, ITEM_WINDOW
from eventlens.streaming.windowed import SlidingWindowSink, run_closed_windows, window_counts

MESSAGE_FIELDS = 5


def read_topic(spark: SparkSession, topic: str, options: dict[str, str] | None = None,
               files_per_batch: int = 1) -> DataFrame:
    """A stream of message values: Kafka when servers are configured, else a Parquet folder."""
    options = dict(options or {})
    if "kafka.bootstrap.servers" in options:
        reader = spark.readStream.format("kafka").option("subscribe", topic) \
            .option("startingOffsets", options.pop("startingOffsets", "latest"))
        for key, value in options.items():
            reader = reader.option(key, value)
        return reader.load().select(F.col("value").cast("string").alias("value"))
    return (spark.readStream.schema("value string").option("maxFilesPerTrigger", files_per_batch)
            .parquet(topic))


def parse_behavior_messages(messages: DataFrame) -> DataFrame:
    """Behaviour records from message text; unparseable messages are dropped.

    A message must have exactly five comma-separated fields, with numeric
    ``user_id``, ``item_id``, ``category_id`` and ``epoch_s``; ``behavior`` is
    kept untrimmed.
    """
    fields = F.split(F.col("value"), ",", -1)
    parsed = messages.select(
        F.size(fields).alias("_n"),
        F.get(fields, 0).try_cast("long").alias("user_id"),
        F.get(fields, 1).try_cast("long").alias("item_id"),
        F.get(fields, 2).try_cast("int").alias("category_id"),
        F.get(fields, 3).alias("behavior"),
        F.get(fields, 4).try_cast("long").alias("epoch_s"))
    ok = ((F.col("_n") == MESSAGE_FIELDS) & F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
          & F.col("category_id").isNotNull() & F.col("epoch_s").isNotNull())
    return parsed.where(ok).drop("_n")


def hot_item_report_finisher(n: int = 3):
    """Closed windows of item counts to one report per window: ``window_end, report``."""
    def finish(windows: DataFrame) -> DataFrame:
        grouped = collect_ranking(rank_by_count(windows, ["item_id"], n), "item_id")
        return grouped.select("window_end", ranking_report("window_end", "ranked", "item_id", "item_id")
                              .alias("report"))
    return finish


def item_page_views(records: DataFrame) -> DataFrame:
    return (records.where(F.col("behavior") == "pv")
            .select("item_id", from_epoch_seconds("epoch_s").alias("ts")))


def publish_reports(reports: DataFrame, topic: str, batch_id: int,
                    options: dict[str, str] | None = None) -> None:
    """Send ``window_end, report`` rows as messages keyed by window end (UTC text).

    A folder topic stores each emission under its batch id, so a replayed
    batch overwrites its own messages instead of repeating them.
    """
    records = reports.select(utc_text("window_end").alias("key"), F.col("report").alias("value"))
    options = dict(options or {})
    if "kafka.bootstrap.servers" in options:
        writer = records.write.format("kafka").option("topic", topic)
        for key, value in options.items():
            writer = writer.option(key, value)
        writer.save()
    else:
        records.write.mode("overwrite").parquet(f"{topic}/batch={batch_id}")


def hot_items_topic(spark: SparkSession, input_topic: str, output_topic: str, folder: str,
                    options: dict[str, str] | None = None, n: int = 3,
                    delay: str = "10 minutes", files_per_batch: int = 1) -> tuple[DataFrame, SlidingWindowSink]:
    """Item counts of a message topic per 5 minutes, and the sink that publishes one report per closed hour.

    ``folder`` keeps the reports. Files of a folder topic whose times overlap by
    more than ``delay`` must be read in one batch, or the later ones are late.
    """
    if input_topic == output_topic:
        raise ValueError("reports must go to a topic other than the one read")
    records = parse_behavior_messages(read_topic(spark, input_topic, options, files_per_batch))
    sink = SlidingWindowSink(spark, f"{folder}/out", {"item_id": "long"}, ITEM_WINDOW, ITEM_SLIDE,
                             hot_item_report_finisher(n),
                             lambda rows, batch_id: publish_reports(rows, output_topic, batch_id, options))
    return window_counts(item_page_views(records), ["item_id"], "ts", ITEM_SLIDE, ITEM_SLIDE, delay), sink


def run_hot_items_topic(spark: SparkSession, input_topic: str, output_topic: str, folder: str,
                        **settings) -> SlidingWindowSink:
    """Run ``hot_items_topic`` over what the topic holds now, the still-open windows included."""
    counts, sink = hot_items_topic(spark, input_topic, output_topic, folder, **settings)
    run_closed_windows(counts, sink, f"{folder}/checkpoint")
    return sink


def start_hot_items_topic(spark: SparkSession, input_topic: str, output_topic: str, folder: str,
                          **settings) -> StreamingQuery:
    """Keep ``hot_items_topic`` running, from where its checkpoint in ``folder`` stands."""
    counts, sink = hot_items_topic(spark, input_topic, output_topic, folder, **settings)
    return (counts.writeStream.outputMode("append").foreachBatch(sink)
            .option("checkpointLocation", f"{folder}/checkpoint").start())
