"""Click-fraud warnings kept up to date by micro-batches, whatever the event time of the clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import from_epoch_seconds
from eventlens.operators.quota import nth_in_group, within_quota
from eventlens.operators.ranking import top_n
from eventlens.plans.ads import CLICK_LIMIT, QUOTA_GROUP, blacklist_message
from eventlens.session import read_written

CLICKS_SCHEMA = "user_id long, ad_id long, seq long, epoch_s long, batch long, day date"
WARNINGS_SCHEMA = "user_id long, ad_id long, day date, blocked_at timestamp, message string"


class ClickQuotaSink:
    """``foreachBatch`` sink over clicks with their UTC ``day``: one warning per user, ad and day over the limit.

    Each batch keeps no more clicks of a user, ad and day than the warning needs,
    in a folder per day. Only the days that a batch touches are read again, so
    past days cost nothing. A batch that runs twice writes the same warnings.
    """

    def __init__(self, spark: SparkSession, folder: str, limit: int = CLICK_LIMIT):
        self.spark, self.folder, self.limit = spark, folder, limit

    def _clicks(self, batch: DataFrame) -> DataFrame:
        """The stored clicks of the days from the batch's first to its last."""
        first, last = batch.agg(F.min("day"), F.max("day")).first()
        return (read_written(self.spark, f"{self.folder}/clicks", CLICKS_SCHEMA)
                .where(F.col("day").between(F.lit(first), F.lit(last))))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        (within_quota(batch, QUOTA_GROUP, [F.col("seq")], self.limit + 1)
         .select("user_id", "ad_id", "seq", "epoch_s", "day")
         .write.mode("overwrite").partitionBy("day").parquet(f"{self.folder}/clicks/batch={batch_id}"))
        clicks = self._clicks(batch).where(F.col("batch") <= batch_id)
        touched = clicks.where(F.col("batch") == batch_id).select(*QUOTA_GROUP).distinct()
        over = nth_in_group(clicks.join(touched, QUOTA_GROUP, "left_semi"), QUOTA_GROUP,
                            [F.col("batch"), F.col("seq")], self.limit + 1)
        (over.where(F.col("batch") == batch_id)
         .select("user_id", "ad_id", "day", from_epoch_seconds("epoch_s").alias("blocked_at"),
                 blacklist_message(self.limit).alias("message"))
         .write.mode("overwrite").parquet(f"{self.folder}/warnings/batch={batch_id}"))

    def passing(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's clicks within the limit, counting those of earlier batches."""
        earlier = (self._clicks(batch)
                   .where(F.col("batch") < batch_id).groupBy(*QUOTA_GROUP).agg(F.count("*").alias("_earlier")))
        return (top_n(batch, QUOTA_GROUP, [F.col("seq")], self.limit, rank_col="_place")
                .join(earlier, QUOTA_GROUP, "left")
                .where(F.col("_place") + F.coalesce("_earlier", F.lit(0)) <= self.limit)
                .drop("_place", "_earlier"))

    def warnings(self) -> DataFrame:
        """All warnings so far."""
        return read_written(self.spark, f"{self.folder}/warnings", WARNINGS_SCHEMA).select(
            *QUOTA_GROUP, "blocked_at", "message")
