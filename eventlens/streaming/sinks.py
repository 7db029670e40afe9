"""Small sinks shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventlens.functions.time import int_floor_div
from eventlens.session import path_exists, read_written


def write_batch_under_id(folder: str):
    """A ``foreachBatch`` function storing each micro-batch under ``folder/batch=<id>``.

    A batch replayed after a failure overwrites its own folder, so the stored
    output is exactly-once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
    return write


# An hour's rows are written by as many tasks.
FILES_PER_HOUR = 8


def write_by_hour(rows: DataFrame, hour: Column, folder: str) -> None:
    """Overwrite ``folder`` with ``rows`` in folders by ``hour``, of at most ``FILES_PER_HOUR`` files each."""
    share = F.pmod(F.xxhash64(*rows.columns), F.lit(FILES_PER_HOUR))
    (rows.withColumn("hour", hour).repartition("hour", share)
     .write.mode("overwrite").partitionBy("hour").parquet(folder))


def console(df: DataFrame, output_mode: str = "append", label: str | None = None,
            truncate: bool = False) -> DataStreamWriter:
    """Print a stream's rows per micro-batch, optionally under a query name."""
    writer = df.writeStream.format("console").outputMode(output_mode).option("truncate", str(truncate).lower())
    if label:
        writer = writer.queryName(label)
    return writer


def upsert_latest(spark: SparkSession, rows: DataFrame, table: str, key: str, schema: str,
                  partition_width: int = 1 << 20, step: str | None = None) -> None:
    """Upsert ``rows`` into a table keyed by ``key``, partitioned by ranges of the key.

    Only partitions holding a key of ``rows`` are read and rewritten (staged
    first, then replaced with dynamic partition overwrite); a key's new row
    replaces its old one. Re-applying the same rows gives the same table. A
    named ``step`` that was stopped while it replaced partitions loses nothing
    if it is the next one to run: its staged result is whole and is used again.
    Rows with other columns than the table's are refused before anything is
    written.
    """
    part = int_floor_div(F.col(key), partition_width)
    incoming = rows.withColumn("part", part)
    touched = incoming.select("part").distinct()
    staging = f"{table}-staging/{step}" if step else f"{table}-staging"
    if not step or not path_exists(spark, f"{staging}/_SUCCESS"):
        merged = (read_written(spark, table, f"{schema}, part long").join(touched, "part", "left_semi")
                  .join(incoming.select(key), key, "left_anti").unionByName(incoming))
        merged.write.mode("overwrite").parquet(staging)
    (spark.read.schema(f"{schema}, part long").parquet(staging).repartition("part")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(table))
