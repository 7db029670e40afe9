"""Raw input tables: fixed schemas and readers.

The schemas are declared, never inferred, so a reader costs no extra pass over
the data and a drifting file fails loudly instead of changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import table_path

# Raw record schemas, in field order.
BEHAVIOR = "user_id long, item_id long, category_id int, behavior string, epoch_s long"
ACCESS_LOG = "offset long, line string"
MARKETING_EVENTS = "user_id long, behavior string, channel string, epoch_ms long"
AD_CLICKS = "seq long, user_id long, ad_id long, province string, city string, epoch_s long"
LOGINS = "seq long, user_id long, ip string, login_state string, epoch_s long"
ORDERS = "seq long, order_id long, event_type string, tx_id string, epoch_s long"
RECEIPTS = "seq long, tx_id string, pay_channel string, epoch_s long"

SCHEMAS = {
    "behavior_log": BEHAVIOR,
    "behavior_arrivals": f"seq long, {BEHAVIOR}",
    "access_log": ACCESS_LOG,
    "marketing_events": MARKETING_EVENTS,
    "ad_clicks": AD_CLICKS,
    "login_log": LOGINS,
    "order_log": ORDERS,
    "receipt_log": RECEIPTS,
}

# The comma-separated text form of each record carries the same fields minus
# the arrival column, which a line reader supplies from the line position.
TEXT_SCHEMAS = {
    "behavior_log": BEHAVIOR,
    "marketing_events": MARKETING_EVENTS,
    "ad_clicks": "user_id long, ad_id long, province string, city string, epoch_s long",
    "login_log": "user_id long, ip string, login_state string, epoch_s long",
    "order_log": "order_id long, event_type string, tx_id string, epoch_s long",
    "receipt_log": "tx_id string, pay_channel string, epoch_s long",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table stored as Parquet under ``tables_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of one raw table as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_csv_records(spark: SparkSession, path: str, name: str, strict: bool = False) -> DataFrame:
    """Read headerless, unquoted comma-separated records of one raw table.

    Malformed lines are kept in a ``_corrupt_record`` column instead of failing
    the job, so ingestion can route them to its quarantine. With ``strict`` the
    read fails on the first malformed line instead.
    """
    if strict:
        return (spark.read.schema(TEXT_SCHEMAS[name]).option("header", "false").option("quote", "\u0000")
                .option("mode", "FAILFAST").csv(path))
    schema = TEXT_SCHEMAS[name] + ", _corrupt_record string"
    return (spark.read.schema(schema)
            .option("header", "false")
            .option("quote", "\u0000")
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines as ``offset, line``; ``offset`` increases with the position in the input.

    Offsets are unique and ordered by file split and line, not dense: they
    stand in for the arrival position of a log that carries none.
    """
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("offset"),
                                        F.col("value").alias("line"))


def read_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of text files read as a stream of ``line`` values, one file set per batch."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select(F.col("value").alias("line"))
