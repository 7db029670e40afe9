"""Web-server access lines to typed request records.

A line is ``ip user - dd/MM/yyyy:HH:mm:ss +0000 METHOD url``, fields separated
by single spaces and never quoted. Parsing is pure column expressions, so it
runs inside whole-stage code generation and a malformed line becomes an
invalid row instead of a failed task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss"
MIN_FIELDS = 7


def strip_one_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def parse_time_utc(text: Column) -> Column:
    """``dd/MM/yyyy:HH:mm:ss`` read as UTC; null when not a real calendar time."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(TIME_PATTERN + " Z"))


def _split(raw: DataFrame, line_col: str) -> DataFrame:
    """The fields of each line as ``parts``.

    Exploding an array of one keeps the optimiser from copying the expression
    into every filter that uses a field, so each line is split once.
    """
    return raw.select("*", F.explode(F.array(F.split(strip_one_cr(F.col(line_col)), " ", -1))).alias("parts"))


def _timed(split: DataFrame) -> DataFrame:
    """The parsed ``time``, computed once per line that filters on other fields let through."""
    return split.select("*", F.explode(F.array(parse_time_utc(F.get("parts", F.lit(3))))).alias("time"))


def parse_access_log(raw: DataFrame, line_col: str = "line", with_reason: bool = False) -> DataFrame:
    """One row per input row: ``offset, ip, user_ref, ts, method, url, valid``.

    Valid when the line has at least seven fields and field 3 is a real
    numeric-month time. Fields 2 and 4 are not read; fields after 6 are
    ignored. Invalid rows keep their offset and have null fields.
    ``with_reason`` adds the raw ``line`` and a ``reason`` for invalid rows.
    """
    raw = _timed(_split(raw, line_col))
    parts, ts = F.col("parts"), F.col("time")
    valid = F.coalesce((F.size(parts) >= MIN_FIELDS) & ts.isNotNull(), F.lit(False))

    def field(i: int) -> Column:
        return F.when(valid, F.get(parts, i))

    cols = [
        F.col("offset"),
        field(0).alias("ip"),
        field(1).alias("user_ref"),
        F.when(valid, ts).alias("ts"),
        field(5).alias("method"),
        field(6).alias("url"),
        valid.alias("valid")]
    if with_reason:
        reason = (F.when(valid, F.lit(None).cast("string"))
                  .when(F.col(line_col).isNull(), F.lit("null line"))
                  .when(F.size(parts) < MIN_FIELDS, F.lit("fewer than 7 fields"))
                  .otherwise(F.lit("field 3 is not a dd/MM/yyyy:HH:mm:ss time")))
        cols += [F.col(line_col).alias("line"), reason.alias("reason")]
    return raw.select(*cols)


def requests(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Only the usable requests: valid parsed lines. Filters on their fields run before times are parsed."""
    field = lambda i: F.get("parts", F.lit(i))
    return (_timed(_split(raw, line_col).where(F.size("parts") >= MIN_FIELDS)).where("time is not null")
            .select("offset", field(0).alias("ip"), field(1).alias("user_ref"), F.col("time").alias("ts"),
                    field(5).alias("method"), field(6).alias("url")))
