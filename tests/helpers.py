"""Shared test helpers: DuckDB evaluation of check SQL and row comparison."""

from __future__ import annotations

import datetime
import math
from collections import Counter
from importlib import resources

import duckdb

RAW_TABLES = ("behavior_log", "access_log", "marketing_events", "ad_clicks", "login_log", "order_log",
              "receipt_log")


def check_sql(name: str) -> str:
    return resources.files("eventlens.plans").joinpath("duckdb", f"{name}.sql").read_text()


def canon(value):
    """A comparable text form: nulls, integral floats, timestamps and dates normalised."""
    if value is None:
        return "NULL"
    if isinstance(value, float):
        return "NULL" if math.isnan(value) else repr(round(value, 9))
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    return str(value)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(canon(v) for v in row) for row in cur.fetchall())


def spark_rows(df) -> Counter:
    return Counter(tuple(canon(v) for v in row) for row in df.collect())


def assert_same_rows(df, cols: list[str], expected: Counter) -> None:
    assert df.columns == cols
    got = spark_rows(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}")
