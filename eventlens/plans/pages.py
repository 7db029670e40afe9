"""Trending pages from web-server access logs.

Requests are parsed from raw lines (``eventlens.sources.access_log``); only
``GET`` requests count (exact, case-sensitive). Windows slide by 5 seconds:
10 minutes for the main ranking (120 windows per request), 1 minute for the
SQL form (12 windows). Counting goes through ``sliding_counts``, which never
copies a request into its windows.

Lateness follows a live stream read in arrival (``offset``) order: a request
is late for a window when the largest event time among requests that arrived
before it has passed the window's end plus an allowance. The batch replay of
that rule uses ``with_prior_max`` to find that running maximum per row.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import ranking_report
from eventlens.functions.time import duration_seconds, int_floor_div, utc_date
from eventlens.functions.urls import SQL_STATIC_SUFFIXES, STATIC_SUFFIXES, has_no_suffix
from eventlens.operators.ranking import collect_ranking, rank_by_count, top_n
from eventlens.operators.sequences import with_previous
from eventlens.operators.watermark import with_prior_max
from eventlens.operators.windows import sliding_counts
from eventlens.session import run_folder, store
from eventlens.sources import access_log, ingest
from eventlens.sources.tables import read_table

PAGE_WINDOW = "10 minutes"
PAGE_SLIDE = "5 seconds"
OUT_OF_ORDERNESS = "1 minute"
ALLOWED_LATENESS = "1 minute"


def get_requests(requests: DataFrame, suffixes: tuple[str, ...] | None = STATIC_SUFFIXES) -> DataFrame:
    """``GET`` requests, minus URLs ending in ``suffixes`` (none when ``None``)."""
    kept = requests.where(F.col("method") == "GET")
    if suffixes:
        kept = kept.where(has_no_suffix("url", suffixes))
    return kept


def page_view_counts(requests: DataFrame, size: str = PAGE_WINDOW, slide: str = PAGE_SLIDE,
                     suffixes: tuple[str, ...] | None = STATIC_SUFFIXES) -> DataFrame:
    """``url, window_end, cnt`` for every URL and window holding a kept request."""
    counts = sliding_counts(get_requests(requests, suffixes), ["url"], "ts", size, slide)
    return counts.select("url", "window_end", "cnt")


def hot_pages(requests: DataFrame, n: int = 5, size: str = PAGE_WINDOW, slide: str = PAGE_SLIDE,
              suffixes: tuple[str, ...] | None = STATIC_SUFFIXES) -> DataFrame:
    """Top ``n`` URLs per window: ``window_end, rnk, url, cnt``; ties by URL."""
    ranked = rank_by_count(page_view_counts(requests, size, slide, suffixes), ["url"], n)
    return ranked.select("window_end", "rnk", "url", "cnt")


def hot_requests(requests: DataFrame, n: int = 5, size: str = PAGE_WINDOW,
                 slide: str = PAGE_SLIDE) -> DataFrame:
    """Top ``n`` (method, url) GET requests per window, no suffix filter."""
    counts = sliding_counts(get_requests(requests, None), ["method", "url"], "ts", size, slide)
    ranked = rank_by_count(counts, ["url"], n)
    return ranked.select("window_end", "rnk", "method", "url", "cnt")


def hot_pages_sql_text() -> str:
    return resources.files("eventlens.plans").joinpath("hot_pages_ranking.sql").read_text()


def hot_pages_sql(spark: SparkSession, requests: DataFrame, view: str = "requests") -> DataFrame:
    """Top 5 GET pages per 1-minute window sliding by 5 seconds, as one SQL query."""
    requests.createOrReplaceTempView(view)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return spark.sql(hot_pages_sql_text().replace("{view}", view).replace("{partitions}", partitions))


def with_arrival_watermark(parsed: DataFrame) -> DataFrame:
    """Add ``max_seen``: the latest event time (epoch seconds) among usable earlier arrivals."""
    return with_prior_max(parsed, "offset", F.unix_seconds("ts"), "max_seen", counts=F.col("valid"))


def late_page_events(parsed: DataFrame, size: str = PAGE_WINDOW, slide: str = PAGE_SLIDE,
                     out_of_orderness: str = OUT_OF_ORDERNESS, lateness: str = ALLOWED_LATENESS,
                     suffixes: tuple[str, ...] | None = STATIC_SUFFIXES) -> DataFrame:
    """Kept requests too late for every window they belong to: ``offset, ip, url, ts``.

    ``parsed`` is the output of ``parse_access_log`` (valid and invalid rows).
    """
    rows = get_requests(with_arrival_watermark(parsed).where("valid"), suffixes)
    return past_all_windows(rows, size, slide, out_of_orderness, lateness)


def past_all_windows(requests: DataFrame, size: str, slide: str, out_of_orderness: str,
                     lateness: str, *more: str) -> DataFrame:
    """``offset, ip, url, ts`` and ``more`` of requests that arrived when all their windows were closed, by ``max_seen``."""
    slide_s = duration_seconds(slide)
    allowance = duration_seconds(out_of_orderness) + duration_seconds(lateness)
    last_end = int_floor_div(F.unix_seconds("ts"), slide_s) * slide_s + duration_seconds(size)
    return requests.where(last_end + allowance <= F.col("max_seen")).select("offset", "ip", "url", "ts", *more)


def late_page_events_daily(parsed: DataFrame) -> DataFrame:
    """Late requests per UTC day and URL: ``day, url, late_requests, needed_lateness_s``.

    With an allowed lateness above ``needed_lateness_s``, each of them would have
    counted in a window.
    """
    rows = get_requests(with_arrival_watermark(parsed).where("valid"))
    late = past_all_windows(rows, PAGE_WINDOW, PAGE_SLIDE, OUT_OF_ORDERNESS, ALLOWED_LATENESS, "max_seen")
    slide_s = duration_seconds(PAGE_SLIDE)
    last_end = int_floor_div(F.unix_seconds("ts"), slide_s) * slide_s + duration_seconds(PAGE_WINDOW)
    behind = F.col("max_seen") - last_end - duration_seconds(OUT_OF_ORDERNESS)
    return (late.groupBy(utc_date("ts").alias("day"), "url")
            .agg(F.count(F.lit(1)).alias("late_requests"), F.max(behind).alias("needed_lateness_s")))


def next_pages(requests: DataFrame, n: int = 5, gap: str = "30 minutes", bucket_s: int = 3600) -> DataFrame:
    """The ``n`` pages opened most often right after each page: ``url, rnk, next_url, steps, share``.

    A step leads to the next kept request of the same address, by time and then
    arrival, if it follows within ``gap`` and opens another page. ``share`` is
    that of all steps from the page. An address's requests are dealt out in
    buckets of ``bucket_s`` seconds, so that a very busy one is no single task.
    """
    visits = get_requests(requests).select("ip", "url", "offset", F.unix_seconds("ts").alias("t"))
    after = with_previous(visits, ["ip"], ["t", "offset"], int_floor_div(F.col("t"), bucket_s), ["url", "t"])
    steps = (after.where((F.col("t") - F.col("prev1_t") <= duration_seconds(gap)) & (F.col("url") != F.col("prev1_url")))
             .groupBy(F.col("prev1_url").alias("url"), F.col("url").alias("next_url"))
             .agg(F.count(F.lit(1)).alias("steps")))
    totals = steps.groupBy("url").agg(F.sum("steps").alias("total"))
    return (top_n(steps, ["url"], [F.desc("steps"), F.asc("next_url")], n).join(totals, "url")
            .select("url", "rnk", "next_url", "steps", (F.col("steps") / F.col("total")).alias("share")))


def replayed_hot_pages(parsed: DataFrame, n: int = 5, size: str = PAGE_WINDOW, slide: str = PAGE_SLIDE,
                       allowance: str | int = 120, keys: tuple[str, ...] = ("url",),
                       suffixes: tuple[str, ...] | None = STATIC_SUFFIXES) -> DataFrame:
    """Final ranking of a live stream in arrival order, late rows dropped per window.

    A request counts in a window only if the window's end plus ``allowance``
    is after the latest event time seen before the request arrived.
    """
    slide_s = duration_seconds(slide)
    allow_s = duration_seconds(allowance)
    rows = get_requests(with_arrival_watermark(parsed).where("valid"), suffixes)
    # Smallest window index j with j * slide + allowance > max_seen.
    first = int_floor_div(F.col("max_seen") - allow_s, slide_s) + 1
    rows = rows.withColumn("_first_window", F.coalesce(first, F.lit(-(1 << 62))))
    counts = sliding_counts(rows, list(keys), "ts", size, slide, first_window_col="_first_window")
    ranked = rank_by_count(counts, ["url"], n)
    return ranked.select("window_end", "rnk", *keys, "cnt")


def hot_pages_reports(requests: DataFrame, n: int = 5) -> DataFrame:
    grouped = collect_ranking(hot_pages(requests, n), "url")
    return grouped.select("window_end", ranking_report("window_end", "ranked", "url", "url").alias("report"))


def write_reports(reports: DataFrame, out_dir: str) -> None:
    reports.orderBy("window_end").select("report").write.mode("overwrite").text(out_dir)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_log")


def run_ingest_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write valid requests and the quarantine, and return every parsed row."""
    out = run_folder(spark, "ingest_access_log")
    ingest.write_parsed_access_log(_raw(spark, tables_dir), os.path.join(out, "requests"),
                                   os.path.join(out, "quarantine"))
    cols = ["offset", "ip", "user_ref", "ts", "method", "url", "valid"]
    schema = "offset long, ip string, user_ref string, ts timestamp, method string, url string, valid boolean"
    good = spark.read.schema(schema).parquet(os.path.join(out, "requests"))
    bad = spark.read.schema(schema).parquet(os.path.join(out, "quarantine"))
    return good.select(*cols).unionByName(bad.select(*cols))


def run_hot_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_pages(access_log.requests(_raw(spark, tables_dir)))


def run_page_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the counts to an output table and return them."""
    return store(spark, "page_view_counts", page_view_counts(access_log.requests(_raw(spark, tables_dir))))


def run_hot_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_requests(access_log.requests(_raw(spark, tables_dir)))


def run_hot_pages_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_pages_sql(spark, access_log.requests(_raw(spark, tables_dir)))


def run_late_page_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the late requests to an output of their own and return them."""
    return store(spark, "late_page_events", late_page_events(access_log.parse_access_log(_raw(spark, tables_dir))))


def run_hot_pages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the reports as a table and as text, and return the table."""
    reports = store(spark, "hot_pages_report", hot_pages_reports(access_log.requests(_raw(spark, tables_dir))))
    write_reports(reports, os.path.join(run_folder(spark, "hot_pages_report"), "reports"))
    return reports


def run_replayed_hot_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot pages as the live job ends up: 1 minute out-of-orderness plus 1 minute lateness."""
    return replayed_hot_pages(access_log.parse_access_log(_raw(spark, tables_dir)), allowance=120)


def run_replayed_hot_pages_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL page ranking as the live job ends up: 1 minute out-of-orderness."""
    return replayed_hot_pages(access_log.parse_access_log(_raw(spark, tables_dir)), size="1 minute",
                              allowance=60, suffixes=SQL_STATIC_SUFFIXES)


def run_replayed_hot_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GET request ranking as the live job ends up: 1 minute out-of-orderness."""
    return replayed_hot_pages(access_log.parse_access_log(_raw(spark, tables_dir)), allowance=60,
                              keys=("method", "url"), suffixes=None)


def run_late_page_events_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_page_events_daily(access_log.parse_access_log(_raw(spark, tables_dir)))


def run_next_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return next_pages(access_log.requests(_raw(spark, tables_dir)))
