"""Click quota, URL filters and access-line parsing on small inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlens.functions.urls import SQL_STATIC_SUFFIXES, STATIC_SUFFIXES, has_no_suffix
from eventlens.plans import ads
from eventlens.sources.access_log import parse_access_log

CLICK_SCHEMA = "seq long, user_id long, ad_id long, province string, city string, epoch_s long"
DAY = 1_715_040_000  # 2024-05-07 00:00:00 UTC


def _clicks(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], CLICK_SCHEMA)


def test_quota_limit_and_daily_reset(spark):
    rows = ([(1, 1, "P", "c", DAY + i) for i in range(3)]             # exactly the limit
            + [(2, 1, "P", "c", DAY + i) for i in range(5)]           # limit + 2
            + [(3, 1, "P", "c", DAY - 1), (3, 1, "P", "c", DAY - 2),  # spread over midnight
               (3, 1, "Q", "c", DAY), (3, 1, "Q", "c", DAY + 1)])
    clicks = _clicks(spark, rows)
    warnings = ads.ad_blacklist(clicks, limit=3).collect()
    assert [(w.user_id, w.clicks, int(w.blocked_at.timestamp())) for w in warnings] == [(2, 5, DAY + 3)]
    passing = ads.clicks_within_quota(clicks, limit=3).groupBy("user_id").count().collect()
    assert {r.user_id: r["count"] for r in passing} == {1: 3, 2: 3, 3: 4}
    no_reset = ads.ad_blacklist_no_reset(clicks, limit=3).collect()
    assert sorted(r.user_id for r in no_reset) == [2, 3]


def test_quota_impact_counts_blocked_clicks_where_they_were_made(spark):
    # User 1 makes 9 clicks in turn from two regions, one unknown; the last 5 are blocked.
    rows = [(1, 1, "P" if i % 2 else None, "c", DAY + i) for i in range(9)] + [(2, 1, "P", "c", DAY)]
    impact = ads.ad_quota_impact(_clicks(spark, rows), limit=4).drop("day").collect()
    assert {tuple(r) for r in impact} == {("P", 5, 3, 2, 1), (None, 5, 2, 3, 1)}


def test_url_suffix_filters(spark):
    urls = ["/a.css", "/a.html", "/a.CSS", "/a.js?v=1", "/p/3", "/x.png#x", "/b.ico", "/c.txt"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    keep4 = [r.url for r in df.where(has_no_suffix("url", STATIC_SUFFIXES)).collect()]
    keep10 = [r.url for r in df.where(has_no_suffix("url", SQL_STATIC_SUFFIXES)).collect()]
    assert keep4 == ["/a.html", "/a.CSS", "/a.js?v=1", "/p/3", "/x.png#x", "/c.txt"]
    assert keep10 == ["/a.CSS", "/a.js?v=1", "/p/3", "/x.png#x"]


def test_access_line_parsing(spark):
    # Lines made up for the test, in the server's format and a few broken variants.
    lines = ["10.0.0.1 - - 06/05/2024:00:00:03 +0000 GET /p/1",
             "10.0.0.1 42 - 06/05/2024:00:00:03 +0000 GET /p/2 extra\r",
             "10.0.0.1 - - 06/May/2024:00:00:03 +0000 GET /p/3",
             "10.0.0.1 - - 32/05/2024:00:00:03 +0000 GET /p/4",
             "10.0.0.1 -  - 06/05/2024:00:00:03 +0000 GET /p/5",
             "10.0.0.1 - - 06/05/2024:00:00:03 +0000 GET",
             "", None]
    raw = spark.createDataFrame(list(enumerate(lines)), "offset long, line string")
    out = {r.offset: r for r in parse_access_log(raw).collect()}
    assert [out[i].valid for i in range(8)] == [True, True, False, False, False, False, False, False]
    assert out[1].url == "/p/2" and out[1].user_ref == "42"
    assert int(out[0].ts.timestamp()) == 1_714_953_603
