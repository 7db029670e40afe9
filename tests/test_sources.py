"""Readers and ingestion on small inputs built here."""

from __future__ import annotations

import os

from eventlens.plans import traffic
from eventlens.sources.ingest import ingest_orders, ingest_receipts
from eventlens.sources.tables import read_csv_records


def test_csv_records_keep_malformed_lines(spark, tmp_path):
    # Lines made up for the test: CRLF endings, a short line and a non-numeric id.
    path = tmp_path / "orders.csv"
    path.write_bytes(b"1,create,,1704067200\r\n2,pay,tx2,1704067300\r\n3,pay\r\nx,create,,1704067200")
    rows = {r.order_id: r for r in read_csv_records(spark, str(path), "order_log").collect()}
    assert rows[1].event_type == "create" and rows[1].tx_id is None and rows[1].epoch_s == 1704067200
    assert rows[2].tx_id == "tx2"
    bad = [r for r in rows.values() if r._corrupt_record is not None]
    assert len(bad) == 2
    try:
        read_csv_records(spark, str(path), "order_log", strict=True).collect()
    except Exception as error:
        assert "Malformed" in str(error) or "FAILFAST" in str(error) or "malformed" in str(error)
    else:
        raise AssertionError("a strict read must fail on a malformed line")


def test_empty_transaction_ids_become_null(spark):
    orders = spark.createDataFrame([(1, 10, "create", "", 5), (2, 10, "pay", "t", 6), (3, None, "pay", None, 7)],
                                   "seq long, order_id long, event_type string, tx_id string, epoch_s long")
    out = {r.seq: r for r in ingest_orders(orders).collect()}
    assert out[1].tx_id is None and out[2].tx_id == "t"
    assert [out[i].accepted for i in (1, 2, 3)] == [True, True, False]
    receipts = spark.createDataFrame([(1, "", "card", 5), (2, "t", "card", 6)],
                                     "seq long, tx_id string, pay_channel string, epoch_s long")
    assert [r.accepted for r in ingest_receipts(receipts).orderBy("seq").collect()] == [False, True]


def test_approximate_visitors_within_six_percent(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    exact = {r.window_end: r.cnt for r in traffic.run_unique_visitors(spark, tables).collect()}
    approx = {r.window_end: r.uv_approx for r in traffic.run_unique_visitors_approx(spark, tables).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.06 * exact[k] for k in exact)


def test_text_lines_feed_the_access_log_parser(spark, tmp_path):
    from eventlens.sources.access_log import parse_access_log
    from eventlens.sources.tables import read_lines

    # Lines made up for the test, in the web server's format plus one broken line.
    path = tmp_path / "access.log"
    path.write_text("10.0.0.1 - - 06/05/2024:00:00:03 +0000 GET /a\n"
                    "broken line\n"
                    "10.0.0.2 7 - 06/05/2024:00:00:09 +0000 POST /b\n")
    lines = read_lines(spark, str(path)).orderBy("offset").collect()
    assert [r.line for r in lines][1] == "broken line"
    assert len({r.offset for r in lines}) == 3
    parsed = parse_access_log(read_lines(spark, str(path))).orderBy("offset").collect()
    assert [r.valid for r in parsed] == [True, False, True]
    assert [r.url for r in parsed if r.valid] == ["/a", "/b"]
