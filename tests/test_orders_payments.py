"""Order deadlines and payment reconciliation boundaries on small inputs."""

from __future__ import annotations

from eventlens.plans import orders, payments

ORDER_SCHEMA = "seq long, order_id long, event_type string, tx_id string, epoch_s long"
RECEIPT_SCHEMA = "seq long, tx_id string, pay_channel string, epoch_s long"


def _orders(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], ORDER_SCHEMA)


def test_payment_deadline_cases(spark):
    rows = [(1, "create", "", 1000), (1, "pay", "t1", 1000),                  # +0
            (2, "create", "", 1000), (2, "pay", "t2", 1899),                  # +899
            (3, "create", "", 1000), (3, "pay", "t3", 1900),                  # +900: late
            (4, "create", "", 1000),                                          # never paid
            (5, "pay", "t5", 1000),                                           # no create
            (6, "pay", "t6", 990), (6, "create", "", 1000),                   # pay stamped first
            (7, "create", "", 1000), (7, "create", "", 1500), (7, "pay", "t7", 1950),   # repeated create
            (8, "create", "", 1000), (8, "modify", "", 1001), (8, "pay", "t8", 1002),
            (9, "CREATE", "", 1000)]
    status = {r.order_id: r.status for r in orders.order_status(_orders(spark, rows)).collect()}
    assert status == {1: "paid", 2: "paid", 3: "paid_late", 4: "timeout", 5: "paid_without_create",
                      6: "paid", 7: "paid_late", 8: "paid"}
    timeouts = {r.order_id: r.status for r in orders.order_timeouts(_orders(spark, rows)).collect()}
    assert timeouts == {1: "paid", 2: "paid", 3: "timeout", 4: "timeout", 6: "timeout", 7: "timeout", 8: "paid"}


def test_merge_slices_in_any_order_is_idempotent(spark, tmp_path):
    rows = [(1, "create", "", 1000), (1, "pay", "t1", 1100), (2, "pay", "t2", 5), (2, "create", "", 10),
            (3, "create", "", 50), (3, "create", "", 40), (4, "create", "", 0), (4, "pay", "t4", 900)]
    events = _orders(spark, rows)
    table = orders.OrderStatusTable(spark, str(tmp_path / "status"))
    assert table.merge("b", events.where("seq >= 4"))
    assert table.merge("a", events.where("seq < 4"))
    assert not table.merge("a", events.where("seq < 4"))
    got = sorted(tuple(r) for r in table.status().collect())
    expected = sorted(tuple(r) for r in orders.order_status(events).collect())
    assert got == expected


def test_reconciliation_bounds(spark):
    order_rows = [(i, "pay", f"t{i}", 1000) for i in range(1, 6)] + [(9, "pay", "only_pay", 1000),
                                                                       (10, "pay", "t1", 2000)]
    receipts = spark.createDataFrame(
        [(0, "t1", "card", 996), (1, "t2", "card", 997), (2, "t3", "card", 1000), (3, "t4", "card", 1005),
         (4, "t5", "card", 1006), (5, "only_rec", "wallet", 1000), (6, "t3", "bank", 999)], RECEIPT_SCHEMA)
    out = payments.reconcile(_orders(spark, order_rows), receipts).collect()
    got = sorted((r.tx_id, r.status) for r in out)
    assert got == [("only_pay", "unmatched_pay"), ("only_rec", "unmatched_receipt"),
                   ("t1", "unmatched_pay"), ("t1", "unmatched_receipt"),
                   ("t2", "matched"), ("t3", "matched"), ("t4", "matched"),
                   ("t5", "unmatched_pay"), ("t5", "unmatched_receipt")]
    t3 = [r for r in out if r.tx_id == "t3"][0]
    assert t3.pay_channel == "bank"
    statuses = [r.status for r in out]
    assert statuses.count("matched") + statuses.count("unmatched_pay") == 6
