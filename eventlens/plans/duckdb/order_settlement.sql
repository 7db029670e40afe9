-- Per order: deadline status, first pay's transaction, whether its receipt matched, and settled.
WITH firsts AS (
  SELECT order_id,
         min(CASE WHEN event_type = 'create' THEN epoch_s END) AS c,
         min(CASE WHEN event_type = 'pay' THEN epoch_s END) AS p
  FROM order_log WHERE event_type IN ('create', 'pay')
  GROUP BY order_id
), status AS (
  SELECT order_id,
         CASE WHEN c IS NOT NULL AND p IS NOT NULL AND p < c + 900 THEN 'paid'
              WHEN c IS NOT NULL AND p IS NOT NULL THEN 'paid_late'
              WHEN c IS NOT NULL THEN 'timeout'
              ELSE 'paid_without_create' END AS status,
         make_timestamp(c * 1000000) AS create_ts, make_timestamp(p * 1000000) AS pay_ts, c, p
  FROM firsts
), pay AS (
  SELECT * FROM (
    SELECT tx_id, order_id, epoch_s, row_number() OVER (PARTITION BY tx_id ORDER BY epoch_s, seq) AS rn
    FROM order_log WHERE tx_id IS NOT NULL AND tx_id <> '')
  WHERE rn = 1
), rec AS (
  SELECT * FROM (
    SELECT tx_id, pay_channel, epoch_s, row_number() OVER (PARTITION BY tx_id ORDER BY epoch_s, seq) AS rn
    FROM receipt_log WHERE tx_id IS NOT NULL)
  WHERE rn = 1
), j AS (
  SELECT coalesce(pay.tx_id, rec.tx_id) AS tx_id, pay.order_id, pay.epoch_s AS pe, rec.pay_channel, rec.epoch_s AS re,
         coalesce(rec.epoch_s - pay.epoch_s BETWEEN -3 AND 5, false) AS m
  FROM pay FULL OUTER JOIN rec ON pay.tx_id = rec.tx_id
), reconciled AS (
  SELECT tx_id, order_id, make_timestamp(pe * 1000000) AS pay_ts, pay_channel, make_timestamp(re * 1000000) AS receipt_ts,
         'matched' AS status FROM j WHERE m
  UNION ALL
  SELECT tx_id, order_id, make_timestamp(pe * 1000000), NULL, NULL, 'unmatched_pay' FROM j WHERE NOT m AND pe IS NOT NULL
  UNION ALL
  SELECT tx_id, NULL, NULL, pay_channel, make_timestamp(re * 1000000), 'unmatched_receipt' FROM j WHERE NOT m AND re IS NOT NULL
), first_pay AS (
  SELECT order_id, tx_id FROM (
    SELECT order_id, tx_id, row_number() OVER (PARTITION BY order_id ORDER BY epoch_s, seq) AS rn
    FROM order_log WHERE event_type = 'pay')
  WHERE rn = 1
), s AS (
  SELECT status.order_id, status.status, CASE WHEN fp.tx_id <> '' THEN fp.tx_id END AS tx_id
  FROM status LEFT JOIN first_pay fp USING (order_id)
), r AS (
  SELECT s.*, CASE WHEN s.tx_id IS NULL THEN NULL
                   WHEN EXISTS (SELECT 1 FROM reconciled x WHERE x.status = 'matched' AND x.tx_id = s.tx_id
                                AND x.order_id = s.order_id) THEN 'matched'
                   ELSE 'no_receipt' END AS receipt_status
  FROM s
)
SELECT order_id, status, tx_id, receipt_status, coalesce(status = 'paid' AND receipt_status = 'matched', false) AS settled
FROM r
