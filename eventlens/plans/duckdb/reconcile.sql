-- Earliest payment and receipt per transaction, matched when the receipt is 3 s before to 5 s after.
WITH pay AS (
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
)
SELECT tx_id, order_id, pay_ts, pay_channel, receipt_ts, status FROM reconciled
