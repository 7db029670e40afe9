-- Every order with a create or a pay, classified against a 15-minute payment deadline.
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
)
SELECT order_id, status, create_ts, pay_ts FROM status
