-- Orders per UTC creation hour: created, paid, paid late, timed out, mean delay of paid orders.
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
SELECT make_timestamp((c // 3600) * 3600 * 1000000) AS hour, count(*) AS created,
       count(*) FILTER (WHERE status = 'paid') AS paid,
       count(*) FILTER (WHERE status = 'paid_late') AS paid_late,
       count(*) FILTER (WHERE status = 'timeout') AS timed_out,
       avg(p - c) FILTER (WHERE status = 'paid') AS avg_delay_s
FROM status WHERE c IS NOT NULL GROUP BY ALL
