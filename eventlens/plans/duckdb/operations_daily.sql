-- Counts of all logs per UTC day, each by the event time of its rows.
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
), parsed AS (
  SELECT "offset", line, f, tt,
         coalesce(line IS NOT NULL AND len(f) >= 7 AND tt IS NOT NULL, false) AS valid
  FROM (
    SELECT "offset", line, f, try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS tt
    FROM (
      SELECT "offset", line,
             string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ' ') AS f
      FROM access_log
    )
  )
), requests AS (
  SELECT "offset", f[1] AS ip, f[2] AS user_ref, tt AS ts, f[6] AS method, f[7] AS url,
         epoch_us(tt) // 1000000 AS t
  FROM parsed WHERE valid
), clicks AS (
  SELECT epoch_s, row_number() OVER (PARTITION BY user_id, ad_id, epoch_s // 86400 ORDER BY epoch_s, seq) AS place
  FROM ad_clicks
), attempts AS (
  SELECT epoch_s, login_state, lag(login_state) OVER w AS state_before, lag(epoch_s) OVER w AS before
  FROM login_log WINDOW w AS (PARTITION BY user_id ORDER BY seq)
), firsts AS (
  SELECT min(epoch_s) FILTER (event_type = 'create') AS created, min(epoch_s) FILTER (event_type = 'pay') AS paid
  FROM order_log GROUP BY order_id
), counted AS (
  SELECT epoch_s // 86400 AS d, 'page_views' AS what, count(*) AS n FROM behavior_log WHERE behavior = 'pv' GROUP BY d
  UNION ALL
  SELECT epoch_s // 86400 AS d, 'visitors', count(DISTINCT user_id) FROM behavior_log WHERE behavior = 'pv' GROUP BY d
  UNION ALL SELECT t // 86400 AS d, 'requests', count(*) FROM requests GROUP BY d
  UNION ALL
  SELECT epoch_ms // 86400000 AS d, 'promotions', count(*) FROM marketing_events
  WHERE behavior IS DISTINCT FROM 'UNINSTALL' GROUP BY d
  UNION ALL SELECT epoch_s // 86400 AS d, 'clicks', count(*) FROM clicks GROUP BY d
  UNION ALL SELECT epoch_s // 86400 AS d, 'blocked', count(*) FROM clicks WHERE place > 100 GROUP BY d
  UNION ALL
  SELECT epoch_s // 86400 AS d, 'warnings', count(*) FROM attempts
  WHERE login_state = 'fail' AND state_before = 'fail' AND epoch_s - before <= 2 GROUP BY d
  UNION ALL SELECT created // 86400 AS d, 'orders', count(*) FROM firsts WHERE created IS NOT NULL GROUP BY d
  UNION ALL
  SELECT created // 86400 AS d, 'missed', count(*) FROM firsts
  WHERE created IS NOT NULL AND (paid IS NULL OR paid >= created + 900) GROUP BY d
  UNION ALL
  SELECT epoch_us(coalesce(pay_ts, receipt_ts)) // 86400000000 AS d, status, count(*) FROM reconciled
  WHERE status <> 'matched' GROUP BY d, status
)
SELECT make_timestamp(d * 86400000000)::DATE AS day,
       coalesce(sum(n) FILTER (what = 'page_views'), 0)::BIGINT AS page_views,
       coalesce(sum(n) FILTER (what = 'visitors'), 0)::BIGINT AS visitors,
       coalesce(sum(n) FILTER (what = 'requests'), 0)::BIGINT AS requests,
       coalesce(sum(n) FILTER (what = 'promotions'), 0)::BIGINT AS promotions,
       coalesce(sum(n) FILTER (what = 'clicks'), 0)::BIGINT AS clicks,
       coalesce(sum(n) FILTER (what = 'blocked'), 0)::BIGINT AS blocked_clicks,
       coalesce(sum(n) FILTER (what = 'warnings'), 0)::BIGINT AS login_warnings,
       coalesce(sum(n) FILTER (what = 'orders'), 0)::BIGINT AS orders,
       coalesce(sum(n) FILTER (what = 'missed'), 0)::BIGINT AS missed_deadlines,
       coalesce(sum(n) FILTER (what = 'unmatched_pay'), 0)::BIGINT AS unmatched_pays,
       coalesce(sum(n) FILTER (what = 'unmatched_receipt'), 0)::BIGINT AS unmatched_receipts
FROM counted WHERE d IS NOT NULL GROUP BY d
