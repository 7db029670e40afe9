-- Per user and UTC day: attempts, failures, arrival-order warnings, distinct IPs.
WITH l AS (
  SELECT *, lag(login_state) OVER w AS ps, lag(epoch_s) OVER w AS pe
  FROM login_log WINDOW w AS (PARTITION BY user_id ORDER BY seq)
), warn AS (
  SELECT user_id, CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day, count(*) AS warnings
  FROM l WHERE login_state = 'fail' AND ps = 'fail' AND epoch_s - pe <= 2
  GROUP BY ALL
), d AS (
  SELECT user_id, CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day, count(*) AS attempts,
         count(*) FILTER (WHERE login_state = 'fail') AS failures, count(DISTINCT ip) AS distinct_ips
  FROM login_log GROUP BY ALL
)
SELECT d.user_id, d.day, attempts, failures, coalesce(warnings, 0)::BIGINT AS warnings, distinct_ips
FROM d LEFT JOIN warn USING (user_id, day)
