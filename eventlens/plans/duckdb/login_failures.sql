-- Consecutive failures of a user in arrival order, the second at most 2 s after the first.
WITH l AS (
  SELECT *, lag(login_state) OVER w AS ps, lag(epoch_s) OVER w AS pe
  FROM login_log WINDOW w AS (PARTITION BY user_id ORDER BY seq)
)
SELECT seq, user_id, make_timestamp(pe * 1000000) AS first_fail_ts, make_timestamp(epoch_s * 1000000) AS last_fail_ts,
       'login fail in 2s' AS message
FROM l WHERE login_state = 'fail' AND ps = 'fail' AND epoch_s - pe <= 2
