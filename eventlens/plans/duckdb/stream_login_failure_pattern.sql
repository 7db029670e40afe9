-- The event-time failure pattern after dropping arrivals more than 2 s behind the latest earlier time.
WITH kept AS (
  SELECT * FROM (
    SELECT *, max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
    FROM login_log)
  WHERE mx IS NULL OR epoch_s >= mx - 2
), l AS (
  SELECT *, lag(login_state) OVER w AS ps, lag(epoch_s) OVER w AS pe
  FROM kept WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)
)
SELECT seq, user_id, make_timestamp(pe * 1000000) AS first_fail_ts, make_timestamp(epoch_s * 1000000) AS last_fail_ts,
       'login fail!' AS message
FROM l WHERE login_state = 'fail' AND ps = 'fail' AND epoch_s - pe < 2
