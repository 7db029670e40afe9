-- Runs of 3 adjacent failures (event-time order) spanning at most 5 s.
WITH l AS (
  SELECT *, lag(login_state, 1) OVER w AS ps1, lag(login_state, 2) OVER w AS ps2, lag(epoch_s, 2) OVER w AS pe2
  FROM login_log WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)
)
SELECT seq, user_id, make_timestamp(pe2 * 1000000) AS first_fail_ts, make_timestamp(epoch_s * 1000000) AS last_fail_ts,
       3::INTEGER AS failures
FROM l WHERE login_state = 'fail' AND ps1 = 'fail' AND ps2 = 'fail' AND epoch_s - pe2 <= 5
