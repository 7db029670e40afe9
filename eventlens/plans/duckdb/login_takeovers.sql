-- Successes directly after two or more failures, each at most 2 s after the attempt before.
WITH RECURSIVE l AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS n FROM login_log),
back AS (
  SELECT s.seq, s.user_id, s.ip, s.epoch_s AS success, f.n, f.epoch_s AS first, 1 AS failures
  FROM l s JOIN l f ON f.user_id = s.user_id AND f.n = s.n - 1
  WHERE s.login_state = 'success' AND f.login_state = 'fail' AND s.epoch_s - f.epoch_s <= 2
  UNION ALL
  SELECT b.seq, b.user_id, b.ip, b.success, f.n, f.epoch_s, b.failures + 1
  FROM back b JOIN l f ON f.user_id = b.user_id AND f.n = b.n - 1
  WHERE f.login_state = 'fail' AND b.first - f.epoch_s <= 2)
SELECT seq, user_id, ip, max(failures) AS failures, make_timestamp(min(first) * 1000000) AS first_fail_ts,
       make_timestamp(success * 1000000) AS success_ts
FROM back GROUP BY seq, user_id, ip, success HAVING max(failures) >= 2
