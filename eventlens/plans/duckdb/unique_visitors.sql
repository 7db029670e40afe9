-- Distinct page-viewing users per tumbling UTC hour.
SELECT 'uv' AS label, make_timestamp((epoch_s // 3600 + 1) * 3600 * 1000000) AS window_end,
       count(DISTINCT user_id) AS cnt
FROM behavior_log WHERE behavior = 'pv' AND epoch_s IS NOT NULL AND user_id IS NOT NULL
GROUP BY ALL
