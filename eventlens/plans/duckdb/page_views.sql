-- Page views per tumbling UTC hour.
SELECT 'pv' AS label, make_timestamp((epoch_s // 3600 + 1) * 3600 * 1000000) AS window_end, count(*) AS cnt
FROM behavior_log WHERE behavior = 'pv' AND epoch_s IS NOT NULL
GROUP BY ALL
