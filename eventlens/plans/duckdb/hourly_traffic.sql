-- Page views, distinct visitors and views per visitor per tumbling UTC hour.
WITH h AS (
  SELECT make_timestamp((epoch_s // 3600 + 1) * 3600 * 1000000) AS window_end,
         count(*) AS pv, count(DISTINCT user_id) AS uv
  FROM behavior_log WHERE behavior = 'pv' AND epoch_s IS NOT NULL
  GROUP BY ALL
)
SELECT window_end, pv, uv, CASE WHEN uv > 0 THEN pv::DOUBLE / uv END AS views_per_visitor FROM h
