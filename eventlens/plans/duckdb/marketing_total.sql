-- Non-uninstall events per 1-hour window sliding by 5 seconds.
WITH w AS (
  SELECT (epoch_ms // 5000 + i) * 5000 AS we
  FROM marketing_events, range(1, 721) r(i)
  WHERE behavior IS DISTINCT FROM 'UNINSTALL' AND epoch_ms IS NOT NULL
)
SELECT 'total' AS channel, 'total' AS behavior, make_timestamp(we * 1000) AS window_end, count(*) AS cnt
FROM w GROUP BY ALL
