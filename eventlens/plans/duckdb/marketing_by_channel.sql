-- Non-uninstall events per channel and behaviour in 1-hour windows sliding by 5 seconds.
WITH w AS (
  SELECT channel, behavior, (epoch_ms // 5000 + i) * 5000 AS we
  FROM marketing_events, range(1, 721) r(i)
  WHERE behavior IS DISTINCT FROM 'UNINSTALL' AND epoch_ms IS NOT NULL
)
SELECT channel, behavior, make_timestamp(we * 1000) AS window_end, count(*) AS cnt FROM w GROUP BY ALL
