-- Page views per item in 1-hour windows sliding by 5 minutes (12 windows per view).
WITH v AS (
  SELECT item_id, epoch_s FROM behavior_log
  WHERE behavior = 'pv' AND epoch_s IS NOT NULL AND item_id IS NOT NULL
), w AS (
  SELECT item_id, (epoch_s // 300 + i) * 300 AS we FROM v, range(1, 13) r(i)
)
SELECT item_id, make_timestamp(we * 1000000) AS window_end, count(*) AS cnt
FROM w GROUP BY ALL
