-- Top 3 items by page views per 1-hour window sliding by 5 minutes, ties by item_id.
WITH v AS (
  SELECT item_id, epoch_s FROM behavior_log
  WHERE behavior = 'pv' AND epoch_s IS NOT NULL AND item_id IS NOT NULL
), w AS (
  SELECT item_id, (epoch_s // 300 + i) * 300 AS we FROM v, range(1, 13) r(i)
), c AS (
  SELECT item_id, we, count(*) AS cnt FROM w GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY we ORDER BY cnt DESC, item_id) AS rnk FROM c
)
SELECT make_timestamp(we * 1000000) AS window_end, rnk::INTEGER AS rnk, item_id, cnt
FROM r WHERE rnk <= 3
