-- Top 3 items by page views per category and 1-hour window sliding by 5 minutes, ties by item_id.
WITH c AS (
  SELECT category_id, item_id, (epoch_s // 300 + i) * 300 AS we, count(*) AS cnt
  FROM behavior_log, range(1, 13) r(i)
  WHERE behavior = 'pv' AND epoch_s IS NOT NULL AND category_id IS NOT NULL
  GROUP BY ALL
)
SELECT make_timestamp(we * 1000000) AS window_end, category_id,
       (row_number() OVER (PARTITION BY we, category_id ORDER BY cnt DESC, item_id))::INTEGER AS rnk, item_id, cnt
FROM c QUALIFY rnk <= 3
