-- Top 5 items by page views per 1-hour window sliding by 5 minutes.
-- Page views are counted per 5-minute pane first; a window is the sum of its
-- 12 panes, so each pane count (not each event) is copied 12 times. Pane
-- counts are spread over {partitions} tasks before they are copied.
WITH views AS (
  SELECT item_id, CAST(floor(epoch_s / 300) AS BIGINT) AS pane
  FROM {view}
  WHERE behavior = 'pv' AND epoch_s IS NOT NULL AND item_id IS NOT NULL
),
panes AS (
  SELECT /*+ REPARTITION({partitions}, item_id) */ item_id, pane, count(*) AS n
  FROM views
  GROUP BY item_id, pane
),
windows AS (
  SELECT item_id, pane + i AS w, sum(n) AS cnt
  FROM panes LATERAL VIEW explode(sequence(1, 12)) offsets AS i
  GROUP BY item_id, pane + i
),
ranked AS (
  SELECT item_id, cnt, w,
         row_number() OVER (PARTITION BY w ORDER BY cnt DESC, item_id ASC) AS rnk
  FROM windows
)
SELECT item_id, cnt, timestamp_seconds(w * 300) AS window_end, rnk
FROM ranked
WHERE rnk <= 5
