-- Top 5 GET pages per 1-minute window sliding by 5 seconds, ignoring ten
-- static-file suffixes (case-sensitive). Requests are counted per 5-second
-- pane; a window is the sum of its 12 panes. Ties go to the smaller URL.
-- Pane counts are spread over {partitions} tasks before they are copied.
WITH kept AS (
  SELECT url, CAST(floor(unix_seconds(ts) / 5) AS BIGINT) AS pane
  FROM {view}
  WHERE method = 'GET'
    AND url NOT LIKE '%.png' AND url NOT LIKE '%.css' AND url NOT LIKE '%.js'
    AND url NOT LIKE '%.txt' AND url NOT LIKE '%.ico' AND url NOT LIKE '%.jpg'
    AND url NOT LIKE '%.ttf' AND url NOT LIKE '%.rb' AND url NOT LIKE '%.html'
    AND url NOT LIKE '%.jar'
),
panes AS (
  SELECT /*+ REPARTITION({partitions}, url) */ url, pane, count(*) AS n
  FROM kept
  GROUP BY url, pane
),
windows AS (
  SELECT url, pane + i AS w, sum(n) AS cnt
  FROM panes LATERAL VIEW explode(sequence(1, 12)) offsets AS i
  GROUP BY url, pane + i
),
ranked AS (
  SELECT url, cnt, w,
         row_number() OVER (PARTITION BY w ORDER BY cnt DESC, url ASC) AS rnk
  FROM windows
)
SELECT timestamp_seconds(w * 5) AS window_end, rnk, url, cnt
FROM ranked
WHERE rnk <= 5
