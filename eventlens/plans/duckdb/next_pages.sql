-- The 5 pages opened most often within 30 minutes after each page, by the same address.
WITH parsed AS (
  SELECT "offset", line, f, tt,
         coalesce(line IS NOT NULL AND len(f) >= 7 AND tt IS NOT NULL, false) AS valid
  FROM (
    SELECT "offset", line, f, try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS tt
    FROM (
      SELECT "offset", line,
             string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ' ') AS f
      FROM access_log
    )
  )
), requests AS (
  SELECT "offset", f[1] AS ip, f[2] AS user_ref, tt AS ts, f[6] AS method, f[7] AS url,
         epoch_us(tt) // 1000000 AS t
  FROM parsed WHERE valid
), kept AS (
  SELECT url, t, lead(url) OVER w AS next_url, lead(t) OVER w AS next_t FROM requests
  WHERE method = 'GET' AND NOT (suffix(url, '.css') OR suffix(url, '.js') OR suffix(url, '.png') OR suffix(url, '.ico'))
  WINDOW w AS (PARTITION BY ip ORDER BY t, "offset")
), s AS (
  SELECT url, next_url, count(*) AS steps FROM kept WHERE next_t - t <= 1800 AND next_url <> url GROUP BY ALL
)
SELECT url, (row_number() OVER (PARTITION BY url ORDER BY steps DESC, next_url))::INTEGER AS rnk, next_url, steps,
       steps / sum(steps) OVER (PARTITION BY url) AS share
FROM s QUALIFY rnk <= 5
