-- Kept GET requests whose last window closed (end + 2 minutes) before an earlier arrival's time.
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
), seen AS (
  SELECT *, max(t) OVER (ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
  FROM (SELECT p."offset", p.valid, r.ip, r.method, r.url, r.ts, r.t
        FROM parsed p LEFT JOIN requests r USING ("offset"))
)
SELECT "offset", ip, url, ts FROM seen
WHERE valid AND method = 'GET' AND NOT (suffix(url, '.css') OR suffix(url, '.js') OR suffix(url, '.png') OR suffix(url, '.ico')) AND (t // 5) * 5 + 600 + 120 <= mx
