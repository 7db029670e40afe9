-- Final top 5 of the live SQL page job: 1-minute windows, counted only if end + 60 s > latest earlier time.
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
), w AS (
  SELECT url, (t // 5 + i) * 5 AS we
  FROM seen, range(1, 13) r(i)
  WHERE valid AND method = 'GET' AND NOT (suffix(url, '.png') OR suffix(url, '.css') OR suffix(url, '.js') OR suffix(url, '.txt') OR suffix(url, '.ico') OR suffix(url, '.jpg') OR suffix(url, '.ttf') OR suffix(url, '.rb') OR suffix(url, '.html') OR suffix(url, '.jar')) AND (mx IS NULL OR (t // 5 + i) * 5 + 60 > mx)
), c AS (
  SELECT url, we, count(*) AS cnt FROM w GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY we ORDER BY cnt DESC, url) AS rnk FROM c
)
SELECT make_timestamp(we * 1000000) AS window_end, rnk::INTEGER AS rnk, url, cnt FROM r WHERE rnk <= 5
