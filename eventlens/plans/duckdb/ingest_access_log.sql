-- Access lines parsed into request fields; invalid lines keep only their offset.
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
)
SELECT "offset",
       CASE WHEN valid THEN f[1] END AS ip,
       CASE WHEN valid THEN f[2] END AS user_ref,
       CASE WHEN valid THEN tt END AS ts,
       CASE WHEN valid THEN f[6] END AS method,
       CASE WHEN valid THEN f[7] END AS url,
       valid
FROM parsed
