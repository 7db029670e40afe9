-- Live province counts: first 100 arrivals per user, ad and day pass; a click counts in a window ending after the latest earlier time.
WITH dated AS (
  SELECT *, CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day,
         max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
  FROM ad_clicks
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY seq) AS rn FROM dated
), w AS (
  SELECT province, (epoch_s // 5 + i) * 5 AS we
  FROM ranked, range(1, 721) r(i)
  WHERE rn <= 100 AND province IS NOT NULL AND (mx IS NULL OR (epoch_s // 5 + i) * 5 > mx)
)
SELECT province, make_timestamp(we * 1000000) AS window_end, count(*) AS cnt FROM w GROUP BY ALL
