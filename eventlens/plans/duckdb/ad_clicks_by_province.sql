-- Passing clicks with a province per 1-hour window sliding by 5 seconds.
WITH dated AS (
  SELECT *, CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day FROM ad_clicks
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY epoch_s, seq) AS rn,
         count(*) OVER (PARTITION BY user_id, ad_id, day) AS clicks
  FROM dated
), w AS (
  SELECT province, (epoch_s // 5 + i) * 5 AS we
  FROM ranked, range(1, 721) r(i)
  WHERE rn <= 100 AND province IS NOT NULL
)
SELECT province, make_timestamp(we * 1000000) AS window_end, count(*) AS cnt FROM w GROUP BY ALL
