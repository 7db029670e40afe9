-- Live click-fraud warnings: the 101st arrival per user, ad and UTC day.
WITH dated AS (
  SELECT *, CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day,
         max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
  FROM ad_clicks
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY seq) AS rn FROM dated
)
SELECT user_id, ad_id, day, make_timestamp(epoch_s * 1000000) AS blocked_at, 'click limit of 100 per day exceeded; further clicks blocked' AS message
FROM ranked WHERE rn = 101
