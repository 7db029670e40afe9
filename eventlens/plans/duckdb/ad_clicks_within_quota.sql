-- The first 100 clicks per user, ad and UTC day, ordered by (epoch_s, seq).
WITH dated AS (
  SELECT *, CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day FROM ad_clicks
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY epoch_s, seq) AS rn,
         count(*) OVER (PARTITION BY user_id, ad_id, day) AS clicks
  FROM dated
)
SELECT seq, user_id, ad_id, province, city, make_timestamp(epoch_s * 1000000) AS ts FROM ranked WHERE rn <= 100
