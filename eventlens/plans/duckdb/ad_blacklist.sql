-- One warning per user, ad and UTC day with more than 100 clicks, at the 101st click.
WITH dated AS (
  SELECT *, CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day FROM ad_clicks
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY epoch_s, seq) AS rn,
         count(*) OVER (PARTITION BY user_id, ad_id, day) AS clicks
  FROM dated
)
SELECT user_id, ad_id, day, make_timestamp(epoch_s * 1000000) AS blocked_at, clicks, 'click limit of 100 per day exceeded; further clicks blocked' AS message
FROM ranked WHERE rn = 101
