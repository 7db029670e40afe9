-- Pairs with more than 100 clicks over the whole input, at the 101st click.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id ORDER BY epoch_s, seq) AS rn,
         count(*) OVER (PARTITION BY user_id, ad_id) AS clicks
  FROM ad_clicks
)
SELECT user_id, ad_id, make_timestamp(epoch_s * 1000000) AS blocked_at, clicks, 100::BIGINT AS passed
FROM ranked WHERE rn = 101
