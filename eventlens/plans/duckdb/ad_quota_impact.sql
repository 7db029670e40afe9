-- Per UTC day and province: clicks, passed, blocked, distinct users with a blocked click.
WITH dated AS (
  SELECT *, CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day FROM ad_clicks
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY epoch_s, seq) AS rn,
         count(*) OVER (PARTITION BY user_id, ad_id, day) AS clicks
  FROM dated
)
SELECT day, province, count(*) AS total_clicks,
       count(*) FILTER (WHERE rn <= 100) AS passed_clicks,
       count(*) FILTER (WHERE rn > 100) AS blocked_clicks,
       count(DISTINCT user_id) FILTER (WHERE rn > 100) AS blacklisted_users
FROM ranked GROUP BY ALL
