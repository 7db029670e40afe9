-- Visits end where a shopper's next event comes more than 30 minutes later.
WITH b AS (SELECT *, lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s) AS p FROM behavior_log WHERE epoch_s IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN p IS NULL OR epoch_s - p > 1800 THEN 1 ELSE 0 END)
               OVER (PARTITION BY user_id ORDER BY epoch_s RANGE UNBOUNDED PRECEDING) AS run FROM b)
SELECT user_id, make_timestamp(min(epoch_s) * 1000000) AS session_start, make_timestamp(max(epoch_s) * 1000000) AS session_end,
       count(*) AS events, count(*) FILTER (behavior = 'pv') AS page_views, count(*) FILTER (behavior = 'buy') AS purchases
FROM s GROUP BY user_id, run
