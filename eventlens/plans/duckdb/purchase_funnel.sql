-- Each step at or after the first moment of the step before.
WITH b AS (SELECT DISTINCT user_id, category_id, behavior, epoch_s FROM behavior_log
           WHERE category_id IS NOT NULL AND epoch_s IS NOT NULL),
v AS (SELECT user_id, category_id, min(epoch_s) AS t FROM b WHERE behavior = 'pv' GROUP BY ALL),
c AS (SELECT b.user_id, b.category_id, min(epoch_s) AS t FROM b JOIN v USING (user_id, category_id)
      WHERE behavior = 'cart' AND epoch_s >= v.t GROUP BY ALL),
p AS (SELECT DISTINCT b.user_id, b.category_id FROM b JOIN c USING (user_id, category_id) WHERE behavior = 'buy' AND epoch_s >= c.t)
SELECT category_id, count(*) AS viewers, count(c.t) AS carters, count(p.user_id) AS buyers, count(p.user_id) / count(*) AS buy_rate
FROM v LEFT JOIN c USING (user_id, category_id) LEFT JOIN p USING (user_id, category_id) GROUP BY category_id
