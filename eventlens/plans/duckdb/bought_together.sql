-- Common buyers of every two products, and the five best partners of each.
WITH b AS (SELECT DISTINCT user_id, item_id FROM behavior_log WHERE behavior = 'buy'),
p AS (SELECT l.item_id, r.item_id AS other_item_id, count(*) AS buyers
      FROM b l JOIN b r ON l.user_id = r.user_id AND l.item_id <> r.item_id GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY buyers DESC, other_item_id) AS rnk, other_item_id, buyers
FROM p QUALIFY rnk <= 5
