-- Each created order: paid if the first pay after the first create is within 15 minutes, else timeout.
WITH src AS (SELECT * FROM order_log), c AS (
  SELECT order_id, epoch_s, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY epoch_s, seq) AS rn
    FROM src WHERE event_type = 'create')
  WHERE rn = 1
), p AS (
  SELECT c.order_id, min(o.epoch_s) AS pe
  FROM c JOIN src o ON o.order_id = c.order_id AND o.event_type = 'pay'
   AND (o.epoch_s > c.epoch_s OR (o.epoch_s = c.epoch_s AND o.seq > c.seq))
  GROUP BY c.order_id
)
SELECT c.order_id, CASE WHEN p.pe IS NOT NULL AND p.pe < c.epoch_s + 900 THEN 'paid' ELSE 'timeout' END AS status,
       make_timestamp((c.epoch_s + 900) * 1000000) AS deadline
FROM c LEFT JOIN p USING (order_id)
