-- Order events with empty transaction ids as null, stamped with UTC time and date.
SELECT seq, order_id, event_type, CASE WHEN tx_id <> '' THEN tx_id END AS tx_id,
       make_timestamp(epoch_s * 1000000) AS ts,
       CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS event_date,
       (order_id IS NOT NULL AND event_type IS NOT NULL AND epoch_s IS NOT NULL) AS accepted
FROM order_log
