-- Receipts stamped with UTC time and date, accepted when complete with a non-empty transaction id.
SELECT seq, tx_id, pay_channel,
       make_timestamp(epoch_s * 1000000) AS ts,
       CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS event_date,
       coalesce(tx_id IS NOT NULL AND tx_id <> '' AND pay_channel IS NOT NULL AND epoch_s IS NOT NULL, false) AS accepted
FROM receipt_log
