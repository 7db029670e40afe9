-- Login attempts stamped with UTC event time and date, accepted when complete.
SELECT seq, user_id, ip, login_state,
       make_timestamp(epoch_s * 1000000) AS ts,
       CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS event_date,
       (user_id IS NOT NULL AND ip IS NOT NULL AND login_state IS NOT NULL AND epoch_s IS NOT NULL) AS accepted
FROM login_log
