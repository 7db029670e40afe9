-- Marketing events stamped with millisecond UTC event time and date, accepted when complete.
SELECT user_id, behavior, channel,
       make_timestamp(epoch_ms * 1000) AS ts,
       CAST(make_timestamp(epoch_ms * 1000) AS DATE) AS event_date,
       (user_id IS NOT NULL AND behavior IS NOT NULL AND channel IS NOT NULL AND epoch_ms IS NOT NULL) AS accepted
FROM marketing_events
