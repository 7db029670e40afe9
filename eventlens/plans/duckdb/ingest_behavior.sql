-- Behaviour records stamped with UTC event time and date, flagged accepted when complete.
SELECT user_id, item_id, category_id, behavior,
       make_timestamp(epoch_s * 1000000) AS ts,
       CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS event_date,
       (user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
        AND behavior IS NOT NULL AND epoch_s IS NOT NULL) AS accepted
FROM behavior_log
