-- Ad clicks stamped with UTC event time and date, accepted when every field is present.
SELECT seq, user_id, ad_id, province, city,
       make_timestamp(epoch_s * 1000000) AS ts,
       CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS event_date,
       (user_id IS NOT NULL AND ad_id IS NOT NULL AND province IS NOT NULL AND city IS NOT NULL
        AND epoch_s IS NOT NULL) AS accepted
FROM ad_clicks
